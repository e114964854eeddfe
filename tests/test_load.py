import uuid

import contextlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dimforge.conf import new_scratch_dir
from dimforge.plans import load
from dimforge.sources import catalog
from dimforge.specs import RENTAL_STAR
from tests import rental_fixture as fx


@pytest.fixture()
def namespace(spark):
    name = f"test_wh_{uuid.uuid4().hex[:8]}"
    yield name, new_scratch_dir(spark, "test-warehouse")
    if catalog.schema_exists(spark, name):
        catalog.drop_schema(spark, name)


def outcome(report):
    return {o.table_name: (o.rows_built, o.bad_rows, o.written, o.rows_in_target)
            for o in report.outcomes}


def stored(spark, ns, table):
    return {tuple(r) for r in spark.table(catalog.quote(ns, table)).collect()}


def test_load_star_checks_then_writes_passing_tables(spark, namespace):
    ns, loc = namespace
    report = load.load_star(spark, fx.source(spark), ns, location=loc)
    # Customer has a NULL name, a repeated key (3, two emails) -> 3 bad rows.
    assert outcome(report) == {
        "customer": (4, 3, False, 0), "staff": (4, 0, True, 4), "date": (3, 0, True, 3),
        "store": (3, 0, True, 3), "film": (1, 0, True, 1), "factRental": (5, 0, True, 5)}
    assert stored(spark, ns, "factRental") == fx.EXPECTED_FACT
    assert spark.table(catalog.quote(ns, "date")).columns == [
        "sk_date", "quarter_name", "year", "month", "day"]
    # Orphans are judged against the built dimensions: customer 1 is built
    # (though not written); customer 99 is unknown.
    assert {tuple(r) for r in report.orphans.collect()} == {
        ("factRental", "sk_customer", "99", 1)}


def test_rerun_in_append_mode_writes_nothing(spark, namespace):
    ns, loc = namespace
    load.load_star(spark, fx.source(spark), ns, location=loc)
    again = load.load_star(spark, fx.source(spark), ns, location=loc)
    assert {o.table_name: (o.rows_before, o.rows_in_target, o.written)
            for o in again.outcomes} == {
        "customer": (0, 0, False), "staff": (4, 4, False), "date": (3, 3, False),
        "store": (3, 3, False), "film": (1, 1, False), "factRental": (5, 5, False)}
    assert {r.table_name for r in again.clashes.collect()} == {"staff", "date", "store", "film"}


def test_overwrite_is_repeatable(spark, namespace):
    ns, loc = namespace
    load.load_star(spark, fx.source(spark), ns, location=loc)
    for _ in range(2):
        report = load.load_star(spark, fx.source(spark), ns, mode=load.OVERWRITE, location=loc)
        assert outcome(report)["factRental"] == (5, 0, True, 5)
    assert stored(spark, ns, "factRental") == fx.EXPECTED_FACT


def test_failing_table_keeps_previous_rows_on_overwrite(spark, namespace):
    ns, loc = namespace
    load.load_star(spark, fx.source(spark), ns, location=loc)
    # Made-up change: a staff member loses their email, so staff now fails.
    bad_staff = [(1, "Ana", "Lee", None)] + fx.ROWS["staff"][1:]
    report = load.load_star(spark, fx.source(spark, {"staff": bad_staff}), ns,
                            mode=load.OVERWRITE, location=loc)
    assert outcome(report)["staff"] == (4, 1, False, 4)
    assert (1, "Ana Lee", None) not in stored(spark, ns, "staff")
    assert (1, "Ana Lee", "a@x.example") in stored(spark, ns, "staff")


def test_strict_load_refuses_fact_with_orphans(spark, namespace):
    ns, loc = namespace
    report = load.load_star(spark, fx.source(spark), ns, enforce_foreign_keys=True, location=loc)
    o = outcome(report)
    # One orphan row (customer 99); refused also because customer is unwritten.
    assert o["factRental"] == (5, 1, False, 0)
    assert o["store"] == (3, 0, True, 3)


class Stop(Exception):
    pass


def test_restart_finishes_without_duplicates(spark, namespace):
    ns, loc = namespace
    run = uuid.uuid4().hex
    seen = []

    def stop_after_two(table):
        seen.append(table)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Stop):
        load.load_star(spark, fx.source(spark), ns, run_id=run, location=loc,
                       on_commit=stop_after_two)
    assert seen == ["staff", "date"]
    assert spark.table(catalog.quote(ns, "store")).count() == 0
    report = load.load_star(spark, fx.source(spark), ns, run_id=run, location=loc)
    assert {o.table_name: o.rows_in_target for o in report.outcomes} == {
        "customer": 0, "staff": 4, "date": 3, "store": 3, "film": 1, "factRental": 5}
    report = load.load_star(spark, fx.source(spark), ns, run_id=run, location=loc)
    assert {o.table_name: o.rows_in_target for o in report.outcomes}["factRental"] == 5


def test_load_single_dimension(spark, namespace):
    ns, loc = namespace
    report = load.load_dimension(spark, fx.source(spark), "staff", ns, location=loc)
    assert outcome(report) == {"staff": (4, 0, True, 4)}
    assert catalog.table_exists(spark, ns, "staff")
    assert not catalog.table_exists(spark, ns, "factRental")


def test_catalog_operations(spark, namespace):
    ns, loc = namespace
    catalog.create_schema(spark, ns, loc)
    catalog.create_schema(spark, ns, loc)
    for spec in RENTAL_STAR:
        catalog.create_table(spark, ns, spec)
    desc = catalog.describe_tables(spark, ns, RENTAL_STAR)
    assert desc.where(F.col("is_key")).count() == 5
    assert {tuple(r) for r in desc.where(F.col("table_name") == "film").select(
        "column_name", "data_type").collect()} >= {("title", "varchar(255)"),
                                                   ("rating_code", "varchar(100)")}
    assert ns in {r.namespace for r in catalog.list_schemas(spark).collect()}
    before = catalog.current_schema(spark)
    with pytest.raises(ValueError):
        catalog.use_schema(spark, "no_such_namespace_here")
    assert catalog.current_schema(spark) == before
    for name in ("public", "PUBLIC", "Public"):
        with pytest.raises(ValueError):
            catalog.drop_schema(spark, name)
    with pytest.raises(ValueError):
        catalog.drop_schema(spark, "no_such_namespace_here")
    # Made-up hostile name: whatever becomes of it, it is a name and not a statement.
    with contextlib.suppress(AnalysisException, ValueError):
        catalog.create_schema(spark, "x`; DROP NAMESPACE default; --")
    assert "default" in {r.namespace for r in catalog.list_schemas(spark).collect()}


def test_append_table_binds_by_position(spark, namespace):
    ns, loc = namespace
    from dimforge.plans.star import RentalStar
    from dimforge.specs import FACT_RENTAL
    catalog.create_schema(spark, ns, loc)
    catalog.create_table(spark, ns, FACT_RENTAL)
    fact = RentalStar(fx.source(spark)).fact_rental
    renamed = fact.toDF("a", "b", "c", "d", "e", "f")
    catalog.append_table(renamed, ns, FACT_RENTAL)
    catalog.append_table(renamed, ns, FACT_RENTAL)
    got = spark.table(catalog.quote(ns, "factRental"))
    assert got.count() == 10
    assert {tuple(r) for r in got.collect()} == fx.EXPECTED_FACT


def test_star_from_catalog_sources(spark, namespace):
    from dimforge.plans.star import RentalStar
    from dimforge.sources.files import SourceCatalog
    ns, loc = namespace
    catalog.create_schema(spark, ns, loc)
    for name, df in fx.frames(spark).items():
        df.write.saveAsTable(catalog.quote(ns, name))
    star = RentalStar(SourceCatalog(spark, catalog.quote(ns)))
    assert {tuple(r) for r in star.fact_rental.collect()} == fx.EXPECTED_FACT


def test_first_load_reports_no_clash_and_a_rerun_all(spark, namespace):
    ns, loc = namespace
    first = load.load_star(spark, fx.source(spark), ns, location=loc)
    assert first.clashes.count() == 0
    again = load.load_star(spark, fx.source(spark), ns, location=loc)
    assert again.clashes.count() == sum(o.clash_rows for o in again.outcomes) > 0

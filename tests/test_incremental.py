import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dimforge.conf import new_scratch_dir
from dimforge.plans import incremental
from dimforge.plans.star import RentalStar
from dimforge.streaming import rental_stream
from tests import rental_fixture as fx

COUNTS = incremental.STORE_SCHEMA
DAY = dt.date(2021, 1, 1)

# Made-up late row: recorded after the others but for an old day.
LATE = (11, fx.ts("2005-03-31 08:00:00"), 1, 1, 1)


def dims_of(spark, src):
    star = RentalStar(src)
    return incremental.Dimensions(src.star_source("inventory"), star.dim_film, star.dim_staff,
                                  star.dim_store)


def land(spark, landing, rows):
    spark.createDataFrame(rows, fx.SCHEMAS["rentals"]).coalesce(1).write.mode("append").parquet(
        landing)


def run(spark, work, dims, progress="progress", **options):
    rentals = rental_stream.rental_stream(spark, f"{work}/landing", fx.SCHEMAS["rentals"])
    rental_stream.start_fact_stream(
        spark, rentals, dims, f"{work}/fact", f"{work}/{progress}", **options).awaitTermination()


def fact_with(late_rows):
    """The fixture's fact with so many late rows more."""
    key = (1, fx.D31, 10, 1, 1)
    return {r for r in fx.EXPECTED_FACT if r[:5] != key} | {(*key, 2 + late_rows)}


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def stop(batch):
    raise RuntimeError("made-up failure")


def test_runs_equal_a_full_build_when_one_stops_after_storing(spark):
    work = new_scratch_dir(spark, "test-incremental")
    dims = dims_of(spark, fx.source(spark))
    for i, part in enumerate([fx.ROWS["rentals"][:3], fx.ROWS["rentals"][3:], [LATE, LATE]]):
        land(spark, f"{work}/landing", part)
        if i == 1:
            with pytest.raises(StreamingQueryException):
                run(spark, work, dims, on_stored=stop)
        run(spark, work, dims)
    run(spark, work, dims)
    assert as_set(incremental.read_fact(spark, f"{work}/fact")) == fact_with(2)


def test_a_run_that_stops_before_storing_keeps_earlier_counts(spark, monkeypatch):
    work = new_scratch_dir(spark, "test-stop")
    dims = dims_of(spark, fx.source(spark))
    land(spark, f"{work}/landing", fx.ROWS["rentals"])
    run(spark, work, dims)
    land(spark, f"{work}/landing", [LATE])
    with monkeypatch.context() as patch:
        patch.setattr(rental_stream, "store_counts", lambda *_: stop(1))
        with pytest.raises(StreamingQueryException):
            run(spark, work, dims)
    assert as_set(incremental.read_fact(spark, f"{work}/fact")) == fact_with(0)
    run(spark, work, dims)
    assert as_set(incremental.read_fact(spark, f"{work}/fact")) == fact_with(1)


def test_a_file_with_an_old_time_that_lands_late_is_read(spark):
    work = new_scratch_dir(spark, "test-old-file")
    dims = dims_of(spark, fx.source(spark))
    land(spark, f"{work}/landing", fx.ROWS["rentals"])
    run(spark, work, dims)
    landing = Path(work.removeprefix("file:")) / "landing"
    known = set(landing.glob("*.parquet"))
    land(spark, f"{work}/landing", [LATE])
    (late,) = set(landing.glob("*.parquet")) - known
    os.utime(late, (1_000_000_000, 1_000_000_000))
    run(spark, work, dims)
    assert as_set(incremental.read_fact(spark, f"{work}/fact")) == fact_with(1)


def test_a_new_checkpoint_adds_to_the_counts_of_another(spark):
    work = new_scratch_dir(spark, "test-writers")
    dims = dims_of(spark, fx.source(spark))
    land(spark, f"{work}/landing", [LATE])
    run(spark, work, dims)
    run(spark, work, dims, progress="other")
    assert [r.count_rentals for r in incremental.read_fact(spark, f"{work}/fact").collect()] == [2]


def test_counts_of_equal_keys_add_up_and_a_repeated_batch_counts_once(spark):
    work = new_scratch_dir(spark, "test-merge")
    first = spark.createDataFrame([(1, DAY, 1, 1, 1, 2)], COUNTS)
    second = spark.createDataFrame([(1, DAY, 1, 1, 1, 3), (2, DAY, 1, 1, 1, 1)], COUNTS)
    assert as_set(incremental.read_fact(spark, f"{work}/fact")) == set()
    for counts, writer, batch in ((first, "one", 5), (second, "two", 1), (second, "two", 1)):
        incremental.store_counts(counts, f"{work}/fact", writer, batch)
    assert as_set(incremental.read_fact(spark, f"{work}/fact")) == {
        (1, DAY, 1, 1, 1, 5), (2, DAY, 1, 1, 1, 1)}


def test_merged_batches_are_stored_once_per_key_even_after_a_stop(spark, monkeypatch):
    fact = new_scratch_dir(spark, "test-merge-batches")
    later = dt.date(2021, 2, 1)
    batches = [[(1, DAY, 1, 1, 1, 2), (3, later, 1, 1, 1, 1)], [(1, DAY, 1, 1, 1, 3)], [(None, DAY, 1, 1, 1, 4)]]

    def store(writer, number, rows):
        incremental.store_counts(spark.createDataFrame(rows, COUNTS), fact, writer, number)

    def stored():
        return as_set(incremental._months(spark, fact).read())

    store("one", 0, batches[0])
    store("one", 1, batches[1])
    with monkeypatch.context() as patch:
        patch.setattr(incremental.PartedTable, "write", lambda *_: stop(1))
        with pytest.raises(RuntimeError):
            incremental.merge_batches(spark, fact)
    total = {(1, DAY, 1, 1, 1, 5), (3, later, 1, 1, 1, 1)}
    assert stored() == set() and as_set(incremental.read_fact(spark, fact)) == total
    incremental.merge_batches(spark, fact)
    incremental.merge_batches(spark, fact)
    assert stored() == as_set(incremental.read_fact(spark, fact)) == total
    # A batch that is repeated after it was merged, and another writer's first one.
    store("one", 1, batches[1])
    store("two", 0, batches[2])
    total.add((None, DAY, 1, 1, 1, 4))
    assert as_set(incremental.read_fact(spark, fact)) == total
    incremental.merge_batches(spark, fact)
    assert stored() == total


def test_date_stream_adds_each_day_once(spark):
    work = new_scratch_dir(spark, "test-days")
    for rows in (fx.ROWS["rentals"][:4], fx.ROWS["rentals"][4:] + [LATE]):
        land(spark, f"{work}/landing", rows)
        rental_stream.start_dim_date_stream(
            spark, rental_stream.rental_stream(spark, f"{work}/landing", fx.SCHEMAS["rentals"]),
            f"{work}/dim", f"{work}/progress").awaitTermination()
    assert as_set(rental_stream.read_dim_date(spark, f"{work}/dim")) == {
        (fx.D31, 1, 2005, 3, 31), (fx.D01, 2, 2005, 4, 1), (fx.D03, 2, 2005, 4, 3)}


def test_merged_counts_are_shuffled_once(spark):
    rows = [(customer, DAY + dt.timedelta(days=40 * (customer % 3)), 1, 1, 1, 2) for customer in [*range(50), *range(50)]]
    merged = incremental._added_up_by_month(spark.createDataFrame(rows, COUNTS))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert as_set(merged) == {(*r[:5], 4) for r in rows}

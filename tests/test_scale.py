"""Properties that must hold whatever the data layout: hot keys, partition
counts, and totals."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.plans.star import RentalStar
from tests import rental_fixture as fx


@pytest.fixture()
def conf(spark):
    saved = {}

    def set_(key, value):
        saved.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_
    for key, value in saved.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def hot_rows():
    """Made-up rentals in which copy 1, customer 1 and staff member 1 each hold
    a third of all rows."""
    start = dt.datetime(2021, 1, 1)
    rentals = []
    for i in range(30_000):
        inventory = 1 if i % 3 == 0 else i % 500 + 1
        customer = 1 if i % 3 == 1 else i % 2000 + 2
        staff = 1 if i % 3 == 2 else i % 10 + 1
        rentals.append((i, start + dt.timedelta(days=i % 30, hours=i % 24), inventory,
                        staff, customer))
    return {
        "countries": [(1, "Norland")],
        "cities": [(1, "Alby", 1)],
        "addresses": [(i, f"{i} Road", 1, "North") for i in range(1, 11)],
        "staff": [(i, f"F{i}", f"L{i}", f"s{i}@x.example") for i in range(1, 11)],
        "stores": [(100 + i, i, i) for i in range(1, 11)],
        "languages": [(1, "English")],
        "films": [(f, "PG", 90, 3, 1, 2000, f"T{f}") for f in range(1, 51)],
        "inventory": [(c, c % 50 + 1, 100 + c % 10 + 1) for c in range(1, 501)],
        "rentals": rentals,
    }


def test_hot_keys_are_split_and_counted_exactly(spark, conf):
    # Force shuffled joins and tiny skew thresholds so that the hot copy's
    # join partition counts as skewed at this size.
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4KB")
    # Else the counts are merged into one partition, which can't be split.
    conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1KB")
    conf("spark.sql.shuffle.partitions", "16")
    rows = hot_rows()
    fact = RentalStar(fx.source(spark, rows)).fact_rental
    got = {tuple(r) for r in fact.collect()}
    film_of = {c: f for c, f, _ in rows["inventory"]}
    expected = collections.Counter(
        (cust, ts.date(), 100 + staff, film_of[inv], staff)
        for rid, ts, inv, staff, cust in rows["rentals"])
    assert got == {k + (n,) for k, n in expected.items()}
    plan = fact._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    split = [line for line in plan.splitlines() if "SortMergeJoin(skew=true)" in line]
    # Both the copy join and the staff join split their hot partition.
    assert any("inventory_id" in line for line in split)
    assert any("staff_id" in line for line in split)


def test_result_does_not_depend_on_partitioning(spark, conf, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    bags = []
    for parts in ("1", "13"):
        conf("spark.sql.shuffle.partitions", parts)
        bags.append(sorted(map(tuple, jobs.fact_rental(spark, src).collect())))
        bags.append(sorted(map(tuple, jobs.top_films_per_store(spark, src).collect())))
    assert bags[0] == bags[2] and bags[1] == bags[3]


def test_counts_sum_to_counted_joined_rows(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    total = jobs.fact_rental(spark, src).agg(F.sum("count_rentals")).first()[0]
    keyed = jobs.resolve_star_keys(spark, src).where(
        F.col("rental_id").isNotNull() & F.col("sk_customer").isNotNull()).count()
    assert total == keyed


def test_fact_is_unique_on_its_grain_and_dimensions_on_their_rows(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    if not os.path.isdir(src):
        src = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    fact = jobs.fact_rental(spark, src)
    keys = ["sk_customer", "sk_date", "sk_store", "sk_film", "sk_staff"]
    assert fact.groupBy(*keys).count().where("count > 1").count() == 0
    dims = jobs.dim_customer(spark, src)
    assert dims.count() == dims.distinct().count()


def test_rejects_account_for_every_source_row(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    rentals = spark.read.parquet(os.path.join(src, "rentals.parquet")).count()
    reasons = {r.reason: r.rentals for r in jobs.fact_rental_rejects(spark, src).collect()}
    assert sum(reasons.values()) == rentals
    rejected = jobs.dimension_rejects(spark, src)
    for dim, source, built in (("store", "stores", jobs.dim_store),
                               ("film", "films", jobs.dim_film)):
        total = spark.read.parquet(os.path.join(src, f"{source}.parquet")).count()
        left_out = rejected.where(F.col("dimension") == dim).count()
        assert built(spark, src).count() + left_out == total

import random

import pytest
from pyspark.sql import functions as F

from dimforge.operators.aggregates import count_by_grain, distinct_rows, top_k_with_ties
from dimforge.operators.checks import conform
from dimforge.operators.joins import (Lookup, attribute_lookup, bounded_broadcast, flatten,
                                      join_mapped_key, join_shared_key)
from dimforge.operators.steps import apply_step
from dimforge.specs import DATE


def brute_top_k(rows, k):
    out = set()
    for g, item, v in rows:
        if v is None:
            continue
        greater = sum(1 for g2, _, v2 in rows if g2 == g and v2 is not None and v2 > v)
        if greater + 1 <= k:
            out.add((g, item, v, greater + 1))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_top_k_with_ties_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([1, 2, 3, None]), i, rng.choice([None] + list(range(6))))
            for i in range(300)]
    df = spark.createDataFrame(rows, "g bigint, item bigint, v bigint")
    got = {tuple(r) for r in top_k_with_ties(df, ["g"], "v", 5, buckets=4)
           .select("g", "item", "v", "rank").collect()}
    assert got == brute_top_k(rows, 5)
    whole = {(None, i, v, r) for (_, i, v, r) in brute_top_k([(None, i, v) for _, i, v in rows], 7)}
    got_whole = {(None, r.item, r.v, r["rank"]) for r in
                 top_k_with_ties(df, [], "v", 7, buckets=3).collect()}
    assert got_whole == whole


def test_count_by_grain_drops_null_keys_and_counts_non_null(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 1, None), (1, None, 3), (None, 2, 4), (1, 1, 10)],
                               "a bigint, b bigint, v bigint")
    got = {tuple(r) for r in count_by_grain(df, ["a", "b"], "v", "n").collect()}
    assert got == {(1, 1, 2)}


def test_distinct_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x")], "a bigint, b string")
    assert distinct_rows(df).count() == 2


def test_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k bigint, x string")
    right = spark.createDataFrame([(1, "one"), (1, "uno"), (None, "none")], "k bigint, y string")
    assert {tuple(r) for r in join_shared_key(left, right, "k").collect()} == {
        (1, "a", "one"), (1, "a", "uno")}
    assert (None, "c", "none") in {tuple(r) for r in
                                   join_shared_key(left, right, "k", null_safe=True).collect()}
    r2 = right.withColumnRenamed("k", "rk")
    assert join_mapped_key(left, r2, "k", "rk").columns == ["k", "x", "rk", "y"]
    dim = spark.createDataFrame([("a", 10), ("a", 11), ("z", 12)], "x string, key bigint")
    assert {tuple(r) for r in attribute_lookup(left, dim, "x", "key").collect()} == {
        ("a", 1, 10), ("a", 1, 11)}


def test_flatten_refuses_overwriting_columns(spark):
    base = spark.createDataFrame([(1, "n")], "k bigint, name string")
    t = spark.createDataFrame([(1, "m")], "k bigint, name string")
    with pytest.raises(ValueError):
        flatten(base, [Lookup(t, "k", "k", ["name"])])
    got = flatten(base, [Lookup(t, "k", "k", {"name": "other"})]).collect()
    assert [tuple(r) for r in got] == [(1, "n", "m")]


def test_bounded_broadcast(spark):
    df = spark.range(10)
    assert "broadcast" in bounded_broadcast(df, 10).join(spark.range(5), "id")._jdf \
        .queryExecution().optimizedPlan().toString().lower()
    assert bounded_broadcast(df, 9) is df


def test_conform_binds_by_position_and_converts_exactly(spark):
    good = spark.createDataFrame([("2021-03-04", 1, 2021, 3, 4)],
                                 "d string, q bigint, y bigint, m bigint, dd bigint")
    out = conform(good, DATE)
    assert out.columns == ["sk_date", "quarter_name", "year", "month", "day"]
    assert out.schema.simpleString() == \
        "struct<sk_date:date,quarter_name:int,year:int,month:int,day:int>"
    with pytest.raises(ValueError):
        conform(good.drop("dd"), DATE)
    bad_date = spark.createDataFrame([("2021-13-04", 1, 2021, 3, 4)], good.schema)
    with pytest.raises(Exception):
        conform(bad_date, DATE).collect()
    fractional = spark.createDataFrame([("2021-03-04", 1.5, 2021, 3, 4)],
                                       "d string, q double, y bigint, m bigint, dd bigint")
    with pytest.raises(Exception):
        conform(fractional, DATE).collect()
    too_big = spark.createDataFrame([("2021-03-04", 1, 2 ** 40, 3, 4)], good.schema)
    with pytest.raises(Exception):
        conform(too_big, DATE).collect()


def test_apply_step(spark):
    df = spark.range(3)
    assert apply_step(lambda t, n: t.where(F.col("id") < n), df, n=2).count() == 2
    with pytest.raises(TypeError):
        apply_step(lambda t: t.count(), df)

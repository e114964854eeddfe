"""Forecasts measured on days that they don't see."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.plans.forecast import forecast_demand

FACT = "sk_store long, sk_date date, count_rentals int"
START = dt.date(2021, 1, 4)


def test_errors_are_below_those_of_repeating_the_last_week(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    truth = {(r.sk_store, r.sk_date): r.n for r in jobs.fact_rental(spark, folder).groupBy("sk_store", "sk_date").agg(
        F.sum("count_rentals").alias("n")).collect()}
    as_of = max(day for _, day in truth) - dt.timedelta(days=28)
    got = {(r.sk_store, r.sk_date): r.rentals for r in jobs.store_demand_forecast(spark, folder).collect()}
    stores = {store for store, day in truth if day <= as_of}
    assert got.keys() == {(s, as_of + dt.timedelta(days=i)) for s in stores for i in range(1, 29)}
    error = plain = 0
    for (store, day), expected in got.items():
        assert expected >= 0
        last = day - dt.timedelta(days=7 * -(-(day - as_of).days // 7))
        error += (truth.get((store, day), 0) - expected)**2
        plain += (truth.get((store, day), 0) - truth.get((store, last), 0))**2
    assert error <= 0.65 * plain


def test_weekly_pattern_and_later_rows(spark):
    # Made-up stores: twice as many rentals on Saturdays; store 3 closed long ago; the last row comes too late.
    rows = [(s, START + dt.timedelta(days=i), s * (2 if i % 7 == 5 else 1)) for s in (1, 2) for i in range(168)]
    rows += [(3, START, 5), (4, START + dt.timedelta(days=168), 1000)]
    as_of = F.lit(START + dt.timedelta(days=167))
    got = {(r.sk_store, r.sk_date.weekday()): r.rentals
           for r in forecast_demand(spark.createDataFrame(rows, FACT), as_of, 7).collect()}
    assert len(got) == 21 and all(got[3, d] == 0 for d in range(7))
    assert got[2, 5] == pytest.approx(4, rel=0.05) and got[1, 1] == pytest.approx(1, rel=0.05)


def test_no_rentals(spark):
    assert forecast_demand(spark.createDataFrame([], FACT), F.lit(START)).collect() == []

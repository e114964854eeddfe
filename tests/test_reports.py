"""Reports against rows worked out by hand; all rows are made up for the tests."""

import datetime as dt

from dimforge.plans import reports
from dimforge.plans.arrivals import rentals_late_arrivals
from dimforge.plans.incremental import STORE_SCHEMA


def as_set(df):
    return {tuple(r) for r in df.collect()}


def fact_of(spark):
    day = dt.date
    return spark.createDataFrame([
        (1, day(2020, 12, 31), 1, 1, 1, 2), (1, day(2021, 2, 1), 1, 1, 1, 1), (1, day(2021, 2, 9), 2, 1, 1, 1),
        (2, day(2020, 12, 1), 1, 1, 1, 1), (3, day(2021, 2, 28), 1, 1, 1, 5)], STORE_SCHEMA)


def test_retention_counts_customers_by_month_of_first_rental(spark):
    assert as_set(reports.customer_retention(fact_of(spark))) == {
        (dt.date(2020, 12, 1), 0, 2, 2, 1.0), (dt.date(2020, 12, 1), 2, 1, 2, 0.5),
        (dt.date(2021, 2, 1), 0, 1, 1, 1.0)}


def test_totals_and_renters_by_store_and_month(spark):
    fact = fact_of(spark)
    assert as_set(reports.rentals_by_store_month(fact)) == {(1, 2020, 12, 3), (1, 2021, 2, 6), (2, 2021, 2, 1)}
    renters = as_set(reports.approx_distinct_renters_by_store_month(fact))
    assert renters == {(1, 2020, 12, 2.0), (1, 2021, 2, 2.0), (2, 2021, 2, 1.0)}


def test_late_arrivals_use_first_delivery_and_latest_version(spark):
    def at(day, hour=0):
        return dt.datetime(2021, 1, day, hour)

    rentals = spark.createDataFrame(
        [(1, at(1), at(1)), (2, at(1), at(1)), (3, at(1, 5), at(1)), (4, at(1), at(1)), (4, at(9), at(9)),
         (5, at(2), at(2)), (6, at(1), at(1))],
        "rental_id long, rental_date timestamp_ntz, last_update timestamp_ntz")
    # 1 arrives after exactly a day; 2, 3 and 5 are late; 4 was corrected to a later day; 6 never arrives.
    arrivals = spark.createDataFrame(
        [(1, at(2)), (1, at(20)), (2, at(5)), (3, at(6)), (4, at(9, 3)), (5, at(5)), (7, at(5))],
        "rental_id long, arrived_at timestamp_ntz")
    assert as_set(rentals_late_arrivals(rentals, arrivals)) == {(2021, 1, 3, 2, 3)}

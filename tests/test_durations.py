"""Percentiles from merged daily sketches against exact ranks."""

import datetime as dt
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import duckdb

from dimforge import jobs
from dimforge.plans.durations import SHARES, daily_durations, monthly_durations

DURATIONS_SQL = """
WITH latest AS (
    SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)
SELECT year(rental_date), month(rental_date), rental_duration, (epoch_us(return_date) - epoch_us(rental_date)) / 3.6e9
FROM latest JOIN inventory USING (inventory_id) JOIN films USING (film_id) WHERE return_date >= rental_date
"""


def test_percentiles_keep_their_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    con = duckdb.connect()
    for t in ("rentals", "inventory", "films"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    exact = defaultdict(list)
    for year, month, duration, hours in con.sql(DURATIONS_SQL).fetchall():
        exact[year, month, duration].append(hours)
    got = jobs.rental_duration_percentiles(spark, folder).collect()
    assert {(r.year, r.month, r.rental_duration): r.rentals for r in got} == {k: len(v) for k, v in exact.items()}
    for r in got:
        hours = sorted(exact[r.year, r.month, r.rental_duration])
        assert r.p50 <= r.p90 <= r.p99
        for name, share in SHARES.items():
            below, upto = bisect_left(hours, r[name] - 1e-9), bisect_right(hours, r[name] + 1e-9)
            assert below <= (share + 0.01) * len(hours) and upto >= (share - 0.01) * len(hours)


def test_which_rentals_count(spark):
    # Made-up rentals: 1 is corrected later, 2 is still out, 3 ends before it starts, 4 has an unknown copy.
    day = dt.datetime(2021, 3, 31)

    def rental(i, copy, back, update=0):
        end = None if back is None else day + dt.timedelta(hours=back)
        return i, day, copy, 1, end, 1, day + dt.timedelta(days=update)

    rows = [rental(1, 1, None), rental(1, 1, 36, 5), rental(2, 1, None), rental(3, 1, -1), rental(4, 9, 5), rental(5, 1, 0)]
    rentals = spark.createDataFrame(rows, "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
                                          "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz")
    inventory = spark.createDataFrame([(1, 7)], "inventory_id long, film_id long")
    films = spark.createDataFrame([(7, 3)], "film_id long, rental_duration int")
    months = monthly_durations(daily_durations(rentals, inventory, films)).collect()
    assert [tuple(r) for r in months] == [(2021, 3, 3, 2, 0.0, 36.0, 36.0)]

"""Stockouts compared with a plain hour-by-hour timeline, and copies on the shelf from a stream."""

import datetime as dt
import random

import pytest

from dimforge.conf import new_scratch_dir
from dimforge.plans.availability import film_stockouts
from dimforge.streaming import availability_stream, rental_stream

RENTALS = ("rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
           "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz")
INVENTORY = "inventory_id long, film_id long, store_id long"
COPIES = [(1, 1, 1), (2, 1, 1), (3, 1, 2), (4, 2, 1), (5, 3, 1), (6, 3, 1), (7, 3, 1), (8, 9, 9)]


def hour(n):
    return dt.datetime(2021, 1, 31) + dt.timedelta(hours=n)


def made_rentals(seed, n=150):
    """Random rentals: some overlap, touch, end before they start, or never end; copy 99 is unknown."""
    random.seed(seed)
    rows = []
    for i in range(n):
        start = random.randrange(200)
        back = None if random.random() < 0.15 else hour(start + random.randrange(-2, 15))
        rows.append((i, hour(start), random.choice([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99]), 1, back, 1, hour(1000)))
        if i % 10 == 0:
            rows += [rows[-1], (i, hour(start + 3), 4, 1, None, 1, hour(999))]
    return rows


def expected_stockouts(rows):
    latest = {}
    for r in rows:
        latest[r[0]] = max(latest.get(r[0], r), r, key=lambda x: x[6])
    last, out = max(r[1] for r in latest.values()), {}
    for r in latest.values():
        later = [o[1] for o in latest.values() if o[2] == r[2] and o[1] > r[1]]
        end, at = r[4] or min(later, default=last), r[1]
        while at < end:
            out.setdefault(r[2], set()).add(at)
            at += dt.timedelta(hours=1)
    found = set()
    for film, store in {c[1:] for c in COPIES}:
        own = [out.get(c[0], set()) for c in COPIES if c[1:] == (film, store)]
        gone = set.intersection(*own)
        if gone:
            spells = sum(at - dt.timedelta(hours=1) not in gone for at in gone)
            found.add((store, film, len(own), spells, float(len(gone))))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stockouts_match_a_plain_timeline(spark, seed):
    rows = made_rentals(seed)
    got = film_stockouts(spark.createDataFrame(rows, RENTALS), spark.createDataFrame(COPIES, INVENTORY)).collect()
    assert {(*r[:4], round(r.hours_out, 6)) for r in got} == expected_stockouts(rows)


def test_availability_does_not_depend_on_the_order_of_arrival(spark):
    rows = made_rentals(4)
    newest = {}
    for r in rows:
        newest[r[2]] = max(newest.get(r[2], r), r, key=lambda x: (x[1], x[0], x[6]))
    expected = {}
    for copy, film, store in COPIES:
        copies, free = expected.get((store, film), (0, 0))
        expected[store, film] = copies + 1, free + (copy not in newest or newest[copy][4] is not None)
    inventory = spark.createDataFrame(COPIES, INVENTORY)
    random.seed(1)
    work = new_scratch_dir(spark, "test-availability")
    table = availability_stream.availability_table(spark, f"{work}/table")
    random.shuffle(rows)
    for part in (rows[:60], rows[50:120], rows[100:]):
        spark.createDataFrame(part, RENTALS).coalesce(2).write.mode("append").parquet(f"{work}/landing")
        stream = rental_stream.rental_stream(spark, f"{work}/landing", RENTALS)
        availability_stream.start_availability_stream(stream, inventory, table, f"{work}/progress").awaitTermination()
    assert {(r.store_id, r.film_id): (r.copies, r.available) for r in table.read().collect()} == expected

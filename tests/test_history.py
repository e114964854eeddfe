"""Customer periods: late, repeated and reordered versions, and rentals as of their day."""

import datetime as dt
import random

import pytest

from dimforge.conf import new_scratch_dir
from dimforge.plans import history

PATRONS = "customer_id long, first_name string, last_name string, email string, last_update timestamp_ntz, active int"


def day(n):
    return dt.datetime(2021, 1, 1) + dt.timedelta(days=n)


# Made-up accounts. 1 changes its email and goes back; 2 has nulls; 3 changes only ``active``.
VERSIONS = [
    (1, "Ana", "Lee", "a@x.example", day(0), 1), (1, "Ana", "Lee", "a@x.example", day(40), 1),
    (1, "Ana", "Lee", "b@x.example", day(20), 1), (1, "Ana", "Lee", "b@x.example", day(20), 1),
    (2, "Bo", None, None, day(5), 1), (2, "Bo", None, None, day(70), 1), (2, "Bo", "Ray", None, day(90), 1),
    (3, "Cy", "Fox", "c@x.example", day(1), 1), (3, "Cy", "Fox", "c@x.example", day(2), 0),
]
PERIODS = {
    (1, "Ana Lee", "a@x.example", day(0), day(20), False), (1, "Ana Lee", "b@x.example", day(20), day(40), False),
    (1, "Ana Lee", "a@x.example", day(40), None, True), (2, None, None, day(5), day(90), False),
    (2, "Bo Ray", None, day(90), None, True), (3, "Cy Fox", "c@x.example", day(1), None, True),
}


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_into_loads_gives_the_same_periods(spark, seed):
    assert as_set(history.customer_periods(spark.createDataFrame(VERSIONS, PATRONS))) == PERIODS
    rows = VERSIONS * 2
    random.seed(seed)
    random.shuffle(rows)
    table = history.history_table(spark, new_scratch_dir(spark, "test-history"))
    for load, (a, b) in enumerate([(0, 5), (5, 6), (6, 18)]):
        history.merge_history(table, spark.createDataFrame(rows[a:b], PATRONS), load)
    assert as_set(history.read_history(table)) == PERIODS


def test_a_late_version_splits_a_stored_period_and_a_load_can_be_repeated(spark):
    table = history.history_table(spark, new_scratch_dir(spark, "test-late"))
    early = [v for v in VERSIONS if v[3] != "b@x.example"]
    late = [v for v in VERSIONS if v[3] == "b@x.example"]
    history.merge_history(table, spark.createDataFrame(early, PATRONS), 0)
    assert (1, "Ana Lee", "a@x.example", day(0), None, True) in as_set(history.read_history(table))
    for _ in range(2):
        history.merge_history(table, spark.createDataFrame(late, PATRONS), 1)
    assert as_set(history.read_history(table)) == PERIODS
    assert table.outdated() and all("change=0" in folder for folder in table.outdated())


def test_rentals_as_of_customer(spark):
    schema = ("rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
              "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz")
    wanted = [(1, day(20), 1), (2, day(19), 1), (3, day(-1), 1), (4, day(89), 2), (5, day(500), 3), (6, day(9), None),
              (7, day(9), 99)]
    rows = [(i, at, 1, customer, None, 1, day(600)) for i, at, customer in wanted]
    rows += [rows[0], (2, day(50), 1, 3, None, 1, day(599))]
    periods = history.customer_periods(spark.createDataFrame(VERSIONS, PATRONS))
    got = as_set(history.rentals_as_of_customer(spark.createDataFrame(rows, schema), periods))
    assert {(r[0], *r[3:]) for r in got} == {
        (1, day(20), "Ana Lee", "b@x.example"), (2, day(0), "Ana Lee", "a@x.example"), (3, None, None, None),
        (4, day(5), None, None), (5, day(1), "Cy Fox", "c@x.example"), (6, None, None, None), (7, None, None, None)}
    assert {r[:3] for r in got} == set(wanted)

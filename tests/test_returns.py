import datetime as dt

from dimforge.plans.returns import current_rentals, overdue_returns_by_store_month

SCHEMA = ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
          "customer_id bigint, return_date timestamp_ntz, staff_id bigint, "
          "last_update timestamp_ntz")


def t(day, hour=0):
    return dt.datetime(2021, 1, day, hour)


def test_current_version_wins_and_late_returns_are_counted(spark):
    # Made-up rentals: 1 is replayed, 2 is corrected with a late return,
    # 3 is returned on time, 4 is still out.
    rows = [(1, t(1), 10, 5, t(2), 7, t(1)), (1, t(1), 10, 5, t(2), 7, t(1)),
            (2, t(1), 10, 6, None, 7, t(1)), (2, t(1), 10, 6, t(9), 7, t(9)),
            (3, t(3), 11, 6, t(5), 7, t(5)), (4, t(4), 11, 6, None, 7, t(4))]
    rentals = spark.createDataFrame(rows, SCHEMA)
    cur = {r.rental_id: r.return_date for r in current_rentals(rentals).collect()}
    assert cur == {1: t(2), 2: t(9), 3: t(5), 4: None}
    inventory = spark.createDataFrame([(10, 100, 1), (11, 100, 2)],
                                      "inventory_id bigint, film_id bigint, store_id bigint")
    films = spark.createDataFrame([(100, 3)], "film_id bigint, rental_duration int")
    got = {tuple(r) for r in overdue_returns_by_store_month(rentals, inventory, films).collect()}
    assert got == {(1, 2021, 1, 2, 2, 1, 0), (2, 2021, 1, 2, 1, 0, 1)}

"""Small hand-made rental source tables with the edge cases the star must get
right.  All names, addresses and emails are made up for the tests.

* Staff 1 and 4 share the name "Ana Lee"; only 1 manages a store (10).
* Staff 2 ("Bo Ray") manages stores 20, 30 and 40; store 30's city names a
  country that does not exist, so store 30 is not in the store dimension.
* Staff 3 manages no store.
* Film 2's language does not exist.
* Customer 1 appears twice identically, customer 2 has no last name and
  customer 3 has two emails.
* Rental 7 has no customer; one rental has no rental id and an unknown customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimforge.sources.files import RENTAL_SOURCE_COLUMNS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SCHEMAS = {
    "countries": "country_id bigint, country string",
    "cities": "city_id bigint, city string, country_id bigint",
    "addresses": "address_id bigint, address string, city_id bigint, district string",
    "staff": "staff_id bigint, first_name string, last_name string, email string",
    "stores": "store_id bigint, manager_staff_id bigint, address_id bigint",
    "patrons": "customer_id bigint, first_name string, last_name string, email string",
    "languages": "language_id bigint, name string",
    "films": "film_id bigint, rating string, length int, rental_duration int, "
             "language_id bigint, release_year int, title string",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint",
    "rentals": "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, "
               "staff_id bigint, customer_id bigint",
}

ROWS = {
    "countries": [(1, "Norland")],
    "cities": [(1, "Alby", 1), (2, "Brook", 99)],
    "addresses": [(1, "1 Quay", 1, "North"), (2, "2 Mill", 1, "South"), (3, "3 Lane", 2, "East")],
    "staff": [(1, "Ana", "Lee", "a@x.example"), (2, "Bo", "Ray", "b@x.example"),
              (3, "Cy", "Fox", "c@x.example"), (4, "Ana", "Lee", "a2@x.example")],
    "stores": [(10, 1, 1), (20, 2, 2), (30, 2, 3), (40, 2, 1)],
    "patrons": [(1, "Di", "Orr", "d@x.example"), (1, "Di", "Orr", "d@x.example"),
                (2, "Ed", None, "e@x.example"), (3, "Flo", "Kim", "f@x.example"),
                (3, "Flo", "Kim", "f2@x.example")],
    "languages": [(1, "English")],
    "films": [(1, "PG", 90, 3, 1, 2006, "Alpha"), (2, "R", 100, 5, 9, 2006, "Beta")],
    "inventory": [(1, 1, 10), (2, 1, 20), (3, 2, 10)],
    "rentals": [(1, ts("2005-03-31 00:00:00"), 1, 1, 1), (2, ts("2005-03-31 23:59:59"), 2, 1, 1),
                (3, ts("2005-04-01 00:00:00"), 1, 2, 1), (4, ts("2005-04-01 09:00:00"), 1, 3, 1),
                (5, ts("2005-04-01 10:00:00"), 2, 4, 1), (6, ts("2005-04-03 10:00:00"), 3, 1, 1),
                (7, ts("2005-04-01 11:00:00"), 1, 1, None),
                (None, ts("2005-04-01 12:00:00"), 1, 1, 99)],
}

D31, D01, D03 = dt.date(2005, 3, 31), dt.date(2005, 4, 1), dt.date(2005, 4, 3)

# (sk_customer, sk_date, sk_store, sk_film, sk_staff, count_rentals)
EXPECTED_FACT = {
    (1, D31, 10, 1, 1, 2),   # rentals 1 and 2; the copy's own store plays no part
    (1, D01, 20, 1, 2, 1),   # rental 3: its staff member manages stores 20 and 40
    (1, D01, 40, 1, 2, 1),
    (1, D01, 10, 1, 4, 1),   # rental 5: a namesake of store 10's manager
    (99, D01, 10, 1, 1, 0),  # no rental id: counted as 0; unknown customer kept
}


class FrameSource:
    """Source reader over in-memory frames, shaped like ``SourceFolder``."""

    def __init__(self, frames: dict[str, DataFrame]):
        self.frames = frames

    def table(self, name: str, columns=None) -> DataFrame:
        df = self.frames[name]
        return df.select(*columns) if columns else df

    def star_source(self, name: str) -> DataFrame:
        return self.table(name, RENTAL_SOURCE_COLUMNS[name])


def frames(spark: SparkSession, rows: dict | None = None) -> dict[str, DataFrame]:
    rows = {**ROWS, **(rows or {})}
    return {name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS}


def source(spark: SparkSession, rows: dict | None = None) -> FrameSource:
    return FrameSource(frames(spark, rows))

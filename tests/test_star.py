import datetime as dt

from dimforge.plans.star import upsert_dim_customer
from dimforge.plans import quality
from dimforge.plans.star import STORE_BY_INVENTORY, RentalStar
from tests import rental_fixture as fx


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_fact_rental_edge_cases(spark):
    star = RentalStar(fx.source(spark))
    assert rows(star.fact_rental) == fx.EXPECTED_FACT
    assert star.fact_rental.schema.simpleString() == (
        "struct<sk_customer:bigint,sk_date:date,sk_store:bigint,sk_film:bigint,"
        "sk_staff:bigint,count_rentals:int>")


def test_dimensions_edge_cases(spark):
    star = RentalStar(fx.source(spark))
    assert rows(star.dim_customer) == {
        (1, "Di Orr", "d@x.example"), (2, None, "e@x.example"),
        (3, "Flo Kim", "f@x.example"), (3, "Flo Kim", "f2@x.example")}
    assert len(rows(star.dim_staff)) == 4
    assert rows(star.dim_date) == {(fx.D31, 1, 2005, 3, 31), (fx.D01, 2, 2005, 4, 1),
                                   (fx.D03, 2, 2005, 4, 3)}
    assert rows(star.dim_store) == {
        (10, "Ana Lee", "1 Quay", "Alby", "North", "Norland"),
        (20, "Bo Ray", "2 Mill", "Alby", "South", "Norland"),
        (40, "Bo Ray", "1 Quay", "Alby", "North", "Norland")}
    assert rows(star.dim_film) == {(1, "PG", 90, 3, "English", 2006, "Alpha")}


def test_full_name_keeps_spaces_and_forms(spark):
    # Made-up names: a trailing space, a decomposed accent, a missing part.
    staff = [(1, "Ana ", "Lee", "a@x.example"), (2, "José", "Ruiz", "j@x.example"),
             (3, None, "Fox", "c@x.example"), (4, "Ana", "Lee", "a2@x.example")]
    star = RentalStar(fx.source(spark, {"staff": staff}))
    names = {r.sk_staff: r.name for r in star.dim_staff.collect()}
    assert names == {1: "Ana  Lee", 2: "José Ruiz", 3: None, 4: "Ana Lee"}


def test_resolved_keys_before_counting(spark):
    star = RentalStar(fx.source(spark))
    got = sorted((r.rental_id, r.sk_customer, r.sk_store, r.sk_staff)
                 for r in star.resolved_keys().collect() if r.rental_id is not None)
    assert got == [(1, 1, 10, 1), (2, 1, 10, 1), (3, 1, 20, 2), (3, 1, 40, 2), (5, 1, 10, 4),
                   (7, None, 10, 1)]


def test_fact_inventory_store(spark):
    star = RentalStar(fx.source(spark), store_by=STORE_BY_INVENTORY)
    assert rows(star.fact_rental) == {
        (1, fx.D31, 10, 1, 1, 1), (1, fx.D31, 20, 1, 1, 1), (1, fx.D01, 10, 1, 2, 1),
        (1, fx.D01, 10, 1, 3, 1), (1, fx.D01, 20, 1, 4, 1), (99, fx.D01, 10, 1, 1, 0)}


def test_fact_null_safe_matches_null_names(spark):
    # Staff 5 (no last name) manages store 50; staff 6 (no last name) rents.
    extra = {
        "staff": fx.ROWS["staff"] + [(5, "Al", None, "al@x.example"),
                                     (6, "Jo", None, "jo@x.example")],
        "stores": fx.ROWS["stores"] + [(50, 5, 1)],
        "rentals": fx.ROWS["rentals"] + [(9, fx.ts("2005-04-02 08:00:00"), 1, 6, 1)],
    }
    plain = rows(RentalStar(fx.source(spark, extra)).fact_rental)
    null_safe = rows(RentalStar(fx.source(spark, extra), null_safe=True).fact_rental)
    assert plain == fx.EXPECTED_FACT
    assert null_safe == fx.EXPECTED_FACT | {(1, dt.date(2005, 4, 2), 50, 1, 6, 1)}


def test_fact_rental_rejects_reconcile(spark):
    src = fx.source(spark)
    star = RentalStar(src)
    got = rows(quality.fact_rental_rejects(src.star_source("rentals"), src.star_source("inventory"),
                                           star.dim_film, star.dim_staff, star.dim_store))
    assert got == {("kept", 5), ("no_store_for_name", 1), ("film_not_in_dimension", 1),
                   ("null_customer", 1)}
    assert sum(n for _, n in got) == len(fx.ROWS["rentals"])


def test_dimension_rejects(spark):
    src = fx.source(spark, {"stores": fx.ROWS["stores"] + [(60, 77, 1), (70, 1, 88)]})
    got = rows(quality.dimension_rejects(*(src.table(n) for n in (
        "stores", "staff", "addresses", "cities", "countries", "films", "languages"))))
    assert got == {("store", 30, "unknown_country"), ("store", 60, "unknown_manager"),
                   ("store", 70, "unknown_address"), ("film", 2, "unknown_language")}


def test_profile_source_keys(spark):
    from pyspark.sql import functions as F
    src = fx.source(spark)
    # Patrons and staff live at address 1, except made-up patron 3 at address 5.
    src.frames["patrons"] = src.frames["patrons"].withColumn(
        "address_id", F.when(F.col("customer_id") == 3, 5).otherwise(1).cast("bigint"))
    src.frames["staff"] = src.frames["staff"].withColumn("address_id", F.lit(1).cast("bigint"))
    got = rows(quality.profile_source_keys(lambda n, cols: src.table(n, cols)))
    assert ("patrons", "address_id", "orphan", 2) in got
    assert ("patrons", "customer_id", "repeated", 4) in got
    assert ("rentals", "rental_id", "null", 1) in got
    assert ("rentals", "customer_id", "orphan", 1) in got
    assert ("rentals", "customer_id", "null", 1) in got
    assert ("cities", "country_id", "orphan", 1) in got
    assert ("films", "language_id", "orphan", 1) in got


def test_upsert_replaces_inserts_and_keeps_customers(spark):
    # Accounts made up for the test.
    stored = spark.createDataFrame([(1, "Old Name", "old@x.example"), (9, "Stays Here", None)],
                                   "sk_customer long, name string, email string")
    patrons = spark.createDataFrame(
        [(1, "New", "Name", "new@x.example", 2), (1, "Mid", "Name", "mid@x.example", 1),
         (2, "Ann", None, "ann@x.example", 1), (1, "New", "Name", "new@x.example", 2)],
        "customer_id long, first_name string, last_name string, email string, last_update int")
    expected = {(1, "New Name", "new@x.example"), (2, None, "ann@x.example")}
    assert {tuple(r) for r in upsert_dim_customer(stored.limit(0), patrons).collect()} == expected
    merged = [tuple(r) for r in upsert_dim_customer(stored, patrons).collect()]
    assert set(merged) == expected | {(9, "Stays Here", None)} and len(merged) == 3

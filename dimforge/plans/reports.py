"""Reports over the rental star.

Each report first aggregates the fact at the narrowest grain the report
needs (store and day, film, staff, ...) and only then joins dimensions, so
the joins see one row per key instead of one per fact row and the dimension
side stays small enough for adaptive execution to broadcast it.  Summing
before the join gives the same totals as joining first, because every fact
row of a key joins the same dimension rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import date_parts
from dimforge.operators.aggregates import top_k_with_ties
from dimforge.operators.joins import flatten, Lookup


def _total(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(F.sum("count_rentals").cast("bigint").alias("rentals"))


def _parts(*names: str) -> list[Column]:
    """Parts of a fact row's day; the date dimension holds the same for each day."""
    parts = date_parts("sk_date")
    return [parts[name].alias(name) for name in names]


def rentals_by_store_month(fact: DataFrame) -> DataFrame:
    """Monthly rental totals per store."""
    return fact.groupBy("sk_store", *_parts("year", "month")).agg(
        F.sum("count_rentals").cast("bigint").alias("rentals"))


def rentals_by_country_quarter(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Rental totals per store country (as stored) and calendar quarter."""
    per_quarter = fact.groupBy("sk_store", *_parts("year", "quarter")).agg(
        F.sum("count_rentals").alias("rentals"))
    placed = per_quarter.join(dim_store.select("sk_store", "country"), "sk_store")
    return placed.groupBy("country", "year", "quarter").agg(
        F.sum("rentals").cast("bigint").alias("rentals"))


def rentals_by_language_rating(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Rental totals and number of rented films per language and rating, both as
    stored (padded names stay padded, 'PG' and 'pg' are separate, NULL is a group)."""
    per_film = _total(fact, "sk_film")
    rated = per_film.join(dim_film.select("sk_film", "language", "rating_code"), "sk_film")
    return rated.groupBy("language", "rating_code").agg(
        F.sum("rentals").cast("bigint").alias("rentals"),
        F.countDistinct("sk_film").cast("bigint").alias("films"))


def top_films_per_store(fact: DataFrame, dim_film: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most rented films of each store, ties at the cut kept."""
    per_film = _total(fact, "sk_store", "sk_film")
    top = top_k_with_ties(per_film, ["sk_store"], "rentals", k)
    return top.join(dim_film.select("sk_film", "title"), "sk_film").select(
        "sk_store", "sk_film", "title", "rentals", "rank")


def rentals_per_staff(fact: DataFrame, dim_staff: DataFrame) -> DataFrame:
    """Rental totals and the number of distinct stores credited, per staff member."""
    per_staff = fact.groupBy("sk_staff").agg(
        F.sum("count_rentals").cast("bigint").alias("rentals"),
        F.countDistinct("sk_store").cast("bigint").alias("stores"))
    return per_staff.join(dim_staff.select("sk_staff", "name"), "sk_staff").select(
        "sk_staff", "name", "rentals", "stores")


def daily_rentals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Rentals per day over the whole date dimension; days without fact rows get 0."""
    per_day = _total(fact, "sk_date")
    return (dim_date.select("sk_date", "year", "month", "day")
            .join(per_day, "sk_date", "left")
            .select("sk_date", "year", "month", "day",
                    F.coalesce(F.col("rentals"), F.lit(0).cast("bigint")).alias("rentals")))


def top_customers(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most rentals, ties at the cut kept."""
    per_customer = _total(fact, "sk_customer")
    return top_k_with_ties(per_customer, [], "rentals", k).select("sk_customer", "rentals", "rank")


def namesake_store_matches(fact: DataFrame, stores: DataFrame, dim_staff: DataFrame) -> DataFrame:
    """Rentals credited to a store the recording staff member does not manage:
    credits through a namesake or through a manager's other store."""
    per_pair = _total(fact, "sk_staff", "sk_store")
    managers = stores.select(F.col("store_id").alias("sk_store"), "manager_staff_id")
    foreign = per_pair.join(managers, "sk_store").where(
        F.col("manager_staff_id") != F.col("sk_staff"))
    return foreign.join(dim_staff.select("sk_staff", "name"), "sk_staff").select(
        "sk_staff", "sk_store", "name", "rentals")


def approx_distinct_renters_by_store_month(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct renters per store and month, from HLL sketches.

    Each group keeps a DataSketches HLL sketch: exact hashed entries while the
    group is small, then 2**lg_config_k registers (about 0.8% standard error
    at the default 14), so a hot store never needs its renters gathered in
    one place and the sketch never grows past a few kilobytes.  Sketches are
    merged across partitions before the final estimate.  The set of groups is
    exact.
    """
    return fact.groupBy("sk_store", *_parts("year", "month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sk_customer", lg_config_k))
        .cast("double").alias("renters"))


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers who first rented in one month rent again in later ones.

    One row per month of first rental and number of months since, where at
    least one customer rented.  A customer's rentals shrink to its set of
    months before the shuffle, so a customer with very many costs no more.
    """
    months = fact.groupBy("sk_customer").agg(
        F.collect_set(F.trunc("sk_date", "month")).alias("months"))
    cohort = F.array_min("months")
    active = months.select(cohort.alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("customers"))
    # All of a cohort rent in its first month.
    whole = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", whole).withColumn(
        "share", F.col("customers") / F.col("cohort_customers"))


def patrons_by_country(patrons: DataFrame, addresses: DataFrame, cities: DataFrame,
                       countries: DataFrame) -> DataFrame:
    """Distinct renter accounts per country of their address.

    Repeated rows and re-exports of one account collapse before the lookups;
    an account whose versions lead to different countries counts in each.
    """
    accounts = patrons.select("customer_id", "address_id").distinct()
    placed = flatten(accounts, [
        Lookup(addresses, "address_id", "address_id", ["city_id"]),
        Lookup(cities, "city_id", "city_id", ["country_id"]),
        Lookup(countries, "country_id", "country_id", ["country"]),
    ])
    return placed.groupBy("country").agg(
        F.countDistinct("customer_id").cast("bigint").alias("patrons"))

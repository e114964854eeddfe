"""Ready-made jobs over a folder of rental source tables.

Each function takes a ``SparkSession`` and the folder holding the source
tables (one ``<name>.parquet`` each: rentals, patrons, staff, stores,
addresses, cities, countries, films, languages, inventory) and returns a lazy
DataFrame.  They are the library's operators applied to the rental business,
and double as examples of how to compose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge import functions as fn
from dimforge.operators import aggregates, checks, joins
from dimforge.operators.steps import apply_step
from dimforge.plans import (
    accounts, arrivals, availability, baskets, durations, forecast, history, matching, quality, recommendations,
    reports, returns,
)
from dimforge.plans.star import STORE_BY_INVENTORY, RentalStar, build_dim_film
from dimforge.plans.star import upsert_dim_customer as merge_customers
from dimforge.sources.files import RENTAL_SOURCE_COLUMNS, SourceFolder
from dimforge.specs import RENTAL_STAR_BY_NAME
from dimforge.staging import Staging


def _src(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)


def _star(spark: SparkSession, source_dir: str, **kw) -> RentalStar:
    return RentalStar(_src(spark, source_dir), **kw)


# ---- sources and single operators -------------------------------------------------------

def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rentals row, with only the columns the star build reads, in order."""
    return _src(spark, source_dir).table("rentals", RENTAL_SOURCE_COLUMNS["rentals"])


def count_by_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals with a rental id per customer, staff member and rental day."""
    r = _src(spark, source_dir).table("rentals", ["rental_id", "rental_date", "customer_id",
                                                  "staff_id"])
    r = r.withColumn("rental_day", fn.date_key("rental_date"))
    return aggregates.count_by_grain(r, ["customer_id", "staff_id", "rental_day"], "rental_id",
                                     "rentals")


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staff member's full name as stored."""
    s = _src(spark, source_dir).table("staff", ["staff_id", "first_name", "last_name"])
    return s.select("staff_id", fn.full_name("first_name", "last_name").alias("name"))


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental's day, as a date and as YYYY-MM-DD text."""
    r = _src(spark, source_dir).table("rentals", ["rental_id", "rental_date"])
    return r.select("rental_id", fn.date_key("rental_date").alias("sk_date"),
                    fn.date_key_text("rental_date").alias("sk_date_text"))


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental's quarter, year, month and day of month."""
    r = _src(spark, source_dir).table("rentals", ["rental_id", "rental_date"])
    parts = fn.date_parts("rental_date")
    return r.select("rental_id", *[c.alias(n) for n, c in parts.items()])


def table_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film dimension built through a caller-supplied step."""
    src = _src(spark, source_dir)
    return apply_step(build_dim_film, src.star_source("films"), src.star_source("languages"),
                      null_safe=False)


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses narrowed to id, address, district and city id."""
    return _src(spark, source_dir).table("addresses").select("address_id", "address", "district",
                                                              "city_id")


def rename_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films with key, rating and length renamed; absent names are ignored."""
    return _src(spark, source_dir).table("films").withColumnsRenamed({
        "film_id": "sk_film", "rating": "rating_code", "length": "film_duration",
        "not_a_column": "x"})


def derive_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patrons row plus its full name."""
    return _src(spark, source_dir).table("patrons").withColumn(
        "name", fn.full_name("first_name", "last_name"))


def join_shared_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films with their language name, joined on the shared language id."""
    src = _src(spark, source_dir)
    return joins.join_shared_key(src.table("films", ["film_id", "language_id"]),
                                 src.table("languages", ["language_id", "name"]),
                                 "language_id").select("film_id", "language_id", "name")


def join_mapped_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies joined to the film dimension on film_id = sk_film."""
    star = _star(spark, source_dir)
    inv = star.src("inventory").select("inventory_id", "film_id")
    return joins.join_mapped_key(inv, star.dim_film.select("sk_film", "title"), "film_id",
                                 "sk_film").select("inventory_id", "film_id", "sk_film", "title")


def join_attribute_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store keys found for each staff member through equal full names."""
    star = _star(spark, source_dir)
    return joins.attribute_lookup(star.dim_staff.select("sk_staff", "name"), star.dim_store,
                                  "name", "sk_store").select("sk_staff", "sk_store", "name")


def flatten_snowflake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses with their city and country names."""
    src = _src(spark, source_dir)
    flat = joins.flatten(src.table("addresses", ["address_id", "address", "district", "city_id"]), [
        joins.Lookup(src.table("cities"), "city_id", "city_id", ["city", "country_id"]),
        joins.Lookup(src.table("countries"), "country_id", "country_id", ["country"]),
    ])
    return flat.select("address_id", "address", "district", "city", "country")


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patrons rows with exact repeats removed."""
    return aggregates.distinct_rows(_src(spark, source_dir).table("patrons"))


# ---- the star --------------------------------------------------------------------------

def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (customer id, full name, email) of renter accounts."""
    return _star(spark, source_dir).dim_customer


def upsert_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per customer, merged into a dimension that starts empty."""
    patrons = _src(spark, source_dir).table(
        "patrons", ["customer_id", "first_name", "last_name", "email", "last_update"])
    empty = spark.createDataFrame([], "sk_customer bigint, name string, email string")
    return merge_customers(empty, patrons)


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (staff id, full name, email) of staff members."""
    return _star(spark, source_dir).dim_staff


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day with a rental, with quarter, year, month and day."""
    return _star(spark, source_dir).dim_date


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with manager name, address, city, district (as state) and country."""
    return _star(spark, source_dir).dim_store


def dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films with language name, rating code and duration."""
    return _star(spark, source_dir).dim_film


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per customer, day, store (through the staff member's name), film and staff."""
    return _star(spark, source_dir).fact_rental


def fact_rental_inventory_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact with each rental's store taken from the rented copy."""
    return _star(spark, source_dir, store_by=STORE_BY_INVENTORY).fact_rental


def fact_rental_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact with every lookup matching NULL to NULL."""
    return _star(spark, source_dir, null_safe=True).fact_rental


def resolve_star_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental with its dimension keys, before counting."""
    return _star(spark, source_dir).resolved_keys()


# ---- reports ---------------------------------------------------------------------------

def rentals_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rental totals per store."""
    star = _star(spark, source_dir)
    return reports.rentals_by_store_month(star.fact_rental)


def rentals_by_country_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental totals per store country and calendar quarter."""
    star = _star(spark, source_dir)
    return reports.rentals_by_country_quarter(star.fact_rental, star.dim_store)


def rentals_by_language_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental totals and rented films per film language and rating."""
    star = _star(spark, source_dir)
    return reports.rentals_by_language_rating(star.fact_rental, star.dim_film)


def top_films_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most rented films of each store, ties kept."""
    star = _star(spark, source_dir)
    return reports.top_films_per_store(star.fact_rental, star.dim_film, 5)


def rentals_per_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental totals and number of credited stores per staff member."""
    star = _star(spark, source_dir)
    return reports.rentals_per_staff(star.fact_rental, star.dim_staff)


def daily_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per day of the date dimension, 0 for days without fact rows."""
    star = _star(spark, source_dir)
    return reports.daily_rentals(star.fact_rental, star.dim_date)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the most rentals, ties kept."""
    return reports.top_customers(_star(spark, source_dir).fact_rental, 100)


def namesake_store_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals credited to stores the recording staff member does not manage."""
    star = _star(spark, source_dir)
    return reports.namesake_store_matches(star.fact_rental, star.src("stores"), star.dim_staff)


def approx_distinct_renters_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct renters per store and month."""
    star = _star(spark, source_dir)
    return reports.approx_distinct_renters_by_store_month(star.fact_rental)


def patrons_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct renter accounts per country of their address."""
    src = _src(spark, source_dir)
    return reports.patrons_by_country(src.table("patrons", ["customer_id", "address_id"]),
                                      src.table("addresses", ["address_id", "city_id"]),
                                      src.table("cities", ["city_id", "country_id"]),
                                      src.table("countries", ["country_id", "country"]))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first rental who rent again in later months."""
    return reports.customer_retention(_star(spark, source_dir).fact_rental)


def rentals_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals that arrive more than a day late, per month of arrival."""
    src = _src(spark, source_dir)
    return arrivals.rentals_late_arrivals(
        src.table("rentals", ["rental_id", "rental_date", "last_update"]),
        src.table("rental_arrivals", ["rental_id", "arrived_at"]))


def overdue_returns_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late and outstanding returns per store and month, over current rental versions."""
    src = _src(spark, source_dir)
    return returns.overdue_returns_by_store_month(
        src.table("rentals", returns.RENTAL_VERSION_COLUMNS),
        src.table("inventory", ["inventory_id", "film_id", "store_id"]),
        src.table("films", ["film_id", "rental_duration"]))


# ---- checks and data quality -----------------------------------------------------------

def _built(spark: SparkSession, source_dir: str) -> dict[str, tuple[DataFrame, object]]:
    star = _star(spark, source_dir)
    return {name: (df, RENTAL_STAR_BY_NAME[name]) for name, df in star.tables().items()}


def _fact_references(built) -> dict[str, tuple[DataFrame, str]]:
    fact_spec = RENTAL_STAR_BY_NAME["factRental"]
    return {col: (built[dim][0], checks.key_column(built[dim][0], RENTAL_STAR_BY_NAME[dim]))
            for col, dim in fact_spec.foreign_keys.items()}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in the required columns of the six built star tables."""
    built = _built(spark, source_dir)
    return checks.check_not_null({n: (df, checks.required_columns(df, s))
                                  for n, (df, s) in built.items()})


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text longer than its declared limit in the built star tables."""
    built = _built(spark, source_dir)
    return checks.check_length({n: (df, checks.length_limits(df, s))
                                for n, (df, s) in built.items()})


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated keys of the five built dimensions."""
    built = _built(spark, source_dir)
    return checks.check_primary_key({n: (df, checks.key_column(df, s))
                                     for n, (df, s) in built.items() if s.primary_key})


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys with no row in their dimension."""
    built = _built(spark, source_dir)
    return checks.check_foreign_keys(built["factRental"][0], _fact_references(built))


def validate_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every load check of the built star in one violation report."""
    built = _built(spark, source_dir)
    return checks.validate_tables(built, {"factRental": _fact_references(built)})


def profile_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL, repeated and dangling keys of the raw sources."""
    src = _src(spark, source_dir)
    return quality.profile_source_keys(lambda name, cols: src.table(name, cols))


def dimension_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores and films left out of their dimensions, with the reason."""
    src = _src(spark, source_dir)
    return quality.dimension_rejects(
        src.table("stores"), src.table("staff"), src.table("addresses"), src.table("cities"),
        src.table("countries"), src.table("films"), src.table("languages"))


def fact_rental_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rentals rows reach the fact and where the others drop out."""
    star = _star(spark, source_dir)
    return quality.fact_rental_rejects(star.src("rentals"), star.src("inventory"), star.dim_film,
                                       star.dim_staff, star.dim_store)


# ---- customers over time, linked accounts, stock --------------------------------------------

def customer_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name and email of each customer, and from when to when it was valid."""
    return history.customer_periods(_src(spark, source_dir).table("patrons"))


def rentals_as_of_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental with the name and email that its customer had then."""
    src = _src(spark, source_dir)
    return history.rentals_as_of_customer(
        src.table("rentals"), history.customer_periods(src.table("patrons")))


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that share an address or email, directly or through others."""
    return accounts.linked_accounts(_src(spark, source_dir).table("patrons"))


def matching_patrons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that are probably one person, despite typing errors."""
    src = _src(spark, source_dir)
    return matching.matching_patrons(src.table("patrons"), src.table("addresses"))


def films_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of films with many customers in common, and how far that exceeds chance."""
    return baskets.films_rented_together(_star(spark, source_dir).fact_rental)


def film_stockouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how long each store had every copy of a film rented out."""
    src = _src(spark, source_dir)
    return availability.film_stockouts(src.table("rentals"), src.table("inventory"))


def rental_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long rentals stay out per month and agreed period, from stored daily summaries."""
    src = _src(spark, source_dir)
    days = durations.daily_durations(src.table("rentals"), src.table("inventory"), src.table("films"))
    return durations.monthly_durations(Staging(spark, "durations").stage(days, "days"))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's rentals expected on the last 28 days, learned from those before."""
    fact = _star(spark, source_dir).fact_rental
    return forecast.forecast_demand(fact, F.date_sub(fact.select(F.max("sk_date")).scalar(), 28))


def recommend_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten films for each customer, learned from all rentals but those of the last 90 days."""
    fact = Staging(spark, "rented-films").stage(
        _star(spark, source_dir).fact_rental.select("sk_customer", "sk_date", "sk_film"), "fact")
    as_of = F.date_sub(fact.select(F.max("sk_date")).scalar(), 90)
    return recommendations.recommend_films(fact, as_of)


__all__ = [name for name, obj in list(globals().items())
           if callable(obj) and getattr(obj, "__module__", None) == __name__
           and not name.startswith("_")]

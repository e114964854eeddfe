"""Data-quality views of the rental sources: key health, and which source rows
the dimensions and the fact leave out, with the first step that drops them.

Every query groups rows to one per key value before it joins, so a key held
by a large share of the rows (the walk-in customer, a popular copy) costs a
single row in each join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.checks import _union

# The identifying first column of each source table.
SOURCE_KEYS = {
    "rentals": "rental_id",
    "patrons": "customer_id",
    "staff": "staff_id",
    "stores": "store_id",
    "addresses": "address_id",
    "films": "film_id",
    "inventory": "inventory_id",
    "cities": "city_id",
    "countries": "country_id",
    "languages": "language_id",
}

# References between source tables: (table, column, referenced table).  The
# referenced column is the referenced table's identifying column.
SOURCE_REFERENCES = [
    ("rentals", "inventory_id", "inventory"),
    ("rentals", "customer_id", "patrons"),
    ("rentals", "staff_id", "staff"),
    ("inventory", "film_id", "films"),
    ("inventory", "store_id", "stores"),
    ("stores", "manager_staff_id", "staff"),
    ("stores", "address_id", "addresses"),
    ("patrons", "address_id", "addresses"),
    ("staff", "address_id", "addresses"),
    ("addresses", "city_id", "cities"),
    ("cities", "country_id", "countries"),
    ("films", "language_id", "languages"),
]


def profile_source_keys(table: Callable[[str, list[str]], DataFrame]) -> DataFrame:
    """Key health of the sources: (table_name, column_name, issue, rows) with
    issue 'null' or 'repeated' for identifying columns and 'null' or 'orphan'
    for references; only issues with rows > 0 are listed.

    ``table(name, columns)`` reads a source table narrowed to ``columns``.
    Each table is scanned once: its key and reference columns are unpivoted
    to (table, column, value) and all tables are counted by value in a single
    grouping; orphans are then found with one anti-join against the
    identifying values.
    """
    columns: dict[str, list[str]] = {t: [k] for t, k in SOURCE_KEYS.items()}
    for t, c, _ in SOURCE_REFERENCES:
        columns[t].append(c)
    frames = {t: table(t, cols) for t, cols in columns.items()}
    # Ids are compared as 64-bit integers when every profiled column is
    # integral, and as text otherwise.
    integral = all(isinstance(f.dataType, T.IntegralType)
                   for t, df in frames.items() for f in df.schema.fields)
    value_type = "bigint" if integral else "string"
    long = _union([
        df.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast(value_type).alias("value")) for c in columns[t]])))
        for t, df in frames.items()],
        f"table_name string, column_name string, value {value_type}")
    counts = long.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    spark = SparkSession.active()
    keys_of = spark.createDataFrame(list(SOURCE_KEYS.items()), "table_name string, key string")
    refs = spark.createDataFrame(SOURCE_REFERENCES,
                                 "table_name string, column_name string, ref_table string")
    is_key = counts.join(F.broadcast(keys_of), (counts["table_name"] == keys_of["table_name"])
                         & (counts["column_name"] == keys_of["key"]), "left_semi")
    key_issues = is_key.select(
        "table_name", "column_name",
        F.when(F.col("value").isNull(), "null")
        .when(F.col("n") > 1, "repeated").alias("issue"), "n")
    ref_counts = counts.join(F.broadcast(refs), ["table_name", "column_name"])
    known = is_key.where(F.col("value").isNotNull()).select(
        F.col("table_name").alias("ref_table"), "value")
    ref_nulls = ref_counts.where(F.col("value").isNull()).select(
        "table_name", "column_name", F.lit("null").alias("issue"), "n")
    orphans = (ref_counts.where(F.col("value").isNotNull())
               .join(known, ["ref_table", "value"], "left_anti")
               .select("table_name", "column_name", F.lit("orphan").alias("issue"), "n"))
    issues = key_issues.where(F.col("issue").isNotNull()).unionByName(ref_nulls).unionByName(
        orphans)
    return issues.groupBy("table_name", "column_name", "issue").agg(
        F.sum("n").cast("bigint").alias("rows"))


def _exists(keys: DataFrame, col: str, flag: str) -> DataFrame:
    return keys.select(F.col(col).alias(f"__{flag}_key")).distinct().withColumn(flag, F.lit(True))


def dimension_rejects(stores: DataFrame, staff: DataFrame, addresses: DataFrame,
                      cities: DataFrame, countries: DataFrame, films: DataFrame,
                      languages: DataFrame) -> DataFrame:
    """Source stores and films that the store and film dimensions leave out:
    (dimension, source_id, reason), with the first failing lookup as reason.

    Stores are checked for 'unknown_manager', 'unknown_address',
    'unknown_city' and 'unknown_country' in that order; films for
    'unknown_language' (NULL or unmatched language id).
    """
    s = stores.select("store_id", "manager_staff_id", "address_id")
    managers = _exists(staff, "staff_id", "has_manager")
    addr = addresses.select(F.col("address_id").alias("__a_id"), F.col("city_id").alias("__city"))
    city = cities.select(F.col("city_id").alias("__c_id"), F.col("country_id").alias("__country"))
    ctry = _exists(countries, "country_id", "has_country")
    walked = (s.join(managers, s["manager_staff_id"] == managers["__has_manager_key"], "left")
              .join(addr, s["address_id"] == addr["__a_id"], "left")
              .join(city, F.col("__city") == city["__c_id"], "left")
              .join(ctry, F.col("__country") == ctry["__has_country_key"], "left"))
    # How far along the chain a store row gets; a store with several address
    # paths keeps its furthest one.
    level = (F.when(F.col("has_manager").isNull(), 0)
             .when(F.col("__a_id").isNull(), 1)
             .when(F.col("__c_id").isNull(), 2)
             .when(F.col("has_country").isNull(), 3)
             .otherwise(4))
    store_level = walked.groupBy("store_id").agg(F.max(level).alias("level"))
    store_rejects = store_level.where(F.col("level") < 4).select(
        F.lit("store").alias("dimension"), F.col("store_id").alias("source_id"),
        F.element_at(F.array(F.lit("unknown_manager"), F.lit("unknown_address"),
                             F.lit("unknown_city"), F.lit("unknown_country")),
                     F.col("level") + 1).alias("reason"))
    langs = languages.select(F.col("language_id").alias("__l"))
    f = films.select("film_id", "language_id")
    film_rejects = f.join(langs, f["language_id"] == langs["__l"], "left_anti").select(
        F.lit("film").alias("dimension"), F.col("film_id").alias("source_id"),
        F.lit("unknown_language").alias("reason"))
    return store_rejects.unionByName(film_rejects)


def fact_rental_rejects(rentals: DataFrame, inventory: DataFrame, dim_film: DataFrame,
                        dim_staff: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Reconciles the rentals with the rental fact: (reason, rentals) where
    reason is the first step of the fact build that drops a rentals row
    ('unknown_inventory', 'film_not_in_dimension', 'unknown_staff',
    'no_store_for_name', 'null_customer') or 'kept'.  The counts add up to the
    number of rentals rows.

    Rentals are first grouped by (copy, staff member, customer is NULL), so
    the joins see one row per combination.
    """
    ev = rentals.groupBy("inventory_id", "staff_id",
                         F.col("customer_id").isNull().alias("null_customer")).agg(
        F.count(F.lit(1)).alias("n"))
    inv = inventory.select("inventory_id", "film_id")
    film_keys = _exists(dim_film, "sk_film", "film_ok")
    copies = (inv.join(film_keys, inv["film_id"] == film_keys["__film_ok_key"], "left")
              .groupBy(F.col("inventory_id").alias("__inv"))
              .agg(F.max(F.coalesce(F.col("film_ok"), F.lit(False))).alias("film_ok")))
    store_names = _exists(dim_store, "name", "store_ok")
    st = dim_staff.select("sk_staff", "name")
    staff_ok = (st.join(store_names, st["name"] == store_names["__store_ok_key"], "left")
                .groupBy(F.col("sk_staff").alias("__staff"))
                .agg(F.max(F.coalesce(F.col("store_ok"), F.lit(False))).alias("store_ok")))
    j = (ev.join(copies, ev["inventory_id"] == copies["__inv"], "left")
         .join(staff_ok, ev["staff_id"] == staff_ok["__staff"], "left"))
    reason = (F.when(F.col("__inv").isNull(), "unknown_inventory")
              .when(~F.col("film_ok"), "film_not_in_dimension")
              .when(F.col("__staff").isNull(), "unknown_staff")
              .when(~F.col("store_ok"), "no_store_for_name")
              .when(F.col("null_customer"), "null_customer")
              .otherwise("kept"))
    return j.groupBy(reason.alias("reason")).agg(F.sum("n").cast("bigint").alias("rentals"))

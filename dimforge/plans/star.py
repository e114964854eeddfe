"""The rental star schema: five dimensions and the rental fact.

Builders are pure functions from source DataFrames to a lazy DataFrame.  The
source ids are carried over as the dimension keys (``sk_*``); nothing is
generated, so rebuilding from the same sources gives the same keys.

Store resolution follows the operational rule the warehouse was designed
around: a rental's store is found by matching the recording staff member's
full name to store managers' full names.  A rental therefore counts under
every store managed by anyone of that name, and vanishes when nobody of that
name manages a store.  ``store_by="inventory"`` takes the store of the rented
copy instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions import date_key, date_parts, full_name
from dimforge.operators.joins import Lookup, flatten, key_equals

STORE_BY_MANAGER_NAME = "manager_name"
STORE_BY_INVENTORY = "inventory"
FACT_KEYS = ["sk_customer", "sk_date", "sk_store", "sk_film", "sk_staff"]


def build_dim_customer(patrons: DataFrame) -> DataFrame:
    """Distinct (id, full name, email) of renter accounts.

    Whole-row deduplication: an account with two names or emails keeps one
    row per variant, and the key check reports the repeated key.
    """
    return patrons.select(
        F.col("customer_id").alias("sk_customer"),
        full_name("first_name", "last_name").alias("name"),
        F.col("email"),
    ).distinct()


def upsert_dim_customer(dimension: DataFrame, patrons: DataFrame) -> DataFrame:
    """The customer dimension after merging the latest version of each account.

    An account's row is replaced or added by ``sk_customer``; rows of accounts
    that ``patrons`` does not mention stay.  Versions are reduced before the
    shuffle, so an account with many of them costs no more than others.
    """
    latest = (patrons.groupBy(F.col("customer_id").alias("sk_customer"))
              .agg(F.max_by(F.struct(full_name("first_name", "last_name").alias("name"), "email"),
                            "last_update").alias("v"))
              .select("sk_customer", "v.name", "v.email"))
    kept = dimension.join(latest, "sk_customer", "left_anti")
    return kept.select("sk_customer", "name", "email").unionByName(latest)


def build_dim_staff(staff: DataFrame) -> DataFrame:
    """Distinct (id, full name, email) of staff members."""
    return staff.select(
        F.col("staff_id").alias("sk_staff"),
        full_name("first_name", "last_name").alias("name"),
        F.col("email"),
    ).distinct()


def build_dim_date(rentals: DataFrame, ts_col: str = "rental_date") -> DataFrame:
    """One row per calendar day on which an event occurred, with its parts.

    Days without events get no row.  The distinct days are found first (a
    partial aggregation per partition, so at most one row per day and
    partition is shuffled) and the parts are computed on that small set.
    """
    days = rentals.select(date_key(ts_col).alias("sk_date")).distinct()
    parts = date_parts("sk_date")
    return days.select("sk_date", *[c.alias(n) for n, c in parts.items()])


def build_dim_store(stores: DataFrame, staff: DataFrame, addresses: DataFrame,
                    cities: DataFrame, countries: DataFrame,
                    null_safe: bool = False) -> DataFrame:
    """Each store with its manager's full name and its address, city, district
    (as ``state``) and country.

    Stores whose manager, address, city or country is missing are left out.
    There is no deduplication and no trimming.
    """
    managers = staff.select("staff_id", full_name("first_name", "last_name").alias("name"))
    flat = flatten(
        stores.select("store_id", "manager_staff_id", "address_id"),
        [
            Lookup(managers, "manager_staff_id", "staff_id", ["name"], null_safe),
            Lookup(addresses, "address_id", "address_id",
                   {"address": "address", "district": "state", "city_id": "city_id"}, null_safe),
            Lookup(cities, "city_id", "city_id", {"city": "city", "country_id": "country_id"},
                   null_safe),
            Lookup(countries, "country_id", "country_id", ["country"], null_safe),
        ],
    )
    return flat.select(F.col("store_id").alias("sk_store"), "name", "address", "city", "state",
                       "country")


def build_dim_film(films: DataFrame, languages: DataFrame, null_safe: bool = False) -> DataFrame:
    """Each film with its language name; ``rating`` becomes ``rating_code`` and
    ``length`` becomes ``film_duration``.  Films of unknown language are left out."""
    f = films.select(
        F.col("film_id").alias("sk_film"),
        F.col("rating").alias("rating_code"),
        F.col("length").alias("film_duration"),
        "rental_duration", "language_id", "release_year", "title",
    )
    flat = flatten(f, [Lookup(languages, "language_id", "language_id", {"name": "language"},
                              null_safe)])
    return flat.select("sk_film", "rating_code", "film_duration", "rental_duration", "language",
                       "release_year", "title")


def _rental_events(rentals: DataFrame) -> DataFrame:
    return rentals.select(
        "rental_id",
        F.col("customer_id").alias("sk_customer"),
        date_key("rental_date").alias("sk_date"),
        "inventory_id",
        "staff_id",
    )


def copy_films(inventory: DataFrame, dim_film: DataFrame, null_safe: bool = False) -> DataFrame:
    """Bridge from a rented copy to its film key: (inventory_id, sk_film), one
    row per matching dimension row."""
    inv = inventory.select("inventory_id", "film_id")
    films = dim_film.select("sk_film")
    return inv.join(films, key_equals(inv["film_id"], films["sk_film"], null_safe),
                    "inner").select("inventory_id", "sk_film")


def staff_stores(dim_staff: DataFrame, dim_store: DataFrame, null_safe: bool = False) -> DataFrame:
    """Bridge from a staff key to store keys through equal full names:
    (sk_staff, sk_store, name), one row per matching pair of dimension rows.

    Names compare exactly (case, spaces and Unicode form matter).  Its size
    follows the staff and store tables, not the rentals.
    """
    s = dim_staff.select("sk_staff", "name")
    t = dim_store.select("sk_store", F.col("name").alias("__store_name"))
    return s.join(t, key_equals(s["name"], t["__store_name"], null_safe), "inner").select(
        "sk_staff", "sk_store", "name")


def resolve_star_keys(rentals: DataFrame, inventory: DataFrame, dim_film: DataFrame,
                      dim_staff: DataFrame, dim_store: DataFrame,
                      null_safe: bool = False) -> DataFrame:
    """Each rental with its dimension keys, before any counting.

    One row per rental and per store it reaches through the staff member's
    name; repeated rentals stay repeated and NULL customers are kept.
    """
    ev = _rental_events(rentals)
    films = copy_films(inventory, dim_film, null_safe).withColumnRenamed(
        "inventory_id", "__inventory_id")
    bridge = staff_stores(dim_staff, dim_store, null_safe).drop("name")
    keyed = (ev.join(films, key_equals(ev["inventory_id"], films["__inventory_id"], null_safe),
                     "inner")
             .join(bridge, key_equals(ev["staff_id"], bridge["sk_staff"], null_safe), "inner"))
    return keyed.select("rental_id", "sk_customer", "sk_date", "sk_store", "sk_film", "sk_staff")


def _inventory_store_keys(rentals: DataFrame, inventory: DataFrame, dim_film: DataFrame,
                          dim_staff: DataFrame, dim_store: DataFrame,
                          null_safe: bool) -> DataFrame:
    ev = _rental_events(rentals)
    inv = inventory.select(F.col("inventory_id").alias("__inventory_id"),
                           F.col("film_id").alias("sk_film"), F.col("store_id").alias("sk_store"))
    keyed = ev.join(inv, key_equals(ev["inventory_id"], inv["__inventory_id"], null_safe), "inner")
    # Existence tests, not lookups: a surviving rental lands in exactly one group.
    film_keys = dim_film.select(F.col("sk_film").alias("__k"))
    staff_keys = dim_staff.select(F.col("sk_staff").alias("__k"))
    store_keys = dim_store.select(F.col("sk_store").alias("__k"))
    keyed = (keyed
             .join(film_keys, key_equals(keyed["sk_film"], film_keys["__k"], null_safe), "left_semi")
             .join(staff_keys, key_equals(keyed["staff_id"], staff_keys["__k"], null_safe),
                   "left_semi")
             .join(store_keys, key_equals(keyed["sk_store"], store_keys["__k"], null_safe),
                   "left_semi"))
    return keyed.select("rental_id", "sk_customer", "sk_date", "sk_store", "sk_film",
                        F.col("staff_id").alias("sk_staff"))


def _counted_by_staff(rentals: DataFrame, inventory: DataFrame, dim_film: DataFrame,
                      dim_staff: DataFrame, dim_store: DataFrame, null_safe: bool) -> DataFrame:
    ev = _rental_events(rentals).where(F.col("sk_customer").isNotNull())
    films = copy_films(inventory, dim_film, null_safe).withColumnRenamed(
        "inventory_id", "__inventory_id")
    counts = (ev.join(films, key_equals(ev["inventory_id"], films["__inventory_id"], null_safe))
              .groupBy("sk_customer", "sk_date", "sk_film", "staff_id")
              .agg(F.count("rental_id").alias("__n")))
    # A pair that the name lookup finds several times counts each rental as often.
    bridge = (staff_stores(dim_staff, dim_store, null_safe).groupBy("sk_staff", "sk_store")
              .agg(F.count("*").alias("__times")))
    return (counts.join(bridge, key_equals(counts["staff_id"], bridge["sk_staff"], null_safe))
            .select(*FACT_KEYS, (F.col("__n") * F.col("__times")).cast("int").alias("count_rentals")))


def build_fact_rental(rentals: DataFrame, inventory: DataFrame, dim_film: DataFrame,
                      dim_staff: DataFrame, dim_store: DataFrame,
                      store_by: str = STORE_BY_MANAGER_NAME,
                      null_safe: bool = False) -> DataFrame:
    """Rentals counted per customer, day, store, film and staff member.

    Rows with a NULL customer are dropped (customers are not checked against
    the customer dimension; the foreign-key check reports unknown ones).
    ``count_rentals`` counts joined rows with a non-NULL rental id, so a
    group can count 0.

    Plan: the rentals are joined to their films and counted per customer, day,
    film and staff member.  Only the counts meet the stores of each staff
    member, so neither a busy member nor a name with many stores multiplies
    rentals, and the grouping aggregates partially before its shuffle.
    """
    if store_by == STORE_BY_MANAGER_NAME:
        return _counted_by_staff(rentals, inventory, dim_film, dim_staff, dim_store, null_safe)
    if store_by == STORE_BY_INVENTORY:
        keyed = _inventory_store_keys(rentals, inventory, dim_film, dim_staff, dim_store,
                                      null_safe)
    else:
        raise ValueError(f"store_by must be {STORE_BY_MANAGER_NAME!r} or {STORE_BY_INVENTORY!r}")
    return (keyed.where(F.col("sk_customer").isNotNull())
            .groupBy(*FACT_KEYS)
            .agg(F.count("rental_id").cast("int").alias("count_rentals")))


class RentalStar:
    """The six star tables built lazily from a source reader.

    ``source`` is anything with ``star_source(name)`` returning a source table
    narrowed to the columns the build needs (see ``dimforge.sources.files``).
    Each property returns a new lazy DataFrame; nothing is computed until an
    action runs.
    """

    def __init__(self, source, store_by: str = STORE_BY_MANAGER_NAME, null_safe: bool = False):
        self.source = source
        self.store_by = store_by
        self.null_safe = null_safe

    def src(self, name: str) -> DataFrame:
        return self.source.star_source(name)

    @property
    def dim_customer(self) -> DataFrame:
        return build_dim_customer(self.src("patrons"))

    @property
    def dim_staff(self) -> DataFrame:
        return build_dim_staff(self.src("staff"))

    @property
    def dim_date(self) -> DataFrame:
        return build_dim_date(self.src("rentals"))

    @property
    def dim_store(self) -> DataFrame:
        return build_dim_store(self.src("stores"), self.src("staff"), self.src("addresses"),
                               self.src("cities"), self.src("countries"), self.null_safe)

    @property
    def dim_film(self) -> DataFrame:
        return build_dim_film(self.src("films"), self.src("languages"), self.null_safe)

    @property
    def fact_rental(self) -> DataFrame:
        return build_fact_rental(self.src("rentals"), self.src("inventory"), self.dim_film,
                                 self.dim_staff, self.dim_store, self.store_by, self.null_safe)

    def resolved_keys(self) -> DataFrame:
        return resolve_star_keys(self.src("rentals"), self.src("inventory"), self.dim_film,
                                 self.dim_staff, self.dim_store, self.null_safe)

    def tables(self) -> dict[str, DataFrame]:
        """The six tables under their warehouse names, dimensions before the fact."""
        return {
            "customer": self.dim_customer,
            "staff": self.dim_staff,
            "date": self.dim_date,
            "store": self.dim_store,
            "film": self.dim_film,
            "factRental": self.fact_rental,
        }

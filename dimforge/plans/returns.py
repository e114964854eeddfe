"""Returns: how many rentals come back late, per store and month.

Rental extracts carry several versions of one rental (exact replays, and
corrections that set the return date later), so the report first keeps the
current version of each rental: the one with the latest ``last_update``.
Versions of one rental share its id and are few, so the grouping by id is
small per key and aggregates partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENTAL_VERSION_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id",
                          "return_date", "staff_id", "last_update"]


def current_rentals(rentals: DataFrame) -> DataFrame:
    """One row per rental id: the version with the latest ``last_update``.

    Versions equal in (rental_id, last_update) are copies, so the choice
    among them does not matter.
    """
    cols = [c for c in RENTAL_VERSION_COLUMNS if c != "rental_id"]
    latest = rentals.groupBy("rental_id").agg(
        F.max_by(F.struct(*cols), F.col("last_update")).alias("r"))
    return latest.select("rental_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def overdue_returns_by_store_month(rentals: DataFrame, inventory: DataFrame,
                                   films: DataFrame) -> DataFrame:
    """Per store of the rented copy and month of rental: rentals, returned,
    overdue (returned after rental_date plus the film's rental_duration days)
    and still_out (no return date)."""
    cur = current_rentals(rentals)
    copies = inventory.select("inventory_id", "film_id", F.col("store_id").alias("sk_store"))
    durations = films.select("film_id", "rental_duration")
    placed = cur.join(copies, "inventory_id").join(durations, "film_id")
    due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration"))
    return placed.groupBy("sk_store", F.year("rental_date").alias("year"),
                          F.month("rental_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count("return_date").alias("returned"),
        F.count_if(F.col("return_date") > due).alias("overdue"),
        F.count_if(F.col("return_date").isNull()).alias("still_out"))

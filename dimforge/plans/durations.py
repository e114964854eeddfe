"""How long rentals stay out, answered from small daily summaries.

A day's rentals of one agreed period are kept as a quantile sketch of a few kilobytes.
Sketches of any days can be merged, so months, quarters or seasons need no rental again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions import date_key
from dimforge.plans.availability import hours
from dimforge.plans.returns import current_rentals

# Of this size, sketches tell ranks to about half a percent; merging adds nothing to that.
SKETCH_SIZE = 400
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_durations(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """``rental_day``, ``rental_duration``, ``rentals`` and a sketch of the hours they were out.

    Rentals count once, in their latest version, and only if they were returned, not
    before they began, and their copy and film are known.
    """
    returned = current_rentals(rentals).filter("return_date >= rental_date").select(
        "inventory_id", date_key("rental_date").alias("rental_day"),
        hours(F.col("return_date") - F.col("rental_date")).alias("hours"))
    known = returned.join(inventory.select("inventory_id", "film_id"), "inventory_id").join(
        films.select("film_id", "rental_duration"), "film_id")
    return known.groupBy("rental_day", "rental_duration").agg(
        F.count("*").alias("rentals"), F.kll_sketch_agg_double("hours", SKETCH_SIZE).alias("sketch"))


def monthly_durations(days: DataFrame) -> DataFrame:
    """The median and the slowest tenth and hundredth of each month, from daily summaries alone."""
    months = days.groupBy(F.year("rental_day").alias("year"), F.month("rental_day").alias("month"),
                          F.col("rental_duration").cast("int").alias("rental_duration")).agg(
        F.sum("rentals").alias("rentals"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return months.select("year", "month", "rental_duration", "rentals", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()])

"""When copies are out, how many are on the shelf, and when a store has none of a film left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.timeline import running_sum, with_next
from dimforge.plans.returns import current_rentals


def hours(duration: Column) -> Column:
    """A day-time interval in hours, fractions kept."""
    return duration.cast("interval second").cast("decimal(24,6)").cast("double") / 3600


def copies_out(rentals: DataFrame) -> DataFrame:
    """From when to when each copy was out: ``inventory_id``, ``taken_at``, ``back_at``.

    A rental without a return date ends when the copy is rented again, or else with
    the latest rental of all.  Rentals that end before they start take nothing out.
    Rentals of one copy that start together are one row; others may overlap.
    """
    current = current_rentals(rentals)
    latest = current.select(F.max("rental_date")).scalar()
    taken = current.groupBy("inventory_id", F.col("rental_date").alias("taken_at")).agg(
        F.max("return_date").alias("returned"), F.bool_or(F.col("return_date").isNull()).alias("open"))
    taken = with_next(taken, ["inventory_id"], "taken_at", "taken_at", "next_at")
    end = F.greatest("returned", F.when(F.col("open"), F.coalesce(F.col("next_at"), latest)))
    return taken.select("inventory_id", "taken_at", end.alias("back_at")).filter("back_at > taken_at")


def film_stockouts(rentals: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and film: its copies, how often all were out at once, and for how long.

    Every start and end of a rental is a step up or down on the copy's time line; where
    that leaves and reaches zero, the copy leaves and reaches the shelf.  The same
    steps, added up over a store's copies of a film, reach the number of copies where
    none is left.  Steps at one time count together, so spells that touch are one.
    """
    spells = copies_out(rentals)
    steps = spells.select("inventory_id", F.explode(F.array(
        F.struct(F.col("taken_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("back_at").alias("at"), F.lit(-1).alias("step")))).alias("s")).select("inventory_id", "s.*")
    steps = steps.groupBy("inventory_id", "at").agg(F.sum("step").alias("step")).filter("step != 0")
    steps = running_sum(steps, ["inventory_id"], "at", "step", "rentals_open")
    gone = (F.col("rentals_open") > 0).cast("int") - (F.col("rentals_open") > F.col("step")).cast("int")
    moves = steps.select("inventory_id", "at", gone.alias("gone")).filter("gone != 0")

    copies = inventory.groupBy("store_id", "film_id").agg(F.countDistinct("inventory_id").alias("copies"))
    placed = moves.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id")
    placed = placed.groupBy("store_id", "film_id", "at").agg(F.sum("gone").alias("gone")).filter("gone != 0")
    placed = running_sum(placed, ["store_id", "film_id"], "at", "gone", "copies_gone")
    placed = with_next(placed, ["store_id", "film_id"], "at", "at", "until")
    none_left = placed.join(copies, ["store_id", "film_id"]).filter("copies_gone = copies")
    return none_left.groupBy("store_id", "film_id").agg(
        F.max("copies").alias("copies"), F.count("*").alias("stockouts"),
        hours(F.sum(F.col("until") - F.col("at"))).alias("hours_out"))


def newest_rentals(rentals: DataFrame) -> DataFrame:
    """The newest rental of each copy: by date, then rental id, then last change.

    A maximum doesn't depend on the order of rows or on repeats, so this also holds
    for rentals that arrive as a stream, in any order.
    """
    return rentals.groupBy("inventory_id").agg(F.max(F.struct(
        "rental_date", "rental_id", "last_update", "return_date")).alias("newest"))


def film_availability(newest: DataFrame, inventory: DataFrame) -> DataFrame:
    """``copies`` of each film in each store, and how many of them are ``available``.

    A copy is out while its newest rental has no return date.  Copies that were never
    rented are available; rentals of unknown copies don't count.
    """
    known = inventory.join(newest, "inventory_id", "left")
    out = F.col("newest").isNotNull() & F.col("newest.return_date").isNull()
    return known.groupBy("store_id", "film_id").agg(
        F.count("*").alias("copies"), F.count_if(~out).alias("available"))

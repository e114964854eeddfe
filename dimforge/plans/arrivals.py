"""Late arrivals: rentals that reach the warehouse long after they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_AFTER_HOURS = 24


def rentals_late_arrivals(rentals: DataFrame, arrivals: DataFrame,
                          late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Late rentals per month of arrival, and the rental days that they reopen.

    A rental arrives with its first delivery, and counts for the day that its
    latest version states.  ``reopened_days`` counts each rental day once a
    month, ``daily_reopenings`` once for each day on which a late rental of it
    arrives: the partitions that a daily load of a table kept by day rewrites.
    """
    first = arrivals.groupBy("rental_id").agg(F.min("arrived_at").alias("arrived_at"))
    dated = rentals.groupBy("rental_id").agg(F.max_by("rental_date", "last_update").alias("rental_date"))
    late = dated.join(first, "rental_id").where(
        F.col("arrived_at") > F.col("rental_date") + F.make_dt_interval(hours=F.lit(late_after_hours)))
    per_day = late.groupBy(F.to_date("arrived_at").alias("arrived_on"),
                           F.to_date("rental_date").alias("rented_on")).agg(F.count("*").alias("late"))
    return per_day.groupBy(F.year("arrived_on").alias("year"), F.month("arrived_on").alias("month")).agg(
        F.sum("late").alias("late_rentals"),
        F.countDistinct("rented_on").alias("reopened_days"),
        F.count("*").alias("daily_reopenings"))

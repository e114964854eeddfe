"""How many rentals each store can expect on each of the next days.

A store's recent level is its own; how rentals rise and fall over the week and the year
is learned from all stores together, since most have too few rentals to show it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.staging import Staging

# Days that a store's level is taken from: whole weeks, so that no weekday counts more.
LEVEL_DAYS = 84
YEAR_DAYS = 364


def forecast_demand(fact: DataFrame, as_of: Column, horizon: int = 28) -> DataFrame:
    """``sk_store``, ``sk_date`` and expected ``rentals`` for ``horizon`` days after ``as_of``.

    Only fact rows up to and including ``as_of``, a date, are learned from.  Every store
    that they name gets a row for each day; one without recent rentals is expected to
    have none.
    """
    past = fact.withColumn("as_of", as_of).filter("sk_date <= as_of").groupBy("sk_store", "sk_date", "as_of").agg(
        F.sum("count_rentals").alias("rentals"))
    days = Staging(fact.sparkSession, "forecast").stage(
        past.withColumn("ago", F.date_diff("as_of", "sk_date")), "days")

    def total(start: int, length: int) -> Column:
        """Rentals a day over ``length`` days that ended ``start`` days before the last one."""
        inside = (F.col("ago") >= start) & (F.col("ago") < start + length)
        return F.coalesce(F.sum(F.when(inside, F.col("rentals"))), F.lit(0)) / length

    # The coming days of a year ago, against the level before them.
    same_days, before = days.agg(total(YEAR_DAYS - horizon, horizon), total(YEAR_DAYS, LEVEL_DAYS)).first()
    season = same_days / before if same_days and before else 1.0
    weekdays = days.filter(F.col("ago") < YEAR_DAYS).groupBy(F.weekday("sk_date").alias("weekday")).agg(
        F.sum("rentals").alias("own"))
    of_all = F.sum("own").over(Window.partitionBy(F.lit(0)))
    weekdays = weekdays.select("weekday", (7 * F.col("own") / F.nullif(of_all, F.lit(0))).alias("factor"))
    stores = days.groupBy("sk_store", "as_of").agg(total(0, LEVEL_DAYS).alias("level"))
    coming = stores.withColumn("sk_date", F.explode(F.sequence(
        F.date_add("as_of", 1), F.date_add("as_of", horizon)))).withColumn("weekday", F.weekday("sk_date"))
    expected = F.col("level") * F.coalesce("factor", F.lit(0.0)) * season
    return coming.join(weekdays, "weekday", "left").select("sk_store", "sk_date", expected.alias("rentals"))

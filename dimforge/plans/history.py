"""The customer dimension with its past: every name and email, and when it was valid.

Accounts are extracted again and again, and a late file can hold a version older than
those already stored.  The stored table therefore keeps all versions.  A load rebuilds
the periods of the parts that its customers fall in, so the result is the same however
the versions were split over loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import full_name
from dimforge.operators.timeline import last_known, with_next, with_previous
from dimforge.plans.returns import current_rentals
from dimforge.sources.parts import PartedTable, hashed_part, parts_of

# Parts of the stored history; a load of a few customers rewrites few of them.
PARTS = 64
VERSION_COLUMNS = ["sk_customer", "name", "email", "seen_at"]
PERIOD_COLUMNS = ["sk_customer", "name", "email", "valid_from", "valid_to", "is_current"]
HISTORY_SCHEMA = "sk_customer bigint, name string, email string, seen_at timestamp_ntz, valid_to timestamp_ntz, starts boolean"


def account_versions(patrons: DataFrame) -> DataFrame:
    """One row per account and ``last_update``: rows equal in both are copies."""
    values = F.struct(full_name("first_name", "last_name").alias("name"), "email")
    return patrons.groupBy(F.col("customer_id").alias("sk_customer"), F.col("last_update").alias("seen_at")).agg(
        F.min(values).alias("values")).select("sk_customer", "values.*", "seen_at")


def _with_periods(versions: DataFrame) -> DataFrame:
    """Marks the versions that start a period (``starts``) and gives these their end."""
    rows = versions.withColumn("values", F.struct("name", "email"))
    rows = with_previous(rows, ["sk_customer"], "seen_at", "values", "earlier")
    rows = rows.withColumn("starts", F.col("earlier").isNull() | ~F.col("earlier").eqNullSafe(F.col("values")))
    starts = with_next(rows.filter("starts"), ["sk_customer"], "seen_at", "seen_at", "valid_to")
    others = rows.filter("not starts").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    return starts.unionByName(others).select(*VERSION_COLUMNS, "valid_to", "starts")


def _periods(history: DataFrame) -> DataFrame:
    return history.filter("starts").withColumn("is_current", F.col("valid_to").isNull()).withColumnRenamed(
        "seen_at", "valid_from").select(*PERIOD_COLUMNS)


def customer_periods(patrons: DataFrame) -> DataFrame:
    """One row per unbroken period in which an account had the same name and email.

    ``valid_to`` is the start of the next period, null for the current one.  A return
    to earlier values starts a new period; nulls equal each other.
    """
    return _periods(_with_periods(account_versions(patrons)))


def history_table(spark: SparkSession, path: str) -> PartedTable:
    return PartedTable(spark, path, HISTORY_SCHEMA)


def merge_history(table: PartedTable, patrons: DataFrame, load: int) -> None:
    """Merges further versions of accounts into the stored history.

    Loads are numbered in order; one that failed, or is in doubt, is run again under
    its number.
    """
    arrived = account_versions(patrons)
    part = hashed_part("sk_customer", PARTS)
    stored = table.read(parts_of(arrived.select(part.alias("part"))), before=load).select(*VERSION_COLUMNS)
    versions = stored.unionByName(arrived).groupBy("sk_customer", "seen_at").agg(
        F.min(F.struct("name", "email")).alias("values")).select("sk_customer", "values.*", "seen_at")
    table.write(_with_periods(versions).withColumn("part", part), load)


def read_history(table: PartedTable) -> DataFrame:
    """The stored dimension: one row per period, as ``customer_periods`` gives it."""
    return _periods(table.read())


def rentals_as_of_customer(rentals: DataFrame, periods: DataFrame) -> DataFrame:
    """Each rental with the name and email that its customer had at the time.

    A rental counts once, in its latest version.  Without a customer, or before the
    customer's first period, the three columns of the period are null.
    """
    values = F.struct("valid_from", "name", "email")
    known = periods.select("sk_customer", F.col("valid_from").alias("at"), values.alias("period"))
    wanted = current_rentals(rentals).select(
        "rental_id", F.col("customer_id").alias("sk_customer"), F.col("rental_date").alias("at"))
    both = wanted.unionByName(known, allowMissingColumns=True)
    found = last_known(both, ["sk_customer"], "at", "period", "period_then").filter("rental_id is not null")
    return found.select("rental_id", F.col("at").alias("rental_date"), "sk_customer", "period_then.*")

"""Accounts that belong together because they share an address or an email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.components import connected_components
from dimforge.staging import Staging


def linked_accounts(patrons: DataFrame) -> DataFrame:
    """``group_id``, the smallest linked account, and ``accounts``, how many there are.

    Two accounts are linked if any version of one and any of the other have the same
    address or email, directly or through further accounts.  Letter case and
    surrounding spaces of emails don't count; empty ones link nothing.  An account
    without links is a group of its own.

    Accounts with the same address or email are each linked to the smallest of them,
    so an address that thousands share costs thousands of links, not millions.
    """
    tables = Staging(patrons.sparkSession, "linked-accounts")
    email = F.nullif(F.trim(F.lower("email")), F.lit(""))
    shared = patrons.select("customer_id", F.explode(F.array(
        F.struct(F.lit("address").alias("kind"), F.col("address_id").cast("string").alias("value")),
        F.struct(F.lit("email").alias("kind"), email.alias("value")))).alias("mark")).select("customer_id", "mark.*")
    shared = tables.stage(shared.distinct(), "marks")
    first = shared.filter("value is not null").groupBy("kind", "value").agg(F.min("customer_id").alias("first"))
    links = shared.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    roots = connected_components(links, tables).withColumnRenamed("node", "customer_id")
    groups = shared.select("customer_id").distinct().join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    return groups.join(groups.groupBy("group_id").agg(F.count("*").alias("accounts")), "group_id").select(
        "customer_id", "group_id", "accounts")

"""Films that the same customers rent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.staging import Staging

MIN_CUSTOMERS = 20
MAX_MARKED = 63  # customers that fit into the bits of a long


def films_rented_together(fact: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Pairs of films that at least ``min_customers`` customers have both rented.

    ``support`` is the share of all customers who rented both, ``lift`` how much
    larger that is than if the films were rented independently.

    A few accounts, such as one for walk-in customers, rent nearly every film and
    would alone make a pair of nearly every two.  A frequent pair needs other
    customers too, so the ``min_customers - 1`` with the most films list no pairs:
    each has a bit in every film it rented, and those are counted for the pairs
    that others have.  Films with too few customers are left out before pairing.
    """
    tables = Staging(fact.sparkSession, "baskets")
    rented = tables.stage(fact.select("sk_customer", "sk_film").distinct(), "rented")
    n_customers = rented.select("sk_customer").distinct().count()
    n_marked = max(0, min(min_customers - 1, MAX_MARKED))
    busiest = [r.sk_customer for r in rented.groupBy("sk_customer").count().orderBy(
        F.desc("count"), "sk_customer").limit(n_marked).collect()]
    bit = F.coalesce(*[F.when(F.col("sk_customer") == c, F.lit(1 << i).cast("long"))
                       for i, c in enumerate(busiest)], F.lit(0).cast("long"))
    films = tables.stage(rented.groupBy("sk_film").agg(
        F.count("*").alias("renters"), F.bit_or(bit).alias("marks")).filter(
        F.col("renters") >= min_customers), "films")
    others = rented.filter(bit == 0).join(films.select("sk_film"), "sk_film")
    pairs = others.withColumnRenamed("sk_film", "sk_film_a").join(
        others.withColumnRenamed("sk_film", "sk_film_b"), "sk_customer").filter(
        "sk_film_a < sk_film_b").groupBy("sk_film_a", "sk_film_b").agg(F.count("*").alias("others")).filter(
        F.col("others") >= min_customers - len(busiest))
    for side in ("a", "b"):
        pairs = pairs.join(films.select(*[F.col(c).alias(f"{c}_{side}") for c in films.columns]), f"sk_film_{side}")
    customers = F.col("others") + F.bit_count(F.col("marks_a").bitwiseAND(F.col("marks_b")))
    n = F.lit(float(n_customers))
    return pairs.withColumn("customers", customers).filter(F.col("customers") >= min_customers).select(
        "sk_film_a", "sk_film_b", "customers", (F.col("customers") / n).alias("support"),
        (F.col("customers") * n / (F.col("renters_a").cast("double") * F.col("renters_b"))).alias("lift"))

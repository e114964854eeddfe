"""Whitening of embeddings: uncorrelated components of equal variance.

Vectors are taken as whole numbers of fixed precision, so that their sums are exact
and don't depend on the order in which tasks finish.  Two passes over the vectors
add up their means and their covariance, whose size depends on the dimensions alone;
its leading components are found by contour integration and applied in a third.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import importable
from dimforge.llm.contour import leading_components

COMPONENTS = 32
STEPS = 64
ORIGIN = 1_000_000
# Whole numbers up to here can be added up exactly for any number of vectors of a task.
LARGEST = 2.0**40


def fixed_precision(vector: str | Column, steps: int = STEPS, origin: int = ORIGIN) -> Column:
    """Each entry in ``steps`` per unit from ``origin`` on, rounded down.

    Null where the vector is null or has an entry that is null, not finite, or
    beyond 2**40 steps.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + origin))


def _matrices(batches: Iterator[pa.RecordBatch], d: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("x").flatten().to_numpy().reshape(-1, d)


def _sums(vectors: DataFrame, d: int) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(d, np.int64)
        for batch, x in _matrices(batches, d):
            n, total = n + len(x), total + x.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([n] * d), pa.array(range(d)), pa.array(total)], names=["n", "i", "s"])

    rows = vectors.select("x").mapInArrow(add, "n long, i long, s long").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()
    return (rows[0].n, np.array([int(r.s) for r in rows], np.int64)) if rows else (0, np.zeros(d, np.int64))


def _products(vectors: DataFrame, d: int, n: int, values: Callable[[np.ndarray], np.ndarray], k: int) -> np.ndarray:
    """The covariance of ``k`` centred values that a function makes of the vectors."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for _, x in _matrices(batches, d):
            centred = values(x)
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(k)), pa.array(list(total))], names=["i", "products"])

    def add(tasks: pa.Table) -> pa.Table:
        parts = tasks.column("products").combine_chunks().flatten().to_numpy().reshape(-1, k)
        return pa.table({"i": tasks.column("i")[:1], "products": pa.array([parts.sum(axis=0)])})

    schema = "i long, products array<double>"
    rows = vectors.select("x").mapInArrow(multiply, schema).groupBy("i").applyInArrow(add, schema).collect()
    return np.array([r.products for r in sorted(rows, key=lambda r: r.i)]).reshape(k, k) / n


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "x", components: int = COMPONENTS) -> DataFrame:
    """The leading components of each vector, scaled to a variance of 1.

    ``vectors`` holds arrays of whole numbers; see ``fixed_precision``.  Returns one
    row for each of them and each component, numbered from 1 by falling variance:
    the id, ``component``, ``n`` (vectors in all), ``deviation`` (the squared distance
    of n times the vector from the sum of all; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (by how
    much the covariance of the results differs from the identity at most).

    Null and empty vectors are left out, and so are those of another length than
    most.  Repeated rows count as often as they occur.  Where vectors vary in fewer
    dimensions than asked for, there are fewer components; equal vectors have none.
    """
    importable(vectors.sparkSession)
    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).filter(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    d = lengths.d if lengths else 1
    rows = rows.filter(F.size("x") == d)
    n, total = _sums(rows, d)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    covariance = _products(rows, d, n, centred, d) if n else np.zeros((d, d))
    variances, directions = leading_components(covariance, components)
    scaled, k = directions / np.sqrt(variances), len(variances)
    error = float(np.abs(_products(rows, d, n, lambda x: centred(x) @ scaled, k) - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, d):
            apart = n * x - total
            fits = (apart.astype(float)**2).sum(axis=1) < 2.0**63
            results = pa.array((apart / n @ scaled).ravel())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array((apart**2).sum(axis=1), mask=~fits),
                pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * k), results)],
                names=["id", "deviation", "results"])

    shares = F.array(*[F.lit(float(v)) for v in variances / max(np.trace(covariance), 1e-300)]).cast("array<double>")
    return rows.mapInArrow(project, f"id {id_type}, deviation long, results array<double>").select(
        "id", "deviation", F.posexplode("results").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leading components of all embeddings whose entries are finite."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return whitened(embeddings.select("vec_id", fixed_precision("embedding").alias("x")))

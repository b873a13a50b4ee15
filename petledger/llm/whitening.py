"""Whitening of embeddings: their strongest directions, scaled to equal variance.

Directions are learnt by repeated Cholesky QR of the centred vectors. Every
round is one pass over all vectors: tasks solve with the triangular factors
found so far and add up the inner products of the columns, of which Spark sums
the tasks' shares, and only that small square matrix reaches the driver, where
it yields the next factor. A shift keeps the first factors defined however
unequal the directions are. The product of all factors has the vectors' own
singular values and directions, to the precision of a double.

Vectors are counted on a grid of 1/256, each distinct one once, so copies of a
popular text do not bend the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.llm.text import read_table
from petledger.operators.joins import known_rows, materialize

GRID = 256
#: A direction with less than this share of the greatest spread has none that doubles can tell.
NO_SPREAD = 1e-12


@dataclass
class Whitening:
    """What :func:`fit` learnt from ``n`` distinct vectors with the sums ``sums``.

    ``components`` has one unit vector per column, by falling ``variances``.
    ``error`` is the largest distance of an entry of the whitened vectors'
    covariance from the identity.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    error: float = 0.0


def _usable(vector: Column) -> Column:
    """Whether there is a vector and all its entries are numbers that the grid can hold."""
    limit = F.lit(2.0**63 / GRID)
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) >= limit))
    return F.coalesce((F.size(vector) > 0) & ~wrong, F.lit(False))


def on_grid(vector: Column) -> Column:
    """The vector's entries in steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _column_sums(vectors: DataFrame, size: int) -> list[int]:
    """Exact sums of the entries: halves of 32 bits are added apart, so no sum overflows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros((2, size), "int64")
        for batch in batches:
            x = _matrix(batch.column(0))
            high += (x >> 32).sum(axis=0)
            low += (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.record_batch({"i": pa.array(range(size), pa.int32()), "high": high, "low": low})

    shares = vectors.mapInArrow(add, "i int, high long, low long")
    sums = shares.groupBy("i").agg(F.sum(F.col("high").cast("decimal(38,0)")), F.sum(F.col("low").cast("decimal(38,0)"))).collect()
    return [(int(high) << 32) + int(low) for _, high, low in sorted(sums)]


def _gram(vectors: DataFrame, size: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The inner products of the ``size`` columns that ``prepare`` makes of all vectors."""
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = prepare(_matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.record_batch({"i": pa.array(upper[0], pa.int32()), "j": pa.array(upper[1], pa.int32()), "part": total[upper]})

    out = np.zeros((size, size))
    for i, j, value in vectors.mapInArrow(add, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part")).collect():
        out[i, j] = out[j, i] = value
    return out


def fit(vectors: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """The strongest ``components`` directions of the distinct vectors in ``column``; None without any vector.

    Vectors that are null or empty, or hold a null or an entry that is not
    finite, do not count, and neither do those of another length than most. There are fewer
    components if the vectors spread in fewer directions.
    """
    distinct = vectors.where(_usable(F.col(column))).select(on_grid(F.col(column)).alias("x")).distinct()
    distinct = materialize(distinct, "whitening-vectors")
    sizes = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size, n = sizes
    if n < known_rows(distinct):
        distinct = distinct.where(F.size("x") == size)
    sums = _column_sums(distinct, size)
    mean = np.array([s / n for s in sums])

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = x - mean
        for factor in factors:
            rows = _solve(rows, factor)
        return rows

    whole, finished = np.eye(size), False
    while not finished:
        gram = _gram(distinct, size, orthogonal)
        spread = np.linalg.eigvalsh(gram)
        # Columns are orthonormal by now, but for directions in which the vectors do not spread.
        finished = bool(factors) and bool(np.all((np.abs(spread - 1) < 1e-8) | (np.abs(spread) < 1e-8)))
        shift = 11 * size * (size + 1) * np.finfo(float).eps * (np.trace(gram) or 1.0)
        steady = bool(factors) and spread[0] > 0.1
        factor = np.linalg.cholesky(gram if steady else gram + shift * np.eye(size)).T
        factors.append(factor)
        whole = factor @ whole

    _, spread, directions = np.linalg.svd(whole)
    kept = int(np.sum(spread[:components] > max(NO_SPREAD * spread[0], 1e-6))) if n > 1 else 0
    out = Whitening(n, sums, directions[:kept].T, spread[:kept] ** 2 / n, float(np.sum(spread**2) / n))
    if kept:
        scaled = out.components / np.sqrt(out.variances)
        out.error = float(np.abs(_gram(distinct, kept, lambda x: (x - mean) @ scaled) / n - np.eye(kept)).max())
    return out


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened``, the values along each component, and ``deviation``.

    The deviation is the exact sum over the entries of (n * x - sum)^2, null
    beyond the range of a long. Rows without a vector that counts in
    :func:`fit` are left out; earlier columns of the two names are replaced.
    """
    n, size = model.n, len(model.sums)
    mean = np.array([s / n for s in model.sums])
    wrapped = np.array([s % 2**64 for s in model.sums], "uint64").view("int64")
    scaled = model.components / np.sqrt(model.variances)

    @F.arrow_udf("struct<deviation long, whitened array<double>>")
    def along(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        # Integer overflow wraps, so a sum within the range of a long is right.
        exact = ((x * n - wrapped) ** 2).sum(axis=1)
        beyond = (((x - mean) * n) ** 2).sum(axis=1) >= 2.0**63
        values = (x - mean) @ scaled
        ends = np.arange(len(x) + 1, dtype="int32") * values.shape[1]
        whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
        return pa.StructArray.from_arrays([pa.array(exact, mask=beyond), whitened], ["deviation", "whitened"])

    rows = vectors.where(_usable(F.col(column)) & (F.size(column) == size))
    rows = rows.select("*", along(on_grid(F.col(column))).alias("_along"))
    kept = [c for c in vectors.columns if c not in ("deviation", "whitened")]
    return rows.select(*kept, "_along.deviation", "_along.whitened")


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four strongest components, one row for each."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    shares = F.lit([float(v / model.total_variance) for v in model.variances]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return rows.select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(model.error).alias("identity_error"),
    )

"""Joins against lookup sides of checked size, and gap-free numbering without one task.

A lookup side (a dimension, a file list) is broadcast only if Spark's own
estimate of its size, which follows from the sizes of the files it is read
from, lies below ``petledger.broadcast.maxBytes``; that takes no job. Beyond
that bound the join becomes a shuffle join in which the big side is spread
over salt buckets and the lookup side is copied once per bucket, so a key
holding a large share of the rows does not land in a single task. The salt is derived from each row's values,
never from its position, so retried tasks reproduce it exactly.
"""

from __future__ import annotations

import weakref
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from petledger.session import broadcast_max_bytes, run_dir, salt_buckets

_SALT = "_salt"

# Proven upper bounds on row counts, recorded when a table is written (or derived
# from one by an operation that cannot add rows), so nothing need be counted again.
_ROW_BOUNDS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


def bound_rows(df: DataFrame, rows: int) -> DataFrame:
    """Record that ``df`` has at most ``rows`` rows; returns ``df``."""
    _ROW_BOUNDS[df] = rows
    return df


def known_rows(df: DataFrame) -> int | None:
    return _ROW_BOUNDS.get(df)


def write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return its row count, observed during the write."""
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    Unlike an eager checkpoint this computes the plan once, cuts its lineage so
    a lost executor never recomputes it, and records the row count as a bound.
    """
    path = run_dir(df.sparkSession, label)
    rows = write_counted(df, path)
    return bound_rows(df.sparkSession.read.parquet(path), rows)


def estimated_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of ``df``, as ``explain("cost")`` shows it; no job runs."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """True when the DataFrame is known to be empty or estimated to be small enough to broadcast."""
    limit = broadcast_max_bytes(df.sparkSession) if max_bytes is None else max_bytes
    return known_rows(df) == 0 or estimated_bytes(df) <= limit


def keep_matching(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys``, unique or nearly so, are in ``wanted``.

    If only hashes of the wanted keys are small enough to broadcast, they pick
    the rows to shuffle for the exact comparison.
    """
    if not fits_broadcast(wanted):
        # Equal values of different types have different hashes.
        hashes = wanted.select(F.xxhash64(*[F.col(k).cast(df.schema[k].dataType) for k in keys]).alias("_wanted"))
        if fits_broadcast(hashes):
            df = df.join(F.broadcast(hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi")
    return df.join(F.broadcast(wanted) if fits_broadcast(wanted) else wanted, keys, "left_semi")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup side on ``keys``; ``how`` is inner, left, left_semi or left_anti.

    Key columns appear once in the output. With ``null_safe`` a null key part
    matches a null one. The lookup side must hold each key at most once when
    ``how`` is inner or left, or rows of ``df`` repeat. A lookup side over the
    broadcast bound is joined with salting.
    """
    extra = [c for c in lookup.columns if c not in keys]
    if fits_broadcast(lookup):
        right = F.broadcast(lookup.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *extra))
        cond = reduce(
            lambda a, b: a & b,
            [
                F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}")
                for k in keys
            ],
        )
        joined = df.join(right, cond, how)
    else:
        buckets = salt_buckets(df.sparkSession)
        # The salt is a hash of the whole row, so a hot key's distinct rows spread
        # over the buckets and a retried task assigns every row the same bucket.
        left = df.withColumn(_SALT, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
        right = lookup.select(
            *[F.col(k).alias(f"_r_{k}") for k in keys],
            *extra,
            F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias(f"_r{_SALT}"),
        )
        cond = reduce(
            lambda a, b: a & b,
            [
                F.col(k).eqNullSafe(F.col(f"_r_{k}")) if null_safe else F.col(k) == F.col(f"_r_{k}")
                for k in keys
            ],
        ) & (F.col(_SALT) == F.col(f"_r{_SALT}"))
        joined = left.join(right, cond, how).drop(_SALT, f"_r{_SALT}")
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])


def number_rows(df: DataFrame, order_cols: list[str], out_col: str, start: int | Column = 1) -> DataFrame:
    """Number rows start, start+1, ... in ``order_cols`` order, without gaps.

    The rows are range-partitioned and sorted within partitions, each row is
    tagged with its partition (ranges ascend with the partition number) and
    its position in it, and that tagging is written once to shared storage;
    only one count per partition reaches the driver. No single task ever holds
    all rows. ``order_cols`` must identify rows uniquely for the numbering to
    be deterministic.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    part = F.spark_partition_id()
    tagged = materialize(
        ordered.withColumn("_part", part).withColumn(
            "_idx", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
        ),
        "numbering",
    )
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets: dict[int, int] = {}
    running = 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if offsets:
        offset = F.element_at(
            F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off).cast("long"))]),
            F.col("_part"),
        )
    else:
        offset = F.lit(0).cast("long")
    first = start if isinstance(start, Column) else F.lit(start)
    out = tagged.withColumn(out_col, (first.cast("long") + offset + F.col("_idx")).cast("long")).drop("_part", "_idx")
    return bound_rows(out, running)

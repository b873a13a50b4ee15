"""Merging: latest row per key, upsert, insert-if-absent and the load ledger.

The last line of each animal is found on narrow keys (its id and the line's
place) and only then fetched, so notes and names of the many lines that do not
count are never shuffled or sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petledger.operators.joins import bound_rows, fits_broadcast, keep_matching, known_rows, lookup_join, materialize, number_rows

_SRC = "_src_"


def with_pet_id(clean: DataFrame) -> DataFrame:
    """Lines whose cleaned pet_id is present and not empty."""
    return clean.where(F.col("pet_id").isNotNull() & (F.col("pet_id") != ""))


def _last_lines(clean: DataFrame, order: list[str]) -> DataFrame:
    """One line per pet_id, that of the greatest ``order``, which ends with the line's file and number.

    Lines of one file and number must be equal, as when a file was delivered twice.
    """
    lines = with_pet_id(clean)
    last = lines.groupBy("pet_id").agg(F.max(F.struct(*order)).alias("_last"))
    places = materialize(last.select("pet_id", "_last.snapshot_file", "_last.line_no"), "last-places")
    return keep_matching(lines, places, ["pet_id", "snapshot_file", "line_no"]).distinct()


def latest_by_load_order(clean: DataFrame) -> DataFrame:
    """One line per pet_id: greatest file name, then greatest line number."""
    return _last_lines(clean, ["snapshot_file", "line_no"])


def latest_by_place(clean: DataFrame) -> DataFrame:
    """One line per pet_id: greatest ``load_seq`` of its file, then greatest line number."""
    return _last_lines(clean, ["load_seq", "snapshot_file", "line_no"])


def latest_by_snapshot_date(clean: DataFrame) -> DataFrame:
    """One line per pet_id: greatest snapshot date (null lowest), then file name, then line."""
    return _last_lines(clean, ["snapshot_date", "snapshot_file", "line_no"])


def upsert(target: DataFrame, source: DataFrame, key: str, supplied: list[str]) -> DataFrame:
    """Insert new keys and overwrite the supplied columns of matching rows, nulls included.

    ``source`` must hold each key once. Target rows are never deleted and
    repeated target rows stay repeated; target columns that are not supplied
    keep their values, and are null on inserted rows. A small batch is sent to
    the target, which is only scanned; for a large one both sides are shuffled
    once on the key and joined in full.
    """
    src = source.select(key, *[F.col(c).alias(_SRC + c) for c in supplied], F.lit(True).alias("_hit"))
    if fits_broadcast(src):
        # The keys that the target shares with the batch are at most the batch's own.
        shared = target.select(key).join(F.broadcast(src.select(key)), key, "left_semi").distinct()
        fresh = src.join(F.broadcast(shared), key, "left_anti")
        joined = target.join(F.broadcast(src), key, "left").unionByName(fresh, allowMissingColumns=True)
    else:
        joined = target.join(src, key, "full_outer")
    return joined.select(
        *[F.when(F.col("_hit"), F.col(_SRC + c)).otherwise(F.col(c)).alias(c) if c in supplied else F.col(c) for c in target.columns]
    )


def insert_if_absent(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Add source rows whose key the target lacks; existing rows win on a conflict."""
    fresh = lookup_join(source.dropDuplicates([key]), target.select(key).distinct(), [key], "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def load_time(value: Column | dt.datetime | None, ledger: DataFrame) -> Column:
    """The load time to stamp: ``value``, or one second after the ledger's latest load."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    # Default: one second after the latest recorded load, so new rows sort after old ones.
    latest = ledger.select(F.max("loaded_at")).scalar()
    return F.coalesce(F.timestamp_micros(F.unix_micros(latest) + F.lit(1_000_000)), F.current_timestamp())


def new_ledger_rows(
    ledger: DataFrame, files: DataFrame, loaded_at: Column | dt.datetime | None = None, first_seq: Column | int = 1
) -> DataFrame:
    """Ledger rows for accepted files not yet recorded, numbered in file-name order.

    The k-th new file (1-based) gets loaded_at T + (k-1) seconds and load_seq
    ``first_seq + k - 1``. ``files`` holds (snapshot_file, snapshot_date).
    """
    recorded = ledger.select("snapshot_file")
    if known_rows(ledger) is not None:
        recorded = bound_rows(recorded, known_rows(ledger))
    fresh = lookup_join(files, recorded, ["snapshot_file"], "left_anti")
    start = load_time(loaded_at, ledger)
    numbered = number_rows(fresh.select("snapshot_file", "snapshot_date"), ["snapshot_file"], "_k", 1)
    first = first_seq if isinstance(first_seq, Column) else F.lit(first_seq)
    rows = numbered.select(
        "snapshot_file",
        "snapshot_date",
        F.timestamp_micros(F.unix_micros(start) + (F.col("_k") - 1) * F.lit(1_000_000)).alias("loaded_at"),
        (first.cast("long") + F.col("_k") - 1).alias("load_seq"),
    )
    return bound_rows(rows, known_rows(numbered) or 0)


def sequence_ledger(ledger: DataFrame) -> DataFrame:
    """Number existing ledger rows from 1 in loaded_at order, ties broken by file name."""
    base = ledger.select("snapshot_file", "snapshot_date", "loaded_at")
    return number_rows(base, ["loaded_at", "snapshot_file"], "load_seq", 1)


def record_snapshots(
    ledger: DataFrame, files: DataFrame, loaded_at: Column | dt.datetime | None = None
) -> DataFrame:
    """The ledger after recording new files: existing rows first, then new ones, load_seq gap-free."""
    existing = ledger if "load_seq" in ledger.columns else sequence_ledger(ledger)
    existing = existing.select("snapshot_file", "snapshot_date", "loaded_at", "load_seq")
    next_seq = F.coalesce(existing.select(F.max("load_seq")).scalar(), F.lit(0)) + 1
    return existing.unionByName(new_ledger_rows(existing, files, loaded_at, next_seq))

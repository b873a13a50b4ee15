"""Batch checks on snapshot files: one snapshot date per file, and files not yet loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petledger.functions import parse_date
from petledger.operators.joins import lookup_join


def file_dates(raw: DataFrame) -> DataFrame:
    """:func:`dates_per_file` of raw lines, whose dates are still text."""
    return dates_per_file(raw.select("snapshot_file", "line_no", parse_date(F.col("snapshot_date")).alias("snapshot_date")))


def dates_per_file(dated: DataFrame) -> DataFrame:
    """Per snapshot file: distinct non-null parsed dates, the date when single, null-dated lines.

    A file is accepted exactly when it carries one distinct non-null date;
    lines with a null date do not make it invalid. The set of dates per file
    is insensitive to repeated lines, so it aggregates map-side to one row per
    (file, date) before any shuffle; only the null-dated lines are
    deduplicated by line key to count them.
    """
    per_date = dated.select("snapshot_file", "snapshot_date").distinct()
    per_file = per_date.groupBy("snapshot_file").agg(
        F.count("snapshot_date").alias("date_count"), F.max("snapshot_date").alias("_date")
    )
    undated = (
        dated.where(F.col("snapshot_date").isNull())
        .select("snapshot_file", "line_no")
        .distinct()
        .groupBy("snapshot_file")
        .agg(F.count(F.lit(1)).alias("null_dates"))
    )
    return per_file.join(undated, "snapshot_file", "left").select(
        "snapshot_file",
        "date_count",
        F.when(F.col("date_count") == 1, F.col("_date")).alias("snapshot_date"),
        F.coalesce(F.col("null_dates"), F.lit(0)).cast("long").alias("null_dates"),
        (F.col("date_count") == 1).alias("accepted"),
    )


def accepted_files(raw: DataFrame) -> DataFrame:
    """(snapshot_file, snapshot_date) of every file with exactly one non-null date.

    Copies of a line do not change a file's set of dates, so no line-level
    deduplication is needed here.
    """
    per_date = (
        raw.select("snapshot_file", parse_date(F.col("snapshot_date")).alias("snapshot_date"))
        .where(F.col("snapshot_date").isNotNull())
        .distinct()
    )
    per_file = per_date.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("date_count"), F.max("snapshot_date").alias("snapshot_date")
    )
    return per_file.where(F.col("date_count") == 1).select("snapshot_file", "snapshot_date")


def unloaded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """File names absent from the ledger; names compare exactly and content plays no part."""
    return lookup_join(
        files.select("snapshot_file").distinct(), ledger.select("snapshot_file").distinct(), ["snapshot_file"], "left_anti"
    )

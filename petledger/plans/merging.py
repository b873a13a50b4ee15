"""Batch validation, latest-wins reductions, upsert and ledger jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.functions import strip_ws
from petledger.functions.keys import surrogate_id_sql
from petledger.functions.parse import parse_date_sql
from petledger.functions.text import strip_ws_sql
from petledger.operators import batches as B
from petledger.operators import clean as C
from petledger.operators import merge as M
from petledger.operators import star as S
from petledger.operators.joins import lookup_join, materialize
from petledger.plans.cleaning import CLEAN_SNAPSHOT_SQL
from petledger.schema import FACT_COLUMNS, RAW_COLUMNS, SHELTER_KEY
from petledger.sources import tables as TB

LATEST_COLUMNS = ["pet_id", "snapshot_file", "line_no"] + [c for c in RAW_COLUMNS if c != "pet_id"]

# Columns a snapshot line supplies to a stored fact row in an id-preserving upsert.
UPSERT_SUPPLIED = ["name", "age", "gender", "size", "status", "date_arrived", "adopted_date", "snapshot_date", "snapshot_file"]


def require_single_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot file: its distinct dates, the single date, null-dated lines and acceptance."""
    return B.file_dates(TB.snapshot_rows(spark, folder))


def skip_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot file names not yet recorded in the load ledger."""
    return B.unloaded_files(TB.snapshot_rows(spark, folder), TB.loaded_snapshots(spark, folder))


def latest_row_per_pet(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned line per pet: last file by name, then last line."""
    clean = C.clean_lines(TB.snapshot_rows(spark, folder))
    return M.latest_by_load_order(clean).select(*LATEST_COLUMNS)


def backfill_by_snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned line per pet: greatest snapshot date first, so late re-exports cannot win."""
    clean = C.clean_lines(TB.snapshot_rows(spark, folder))
    return M.latest_by_snapshot_date(clean).select(*LATEST_COLUMNS)


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after merging each pet's latest line into it, ids kept."""
    source = materialize(M.latest_by_load_order(C.clean_lines(TB.snapshot_rows(spark, folder))), "latest-lines")
    return M.upsert(TB.stored_animals(spark, folder), source, "pet_id", UPSERT_SUPPLIED).select(*FACT_COLUMNS)


def insert_if_absent(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The ledger plus one row per accepted, unrecorded file, all stamped with one load time.

    Without ``loaded_at`` the stamp is one second after the latest recorded load.
    """
    ledger = TB.loaded_snapshots(spark, folder)
    stamp = M.load_time(loaded_at, ledger)
    files = B.accepted_files(TB.snapshot_rows(spark, folder)).withColumn("loaded_at", stamp)
    return M.insert_if_absent(ledger, files, "snapshot_file")


def record_snapshot(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The ledger after recording accepted new files with times and a gap-free load_seq."""
    ledger = TB.loaded_snapshots(spark, folder, missing_ok=True)
    return M.record_snapshots(ledger, B.accepted_files(TB.snapshot_rows(spark, folder)), loaded_at)


def extend_dim_shelters(spark: SparkSession, folder: str) -> DataFrame:
    """Stored shelters plus every stripped snapshot shelter whose triple is not stored yet."""
    stored = TB.stored_shelters(spark, folder)
    seen = (
        TB.snapshot_rows(spark, folder)
        .select(*[strip_ws(F.col(c)).alias(c) for c in SHELTER_KEY])
        .where(F.col("shelter_name").isNotNull())
        .distinct()
    )
    fresh = lookup_join(seen, stored.select(*SHELTER_KEY).distinct(), SHELTER_KEY, "left_anti", null_safe=True)
    return stored.unionByName(fresh.select(*SHELTER_KEY, S.shelter_id_of().alias("shelter_id")))


# Reference SQL fragments: the parsed date of every distinct line, and the accepted files with their date.
LINE_DATES_SQL = f"SELECT DISTINCT snapshot_file, line_no, {parse_date_sql('snapshot_date')} AS d FROM snapshot_rows"
ACCEPTED_FILES_SQL = f"""
SELECT snapshot_file, max(d) AS snapshot_date FROM ({LINE_DATES_SQL})
WHERE d IS NOT NULL GROUP BY snapshot_file HAVING count(DISTINCT d) = 1
"""
_NEXT_STAMP = "((SELECT max(loaded_at) FROM loaded_snapshots) + INTERVAL 1 SECOND)"
_LATEST_CLEAN = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY pet_id ORDER BY snapshot_file DESC, line_no DESC) AS rn
  FROM ({CLEAN_SNAPSHOT_SQL}) WHERE pet_id IS NOT NULL AND pet_id <> ''
) WHERE rn = 1
"""

# Reference SQL (DuckDB) for the merge and ledger jobs.
REQUIRE_SINGLE_SNAPSHOT_SQL = f"""
SELECT snapshot_file, count(DISTINCT d) AS date_count,
       CASE WHEN count(DISTINCT d) = 1 THEN max(d) END AS snapshot_date,
       count_if(d IS NULL) AS null_dates, count(DISTINCT d) = 1 AS accepted
FROM ({LINE_DATES_SQL}) GROUP BY snapshot_file
"""

SKIP_LOADED_FILES_SQL = """
SELECT DISTINCT snapshot_file FROM snapshot_rows
WHERE snapshot_file NOT IN (SELECT snapshot_file FROM loaded_snapshots)
"""

LATEST_ROW_PER_PET_SQL = f"SELECT {', '.join(LATEST_COLUMNS)} FROM ({_LATEST_CLEAN})"

BACKFILL_BY_SNAPSHOT_DATE_SQL = f"""
SELECT {', '.join(LATEST_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY pet_id
           ORDER BY snapshot_date DESC NULLS LAST, snapshot_file DESC, line_no DESC) AS rn
  FROM ({CLEAN_SNAPSHOT_SQL}) WHERE pet_id IS NOT NULL AND pet_id <> ''
) WHERE rn = 1
"""

UPSERT_SQL = f"""
WITH src AS ({_LATEST_CLEAN})
SELECT t.pet_id,
       {', '.join(f'CASE WHEN s.pet_id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}' if c in UPSERT_SUPPLIED else f't.{c}' for c in FACT_COLUMNS[1:])}
FROM stored_animals t LEFT JOIN src s ON t.pet_id = s.pet_id
UNION ALL
SELECT s.pet_id, {', '.join(f's.{c}' if c in UPSERT_SUPPLIED else f'NULL AS {c}' for c in FACT_COLUMNS[1:])}
FROM src s WHERE NOT EXISTS (SELECT 1 FROM stored_animals t WHERE t.pet_id = s.pet_id)
"""

INSERT_IF_ABSENT_SQL = f"""
SELECT snapshot_file, snapshot_date, loaded_at FROM loaded_snapshots
UNION ALL
SELECT snapshot_file, snapshot_date, {_NEXT_STAMP} FROM ({ACCEPTED_FILES_SQL})
WHERE snapshot_file NOT IN (SELECT snapshot_file FROM loaded_snapshots)
"""

RECORD_SNAPSHOT_SQL = f"""
WITH existing AS (
  SELECT snapshot_file, snapshot_date, loaded_at,
         row_number() OVER (ORDER BY loaded_at, snapshot_file) AS load_seq
  FROM loaded_snapshots
), fresh AS (
  SELECT snapshot_file, snapshot_date, row_number() OVER (ORDER BY snapshot_file) AS k
  FROM ({ACCEPTED_FILES_SQL}) WHERE snapshot_file NOT IN (SELECT snapshot_file FROM loaded_snapshots)
)
SELECT * FROM existing
UNION ALL
SELECT snapshot_file, snapshot_date, {_NEXT_STAMP} + (k - 1) * INTERVAL 1 SECOND,
       (SELECT count(*) FROM existing) + k
FROM fresh
"""

_SEEN_SHELTERS = f"""
SELECT DISTINCT {strip_ws_sql('shelter_name')} AS shelter_name, {strip_ws_sql('city')} AS city,
       {strip_ws_sql('state')} AS state
FROM snapshot_rows
"""

EXTEND_DIM_SHELTERS_SQL = f"""
SELECT shelter_name, city, state, shelter_id FROM stored_shelters
UNION ALL
SELECT shelter_name, city, state, {surrogate_id_sql('shelters', 'shelter_name', 'city', 'state')}
FROM ({_SEEN_SHELTERS}) n
WHERE shelter_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM stored_shelters s
  WHERE s.shelter_name IS NOT DISTINCT FROM n.shelter_name AND s.city IS NOT DISTINCT FROM n.city
    AND s.state IS NOT DISTINCT FROM n.state)
"""

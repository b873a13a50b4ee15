"""Cleaning jobs over the raw snapshot lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petledger.functions import UUID_PATTERN
from petledger.functions.parse import parse_date_sql, parse_int_sql
from petledger.functions.text import strip_ws_sql, title_case_sql
from petledger.operators import clean as C
from petledger.schema import DATE_COLUMNS, LINE_KEY, RAW_COLUMNS, STRIPPED_COLUMNS
from petledger.sources.tables import snapshot_rows


def distinct_raw(spark: SparkSession, folder: str) -> DataFrame:
    return C.distinct_lines(snapshot_rows(spark, folder))


def clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw line, stripped, title-cased, parsed and repaired; none dropped."""
    return C.clean_lines(distinct_raw(spark, folder))


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """The seven key and category columns of every distinct line, outer white space removed."""
    return C.strip_text(distinct_raw(spark, folder)).select(*LINE_KEY, *STRIPPED_COLUMNS)


def title_text(spark: SparkSession, folder: str) -> DataFrame:
    """status and type of every distinct line, stripped and title-cased."""
    return C.title_text(distinct_raw(spark, folder)).select(*LINE_KEY, "status", "type")


def parse_date_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """The three dates of every distinct line, parsed; anything else is null."""
    return C.parse_values(distinct_raw(spark, folder)).select(*LINE_KEY, *DATE_COLUMNS)


def parse_int_or_null(spark: SparkSession, folder: str) -> DataFrame:
    """The age of every distinct line as a whole number, or null."""
    return C.parse_values(distinct_raw(spark, folder)).select(*LINE_KEY, "age")


def repair_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 1 on every distinct line, with a flag telling where it fired."""
    out = C.repair_status(C.normalize(distinct_raw(spark, folder)), "rule_fired")
    return out.select(*LINE_KEY, "status", "adopted_date", "rule_fired")


def fill_adopted_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rule 2 after rule 1 on every distinct line, with a flag telling where it fired."""
    out = C.fill_adopted_date(C.repair_status(C.normalize(distinct_raw(spark, folder))), "rule_fired")
    return out.select(*LINE_KEY, "status", "adopted_date", "snapshot_date", "rule_fired")


def repair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot file: distinct lines, rule 1 fixes and rule 2 fills."""
    return C.repair_counts(snapshot_rows(spark, folder))


def unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every date and age that cleaning turns into null, with its place and raw text."""
    return C.unreadable_values(snapshot_rows(spark, folder)).select(*LINE_KEY, "column_name", "raw_value")


def repair_pet_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The right id for lines without a well-formed one, where other lines of the same animal agree on it."""
    return C.find_pet_ids(snapshot_rows(spark, folder))


def _normalized_sql(source: str = "snapshot_rows") -> str:
    cols = []
    for c in RAW_COLUMNS:
        expr = c
        if c in STRIPPED_COLUMNS:
            expr = strip_ws_sql(expr)
        if c in ("status", "type"):
            expr = title_case_sql(expr)
        if c in DATE_COLUMNS:
            expr = parse_date_sql(expr)
        if c == "age":
            expr = parse_int_sql(expr)
        cols.append(f"{expr} AS {c}")
    return f"SELECT snapshot_file, line_no, {', '.join(cols)} FROM (SELECT DISTINCT * FROM {source})"


# Reference SQL (DuckDB) for the cleaned lines: normalise, then rule 1, then rule 2.
CLEAN_LINES_SQL = f"""
WITH normalized AS ({_normalized_sql()}),
rule1 AS (
  SELECT * REPLACE (CASE WHEN adopted_date IS NOT NULL THEN 'Adopted' ELSE status END AS status),
         adopted_date IS NOT NULL AND status IS DISTINCT FROM 'Adopted' AS rule1_fired
  FROM normalized
)
SELECT * REPLACE (CASE WHEN status = 'Adopted' AND adopted_date IS NULL THEN snapshot_date
                       ELSE adopted_date END AS adopted_date),
       status IS NOT DISTINCT FROM 'Adopted' AND adopted_date IS NULL AS rule2_fired
FROM rule1
"""

CLEAN_SNAPSHOT_SQL = f"SELECT * EXCLUDE (rule1_fired, rule2_fired) FROM ({CLEAN_LINES_SQL})"

STRIP_TEXT_SQL = (
    "SELECT snapshot_file, line_no, "
    + ", ".join(f"{strip_ws_sql(c)} AS {c}" for c in STRIPPED_COLUMNS)
    + " FROM (SELECT DISTINCT * FROM snapshot_rows)"
)

TITLE_TEXT_SQL = (
    "SELECT snapshot_file, line_no, "
    + ", ".join(f"{title_case_sql(strip_ws_sql(c))} AS {c}" for c in ("status", "type"))
    + " FROM (SELECT DISTINCT * FROM snapshot_rows)"
)

PARSE_DATE_OR_NULL_SQL = (
    "SELECT snapshot_file, line_no, "
    + ", ".join(f"{parse_date_sql(c)} AS {c}" for c in DATE_COLUMNS)
    + " FROM (SELECT DISTINCT * FROM snapshot_rows)"
)

PARSE_INT_OR_NULL_SQL = (
    f"SELECT snapshot_file, line_no, {parse_int_sql('age')} AS age FROM (SELECT DISTINCT * FROM snapshot_rows)"
)

UNREADABLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT snapshot_file, line_no, '{c}' AS column_name, {c} AS raw_value FROM (SELECT DISTINCT * FROM snapshot_rows) "
    f"WHERE {c} IS NOT NULL AND ({parse_int_sql(c) if c == 'age' else parse_date_sql(c)}) IS NULL"
    for c in (*DATE_COLUMNS, "age")
)

REPAIR_STATUS_SQL = f"""
WITH normalized AS ({_normalized_sql()})
SELECT snapshot_file, line_no,
       CASE WHEN adopted_date IS NOT NULL THEN 'Adopted' ELSE status END AS status,
       adopted_date,
       adopted_date IS NOT NULL AND status IS DISTINCT FROM 'Adopted' AS rule_fired
FROM normalized
"""

FILL_ADOPTED_DATE_SQL = f"""
SELECT snapshot_file, line_no, status, adopted_date, snapshot_date, rule2_fired AS rule_fired
FROM ({CLEAN_LINES_SQL})
"""

REPAIR_COUNTS_SQL = f"""
SELECT snapshot_file, count(*) AS lines, count_if(rule1_fired) AS rule1_fixes,
       count_if(rule2_fired) AS rule2_fills
FROM ({CLEAN_LINES_SQL})
GROUP BY snapshot_file
"""

_SAME_ANIMAL = " AND ".join(f"g.{c} = b.{c}" for c in C.DESCRIPTION)
REPAIR_PET_IDS_SQL = f"""
WITH lines AS (SELECT *, coalesce(regexp_full_match(pet_id, '{UUID_PATTERN}'), false) AS good FROM ({CLEAN_SNAPSHOT_SQL}))
SELECT b.snapshot_file, b.line_no, b.pet_id, count(DISTINCT g.pet_id) AS candidates,
       CASE WHEN count(DISTINCT g.pet_id) = 1 THEN min(g.pet_id) END AS found_id
FROM lines b LEFT JOIN lines g ON g.good AND {_SAME_ANIMAL}
WHERE NOT b.good
GROUP BY b.snapshot_file, b.line_no, b.pet_id
"""

"""Transform of one snapshot file into clean Parquet and CSV tables, and checks of that output."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petledger.operators import clean as C
from petledger.operators import star as S
from petledger.operators.joins import materialize
from petledger.plans.loading import select_snapshot_file
from petledger.schema import FACT_COLUMNS, RAW_COLUMNS
from petledger.sources import tables as TB
from petledger.sources.sinks import write_parquet_and_csv

log = logging.getLogger(__name__)

# Clean tables of one transform run and the columns each must carry.
REQUIRED_OUTPUT_COLUMNS = {
    "pet_types": ["type", "type_id"],
    "breeds": ["breed", "breed_id", "type_id"],
    "shelters": ["shelter_name", "city", "state", "shelter_id"],
    "animals": FACT_COLUMNS,
}


class MissingColumns(ValueError):
    """Raised when a snapshot lacks required columns; names all of them."""


def require_raw_columns(columns: list[str]) -> list[tuple[str, bool]]:
    """(column, present) for the 14 required raw columns; raises naming every missing one."""
    present = set(columns)
    report = [(c, c in present) for c in RAW_COLUMNS]
    missing = [c for c, ok in report if not ok]
    if missing:
        raise MissingColumns("snapshot is missing required columns: " + ", ".join(missing))
    return report


def snapshot_lines(raw: DataFrame, snapshot_file: str) -> DataFrame:
    """Distinct lines of one snapshot file."""
    return C.distinct_lines(raw.where(F.col("snapshot_file") == snapshot_file))


def transform(raw: DataFrame, out_dir: str, snapshot_file: str | None = None) -> dict:
    """Clean one file (the greatest name unless given) and write its four clean tables.

    Writes pet_types, breeds, shelters and animals as Parquet and as headed
    CSV under ``out_dir``, replacing earlier output. Returns the chosen file,
    the repair counts (observed during the fact write, no extra pass) and the
    output paths.
    """
    require_raw_columns(raw.columns)
    chosen = select_snapshot_file(raw, snapshot_file)
    flagged = materialize(C.with_repair_flags(snapshot_lines(raw, chosen)), "clean-lines")
    repairs = Observation("repairs")
    observed = flagged.observe(
        repairs, F.count_if("rule1_fired").alias("rule1_fixes"), F.count_if("rule2_fired").alias("rule2_fills")
    )
    clean = flagged.drop("rule1_fired", "rule2_fired")
    paths = {
        "animals": write_parquet_and_csv(S.fact_animals(observed.drop("rule1_fired", "rule2_fired")), out_dir, "animals"),
        "pet_types": write_parquet_and_csv(S.dim_pet_types(clean), out_dir, "pet_types"),
        "breeds": write_parquet_and_csv(S.dim_breeds(clean).select("breed", "breed_id", "type_id"), out_dir, "breeds"),
        "shelters": write_parquet_and_csv(S.dim_shelters(clean), out_dir, "shelters"),
    }
    counts = repairs.get
    log.warning("rule 1 fixed %s lines; rule 2 filled %s adoption dates", counts.get("rule1_fixes"), counts.get("rule2_fills"))
    return {"snapshot_file": chosen, "repairs": counts, "paths": paths}


def transform_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None, snapshot_file: str | None = None) -> DataFrame:
    """The animal fact of the latest snapshot file, after writing all four clean tables."""
    from petledger.session import run_dir

    out = out_dir or run_dir(spark, "clean")
    require_raw_columns(TB.read_table(spark, folder, TB.SNAPSHOT_ROWS).columns)
    result = transform(TB.snapshot_rows(spark, folder), out, snapshot_file)
    return spark.read.parquet(result["paths"]["animals"][0]).select(*FACT_COLUMNS)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read and saved by one transform of the latest file: raw, three dimensions, fact."""
    raw = TB.snapshot_rows(spark, folder)
    lines = snapshot_lines(raw, select_snapshot_file(raw))
    clean = C.clean_lines(lines)
    tables = {
        "raw": lines,
        "pet_types": S.dim_pet_types(clean),
        "breeds": S.dim_breeds(clean),
        "shelters": S.dim_shelters(clean),
        "animals": S.fact_animals(clean),
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def validate_clean_outputs(spark: SparkSession, out_dir: str, strict: bool = False) -> DataFrame:
    """One row per expected clean table: present, missing required columns, row count.

    A failing table does not stop the others; with ``strict`` the job fails
    afterwards when any table is absent or lacks a column.
    """
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("present", T.BooleanType()),
            T.StructField("missing_columns", T.ArrayType(T.StringType())),
            T.StructField("row_count", T.LongType()),
        ]
    )
    parts, failures = [], []
    for name, required in REQUIRED_OUTPUT_COLUMNS.items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        if not _exists(spark, path):
            failures.append(f"{name}: missing table")
            parts.append(spark.createDataFrame([(name, False, [], None)], schema))
            continue
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:  # a folder without data files has no schema
            failures.append(f"{name}: unreadable table ({error.getCondition()})")
            parts.append(spark.createDataFrame([(name, False, [], None)], schema))
            continue
        missing = [c for c in required if c not in df.columns]
        if missing:
            failures.append(f"{name}: missing columns {', '.join(missing)}")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("present"),
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
                "row_count",
            )
        )
    if strict and failures:
        raise ValueError("clean output check failed: " + "; ".join(failures))
    return reduce(DataFrame.unionByName, parts)


def validate_outputs(spark: SparkSession, folder: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Transform the latest file, then check its four clean tables."""
    from petledger.session import run_dir

    out = out_dir or run_dir(spark, "clean")
    require_raw_columns(TB.read_table(spark, folder, TB.SNAPSHOT_ROWS).columns)
    transform(TB.snapshot_rows(spark, folder), out)
    return validate_clean_outputs(spark, out, strict)


def select_snapshot(spark: SparkSession, folder: str, snapshot_file: str | None = None) -> DataFrame:
    """The snapshot file to process: ``snapshot_file`` if it exists, else the greatest name."""
    raw = TB.snapshot_rows(spark, folder)
    chosen = select_snapshot_file(raw, snapshot_file)
    return raw.select("snapshot_file").where(F.col("snapshot_file") == chosen).distinct()


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the 14 required raw columns and whether the snapshot table carries it."""
    report = require_raw_columns(TB.read_table(spark, folder, TB.SNAPSHOT_ROWS).columns)
    return spark.createDataFrame(report, "column_name string, present boolean")




def _latest_file_sql() -> str:
    return "(SELECT max(snapshot_file) FROM snapshot_rows)"


def _reference_sql():
    from petledger.plans.cleaning import CLEAN_SNAPSHOT_SQL
    from petledger.plans.modeling import FACT_ANIMALS_SQL

    latest = _latest_file_sql()
    transform_sql = f"SELECT * FROM ({FACT_ANIMALS_SQL}) WHERE snapshot_file = {latest}"
    counts_sql = f"""
WITH c AS (SELECT * FROM ({CLEAN_SNAPSHOT_SQL}) WHERE snapshot_file = {latest})
SELECT 'raw' AS table_name, count(*) AS row_count FROM c
UNION ALL SELECT 'pet_types', count(DISTINCT type) FROM c
UNION ALL SELECT 'breeds', count(*) FROM (SELECT DISTINCT type, breed FROM c WHERE type IS NOT NULL AND breed IS NOT NULL)
UNION ALL SELECT 'shelters', count(*) FROM (SELECT DISTINCT shelter_name, city, state FROM c)
UNION ALL SELECT 'animals', count(*) FROM c
"""
    return transform_sql, counts_sql


# Reference SQL (DuckDB): the latest file's fact, the row counts of its transform, and the file choice.
TRANSFORM_SNAPSHOT_SQL, TABLE_ROW_COUNTS_SQL = _reference_sql()
SELECT_SNAPSHOT_SQL = "SELECT max(snapshot_file) AS snapshot_file FROM snapshot_rows"

REQUIRE_COLUMNS_SQL = (
    "SELECT c AS column_name, c IN (SELECT column_name FROM (DESCRIBE snapshot_rows)) AS present FROM unnest(["
    + ", ".join(f"'{c}'" for c in RAW_COLUMNS)
    + "]) AS t(c)"
)

VALIDATE_OUTPUTS_SQL = f"""
SELECT table_name, true AS present, []::VARCHAR[] AS missing_columns, row_count
FROM ({TABLE_ROW_COUNTS_SQL}) WHERE table_name <> 'raw'
"""

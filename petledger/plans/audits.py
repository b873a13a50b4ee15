"""Audit jobs over the stored warehouse, and resolution of stored ids to natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petledger.operators import quality as Q
from petledger.operators.dimensions import merge_duplicates
from petledger.operators.joins import lookup_join
from petledger.session import run_dir
from petledger.sources import tables as TB

STORED_NAMES = {
    "pet_types": TB.STORED_PET_TYPES,
    "breeds": TB.STORED_BREEDS,
    "shelters": TB.STORED_SHELTERS,
    "animals": TB.STORED_ANIMALS,
    "ledger": TB.LOADED_SNAPSHOTS,
}


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "pet_types": TB.stored_pet_types(spark, folder),
        "breeds": TB.stored_breeds(spark, folder),
        "shelters": TB.stored_shelters(spark, folder),
        "animals": TB.stored_animals(spark, folder),
        "ledger": TB.loaded_snapshots(spark, folder),
    }


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a missing or shared key, for each of the five stored keys."""
    return Q.check_primary_key(stored_tables(spark, folder), STORED_NAMES)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null values in each required stored column."""
    return Q.check_not_null(stored_tables(spark, folder), STORED_NAMES)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null ids pointing to no parent row, for each of the four references."""
    return Q.check_foreign_keys(stored_tables(spark, folder), STORED_NAMES)


def check_uuid_format(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null ids that are not UUID text, for each of the eight id columns."""
    return Q.check_uuid_format(stored_tables(spark, folder), STORED_NAMES)


def merge_duplicate_dimensions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The stored animals after giving every type, breed and shelter one id.

    Writes the repaired tables under ``out_dir``, or a new folder under the
    shared checkpoint folder, and returns the animals read back from there.
    """
    out_dir = out_dir or run_dir(spark, "merged-dimensions")
    tables = stored_tables(spark, folder)
    tables.pop("ledger")
    for name, table in merge_duplicates(**tables).items():
        table.write.mode("errorifexists").parquet(f"{out_dir}/{STORED_NAMES[name]}.parquet")
    return TB.stored_animals(spark, out_dir)


def audit_warehouse(spark: SparkSession, folder: str, gate: bool = False) -> DataFrame:
    """All 22 checks together; with ``gate`` the job fails after reporting any violation."""
    report = Q.audit(stored_tables(spark, folder), STORED_NAMES)
    if gate:
        rows = report.collect()
        for r in rows:
            print(f"{r['check_name']:<12} {r['table_name']}.{r['column_name']}: {r['violations']}")
        Q.enforce(rows)
    return report


def resolve_natural_keys(
    fact: DataFrame, pet_types: DataFrame, breeds: DataFrame, shelters: DataFrame
) -> DataFrame:
    """Each fact row with the type, breed and shelter text its ids name; unmatched ids give nulls.

    Each dimension is reduced to one row per id first, so no fact row is lost or repeated.
    """
    out = lookup_join(fact, pet_types.dropDuplicates(["type_id"]).select("type_id", "type"), ["type_id"], "left")
    out = lookup_join(out, breeds.dropDuplicates(["breed_id"]).select("breed_id", "breed"), ["breed_id"], "left")
    out = lookup_join(
        out,
        shelters.dropDuplicates(["shelter_id"]).select("shelter_id", "shelter_name", "city", "state"),
        ["shelter_id"],
        "left",
    )
    return out.select("pet_id", "snapshot_date", "snapshot_file", "type", "breed", "shelter_name", "city", "state")


def resolve_stored_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact with its dimension ids resolved back to natural-key text."""
    return resolve_natural_keys(
        TB.stored_animals(spark, folder),
        TB.stored_pet_types(spark, folder),
        TB.stored_breeds(spark, folder),
        TB.stored_shelters(spark, folder),
    )


_UUID_SQL = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\\z'"


def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS column_name, "
        f"coalesce(sum(CASE WHEN {key} IS NULL OR n > 1 THEN n END), 0)::BIGINT AS violations "
        f"FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})"
    )


def _nn_sql(table: str, col: str) -> str:
    return f"SELECT '{table}' AS table_name, '{col}' AS column_name, count_if({col} IS NULL)::BIGINT AS violations FROM {table}"


def _fk_sql(child: str, col: str, parent: str, pk: str) -> str:
    return (
        f"SELECT '{child}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS violations FROM {child} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{col})"
    )


def _uuid_sql(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"count_if({col} IS NOT NULL AND NOT regexp_matches({col}, {_UUID_SQL}))::BIGINT AS violations "
        f"FROM {table}"
    )


# Reference SQL (DuckDB) for the audits.
CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    _pk_sql(t, k)
    for t, k in [
        ("stored_pet_types", "type_id"),
        ("stored_breeds", "breed_id"),
        ("stored_shelters", "shelter_id"),
        ("stored_animals", "pet_id"),
        ("loaded_snapshots", "snapshot_file"),
    ]
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    _nn_sql(t, c)
    for t, c in [
        ("stored_pet_types", "type"),
        ("stored_breeds", "breed"),
        ("stored_shelters", "shelter_name"),
        ("loaded_snapshots", "snapshot_date"),
        ("loaded_snapshots", "loaded_at"),
    ]
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    _fk_sql(*e)
    for e in [
        ("stored_breeds", "type_id", "stored_pet_types", "type_id"),
        ("stored_animals", "type_id", "stored_pet_types", "type_id"),
        ("stored_animals", "breed_id", "stored_breeds", "breed_id"),
        ("stored_animals", "shelter_id", "stored_shelters", "shelter_id"),
    ]
)

CHECK_UUID_FORMAT_SQL = " UNION ALL ".join(
    _uuid_sql(t, c)
    for t, c in [
        ("stored_pet_types", "type_id"),
        ("stored_breeds", "breed_id"),
        ("stored_breeds", "type_id"),
        ("stored_shelters", "shelter_id"),
        ("stored_animals", "pet_id"),
        ("stored_animals", "type_id"),
        ("stored_animals", "breed_id"),
        ("stored_animals", "shelter_id"),
    ]
)

AUDIT_WAREHOUSE_SQL = f"""
SELECT 'primary_key' AS check_name, * FROM ({CHECK_PRIMARY_KEY_SQL})
UNION ALL SELECT 'not_null', * FROM ({CHECK_NOT_NULL_SQL})
UNION ALL SELECT 'foreign_key', * FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION ALL SELECT 'uuid_format', * FROM ({CHECK_UUID_FORMAT_SQL})
"""

RESOLVE_STORED_NATURAL_KEYS_SQL = """
SELECT a.pet_id, a.snapshot_date, a.snapshot_file, t.type, b.breed, s.shelter_name, s.city, s.state
FROM stored_animals a
LEFT JOIN (SELECT DISTINCT type_id, type FROM stored_pet_types) t ON t.type_id = a.type_id
LEFT JOIN (SELECT DISTINCT breed_id, breed FROM stored_breeds) b ON b.breed_id = a.breed_id
LEFT JOIN (SELECT DISTINCT shelter_id, shelter_name, city, state FROM stored_shelters) s ON s.shelter_id = a.shelter_id
"""

MERGE_DUPLICATE_DIMENSIONS_SQL = """
WITH types AS (SELECT type_id, min(type_id) OVER (PARTITION BY type) AS kept FROM stored_pet_types),
breeds AS (
  SELECT breed_id, min(breed_id) OVER (PARTITION BY breed, coalesce(t.kept, b.type_id)) AS kept
  FROM stored_breeds b LEFT JOIN (SELECT DISTINCT * FROM types) t ON t.type_id = b.type_id
),
shelters AS (SELECT shelter_id, min(shelter_id) OVER (PARTITION BY shelter_name, city, state) AS kept FROM stored_shelters)
SELECT pet_id, name, age, gender, size, status, date_arrived, adopted_date,
       coalesce(t.kept, a.type_id) AS type_id, coalesce(b.kept, a.breed_id) AS breed_id,
       coalesce(s.kept, a.shelter_id) AS shelter_id, snapshot_date, snapshot_file
FROM stored_animals a
LEFT JOIN (SELECT DISTINCT * FROM types) t ON t.type_id = a.type_id
LEFT JOIN (SELECT DISTINCT * FROM breeds) b ON b.breed_id = a.breed_id
LEFT JOIN (SELECT DISTINCT * FROM shelters) s ON s.shelter_id = a.shelter_id
"""

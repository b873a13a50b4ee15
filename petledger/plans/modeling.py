"""Star-schema jobs: dimensions, surrogate keys, id lookups and the animal fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petledger.functions.keys import surrogate_id_sql
from petledger.operators import clean as C
from petledger.operators import star as S
from petledger.operators.joins import materialize
from petledger.plans.cleaning import CLEAN_SNAPSHOT_SQL
from petledger.schema import LINE_KEY, SHELTER_KEY
from petledger.sources.tables import snapshot_rows


def _clean_all(spark: SparkSession, folder: str) -> DataFrame:
    # Distinct-value dimensions are insensitive to repeated lines: no line dedup needed.
    return C.clean_lines(snapshot_rows(spark, folder))


def _clean_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_lines(C.distinct_lines(snapshot_rows(spark, folder)))


def _natural_keys(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The distinct cleaned values of ``columns``, written once, so that a dimension made of them has a known, small size."""
    return materialize(_clean_all(spark, folder).select(*columns).distinct(), "natural-keys")


def dim_pet_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned types with stable ids, in type order."""
    return S.dim_pet_types(_clean_all(spark, folder)).orderBy("type")


def dim_breeds(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned (type, breed) pairs with breed and type ids, by type then breed."""
    return S.dim_breeds(_clean_all(spark, folder)).select("type", "breed", "breed_id", "type_id").orderBy(
        "type", "breed"
    )


def dim_shelters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned (shelter_name, city, state) triples, nulls kept, with stable ids."""
    return S.dim_shelters(_clean_all(spark, folder))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every natural key of the three dimensions with its deterministic id."""
    return S.surrogate_keys(_clean_all(spark, folder))


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cleaned line with the id of its type from the type dimension."""
    clean = _clean_distinct(spark, folder)
    types = S.dim_pet_types(_natural_keys(spark, folder, ["type"]))
    return S.lookup_type_id(clean, types).select(*LINE_KEY, "type", "type_id")


def lookup_join_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cleaned line with the breed id found by (breed, type_id)."""
    keys = _natural_keys(spark, folder, ["type", "breed"])
    with_type = S.lookup_type_id(_clean_distinct(spark, folder), S.dim_pet_types(keys))
    return S.lookup_breed_id(with_type, S.dim_breeds(keys)).select(*LINE_KEY, "type", "breed", "breed_id")


def lookup_join_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct cleaned line with its shelter id, null city or state matching null."""
    clean = _clean_distinct(spark, folder)
    shelters = S.dim_shelters(_natural_keys(spark, folder, SHELTER_KEY))
    return S.lookup_shelter_id(clean, shelters).select(*LINE_KEY, *SHELTER_KEY, "shelter_id")


def fact_animals(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per distinct cleaned line, with dimension ids in place of natural keys."""
    return S.fact_animals(_clean_distinct(spark, folder))


_TYPE_ID = surrogate_id_sql("pet_types", "type")
_BREED_ID = surrogate_id_sql("breeds", "type", "breed")
_SHELTER_ID = surrogate_id_sql("shelters", "shelter_name", "city", "state")

# Reference SQL (DuckDB) for the dimensions, keys, lookups and fact.
DIM_PET_TYPES_SQL = f"""
SELECT type, {_TYPE_ID} AS type_id
FROM (SELECT DISTINCT type FROM ({CLEAN_SNAPSHOT_SQL}) WHERE type IS NOT NULL)
"""

DIM_BREEDS_SQL = f"""
SELECT type, breed, {_BREED_ID} AS breed_id, {_TYPE_ID} AS type_id
FROM (SELECT DISTINCT type, breed FROM ({CLEAN_SNAPSHOT_SQL}) WHERE type IS NOT NULL AND breed IS NOT NULL)
"""

DIM_SHELTERS_SQL = f"""
SELECT shelter_name, city, state, {_SHELTER_ID} AS shelter_id
FROM (SELECT DISTINCT shelter_name, city, state FROM ({CLEAN_SNAPSHOT_SQL}))
"""

SURROGATE_KEY_SQL = f"""
SELECT 'pet_types' AS dimension, type AS part1, NULL::VARCHAR AS part2, NULL::VARCHAR AS part3, type_id AS id
FROM ({DIM_PET_TYPES_SQL})
UNION ALL
SELECT 'breeds', type, breed, NULL::VARCHAR, breed_id FROM ({DIM_BREEDS_SQL})
UNION ALL
SELECT 'shelters', shelter_name, city, state, shelter_id FROM ({DIM_SHELTERS_SQL})
"""

LOOKUP_JOIN_SQL = f"""
SELECT c.snapshot_file, c.line_no, c.type, d.type_id
FROM ({CLEAN_SNAPSHOT_SQL}) c LEFT JOIN ({DIM_PET_TYPES_SQL}) d ON c.type = d.type
"""

LOOKUP_JOIN_COMPOSITE_SQL = f"""
SELECT c.snapshot_file, c.line_no, c.type, c.breed, b.breed_id
FROM ({CLEAN_SNAPSHOT_SQL}) c
LEFT JOIN ({DIM_PET_TYPES_SQL}) t ON c.type = t.type
LEFT JOIN ({DIM_BREEDS_SQL}) b ON c.breed = b.breed AND t.type_id = b.type_id
"""

LOOKUP_JOIN_NULL_SAFE_SQL = f"""
SELECT c.snapshot_file, c.line_no, c.shelter_name, c.city, c.state, s.shelter_id
FROM ({CLEAN_SNAPSHOT_SQL}) c
LEFT JOIN ({DIM_SHELTERS_SQL}) s
  ON c.shelter_name IS NOT DISTINCT FROM s.shelter_name
 AND c.city IS NOT DISTINCT FROM s.city AND c.state IS NOT DISTINCT FROM s.state
"""

FACT_ANIMALS_SQL = f"""
SELECT c.pet_id, c.name, c.age, c.gender, c.size, c.status, c.date_arrived, c.adopted_date,
       t.type_id, b.breed_id, s.shelter_id, c.snapshot_date, c.snapshot_file
FROM ({CLEAN_SNAPSHOT_SQL}) c
LEFT JOIN ({DIM_PET_TYPES_SQL}) t ON c.type = t.type
LEFT JOIN ({DIM_BREEDS_SQL}) b ON c.breed = b.breed AND t.type_id = b.type_id
LEFT JOIN ({DIM_SHELTERS_SQL}) s
  ON c.shelter_name IS NOT DISTINCT FROM s.shelter_name
 AND c.city IS NOT DISTINCT FROM s.city AND c.state IS NOT DISTINCT FROM s.state
"""

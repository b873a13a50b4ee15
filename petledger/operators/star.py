"""Star-schema building: dimensions with stable ids, id lookups and the animal fact.

Dimension ids are derived from the natural key itself (see functions.keys),
so the fact can carry ids computed in place: building the fact needs no join
and no shuffle, and a hot shelter or breed cannot skew it. The lookup-join
operators attach ids from an existing dimension table instead, which is what
a warehouse whose dimensions carry older ids needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petledger.functions import surrogate_id
from petledger.operators.joins import lookup_join
from petledger.schema import FACT_COLUMNS, LINE_KEY, SHELTER_KEY


def type_id_of(type_col="type"):
    return surrogate_id("pet_types", F.col(type_col))


def breed_id_of(type_col="type", breed_col="breed"):
    return surrogate_id("breeds", F.col(type_col), F.col(breed_col))


def shelter_id_of(name="shelter_name", city="city", state="state"):
    return surrogate_id("shelters", F.col(name), F.col(city), F.col(state))


def dim_pet_types(clean: DataFrame) -> DataFrame:
    """One row per distinct non-null cleaned type, with its stable id."""
    types = clean.select("type").where(F.col("type").isNotNull()).distinct()
    return types.select("type", type_id_of().alias("type_id"))


def dim_breeds(clean: DataFrame) -> DataFrame:
    """One row per distinct (type, breed) with both present: its id and its type's id."""
    pairs = clean.select("type", "breed").where(F.col("type").isNotNull() & F.col("breed").isNotNull()).distinct()
    return pairs.select("type", "breed", breed_id_of().alias("breed_id"), type_id_of().alias("type_id"))


def dim_shelters(clean: DataFrame) -> DataFrame:
    """One row per distinct (shelter_name, city, state), null parts kept as values."""
    triples = clean.select(*SHELTER_KEY).distinct()
    return triples.select(*SHELTER_KEY, shelter_id_of().alias("shelter_id"))


def surrogate_keys(clean: DataFrame) -> DataFrame:
    """Every natural key of the three dimensions with its id, in one long table."""
    types = dim_pet_types(clean).select(
        F.lit("pet_types").alias("dimension"),
        F.col("type").alias("part1"),
        F.lit(None).cast("string").alias("part2"),
        F.lit(None).cast("string").alias("part3"),
        F.col("type_id").alias("id"),
    )
    breeds = dim_breeds(clean).select(
        F.lit("breeds").alias("dimension"),
        F.col("type").alias("part1"),
        F.col("breed").alias("part2"),
        F.lit(None).cast("string").alias("part3"),
        F.col("breed_id").alias("id"),
    )
    shelters = dim_shelters(clean).select(
        F.lit("shelters").alias("dimension"),
        F.col("shelter_name").alias("part1"),
        F.col("city").alias("part2"),
        F.col("state").alias("part3"),
        F.col("shelter_id").alias("id"),
    )
    return types.unionByName(breeds).unionByName(shelters)


def attach_ids(clean: DataFrame) -> DataFrame:
    """Add type_id, breed_id and shelter_id computed from each line's natural keys."""
    return clean.withColumns(
        {
            "type_id": F.when(F.col("type").isNotNull(), type_id_of()),
            "breed_id": F.when(F.col("type").isNotNull() & F.col("breed").isNotNull(), breed_id_of()),
            "shelter_id": shelter_id_of(),
        }
    )


def fact_animals(clean: DataFrame) -> DataFrame:
    """One fact row per cleaned line, carrying dimension ids instead of natural keys."""
    return attach_ids(clean).select(*FACT_COLUMNS)


def lookup_type_id(clean: DataFrame, pet_types: DataFrame) -> DataFrame:
    """Attach type_id by exact type match; a null type finds nothing."""
    return lookup_join(clean, pet_types.select("type", "type_id"), ["type"], "left")


def lookup_breed_id(with_type_id: DataFrame, breeds: DataFrame) -> DataFrame:
    """Attach breed_id on (breed, type_id): one breed name under two types gets two ids."""
    return lookup_join(with_type_id, breeds.select("breed", "type_id", "breed_id"), ["breed", "type_id"], "left")


def lookup_shelter_id(clean: DataFrame, shelters: DataFrame) -> DataFrame:
    """Attach shelter_id on the three shelter columns, a null part matching a null one."""
    return lookup_join(clean, shelters.select(*SHELTER_KEY, "shelter_id"), SHELTER_KEY, "left", null_safe=True)


def line_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*LINE_KEY, *cols)

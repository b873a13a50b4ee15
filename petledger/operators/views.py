"""Report views over the animal fact, its dimensions and the load ledger.

"Latest" has two meanings. By date: rows on the greatest non-null
snapshot_date, found with a scalar subquery (a partition filter when the fact
is partitioned by that date). By file: rows stamped with the file the ledger
recorded last, found with a semi join against that single ledger row.

Counts are taken per id first and only then joined to the dimension, so the
fact is reduced map-side and never shuffled whole, whatever its skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petledger.operators.joins import lookup_join


def latest_date(fact: DataFrame):
    """Scalar subquery: the greatest non-null snapshot_date of the fact."""
    return fact.select(F.max("snapshot_date")).scalar()


def on_latest_date(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("snapshot_date") == latest_date(fact))


def _count_by_name(
    rows: DataFrame, id_col: str, dim: DataFrame, name_col: str, out: str, by: list[str] | None = None
) -> DataFrame:
    by = by or []
    per_id = rows.where(F.col(id_col).isNotNull()).groupBy(*by, id_col).agg(F.count(F.lit(1)).alias("_n"))
    named = lookup_join(per_id, dim.select(id_col, name_col), [id_col], "inner")
    return named.groupBy(*by, name_col).agg(F.sum("_n").cast("long").alias(out))


def latest_animals_by_type(fact: DataFrame, pet_types: DataFrame) -> DataFrame:
    return _count_by_name(on_latest_date(fact), "type_id", pet_types, "type", "total_animals").orderBy(
        F.desc("total_animals"), "type"
    )


def latest_animals_by_breed(fact: DataFrame, breeds: DataFrame) -> DataFrame:
    return _count_by_name(on_latest_date(fact), "breed_id", breeds, "breed", "total_animals").orderBy(
        F.desc("total_animals"), "breed"
    )


def latest_animals_by_shelter(fact: DataFrame, shelters: DataFrame) -> DataFrame:
    return _count_by_name(on_latest_date(fact), "shelter_id", shelters, "shelter_name", "total_animals").orderBy(
        F.desc("total_animals"), "shelter_name"
    )


def latest_adoptions_by_shelter(fact: DataFrame, shelters: DataFrame) -> DataFrame:
    """Rows with an adoption date on the latest date; the date is taken before that filter."""
    adopted = on_latest_date(fact).where(F.col("adopted_date").isNotNull())
    return _count_by_name(adopted, "shelter_id", shelters, "shelter_name", "total_adoptions").orderBy(
        F.desc("total_adoptions"), "shelter_name"
    )


def animals_by_type_by_day(fact: DataFrame, pet_types: DataFrame) -> DataFrame:
    """Animals per snapshot date and type; each animal counts on the date of its last load."""
    counts = _count_by_name(fact, "type_id", pet_types, "type", "total_animals", ["snapshot_date"])
    return counts.select("snapshot_date", "type", "total_animals").orderBy(
        F.asc_nulls_last("snapshot_date"), F.asc_nulls_last("type")
    )


def adoptions_by_shelter_by_day(fact: DataFrame, shelters: DataFrame) -> DataFrame:
    """Rows with an adoption date per snapshot date (not adoption date) and shelter name."""
    adopted = fact.where(F.col("adopted_date").isNotNull())
    counts = _count_by_name(adopted, "shelter_id", shelters, "shelter_name", "total_adoptions", ["snapshot_date"])
    return counts.select("snapshot_date", "shelter_name", "total_adoptions").orderBy(
        F.asc_nulls_last("snapshot_date"), F.asc_nulls_last("shelter_name")
    )


def latest_animals_by_date(fact: DataFrame) -> DataFrame:
    return on_latest_date(fact)


def latest_available_by_date(fact: DataFrame) -> DataFrame:
    return on_latest_date(fact).where(F.col("status").ilike("available"))


def latest_adopted_by_date(fact: DataFrame) -> DataFrame:
    return on_latest_date(fact).where(F.col("adopted_date").isNotNull())


def latest_snapshot(ledger: DataFrame) -> DataFrame:
    """The ledger row loaded most recently (top-1 by loaded_at, planned as a top-k)."""
    order = [F.desc("loaded_at")] + ([F.desc("load_seq")] if "load_seq" in ledger.columns else [])
    return ledger.orderBy(*order, F.desc("snapshot_file")).limit(1).select("snapshot_file", "snapshot_date", "loaded_at")


def latest_animals_by_file(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    # The latest ledger row is a single row, so broadcasting it is bounded by construction.
    latest = F.broadcast(latest_snapshot(ledger).select("snapshot_file"))
    return fact.join(latest, "snapshot_file", "left_semi").select(*fact.columns)


def latest_available_by_file(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    return latest_animals_by_file(fact, ledger).where(
        F.col("status").ilike("available") & F.col("adopted_date").isNull()
    )


def latest_adopted_by_file(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    return latest_animals_by_file(fact, ledger).where(
        F.col("adopted_date").isNotNull() | F.coalesce(F.col("status").ilike("adopted"), F.lit(False))
    )

"""Warehouse audits: primary keys, required values, references and id format.

Every check returns rows of (table_name, column_name, violations). A table is
scanned once per check for all of its columns; references are counted per id
first (a map-side aggregate) and only the distinct ids meet the parent keys,
so a hot id never concentrates fact rows in one task.

A fact that grows by loads is not checked row by row each time:
:func:`fact_profile` counts its rows by day and ids, which is all that the
reference and format checks need to know of them.
"""

from __future__ import annotations

from functools import reduce
from uuid import UUID

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petledger.functions import UUID_PATTERN
from petledger.operators.joins import bound_rows, known_rows, lookup_join

#: The column of a profile that says how many rows of the fact each of its rows stands for.
PROFILE_ROWS = "fact_rows"
OUT = ["table_name", "column_name", "violations"]


def _unpivot(counts: DataFrame, table: str) -> DataFrame:
    cols = counts.columns
    long = counts.unpivot([], cols, "column_name", "violations")
    return long.select(F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or shared with another row (two sharing rows count 2)."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = groups.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias(key)
    )
    return _unpivot(bad, table)


def not_null_violations(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Null values per required column; empty text and words such as 'nan' are values."""
    return _unpivot(df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]), table)


def _rows(df: DataFrame) -> Column:
    """How many rows each row of ``df`` stands for: one, unless it is a profile."""
    return F.col(PROFILE_ROWS) if PROFILE_ROWS in df.columns else F.lit(1)


def foreign_key_violations(table: str, child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null id matches no parent key; repeated rows count each time."""
    per_id = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum(_rows(child)).alias("n"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    if known_rows(parent) is not None:
        keys = bound_rows(keys, known_rows(parent))
    orphans = lookup_join(per_id, keys, [column], "left_anti")
    return _unpivot(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias(column)), table)


def uuid_format_violations(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-null values that are not 8-4-4-4-12 hex text (either case, no spaces)."""
    bad = {c: F.when(F.col(c).isNotNull() & ~F.col(c).rlike(UUID_PATTERN), _rows(df)) for c in columns}
    return _unpivot(df.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(c) for c, n in bad.items()]), table)


def fact_profile(fact: DataFrame) -> DataFrame:
    """The fact's rows counted by day and ids, with one sample id for all pet_ids that are UUID text and one for the others."""
    sample = F.when(F.col("pet_id").rlike(UUID_PATTERN), F.lit(str(UUID(int=0)))).when(F.col("pet_id").isNotNull(), F.lit(""))
    return fact.groupBy("snapshot_date", "type_id", "breed_id", "shelter_id", sample.alias("pet_id")).agg(F.count(F.lit(1)).alias(PROFILE_ROWS))


def repeated_key_change(before: DataFrame, after: DataFrame, key: str) -> int:
    """How many more rows of ``after`` than of ``before`` share their key with another row.

    When both hold every row, before and after a load, of the keys that the load
    brought, this is the change of the whole table's primary key violations.
    """
    rows = before.select(key, F.lit(-1).alias("_side")).unionAll(after.select(key, F.lit(1).alias("_side")))
    groups = rows.groupBy(key, "_side").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return int(groups.agg(F.coalesce(F.sum(F.col("n") * F.col("_side")), F.lit(0))).first()[0])


def check_primary_key(
    tables: dict[str, DataFrame], names: dict[str, str], known: dict[str, DataFrame] | None = None
) -> DataFrame:
    """``tables`` by role (pet_types, breeds, shelters, animals, ledger); ``names`` gives reported names.

    ``known`` supplies already computed rows for some roles (for example an
    incrementally maintained fact key count).
    """
    keys = [("pet_types", "type_id"), ("breeds", "breed_id"), ("shelters", "shelter_id"), ("animals", "pet_id"), ("ledger", "snapshot_file")]
    known = known or {}
    return _union([known[r] if r in known else primary_key_violations(names[r], tables[r], k) for r, k in keys])


def check_not_null(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    required = [("pet_types", ["type"]), ("breeds", ["breed"]), ("shelters", ["shelter_name"]), ("ledger", ["snapshot_date", "loaded_at"])]
    return _union([not_null_violations(names[r], tables[r], cols) for r, cols in required])


def check_foreign_keys(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    edges = [
        ("breeds", "type_id", "pet_types", "type_id"),
        ("animals", "type_id", "pet_types", "type_id"),
        ("animals", "breed_id", "breeds", "breed_id"),
        ("animals", "shelter_id", "shelters", "shelter_id"),
    ]
    return _union(
        [foreign_key_violations(names[c], tables[c], col, tables[p], pk) for c, col, p, pk in edges]
    )


def check_uuid_format(tables: dict[str, DataFrame], names: dict[str, str]) -> DataFrame:
    columns = [
        ("pet_types", ["type_id"]),
        ("breeds", ["breed_id", "type_id"]),
        ("shelters", ["shelter_id"]),
        ("animals", ["pet_id", "type_id", "breed_id", "shelter_id"]),
    ]
    return _union([uuid_format_violations(names[r], tables[r], cols) for r, cols in columns])


def audit(
    tables: dict[str, DataFrame],
    names: dict[str, str],
    known_keys: dict[str, DataFrame] | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """All four checks as (check_name, table_name, column_name, violations).

    With a ``profile`` of the fact, references and id formats are checked on it
    instead of on the fact's rows.
    """
    counted = tables if profile is None else tables | {"animals": profile}
    parts = {
        "primary_key": check_primary_key(tables, names, known_keys),
        "not_null": check_not_null(tables, names),
        "foreign_key": check_foreign_keys(counted, names),
        "uuid_format": check_uuid_format(counted, names),
    }
    return _union([found.select(F.lit(name).alias("check_name"), *OUT) for name, found in parts.items()])


class AuditFailed(RuntimeError):
    """Raised in gate mode when a check reports violations."""


def enforce(report_rows: list, baseline: dict | None = None) -> None:
    """Raise when any check has violations (or more than ``baseline`` allows)."""
    bad = []
    for r in report_rows:
        allowed = (baseline or {}).get((r["check_name"], r["table_name"], r["column_name"]), 0)
        if r["violations"] > allowed:
            bad.append(f"{r['check_name']} {r['table_name']}.{r['column_name']}: {r['violations']}")
    if bad:
        raise AuditFailed("warehouse audit failed: " + "; ".join(bad))

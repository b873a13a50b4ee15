import datetime as dt

import pytest
from pyspark.sql import functions as F

from petledger.functions import parse_date, parse_int, strip_ws, surrogate_id, title_case
from petledger.functions.keys import UUID_PATTERN

# Odd text made up for the tests: Unicode spaces, zero-width space, accents, tabs.
TEXTS = [
    None, "", " Dog ", "\tcat\n", " Beagle ", "　Mixed　", "​x​", "a  b",
    "on_hold", "guinea-pig", "ADOPTED", "3rd", "éCOLE", "x_y-z 9q", " Pending ", "  ",
]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_strip_matches_python(spark):
    got = [r[0] for r in _one_column(spark, TEXTS).select(strip_ws(F.col("x"))).collect()]
    assert got == [None if v is None else v.strip() for v in TEXTS]


def test_title_matches_python_and_is_idempotent(spark):
    df = _one_column(spark, TEXTS).select(title_case(strip_ws(F.col("x"))).alias("t"))
    got = [r[0] for r in df.collect()]
    assert got == [None if v is None else v.strip().title() for v in TEXTS]
    again = [r[0] for r in df.select(title_case(F.col("t"))).collect()]
    assert again == got


DATES = ["2024-01-07", "2024-01-07 13:45:00", "2024-01-07T00:00:00", "2024-02-30", "02/14/2024", "unknown",
         "", None, "2024-1-7", "2024-01-07 25:00:00", "2024-01-07  10:00:00", "2024", "2024-02-29", "2023-02-29",
         " 2024-01-07"]


def _python_date(v):
    if v is None:
        return None
    import re

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?", v):
        return None
    try:
        return dt.date.fromisoformat(v[:10])
    except ValueError:
        return None


def test_parse_date_against_brute_force(spark):
    got = [r[0] for r in _one_column(spark, DATES).select(parse_date(F.col("x"))).collect()]
    assert got == [_python_date(v) for v in DATES]
    assert got[0] == dt.date(2024, 1, 7) and got[3] is None and got[4] is None


AGES = ["2", "2.0", "-1", "3.5", "unknown", "", None, " 5", "5d", "007", "2147483647", "2147483648", "-0", "1.00", "1."]


def test_parse_int(spark):
    got = [r[0] for r in _one_column(spark, AGES).select(parse_int(F.col("x"))).collect()]
    assert got == [2, 2, -1, None, None, None, None, None, None, 7, 2147483647, None, 0, 1, None]


def test_surrogate_ids_are_uuid_shaped_and_distinguish_nulls(spark):
    rows = [("a", None, "b"), ("a", "b", None), ("a", "", "b"), ("a", None, "b")]
    df = spark.createDataFrame(rows, "p1 string, p2 string, p3 string")
    ids = [r[0] for r in df.select(surrogate_id("shelters", F.col("p1"), F.col("p2"), F.col("p3"))).collect()]
    assert ids[0] == ids[3]
    assert len({ids[0], ids[1], ids[2]}) == 3
    import re

    assert all(re.fullmatch(UUID_PATTERN.removesuffix(r"\z"), i) and i == i.lower() for i in ids)
    other = df.select(surrogate_id("breeds", F.col("p1"), F.col("p2"), F.col("p3"))).first()[0]
    assert other != ids[0]


@pytest.mark.parametrize("partitions", [1, 5])
def test_surrogate_ids_do_not_depend_on_partitioning(spark, partitions):
    df = spark.range(200).selectExpr("cast(id % 17 as string) as t").repartition(partitions)
    got = {r[0]: r[1] for r in df.select("t", surrogate_id("pet_types", F.col("t"))).distinct().collect()}
    base = {r[0]: r[1] for r in spark.range(17).selectExpr("cast(id as string) as t").select("t", surrogate_id("pet_types", F.col("t"))).collect()}
    assert got == base

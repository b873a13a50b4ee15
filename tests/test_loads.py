import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from petledger.functions import parse_date, parse_int
from petledger.functions.keys import UUID_PATTERN
from petledger.operators import views as V
from petledger.plans import loading, merging, transform
from petledger.plans.loading import load
from tests.rows import FILE_A, frame, raw_line


def test_line_breaks_at_the_end_are_no_dates_numbers_or_ids(spark):
    ends = ["", "\n", "\r\n", " "]
    uuid = "0" * 8 + "-0000-0000-0000-" + "0" * 12
    rows = spark.createDataFrame([(f"2024-01-07{e}", f"2{e}", f"{uuid}{e}") for e in ends], "d string, n string, u string")
    got = rows.select(parse_date(F.col("d")).isNotNull(), parse_int(F.col("n")).isNotNull(), F.col("u").rlike(UUID_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True,) * 3] + [(False,) * 3] * 3


def test_ledger_may_be_missing(spark, scratch):
    frame(spark, [raw_line(FILE_A, 1, 1, date="2024-01-01")]).write.parquet(f"{scratch}/snapshot_rows.parquet")
    assert [r["snapshot_file"] for r in merging.record_snapshot(spark, scratch).collect()] == [FILE_A]


def test_missing_columns_are_all_named(spark, scratch):
    frame(spark, [raw_line(FILE_A, 1, 1)]).drop("breed", "city").write.parquet(f"{scratch}/snapshot_rows.parquet")
    with pytest.raises(ValueError, match="breed, city"):
        transform.transform_snapshot(spark, scratch)


def test_an_unreadable_output_stops_no_other_check(spark, scratch):
    os.makedirs(f"{scratch}/animals.parquet")
    spark.createDataFrame([("Dog", "1")], "type string, type_id string").write.parquet(f"{scratch}/pet_types.parquet")
    got = {r["table_name"]: (r["present"], r["row_count"]) for r in transform.validate_clean_outputs(spark, scratch).collect()}
    assert got["animals"] == (False, None) and got["pet_types"] == (True, 1)


def test_count_reports_by_hand(spark):
    day, before = dt.date(2024, 1, 2), dt.date(2024, 1, 1)
    fact = spark.createDataFrame(
        [("a", "t1", "b1", "s1", day, day), ("b", "t2", "b2", "s2", None, day), ("c", "t3", None, "s3", day, day), ("d", "t1", "b1", "s1", day, before), ("e", None, "b9", None, day, day)],
        "pet_id string, type_id string, breed_id string, shelter_id string, adopted_date date, snapshot_date date",
    )
    types = spark.createDataFrame([("Dog", "t1"), ("Dog", "t2"), ("Cat", "t3")], "type string, type_id string")
    breeds = spark.createDataFrame([("Mixed", "b1", "t1"), ("Mixed", "b2", "t3")], "breed string, breed_id string, type_id string")
    shelters = spark.createDataFrame([("Home", "s1"), ("Home", "s2"), ("Barn", "s3")], "shelter_name string, shelter_id string")
    rows = lambda df: [tuple(r) for r in df.collect()]
    assert rows(V.latest_animals_by_type(fact, types)) == [("Dog", 2), ("Cat", 1)]
    assert rows(V.latest_animals_by_breed(fact, breeds)) == [("Mixed", 2)]
    assert rows(V.latest_animals_by_shelter(fact, shelters)) == [("Home", 2), ("Barn", 1)]
    assert sorted(rows(V.latest_adoptions_by_shelter(fact, shelters))) == [("Barn", 1), ("Home", 1)]
    assert sorted(rows(V.animals_by_type_by_day(fact, types))) == [(before, "Dog", 1), (day, "Cat", 1), (day, "Dog", 2)]
    assert sorted(rows(V.adoptions_by_shelter_by_day(fact, shelters))) == [(before, "Home", 1), (day, "Barn", 1), (day, "Home", 1)]


def _fact(wh):
    return sorted(map(str, map(tuple, loading.with_names(wh).collect())))

import datetime as dt

import pytest

from petledger.operators import clean as C
from petledger.operators import merge as M
from petledger.operators.joins import lookup_join, number_rows
from petledger.schema import FACT_COLUMNS
from petledger.session import BROADCAST_MAX_BYTES_KEY
from tests.rows import FILE_A, FILE_B, FILE_C, FILE_D, frame, pet, raw_line


def test_number_rows_is_gap_free_and_ordered_across_partitions(spark):
    df = spark.range(0, 1000).selectExpr("cast((id * 7919) % 1000 as string) as k", "id").repartition(7)
    got = number_rows(df, ["k"], "n", 5).select("k", "n").collect()
    expected = {k: i + 5 for i, k in enumerate(sorted(r["k"] for r in df.collect()))}
    assert {r["k"]: r["n"] for r in got} == expected


def test_number_rows_on_empty_input(spark):
    empty = spark.range(0).selectExpr("cast(id as string) as k")
    assert number_rows(empty, ["k"], "n").count() == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_equals_broadcast(spark, how):
    # A hot key holding most rows, a null key and keys missing from the lookup side.
    big = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [(None, 1), ("cold", 2), ("absent", 3)], "k string, v long"
    )
    small = spark.createDataFrame([("hot", "H"), ("cold", "C"), (None, "N")], "k string, label string")
    for null_safe in (False, True):
        fast = lookup_join(big, small, ["k"], how, null_safe=null_safe)
        spark.conf.set(BROADCAST_MAX_BYTES_KEY, "0")
        try:
            salted = lookup_join(big, small, ["k"], how, null_safe=null_safe)
            assert sorted(salted.collect(), key=str) == sorted(fast.collect(), key=str)
        finally:
            spark.conf.unset(BROADCAST_MAX_BYTES_KEY)


def _clean(spark, rows):
    return C.clean_lines(frame(spark, rows))


def test_latest_by_load_order_and_by_date(spark):
    rows = [
        raw_line(FILE_A, 1, 1, status="Available", date="2024-03-01"),
        raw_line(FILE_B, 1, 1, status="Pending", date="2024-03-02"),
        raw_line(FILE_B, 2, 1, status="Adopted", date="2024-03-02", adopted="2024-03-02"),
        raw_line(FILE_D, 1, 2, date="2024-02-28"),
        raw_line("animals_snapshot_20240305_080000.csv", 1, 2, date="2024-02-27"),
        raw_line(FILE_A, 2, "  ", date="2024-03-01"),
    ]
    clean = _clean(spark, rows + rows)  # copies do not matter
    by_load = {r["pet_id"]: r for r in M.latest_by_load_order(clean).collect()}
    assert set(by_load) == {pet(1), pet(2)}
    assert (by_load[pet(1)]["snapshot_file"], by_load[pet(1)]["line_no"]) == (FILE_B, 2)
    assert by_load[pet(2)]["snapshot_date"] == dt.date(2024, 2, 27)
    by_date = {r["pet_id"]: r for r in M.latest_by_snapshot_date(clean).collect()}
    assert by_date[pet(2)]["snapshot_file"] == FILE_D


@pytest.fixture(params=["broadcast", "shuffle"])
def join_mode(request, spark):
    if request.param == "shuffle":
        spark.conf.set(BROADCAST_MAX_BYTES_KEY, "0")
    yield request.param
    spark.conf.unset(BROADCAST_MAX_BYTES_KEY)


def test_upsert_overwrites_with_nulls_keeps_repeats_and_inserts(spark, join_mode):
    target = spark.createDataFrame(
        [
            (pet(1), "Old", 3, "Male", "Small", "Available", None, None, "t1", "b1", "s1", dt.date(2024, 3, 1), FILE_A),
            (pet(1), "Older", 2, "Male", "Small", "Available", None, None, "t1", "b1", "s1", dt.date(2024, 2, 1), None),
            (pet(9), "Keep", 1, "Female", "Large", "Pending", None, None, "t2", "b2", "s2", None, None),
        ],
        ", ".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, ["string", "string", "int", "string", "string", "string", "date", "date", "string", "string", "string", "date", "string"])),
    )
    source = spark.createDataFrame(
        [(pet(1), None, "Pending", FILE_B), (pet(5), "New", "Available", FILE_B)],
        "pet_id string, name string, status string, snapshot_file string",
    )
    out = M.upsert(target, source, "pet_id", ["name", "status", "snapshot_file"]).collect()
    assert len(out) == 4
    ones = [r for r in out if r["pet_id"] == pet(1)]
    assert len(ones) == 2 and all(r["name"] is None and r["status"] == "Pending" and r["type_id"] == "t1" for r in ones)
    new = [r for r in out if r["pet_id"] == pet(5)][0]
    assert new["name"] == "New" and new["type_id"] is None and new["age"] is None
    assert [r for r in out if r["pet_id"] == pet(9)][0]["name"] == "Keep"
    assert M.upsert(target, source.limit(0), "pet_id", ["name"]).count() == 3


def test_insert_if_absent_keeps_existing_rows(spark):
    ledger = spark.createDataFrame([(FILE_A, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9))], "snapshot_file string, snapshot_date date, loaded_at timestamp")
    files = spark.createDataFrame(
        [(FILE_A, dt.date(2020, 1, 1), dt.datetime(2025, 1, 1)), (FILE_B, dt.date(2024, 3, 2), dt.datetime(2025, 1, 1))],
        "snapshot_file string, snapshot_date date, loaded_at timestamp",
    )
    once = M.insert_if_absent(ledger, files, "snapshot_file")
    rows = {r["snapshot_file"]: r for r in once.collect()}
    assert rows[FILE_A]["snapshot_date"] == dt.date(2024, 3, 1) and len(rows) == 2
    assert M.insert_if_absent(once, files, "snapshot_file").count() == 2


def test_record_snapshots_numbers_existing_then_new(spark):
    ledger = spark.createDataFrame(
        [(FILE_C, dt.date(2024, 3, 2), dt.datetime(2024, 3, 1, 9)), (FILE_A, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9))],
        "snapshot_file string, snapshot_date date, loaded_at timestamp",
    )
    files = spark.createDataFrame([(FILE_D, dt.date(2024, 2, 28)), (FILE_B, dt.date(2024, 3, 2))], "snapshot_file string, snapshot_date date")
    start = dt.datetime(2024, 4, 1, 12)
    out = {r["snapshot_file"]: r for r in M.record_snapshots(ledger, files, start).collect()}
    assert [out[f]["load_seq"] for f in (FILE_A, FILE_C, FILE_D, FILE_B)] == [1, 2, 3, 4]
    assert out[FILE_D]["loaded_at"] == start and out[FILE_B]["loaded_at"] == start + dt.timedelta(seconds=1)
    again = M.record_snapshots(M.record_snapshots(ledger, files, start), files, start)
    assert again.count() == 4


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_upsert_of_large_and_small_batches(spark, limit):
    target = spark.sql("SELECT * FROM VALUES ('a', 'old', 'x'), ('a', 'older', 'y'), ('b', 'kept', 'z'), (null, 'n', 'n') AS t(pet_id, name, type_id)")
    source = spark.sql("SELECT * FROM VALUES ('a', 'new'), ('c', null), ('d', 'd') AS t(pet_id, name)")
    spark.conf.set(BROADCAST_MAX_BYTES_KEY, limit)
    try:
        got = M.upsert(target, source, "pet_id", ["name"])
        assert ("FullOuter" in got._jdf.queryExecution().optimizedPlan().toString()) == (limit == "0")
        expected = [("a", "new", "x"), ("a", "new", "y"), ("b", "kept", "z"), ("c", None, None), ("d", "d", None), (None, "n", "n")]
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    finally:
        spark.conf.unset(BROADCAST_MAX_BYTES_KEY)

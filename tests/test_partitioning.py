import pytest
from pyspark.sql import functions as F

from petledger.operators.clean import clean_lines, distinct_lines, find_pet_ids
from petledger.operators.joins import estimated_bytes, fits_broadcast, keep_matching, known_rows, materialize
from petledger.operators.merge import latest_by_load_order
from petledger.plans import modeling
from petledger.schema import LINE_KEY, RAW_COLUMNS
from petledger.sources.tables import spread
from tests.rows import frame, pet, raw_line

FILE = "animals_snapshot_20240301_080000.csv"


def test_spread_only_repartitions_under_split_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(0, 100, numPartitions=1).selectExpr("id as a", "id % 3 as b")
    assert spread(few, ["a"]).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, numPartitions=cores + 2)
    assert spread(many, ["id"]) is many


def test_a_large_table_is_not_shuffled_for_a_few_splits_more(spark):
    large = spark.range(0, 10_000_000, numPartitions=spark.sparkContext.defaultParallelism - 1)
    assert spread(large, ["id"]) is large


def test_materialize_records_the_row_count_as_a_bound(spark):
    df = materialize(spark.range(0, 42).selectExpr("id", "cast(id as string) as s"), "bound-test")
    assert known_rows(df) == 42 and df.count() == 42


def test_a_side_is_broadcast_by_its_size_not_its_rows(spark):
    few = materialize(spark.range(0, 10).selectExpr("id", "array_join(transform(sequence(1, 2000), i -> sha2(string(i * (id + 1)), 256)), '') as notes"), "few-wide-rows")
    many = materialize(spark.range(0, 5000), "many-narrow-rows")
    assert estimated_bytes(few) > 500_000 > estimated_bytes(many)
    assert fits_broadcast(many.distinct(), 500_000) and not fits_broadcast(few, 500_000)


def test_lines_of_files_delivered_once_stay_in_place(spark):
    lines = spark.range(0, 100, numPartitions=4).select(F.lit(FILE).alias("snapshot_file"), F.col("id").alias("line_no"))
    placed = distinct_lines(lines).select("line_no", F.spark_partition_id().alias("part")).collect()
    assert sorted(map(tuple, placed)) == [(n, n // 25) for n in range(100)]


def test_copies_are_dropped_whatever_their_numbers(spark):
    numbers = [-65, -1, 0, 63, 64, 2**40, None]
    once = [(name, n) for name in ("a", "b", None) for n in numbers]
    lines = spark.createDataFrame(once + [("b", -65), ("b", None), (None, 64)], "snapshot_file string, line_no long")
    assert sorted(map(tuple, distinct_lines(lines.repartition(5)).collect()), key=str) == sorted(once, key=str)


def test_ids_are_repaired_without_shuffling_all_other_lines(spark, capsys):
    lines = [raw_line(FILE, n, n) for n in range(1, 20)] + [raw_line(FILE, 20, 7)[:2] + ("lost",) + raw_line(FILE, 20, 7)[3:]]
    found = find_pet_ids(frame(spark, lines))
    found.explain()
    assert "BroadcastHashJoin [_described" in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [(FILE, 20, "lost", 1, pet(7))]


@pytest.mark.parametrize("query", ["lookup_join", "lookup_join_composite", "lookup_join_null_safe"])
def test_dimensions_of_a_large_table_are_broadcast(spark, scratch, capsys, monkeypatch, query):
    wide = frame(spark, [raw_line(FILE, 1, 1)]).drop("line_no", "name").crossJoin(spark.range(1, 20_001).select(F.col("id").alias("line_no"), F.sha2(F.col("id").cast("string"), 512).alias("name")))
    wide.select(*LINE_KEY, *RAW_COLUMNS).write.parquet(f"{scratch}/snapshot_rows.parquet")
    spark.conf.set("petledger.broadcast.maxBytes", "50000")
    try:
        joined = getattr(modeling, query)(spark, scratch)
    finally:
        spark.conf.unset("petledger.broadcast.maxBytes")
    joined.explain()
    assert "_salt" not in capsys.readouterr().out
    assert joined.count() == 20_000


def test_hashes_pick_rows_when_the_wanted_keys_are_too_large(spark, capsys):
    keys = materialize(spark.range(0, 3000).select(F.sha2(F.col("id").cast("string"), 512).alias("key"), F.col("id").cast("int").alias("n")), "long-keys")
    rows = spark.range(2000, 4000).select(F.sha2(F.col("id").cast("string"), 512).alias("key"), F.col("id").alias("n"))
    spark.conf.set("petledger.broadcast.maxBytes", str(estimated_bytes(keys) // 2))
    try:
        kept = keep_matching(rows, keys, ["key", "n"])
    finally:
        spark.conf.unset("petledger.broadcast.maxBytes")
    kept.explain()
    assert "_wanted" in capsys.readouterr().out
    assert sorted(r["n"] for r in kept.collect()) == list(range(2000, 3000))


def test_the_places_of_last_lines_have_a_known_size(spark, capsys):
    latest_by_load_order(frame(spark, [raw_line(FILE, n, n) for n in range(1, 9)])).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out

import pytest

from petledger.plans.loading import select_snapshot_file
from petledger.plans.transform import MissingColumns, require_raw_columns, transform, validate_clean_outputs
from petledger.schema import RAW_COLUMNS
from tests.rows import FILE_A, FILE_B, dirty_file_a, frame, raw_line


def test_transform_of_an_explicit_file_reports_repairs(spark, scratch):
    result = transform(frame(spark, dirty_file_a() + [raw_line(FILE_B, 1, 1)]), scratch, FILE_A)
    assert result["repairs"] == {"rule1_fixes": 2, "rule2_fills": 2}
    assert spark.read.parquet(result["paths"]["animals"][0]).count() == 7


def test_output_check_carries_on_and_fails_in_strict_mode(spark, scratch):
    spark.createDataFrame([("Dog",)], "type string").write.parquet(f"{scratch}/pet_types.parquet")
    report = {r["table_name"]: r for r in validate_clean_outputs(spark, scratch).collect()}
    assert report["pet_types"]["missing_columns"] == ["type_id"] and report["pet_types"]["row_count"] == 1
    assert report["animals"]["present"] is False and report["animals"]["row_count"] is None
    with pytest.raises(ValueError, match="animals: missing table"):
        validate_clean_outputs(spark, scratch, strict=True)


def test_file_selection(spark):
    raw = frame(spark, [raw_line(FILE_A, 1, 1), raw_line(FILE_B, 1, 2)])
    assert select_snapshot_file(raw) == FILE_B
    assert select_snapshot_file(raw, FILE_A) == FILE_A
    with pytest.raises(FileNotFoundError):
        select_snapshot_file(raw, "animals_snapshot_20990101_000000.csv")
    with pytest.raises(FileNotFoundError):
        select_snapshot_file(raw.limit(0))


def test_required_columns_are_named_together():
    assert all(ok for _, ok in require_raw_columns(RAW_COLUMNS + ["extra"]))
    with pytest.raises(MissingColumns, match="breed, city"):
        require_raw_columns([c for c in RAW_COLUMNS if c not in ("breed", "city")])

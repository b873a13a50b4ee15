"""Small hand-built snapshot lines for tests; every value here is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petledger.schema import FACT_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA

FILE_A = "animals_snapshot_20240301_080000.csv"
FILE_B = "animals_snapshot_20240302_080000.csv"
FILE_C = "animals_snapshot_20240302_170000.csv"
FILE_D = "animals_snapshot_20240228_090000.csv"


def pet(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def raw_line(file, line_no, n, age="1", status="Available", arrived="2024-01-10", adopted=None,
             type_="Dog", breed="Beagle", shelter="North", city="Alton", state="WA", date="2024-03-01"):
    return (file, line_no, pet(n) if isinstance(n, int) else n, f"Pet_{n}", age, "Male", "Small", status,
            arrived, adopted, type_, breed, shelter, city, state, date)


def dirty_file_a() -> list[tuple]:
    """Seven dirty lines of one file: each repair rule fires twice."""
    return [
        raw_line(FILE_A, 1, 1, "3", "Available", "2024-01-10", None, "Dog", "Beagle", "North", "Alton"),
        raw_line(FILE_A, 2, 2, "5", " pending ", "2024-01-11", "2024-02-01", "dog", " Beagle ", "North", "Alton"),
        raw_line(FILE_A, 3, 3, "2.0", "ADOPTED", "2024-01-12", None, "CAT", "Mixed", "North", "Brill"),
        raw_line(FILE_A, 4, 4, "old", "adopted", "2024-01-13", "junk", "Dog", "Mixed", "South", None),
        raw_line(FILE_A, 5, 5, "0", "Available", "2024-02-30", "junk", "guinea-pig", "Teddy", "South", None),
        raw_line(FILE_A, 6, 6, "15", "on_hold", "2024-01-15", None, "Dog", "beagle", "North", "Alton"),
        raw_line(FILE_A, 7, 7, "1", "Available", "2024-01-16", "2024-05-01", "Cat", "Mixed", "South", None),
    ]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def empty_fact(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)


def empty_dim(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA).drop("load_seq")

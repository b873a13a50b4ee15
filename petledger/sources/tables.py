"""Reading the snapshot and warehouse tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Reads are lazy; the jobs select
only the columns they use, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.operators.joins import estimated_bytes
from petledger.schema import FACT_COLUMNS, LINE_KEY, RAW_COLUMNS

SNAPSHOT_ROWS = "snapshot_rows"
EXPORT_FILES = "export_files"
LOADED_SNAPSHOTS = "loaded_snapshots"
STORED_ANIMALS = "stored_animals"
STORED_PET_TYPES = "stored_pet_types"
STORED_BREEDS = "stored_breeds"
STORED_SHELTERS = "stored_shelters"


# Largest table, in bytes of its files, that is shuffled to read it on more cores.
SPREAD_MAX_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a small ``df`` on ``keys`` when its scan has fewer splits than the cluster has cores.

    A small table stored as one row group is read by a single task; spreading
    it lets the narrow cleaning work run on every core. A large table is
    returned unchanged: its files may pack into a few splits less than there
    are cores, which costs less than shuffling every row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) > SPREAD_MAX_BYTES or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshot lines: file name, line number and the 14 text fields."""
    return spread(read_table(spark, folder, SNAPSHOT_ROWS).select(*LINE_KEY, *RAW_COLUMNS), LINE_KEY)


def loaded_snapshots(spark: SparkSession, folder: str, missing_ok: bool = False) -> DataFrame:
    """The load ledger: file, snapshot date and load time (UTC instant); with ``missing_ok``, empty if there is none."""
    try:
        ledger = read_table(spark, folder, LOADED_SNAPSHOTS)
    except AnalysisException as error:
        if not missing_ok or error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = spark.createDataFrame([], "snapshot_file string, snapshot_date date, loaded_at timestamp")
    return ledger.select(
        "snapshot_file", "snapshot_date", F.col("loaded_at").cast("timestamp").alias("loaded_at")
    )


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV exports as they were delivered: file name and content."""
    return spread(read_table(spark, folder, EXPORT_FILES).select("file_name", "content"), ["file_name"])


def stored_animals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_ANIMALS).select(*FACT_COLUMNS)


def stored_pet_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_PET_TYPES).select("type", "type_id")


def stored_breeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_BREEDS).select("breed", "breed_id", "type_id")


def stored_shelters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_SHELTERS).select("shelter_name", "city", "state", "shelter_id")

"""Column lists and schemas shared by every stage."""

from pyspark.sql import types as T

# The 14 text columns every raw snapshot must carry, in export order.
RAW_COLUMNS = [
    "pet_id", "name", "age", "gender", "size", "status", "date_arrived",
    "adopted_date", "type", "breed", "shelter_name", "city", "state",
    "snapshot_date",
]

# Lineage columns that identify one line of one snapshot file.
LINE_KEY = ["snapshot_file", "line_no"]

# Columns whose outer white space is stripped during cleaning.
STRIPPED_COLUMNS = ["pet_id", "status", "type", "breed", "shelter_name", "city", "state"]

# Columns that are title-cased after stripping.
TITLED_COLUMNS = ["status", "type"]

DATE_COLUMNS = ["date_arrived", "adopted_date", "snapshot_date"]

# The animal fact, in stored column order.
FACT_COLUMNS = [
    "pet_id", "name", "age", "gender", "size", "status", "date_arrived",
    "adopted_date", "type_id", "breed_id", "shelter_id", "snapshot_date",
    "snapshot_file",
]

SHELTER_KEY = ["shelter_name", "city", "state"]

RAW_SCHEMA = T.StructType(
    [T.StructField("snapshot_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

CLEAN_SCHEMA = T.StructType(
    [T.StructField("snapshot_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(
            c,
            T.IntegerType() if c == "age" else T.DateType() if c in DATE_COLUMNS else T.StringType(),
        )
        for c in RAW_COLUMNS
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType() if c == "age" else T.DateType() if c in DATE_COLUMNS else T.StringType(),
        )
        for c in FACT_COLUMNS
    ]
)

# Cleaned lines by day, with the names themselves: a history outlives changes of the dimensions.
HISTORY_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields[2:], *CLEAN_SCHEMA.fields[:2]])

PET_TYPES_SCHEMA = T.StructType([T.StructField("type", T.StringType()), T.StructField("type_id", T.StringType())])
BREEDS_SCHEMA = T.StructType(
    [T.StructField("breed", T.StringType()), T.StructField("breed_id", T.StringType()), T.StructField("type_id", T.StringType())]
)
SHELTERS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["shelter_name", "city", "state", "shelter_id"]]
)
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_file", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("load_seq", T.LongType()),
    ]
)
# What became of each delivered file: ignored, known, refused or loaded.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("lines", T.LongType()),
    ]
)

"""Cleaning of raw snapshot lines and the two adoption repair rules.

Cleaning steps are narrow column expressions: they never shuffle, so they run
inside the scan's stage and pipeline into whatever consumes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petledger.functions import UUID_PATTERN, parse_date, parse_int, strip_ws, title_case
from petledger.operators.joins import keep_matching, materialize
from petledger.schema import DATE_COLUMNS, LINE_KEY, RAW_COLUMNS, STRIPPED_COLUMNS, TITLED_COLUMNS

ADOPTED = "Adopted"


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (snapshot_file, line_no): files delivered twice count once.

    Rows equal in file and line are copies. A bit for each line number, 64 to a
    mask, tells which files hold a line more than once; only their rows are
    shuffled to drop the copies, and all others stay where they were read.
    """
    line = F.col("line_no")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), line.bitwiseAND(F.lit(63)).cast("int"))
    marks = raw.groupBy("snapshot_file", F.shiftright(line, 6)).agg(F.count(F.lit(1)).alias("_rows"), F.bit_count(F.bit_or(bit)).alias("_lines"))
    repeated = F.broadcast(marks.where(F.col("_rows") > F.coalesce("_lines", F.lit(0))).select(F.col("snapshot_file").alias("_repeated")).distinct())
    in_repeated = F.col("snapshot_file").eqNullSafe(F.col("_repeated"))
    return raw.join(repeated, in_repeated, "left_anti").unionByName(raw.join(repeated, in_repeated, "left_semi").distinct())


def strip_text(raw: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from the seven key and category columns."""
    return raw.withColumns({c: strip_ws(F.col(c)) for c in STRIPPED_COLUMNS})


def title_text(raw: DataFrame) -> DataFrame:
    """Strip, then title-case status and type ('DOG', ' dog' -> 'Dog')."""
    return raw.withColumns({c: title_case(strip_ws(F.col(c))) for c in TITLED_COLUMNS})


def parse_values(raw: DataFrame) -> DataFrame:
    """Parse the three dates and the age; unparseable text becomes null."""
    cols = {c: parse_date(F.col(c)) for c in DATE_COLUMNS}
    cols["age"] = parse_int(F.col("age"))
    return raw.withColumns(cols)


def normalize(raw: DataFrame) -> DataFrame:
    """Strip and title-case text and parse values, before any repair rule."""
    stripped = {c: strip_ws(F.col(c)) for c in STRIPPED_COLUMNS}
    for c in TITLED_COLUMNS:
        stripped[c] = title_case(stripped[c])
    stripped.update({c: parse_date(F.col(c)) for c in DATE_COLUMNS})
    stripped["age"] = parse_int(F.col("age"))
    return raw.withColumns(stripped)


def unreadable_values(raw: DataFrame) -> DataFrame:
    """(snapshot_file, line_no, column_name, raw_value): every date and age whose text is present but parses to null.

    Only the unreadable values are shuffled to drop lines delivered twice.
    """
    parsed = {c: parse_date(F.col(c)) for c in DATE_COLUMNS} | {"age": parse_int(F.col("age"))}
    values = F.array(
        *[
            F.when(F.col(c).isNotNull() & value.isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
            for c, value in parsed.items()
        ]
    )
    return raw.select(*LINE_KEY, F.inline(F.array_compact(values))).distinct()


def rule1_fires(status: Column, adopted_date: Column) -> Column:
    """Rule 1 fires when an adoption date is present and status is not 'Adopted' (or null)."""
    return adopted_date.isNotNull() & ~status.eqNullSafe(F.lit(ADOPTED))


def rule2_fires(status: Column, adopted_date: Column) -> Column:
    """Rule 2 fires when status is 'Adopted' but the adoption date is missing."""
    return status.eqNullSafe(F.lit(ADOPTED)) & adopted_date.isNull()


def repair_status(normalized: DataFrame, flag: str | None = None) -> DataFrame:
    """Rule 1: a line with an adoption date gets status 'Adopted'."""
    fired = rule1_fires(F.col("status"), F.col("adopted_date"))
    out = normalized.withColumns(
        {"status": F.when(F.col("adopted_date").isNotNull(), F.lit(ADOPTED)).otherwise(F.col("status"))}
        | ({flag: fired} if flag else {})
    )
    return out


def fill_adopted_date(repaired: DataFrame, flag: str | None = None) -> DataFrame:
    """Rule 2: an 'Adopted' line without an adoption date takes its snapshot date."""
    fired = rule2_fires(F.col("status"), F.col("adopted_date"))
    return repaired.withColumns(
        {
            "adopted_date": F.when(fired, F.col("snapshot_date")).otherwise(F.col("adopted_date"))
        }
        | ({flag: fired} if flag else {})
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Normalise every line, then apply rule 1 and rule 2; no line is dropped.

    name, gender and size pass unchanged; nulls stay null.
    """
    cleaned = fill_adopted_date(repair_status(normalize(raw)))
    return cleaned.select(*LINE_KEY, *RAW_COLUMNS)


def with_repair_flags(raw: DataFrame) -> DataFrame:
    """Clean lines plus rule1_fired / rule2_fired, each taken before its own repair."""
    flagged = fill_adopted_date(repair_status(normalize(raw), "rule1_fired"), "rule2_fired")
    return flagged.select(*LINE_KEY, *RAW_COLUMNS, "rule1_fired", "rule2_fired")


def repair_counts(raw: DataFrame) -> DataFrame:
    """Per snapshot file: distinct lines and how often each repair rule fires.

    Copies of a line carry identical flags, so only the line key and two
    booleans are shuffled to deduplicate, never the long text columns.
    """
    flags = with_repair_flags(raw).select(*LINE_KEY, "rule1_fired", "rule2_fired")
    per_line = flags.groupBy(*LINE_KEY).agg(
        F.max("rule1_fired").alias("rule1_fired"), F.max("rule2_fired").alias("rule2_fired")
    )
    return per_line.groupBy("snapshot_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("rule1_fired").alias("rule1_fixes"),
        F.count_if("rule2_fired").alias("rule2_fills"),
    )


#: What two lines must share to describe the same animal.
DESCRIPTION = ["name", "type", "breed", "shelter_name", "date_arrived"]


def find_pet_ids(raw: DataFrame) -> DataFrame:
    """(snapshot_file, line_no, pet_id, candidates, found_id) for every distinct line whose id is missing or malformed.

    ``candidates`` counts the well-formed ids on lines that share the
    description, all of it present; ``found_id`` is that id if there is just
    one, so nothing is guessed. The lines to repair are written first. Hashes
    of their descriptions, small enough to send everywhere, pick the other
    lines that can matter, and only those are shuffled and compared in full.
    """
    good = F.coalesce(strip_ws(F.col("pet_id")).rlike(UUID_PATTERN), F.lit(False))
    bad = materialize(clean_lines(raw.where(~good).distinct()).select(*LINE_KEY, "pet_id", *DESCRIPTION), "lines-to-repair")
    described = F.xxhash64(*DESCRIPTION).alias("_described")
    others = clean_lines(raw.where(good)).select("pet_id", *DESCRIPTION, described)
    near = keep_matching(others, bad.dropna(subset=DESCRIPTION).select(described).distinct(), ["_described"])
    known = near.select("pet_id", *DESCRIPTION).distinct().groupBy(*DESCRIPTION).agg(F.count(F.lit(1)).alias("candidates"), F.min("pet_id").alias("_id"))
    return bad.join(known, DESCRIPTION, "left").select(
        *LINE_KEY, "pet_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("candidates") == 1, F.col("_id")).alias("found_id")
    )

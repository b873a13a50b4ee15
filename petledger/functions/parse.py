"""Tolerant parsing of the raw text dates and ages: bad values become null.

A plain cast raises under ANSI mode and a bare ``try_cast`` is too lenient
(it accepts '2024' as a date and '5d' as a number), so each value is first
matched against its exact layout and only then converted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by 'T' or one space and a valid HH:mm:ss.
DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Optional minus, decimal digits, optionally a point and one or more zeros.
WHOLE_NUMBER_LAYOUT = r"^-?[0-9]+(\.0+)?\z"


def parse_date(c: Column) -> Column:
    """Parse ISO date or date-time text to a date, dropping the time; else null.

    Impossible days such as 2024-02-30 give null. In this layout a cast reads
    the same days as a date pattern, many times faster.
    """
    return F.when(c.rlike(DATE_LAYOUT), F.substring(c, 1, 10).try_cast("date"))


def parse_int(c: Column) -> Column:
    """Parse whole-number text ('2', '2.0', '-1') to INT; fractions, words and overflow give null."""
    return F.when(c.rlike(WHOLE_NUMBER_LAYOUT), F.substring_index(c, ".", 1).try_cast("int"))


def parse_date_sql(expr: str) -> str:
    """DuckDB twin of parse_date."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{DATE_LAYOUT}') "
        f"THEN CAST(try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def parse_int_sql(expr: str) -> str:
    """DuckDB twin of parse_int."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{WHOLE_NUMBER_LAYOUT}') "
        f"THEN TRY_CAST(regexp_extract({expr}, '^(-?[0-9]+)', 1) AS INTEGER) END"
    )

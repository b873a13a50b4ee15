"""Text normalisation that matches Python's str.strip() and str.title() rules on Spark.

Spark's one-argument ``trim`` removes only ASCII spaces and ``initcap`` splits
words on spaces alone, so both are rebuilt from built-in functions that run in
whole-stage generated code; no Python UDF or lambda is involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as code points: tab, line
# feed, vertical tab, form feed, carriage return, the four separators
# 0x1C-0x1F, space, next line 0x85, no-break space 0xA0, ogham space 0x1680,
# en quad to hair space 0x2000-0x200A, line separator 0x2028, paragraph
# separator 0x2029, narrow no-break space 0x202F, medium mathematical space
# 0x205F and ideographic space 0x3000. Zero-width characters are not included.
WHITESPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Maximal runs of letters, or of anything else (used by the DuckDB twin).
LETTER_RUNS = r"\p{L}+|\P{L}+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``btrim`` with an explicit character set runs in generated code, unlike a
    regex. It is still slow, so texts that begin and end with a visible ASCII
    character, as most do, skip it.
    """
    last = F.right(c, F.lit(1))
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE_CHARS)))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Digits, spaces, hyphens and underscores separate runs, as in Python's
    ``str.title()``: 'on_hold' -> 'On_Hold', 'guinea-pig' -> 'Guinea-Pig'.
    ``initcap`` starts a word only after a space, so a space is inserted after
    every non-letter, ``initcap`` applied, and exactly those spaces removed
    again (each directly follows its non-letter, so a left-to-right match
    pairs them). Text of letters alone needs none of that. Everything stays in
    generated code; no lambda is evaluated.
    """
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    return F.when(c.rlike(r"\P{L}"), F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")).otherwise(F.initcap(c))


def strip_ws_sql(expr: str) -> str:
    """DuckDB twin of strip_ws."""
    chars = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)
    return f"trim({expr}, {chars})"


def title_case_sql(expr: str) -> str:
    """DuckDB twin of title_case."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({expr}, '{LETTER_RUNS}'), "
        f"lambda r: upper(r[1]) || lower(r[2:])), '') END"
    )

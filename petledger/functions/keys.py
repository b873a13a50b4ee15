"""Deterministic surrogate ids for dimension natural keys.

An id is the md5 digest of the dimension name and an unambiguous encoding of
each key part, laid out as 8-4-4-4-12 lower-case hex. The id depends only on
the dimension and the key tuple, so reruns, reloads, recomputed partitions and
separate clusters all agree without a lookup table or a shuffle.
Each part is encoded as '<utf-8 byte length>:<text>', and null as '~', so a
null never collides with empty text and moving a null changes the id.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID text: 36 characters of hex groups 8-4-4-4-12, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _encode(part: Column) -> Column:
    return F.when(part.isNull(), F.lit("~")).otherwise(
        F.concat(F.octet_length(part).cast("string"), F.lit(":"), part)
    )


def surrogate_id(dimension: str, *parts: Column) -> Column:
    """UUID-shaped id of a natural key tuple within one dimension."""
    digest = F.md5(F.concat_ws("|", F.lit(dimension), *[_encode(p) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def surrogate_id_sql(dimension: str, *parts: str) -> str:
    """DuckDB twin of surrogate_id."""
    enc = [f"CASE WHEN {p} IS NULL THEN '~' ELSE CAST(strlen({p}) AS VARCHAR) || ':' || {p} END" for p in parts]
    digest = f"md5(concat_ws('|', '{dimension}', {', '.join(enc)}))"
    return (
        f"(substr({digest}, 1, 8) || '-' || substr({digest}, 9, 4) || '-' || substr({digest}, 13, 4)"
        f" || '-' || substr({digest}, 17, 4) || '-' || substr({digest}, 21, 12))"
    )

"""Column-level functions: text normalisation, tolerant parsing and stable keys.

Each Spark function has a DuckDB twin (``*_sql``) used by the reference SQL
that tests compare the Spark jobs against.
"""

from petledger.functions.keys import UUID_PATTERN, surrogate_id
from petledger.functions.parse import parse_date, parse_int
from petledger.functions.text import strip_ws, title_case

__all__ = ["UUID_PATTERN", "parse_date", "parse_int", "strip_ws", "surrogate_id", "title_case"]

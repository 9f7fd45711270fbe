"""Text helpers: missing-value tokens and Unicode-aware stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 field values that a CSV reader of the catalogue treats as missing (exact, case-sensitive).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Whitespace as Python's str.strip() sees it: Unicode White_Space plus the four separators \x1c-\x1f.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
EDGE_WHITESPACE = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"
WHITESPACE_RUN = r"(?U:" + WHITESPACE_CLASS + r")+"


def strip(c: Column) -> Column:
    """Remove Unicode whitespace from both ends (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def null_if_missing(c: Column, tokens: list[str] | None = None) -> Column:
    """NULL when the whole field equals a missing-value token; other values unchanged."""
    return F.when(~c.isin(tokens if tokens is not None else MISSING_TOKENS), c)


def is_missing_token(c: Column, tokens: list[str] | None = None) -> Column:
    """True when a non-NULL field equals a missing-value token."""
    return F.coalesce(c.isin(tokens if tokens is not None else MISSING_TOKENS), F.lit(False))

"""Whole numbers stored as text (``54`` or ``54.0``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_WHOLE = "is not a whole number"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def whole_number(c: Column) -> Column:
    """BIGINT when the text is a whole number in range, else NULL."""
    exact = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(38,18)"))
    # Decimals keep 18 places, so the text itself tells whether a digit other than 0 stands after the point: the
    # exponent moves the point past the last such digit, or there is none.
    places = F.length(F.regexp_extract(c, r"\.(\d*?)0*(?:[eE]|\z)", 1))
    trailing = F.length(F.regexp_extract(c, r"^[+-]?\d*?(0*)\.?0*(?:[eE]|\z)", 1))
    exponent = F.coalesce(F.regexp_extract(c, r"[eE]([+-]?\d+)\z", 1).try_cast("int"), F.lit(0))
    whole = c.rlike(r"^[+-]?[0.]+(?:[eE]|\z)") | F.when(places > 0, exponent >= places).otherwise(exponent >= -trailing)
    return F.when(whole, exact.try_cast("bigint"))


def is_not_whole(c: Column) -> Column:
    """True for a present value that is not a whole number within BIGINT."""
    return c.isNotNull() & whole_number(c).isNull()


def whole_number_or_fail(c: Column, column_name: str = "achievements") -> Column:
    """Like ``whole_number`` but fails the running job on a value that would lose data."""
    message = F.concat(F.lit(f"{column_name} {NOT_WHOLE}: "), c)
    return F.when(is_not_whole(c), F.raise_error(message)).otherwise(whole_number(c))

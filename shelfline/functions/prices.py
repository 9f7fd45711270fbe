"""Price parsing: dollar amounts and free labels become doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import strip

# Lower-cased labels that mean a price of zero.
FREE_LABELS = ["free", "free to play", "play for free!"]

# A decimal or exponent number, or inf/infinity/nan, with an optional sign (ASCII digits only).
NUMBER = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\z"
DIGIT_UNDERSCORE = r"(?<=\d)_(?=\d)"


def _price_parts(c: Column, free_labels: list[str]) -> tuple[Column, Column, Column, Column]:
    text = strip(c)
    is_free_label = F.lower(text).isin(free_labels)
    is_dollar = text.startswith("$") & ~is_free_label
    amount = F.regexp_replace(strip(F.translate(F.substring(text, 2, 1 << 30), ",", "")),
                              DIGIT_UNDERSCORE, "")
    is_number = amount.rlike(NUMBER)
    return text, is_free_label, is_dollar, (amount, is_number)


def parse_price(c: Column, free_labels: list[str] | None = None) -> Column:
    """Free label → 0.0; ``$`` amount → its value; anything else (and NaN) → NULL."""
    _, is_free_label, is_dollar, (amount, is_number) = _price_parts(c, free_labels or FREE_LABELS)
    value = amount.try_cast("double")
    return (F.when(is_free_label, F.lit(0.0))
            .when(is_dollar & is_number, F.nanvl(value, F.lit(None).cast("double"))))


def is_price_reject(c: Column, free_labels: list[str] | None = None) -> Column:
    """True when a present value starts with ``$`` (after stripping) but is not a number."""
    _, _, is_dollar, (_, is_number) = _price_parts(c, free_labels or FREE_LABELS)
    return F.coalesce(is_dollar & ~is_number, F.lit(False))


def is_free(price: Column) -> Column:
    """True when the parsed price equals zero (including -0.0); never NULL."""
    return price.eqNullSafe(F.lit(0.0))

"""Comma-separated list columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import strip

LIST_COLUMNS = ["popular_tags", "game_details", "languages", "genre"]


def split_list(c: Column) -> Column:
    """Split at every comma, strip each item and drop empty ones; NULL gives an empty array."""
    items = F.transform(F.split(F.coalesce(c, F.lit("")), ","), strip)
    return F.filter(items, lambda x: x != "")

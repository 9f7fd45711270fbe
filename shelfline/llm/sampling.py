"""Bounded training samples that come out the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(*columns: str) -> Column:
    """A number from 0 to 1 by hash of the columns: rows below a share make up about that share of all.

    Equal rows draw the same number, so take distinct rows of a sample whose rows may repeat.
    """
    return F.xxhash64(*columns) / F.lit(2.0**64) + 0.5

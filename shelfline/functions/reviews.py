"""Review sentences: summary, review count and positive percentage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.text import WHITESPACE_CLASS, strip

# "Very Positive,(1,234),- 91% of ..." : summary, count with commas, first digit run before '%'.
SCORED = r"^([^,]+),\((,*\d[\d,]*)\)[^\n]*?(\d+)%"
# "7 user reviews,- Need more ..." : a small review count without a score.
SPARSE = r"^(\d+) user reviews?,-(?U:" + WHITESPACE_CLASS + r")*Need more"
SPARSE_SUMMARY = "Insufficient reviews"

REVIEW_STRUCT = "struct<summary:string,count:bigint,positive_pct:bigint>"


def parse_review(c: Column) -> Column:
    """Struct (summary, count, positive_pct); three NULLs when missing or unmatched."""
    text = strip(c)
    scored = F.struct(
        strip(F.regexp_extract(text, SCORED, 1)).alias("summary"),
        F.regexp_replace(F.regexp_extract(text, SCORED, 2), ",", "").try_cast("bigint").alias("count"),
        F.regexp_extract(text, SCORED, 3).try_cast("bigint").alias("positive_pct"),
    )
    sparse = F.struct(
        F.lit(SPARSE_SUMMARY).alias("summary"),
        F.regexp_extract(text, SPARSE, 1).try_cast("bigint").alias("count"),
        F.lit(None).cast("bigint").alias("positive_pct"),
    )
    empty = F.lit(None).cast(REVIEW_STRUCT)
    return F.when(text.rlike(SCORED), scored).when(text.rlike(SPARSE), sparse).otherwise(empty)


def is_scored(c: Column) -> Column:
    return F.coalesce(strip(c).rlike(SCORED), F.lit(False))


def is_sparse(c: Column) -> Column:
    return F.coalesce(~strip(c).rlike(SCORED) & strip(c).rlike(SPARSE), F.lit(False))


def is_review_reject(c: Column) -> Column:
    """True for a present text that fits neither review pattern."""
    text = strip(c)
    return c.isNotNull() & ~text.rlike(SCORED) & ~text.rlike(SPARSE)

"""Listing keys derived from store URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First "/app|bundle|sub/<digits>" in the URL: listing kind and numeric id.
LISTING_PATH = r"/(app|bundle|sub)/([0-9]+)"


def listing_id(url: Column) -> Column:
    """Numeric id of the listing, NULL without a match or beyond BIGINT."""
    return F.when(url.rlike(LISTING_PATH), F.regexp_extract(url, LISTING_PATH, 2).try_cast("bigint"))


def listing_kind(url: Column) -> Column:
    """``app``, ``bundle`` or ``sub``; NULL whenever the id is NULL."""
    return F.when(listing_id(url).isNotNull(), F.regexp_extract(url, LISTING_PATH, 1))

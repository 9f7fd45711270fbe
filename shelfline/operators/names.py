"""Name matching: listings whose names differ only in case, Unicode form, spacing or punctuation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.operators.analytics import is_discounted
from shelfline.operators.listings import KEY


@F.pandas_udf(StringType())
def nfkc_casefold(names: pd.Series) -> pd.Series:
    """Unicode NFKC normal form, then full case folding (Spark has neither built in)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold())


def normalized_name(col):
    """NFKC + case folding, then only Unicode letters and digits kept."""
    return F.regexp_replace(nfkc_casefold(col), r"[^\p{L}\p{Nd}]", "")


def duplicate_name_pairs(latest: DataFrame) -> DataFrame:
    """Unordered pairs of different listing keys with equal normalised names.

    A self equi-join on the normalised name; adaptive execution splits a name shared by very many
    listings across tasks (skew-join handling) instead of building its pairs in one task.
    """
    named = (latest.where(F.col("name").isNotNull())
             .select(*KEY, normalized_name(F.col("name")).alias("norm_name"))
             .where(F.col("norm_name") != "").distinct())
    a = named.select(F.col("listing_kind").alias("kind_a"), F.col("listing_id").alias("id_a"), "norm_name")
    b = named.select(F.col("listing_kind").alias("kind_b"), F.col("listing_id").alias("id_b"), "norm_name")
    before = (F.col("kind_a") < F.col("kind_b")) | ((F.col("kind_a") == F.col("kind_b")) & (F.col("id_a") < F.col("id_b")))
    return a.join(b, "norm_name").where(before).select("kind_a", "id_a", "kind_b", "id_b", "norm_name")


def _lowest_prices(latest: DataFrame, store: str) -> DataFrame:
    """Per listing kind and normalised name, one store's listings with a usable price and the lowest of these."""
    sale = is_discounted() & (F.col("discount_price") >= 0)
    price = F.when(sale, F.col("discount_price")).otherwise(F.col("original_price"))
    priced = latest.withColumn("price", price).where((F.col("price") >= 0) & (F.col("price") < float("inf")))
    return (priced.where(F.col("name").isNotNull()).select("listing_kind", "price", normalized_name(F.col("name")).alias("norm_name"))
            .where(F.col("norm_name") != "").groupBy("listing_kind", "norm_name")
            .agg(F.count(F.lit(1)).alias(f"{store}_listings"), F.min("price").alias(f"{store}_price")))


def compare_store_prices(store: DataFrame, market: DataFrame) -> DataFrame:
    """The games that both current catalogues price, matched by kind and normalised name, and where each is cheaper.

    Each store is reduced to one row per game before the join, so names shared by many listings make no pairs.
    """
    a, b = F.col("store_price"), F.col("market_price")
    cheaper = F.when(a < b, "store").when(b < a, "market").otherwise("same")
    return (_lowest_prices(store, "store").join(_lowest_prices(market, "market"), ["listing_kind", "norm_name"])
            .select("listing_kind", "norm_name", "store_listings", "market_listings", a, b, cheaper.alias("cheaper")))

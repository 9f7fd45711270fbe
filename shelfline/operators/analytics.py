"""Reports over the current catalogue (one row per listing key) and over the raw records.

All of them are aggregations with map-side partial aggregation, so a popular genre or tag adds
one partial row per map task to the shuffle, not one row per listing. Shares divide by a scalar
subquery instead of a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.listings import KEY, with_listing_key

# Upper bounds of the price bands, in dollars.
PRICE_EDGES = [5, 10, 20, 40, 60]
# Salt buckets for per-group top-k: each group is ranked in this many independent slices first.
TOP_K_SLICES = 64


def _per_item(latest: DataFrame, column: str, alias: str) -> DataFrame:
    """One row per listing and distinct item of an array column."""
    return latest.select("*", F.explode(F.array_distinct(F.col(column))).alias(alias))


def _avg_non_null(c: str) -> Column:
    return F.avg(F.col(c))


def genre_counts(latest: DataFrame) -> DataFrame:
    return (_per_item(latest, "genre", "genre_item").groupBy("genre_item")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if(F.col("is_free")).alias("free_listings"),
                 _avg_non_null("all_review_positive_pct").alias("avg_positive_pct"))
            .withColumnRenamed("genre_item", "genre"))


def tag_counts(latest: DataFrame) -> DataFrame:
    """Listings and occurrences per tag, with a dense rank by listings."""
    per_tag = latest.select(F.col("popular_tags").alias("tags"),
                            F.explode(F.array_distinct("popular_tags")).alias("tag"))
    occurrences = F.size(F.filter("tags", lambda x: x == F.col("tag")))
    counts = per_tag.groupBy("tag").agg(F.count(F.lit(1)).alias("listings"),
                                        F.sum(occurrences).cast("bigint").alias("occurrences"))
    # One row per distinct tag: the ranking window runs over the tag vocabulary, not the listings.
    return counts.withColumn("rank", F.dense_rank().over(Window.orderBy(F.desc("listings"))).cast("int"))


def tag_pairs(tags: Column) -> Column:
    """All unordered pairs of distinct items of an array, smaller item first (empty below two items)."""
    items = F.array_sort(F.array_distinct(tags))
    n = F.size(items)
    firsts = F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(
        firsts,
        lambda i: F.transform(F.slice(items, i + 1, n), lambda b: F.struct(
            F.element_at(items, i).alias("tag_a"), b.alias("tag_b")))))


def tag_pair_counts(latest: DataFrame) -> DataFrame:
    pairs = latest.select(F.explode(tag_pairs(F.col("popular_tags"))).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("listings"))


def language_coverage(latest: DataFrame) -> DataFrame:
    total = latest.select(F.count(F.lit(1))).scalar()
    return (_per_item(latest, "languages", "language").groupBy("language")
            .agg(F.count(F.lit(1)).alias("listings"))
            .withColumn("share", F.col("listings") / total))


def developer_summary(latest: DataFrame) -> DataFrame:
    paid = F.col("original_price").isNotNull() & (F.col("original_price") > 0)
    return (latest.where(F.col("developer").isNotNull()).groupBy("developer")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if(paid).alias("paid_listings"),
                 F.avg(F.when(paid, F.col("original_price"))).alias("avg_price"),
                 _avg_non_null("all_review_positive_pct").alias("avg_positive_pct"),
                 F.coalesce(F.sum("all_review_count"), F.lit(0)).cast("bigint").alias("total_reviews")))


def publisher_summary(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("publisher").isNotNull()).groupBy("publisher")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if(F.col("is_free")).alias("free_listings"),
                 F.coalesce(F.sum("all_review_count"), F.lit(0)).cast("bigint").alias("total_reviews"),
                 F.count_distinct("developer").alias("developers")))


def release_year_counts(latest: DataFrame) -> DataFrame:
    return (latest.where(F.col("release_date").isNotNull())
            .groupBy(F.year("release_date").alias("release_year"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if(F.col("is_free")).alias("free_listings"),
                 F.avg("original_price").alias("avg_price")))


def kind_breakdown(latest: DataFrame) -> DataFrame:
    return (latest.groupBy("listing_kind", "types")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if(F.col("is_free")).alias("free_listings"),
                 F.count_if(F.col("original_price").isNotNull()).alias("priced_listings")))


def is_discounted() -> Column:
    """True when both prices are finite and the discount price is below a positive original price."""
    o, d = F.col("original_price"), F.col("discount_price")
    finite = ~F.isnan(o) & ~F.isnan(d) & (F.abs(o) < F.lit(float("inf"))) & (F.abs(d) < F.lit(float("inf")))
    return F.coalesce(finite & (o > 0) & (d < o), F.lit(False))


def discount_pct() -> Column:
    """The discount in percent, NULL without one."""
    return F.when(is_discounted(), F.lit(100.0) * (F.lit(1.0) - F.col("discount_price") / F.col("original_price")))


def discount_depth(latest: DataFrame) -> DataFrame:
    return (latest.where(is_discounted())
            .select(*KEY, "original_price", "discount_price", discount_pct().alias("discount_pct")))


def price_band(price: Column, free: Column, edges: list[float] | None = None) -> Column:
    """Band label: 'free', 'unknown', '<e0', 'e0-e1', ..., 'eN+'."""
    edges = edges or PRICE_EDGES
    fmt = lambda e: str(int(e)) if float(e).is_integer() else str(e)
    band = F.when(price < edges[0], F.lit(f"<{fmt(edges[0])}"))
    for lo, hi in zip(edges, edges[1:]):
        band = band.when(price < hi, F.lit(f"{fmt(lo)}-{fmt(hi)}"))
    band = band.otherwise(F.lit(f"{fmt(edges[-1])}+"))
    return F.when(free, F.lit("free")).when(price.isNull(), F.lit("unknown")).otherwise(band)


def price_bands(latest: DataFrame, edges: list[float] | None = None) -> DataFrame:
    return (latest.groupBy(price_band(F.col("original_price"), F.col("is_free"), edges).alias("band"))
            .agg(F.count(F.lit(1)).alias("listings")))


def review_summary_distribution(latest: DataFrame) -> DataFrame:
    pct = F.col("all_review_positive_pct")
    return (latest.where(F.col("all_review_summary").isNotNull())
            .groupBy(F.col("all_review_summary").alias("summary"))
            .agg(F.count(F.lit(1)).alias("listings"), F.min(pct).alias("min_pct"),
                 F.max(pct).alias("max_pct"), F.avg(pct).alias("avg_pct"),
                 F.sum("all_review_count").cast("bigint").alias("total_reviews")))


def mature_content_share(latest: DataFrame) -> DataFrame:
    return (_per_item(latest, "genre", "genre_item").groupBy(F.col("genre_item").alias("genre"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if(F.col("mature_content") != "").alias("with_note"))
            .withColumn("share", F.col("with_note") / F.col("listings")))


def top_reviewed_listings(latest: DataFrame, k: int = 100) -> DataFrame:
    """The k most-reviewed listings (a distributed top-k: each task keeps its own k first)."""
    top = (latest.where(F.col("all_review_count").isNotNull())
           .select(*KEY, "name", "all_review_count", "all_review_positive_pct")
           .orderBy(F.desc("all_review_count"), F.asc("listing_kind"), F.asc("listing_id"))
           .limit(k))
    order = Window.orderBy(F.desc("all_review_count"), F.asc("listing_kind"), F.asc("listing_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *top.columns)


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    slices: int = TOP_K_SLICES) -> DataFrame:
    """Rows ranked 1..k per group, ranking each group in salted slices first.

    A group with a third of all rows is ranked by ``slices`` tasks in parallel; the final window
    per group then sees at most ``k * slices`` rows.
    """
    salt = F.pmod(F.xxhash64(*KEY), F.lit(slices))
    sliced = df.withColumn("_slice", salt)
    first = sliced.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    kept = first.where(F.col("_r") <= k).drop("_r", "_slice")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k)


def top_rated_per_genre(latest: DataFrame, k: int = 10, min_reviews: int = 100) -> DataFrame:
    rated = latest.where(F.col("all_review_positive_pct").isNotNull()
                         & (F.col("all_review_count") >= min_reviews))
    per_genre = _per_item(rated, "genre", "genre_item").select(
        F.col("genre_item").alias("genre"), *KEY, "all_review_positive_pct", "all_review_count")
    order = [F.desc("all_review_positive_pct"), F.desc("all_review_count"),
             F.asc("listing_kind"), F.asc("listing_id")]
    return top_k_per_group(per_genre, "genre", order, k).select(
        "genre", "rank", *KEY, "all_review_positive_pct", "all_review_count")


def duplicate_keys_in_export(records: DataFrame) -> DataFrame:
    """(export, listing) pairs that one export carries on more than one row."""
    keyed = with_listing_key(records.select("export_id", "line_no", "url", "original_price"))
    return (keyed.where(F.col("listing_id").isNotNull())
            .groupBy("export_id", *KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("line_no").alias("n_lines"),
                 F.count_distinct("original_price").alias("n_prices"))
            .where(F.col("n_rows") > 1))


def record_skew_report(records: DataFrame, k: int = 20) -> DataFrame:
    """The k listing keys (NULL key included) holding most raw records, with their share."""
    keyed = with_listing_key(records.select("url"))
    total = records.select(F.count(F.lit(1))).scalar()
    order = [F.desc("n_rows"), F.asc_nulls_last("listing_kind"), F.asc_nulls_last("listing_id")]
    top = (keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *KEY, "n_rows", (F.col("n_rows") / total).alias("share"))

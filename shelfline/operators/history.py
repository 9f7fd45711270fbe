"""Crawl-to-crawl history of listings: observations, price changes, versions and growth.

Order-dependent steps use ``operators.sequences`` so that a listing carried by every export (the
featured listing) is split by crawl date instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.analytics import discount_pct, is_discounted
from shelfline.operators.listings import KEY, counted_exports, latest_rows, with_listing_key
from shelfline.functions.dates import seconds_between
from shelfline.operators.sequences import running_count, running_sum, with_neighbour

CRAWL_ORDER = ["exported_at", "export_id"]
ROW_ORDER = ["exported_at", "line_no", "export_id"]


def crawl_day(column: str = "exported_at"):
    return F.to_date(F.col(column))


def keyed_rows(clean: DataFrame, exports: DataFrame, counted_only: bool = False) -> DataFrame:
    """Clean rows with a listing key and their export's ``exported_at``."""
    source = counted_exports(exports) if counted_only else exports
    timed = clean.join(source.select("export_id", "exported_at"), "export_id")
    return with_listing_key(timed).where(F.col("listing_id").isNotNull())


def observations(clean: DataFrame, exports: DataFrame) -> DataFrame:
    """Per listing key and counted export, the clean row with the greatest ``line_no``."""
    rows = keyed_rows(clean, exports, counted_only=True)
    return latest_rows(rows, keys=[*KEY, "export_id"], recency=["line_no"])


def price_change_events(obs: DataFrame) -> DataFrame:
    """Every change of original_price between consecutive observations of a listing."""
    linked = with_neighbour(obs.select(*KEY, "export_id", "exported_at", "original_price"),
                            KEY, CRAWL_ORDER, ["original_price"], crawl_day())
    old = F.col("prev.original_price")
    return (linked.where(old.isNotNull() & F.col("original_price").isNotNull()
                         & (old != F.col("original_price")))
                  .select(*KEY, "export_id", "exported_at", old.alias("old_price"),
                          F.col("original_price").alias("new_price")))


def free_to_paid_switches(obs: DataFrame) -> DataFrame:
    """Observations whose is_free differs from the previous priced observation of the listing."""
    priced = obs.where(F.col("original_price").isNotNull()).select(*KEY, "export_id", "exported_at", "is_free")
    linked = with_neighbour(priced, KEY, CRAWL_ORDER, ["is_free"], crawl_day())
    return (linked.where(F.col("prev").isNotNull() & (F.col("prev.is_free") != F.col("is_free")))
                  .select(*KEY, "export_id", "exported_at", F.col("is_free").alias("became_free")))


def sale_periods(obs: DataFrame) -> DataFrame:
    """Every unbroken run of discounted observations of a listing; crawls without a price or the listing don't end it.

    ``ended_at`` is the crawl that first showed the listing at full price again, NULL while the sale lasts.
    """
    priced = obs.where(F.col("original_price").isNotNull()).select(
        *KEY, *CRAWL_ORDER, "discount_price", discount_pct().alias("pct"), is_discounted().alias("on_sale"))
    linked = with_neighbour(priced, KEY, CRAWL_ORDER, ["on_sale"], crawl_day())
    linked = with_neighbour(linked, KEY, CRAWL_ORDER, ["exported_at"], crawl_day(), name="next", forward=True)
    sales = (linked.where("on_sale").withColumn("starts", ~F.coalesce("prev.on_sale", F.lit(False))))
    last = F.struct(*CRAWL_ORDER)
    return (running_count(sales, KEY, CRAWL_ORDER, "starts", crawl_day(), "sale_no").groupBy(*KEY, "sale_no")
            .agg(F.min("exported_at").alias("started_at"), F.max("exported_at").alias("last_seen_at"),
                 F.max_by("next.exported_at", last).alias("ended_at"), F.count(F.lit(1)).alias("crawls"),
                 F.min("discount_price").alias("lowest_price"), F.max("pct").alias("deepest_pct")))


def review_growth(obs: DataFrame) -> DataFrame:
    """Growth of all_review_count from a listing's first to its last counted observation."""
    counted = obs.where(F.col("all_review_count").isNotNull())
    order = F.struct(*[F.col(c) for c in CRAWL_ORDER])
    return (counted.groupBy(*KEY)
                   .agg(F.min_by("all_review_count", order).alias("first_count"),
                        F.max_by("all_review_count", order).alias("last_count"),
                        F.count(F.lit(1)).alias("observations"))
                   .where(F.col("observations") >= 2)
                   .select(*KEY, "first_count", "last_count",
                           (F.col("last_count") - F.col("first_count")).alias("growth"), "observations"))


TRACKED = ["original_price", "discount_price", "is_free", "all_review_summary"]


def listing_versions(rows: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """Type-2 history: one row per period in which the tracked values stayed the same.

    ``rows`` are keyed clean rows with ``exported_at``, ``line_no`` and ``export_id``. Besides the
    version columns the result keeps ``start_line_no`` and ``start_export_id`` so that versions can
    be merged again later.
    """
    tracked = tracked or TRACKED
    base = rows.select(*KEY, *ROW_ORDER, *tracked)
    linked = with_neighbour(base, KEY, ROW_ORDER, tracked, crawl_day())
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    starts = (linked.withColumn("_start", F.col("prev").isNull() | ~same)
                    .where("_start").drop("prev"))
    numbered = running_count(starts, KEY, ROW_ORDER, "_start", crawl_day(), "version_no")
    closed = with_neighbour(numbered, KEY, ROW_ORDER, ["exported_at"], crawl_day(),
                            name="next", forward=True)
    return closed.select(
        *KEY, "version_no",
        F.col("exported_at").alias("valid_from"),
        F.col("next.exported_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        *tracked,
        F.col("line_no").alias("start_line_no"), F.col("export_id").alias("start_export_id"))


def catalog_growth(clean: DataFrame, exports: DataFrame) -> DataFrame:
    """Per counted export in crawl order: listings, new listings and listings gone since the last."""
    counted = running_sum(counted_exports(exports).select("export_id", "exported_at"), [], CRAWL_ORDER,
                          F.lit(1), F.to_date("exported_at"), "seq")
    pairs = (with_listing_key(clean.select("export_id", "url"))
             .where(F.col("listing_id").isNotNull())
             .select("export_id", *KEY).distinct()
             .join(counted.select("export_id", "seq"), "export_id"))
    listings = pairs.groupBy("export_id").agg(F.count(F.lit(1)).alias("listings"))
    first_seen = (pairs.groupBy(*KEY).agg(F.min("seq").alias("seq"))
                       .groupBy("seq").agg(F.count(F.lit(1)).alias("new_listings")))
    shifted = pairs.select(*KEY, (F.col("seq") + 1).alias("seq"))
    gone = (shifted.join(pairs.select(*KEY, "seq"), [*KEY, "seq"], "left_anti")
                   .groupBy("seq").agg(F.count(F.lit(1)).alias("gone_listings")))
    return (counted.join(listings, "export_id", "left")
                   .join(first_seen, "seq", "left")
                   .join(gone, "seq", "left")
                   .select(F.col("seq").cast("bigint").alias("seq"), "export_id", "exported_at",
                           F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                           F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings"),
                           F.coalesce("gone_listings", F.lit(0)).cast("bigint").alias("gone_listings")))


def stale_listings(latest: DataFrame, exports: DataFrame, days: int = 30) -> DataFrame:
    """Listings whose newest crawl is more than ``days`` older than the newest export."""
    newest_crawl = exports.select(F.max("exported_at")).scalar()
    age = seconds_between(F.col("exported_at"), newest_crawl)
    return (latest.where(F.col("exported_at") < newest_crawl - F.make_dt_interval(F.lit(days)))
                  .select(*KEY, F.col("exported_at").alias("last_seen"),
                          F.floor(age / 86_400).cast("bigint").alias("days_unseen")))

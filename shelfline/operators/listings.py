"""Listing keys, de-duplicated ingestion and the current state of every listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.keys import listing_id, listing_kind

KEY = ["listing_kind", "listing_id"]
# Newest crawl first: greatest exported_at, then line_no, then export_id.
RECENCY = ["exported_at", "line_no", "export_id"]


def with_listing_key(df: DataFrame, url_column: str = "url") -> DataFrame:
    """Prepend ``listing_kind`` and ``listing_id`` derived from the URL."""
    url = F.col(url_column)
    return df.select(listing_kind(url).alias("listing_kind"), listing_id(url).alias("listing_id"), "*")


def listing_keys(records: DataFrame) -> DataFrame:
    """One row per distinct URL text with its listing key and number of records."""
    counts = (records.where(F.col("url").isNotNull())
                     .groupBy("url").agg(F.count(F.lit(1)).alias("n_records")))
    return with_listing_key(counts).select("url", *KEY, "n_records")


def counted_exports(exports: DataFrame) -> DataFrame:
    """Exports that count: of each group sharing file_name and exported_at, the first delivered.

    Ties on ``delivered_at`` go to the smaller ``export_id``. Copy groups are tiny, so the window
    partitions stay small however many exports there are.
    """
    first = Window.partitionBy("file_name", "exported_at").orderBy("delivered_at", "export_id")
    return (exports.withColumn("_copy_rank", F.row_number().over(first))
                   .where(F.col("_copy_rank") == 1).drop("_copy_rank"))


def dedup_records(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Records of counted exports, one per (export_id, line_no), columns unchanged."""
    counted = counted_exports(exports).select("export_id")
    return (records.join(counted, "export_id", "left_semi")
                   .dropDuplicates(["export_id", "line_no"]))


def with_crawl_time(clean: DataFrame, exports: DataFrame) -> DataFrame:
    """Attach ``exported_at`` of each row's export (exports is the small side of this join)."""
    return clean.join(exports.select("export_id", "exported_at"), "export_id")


def latest_rows(keyed: DataFrame, keys: list[str] | None = None,
                recency: list[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest recency tuple.

    A ``max_by`` aggregate keeps one candidate per key and partition before the shuffle, so a key
    with millions of rows costs one row per map task in the exchange.
    """
    keys = keys or KEY
    recency = recency or RECENCY
    others = [c for c in keyed.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in recency]))
    return keyed.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def latest_listing_state(clean: DataFrame, exports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current catalogue: for every listing key, the clean row of its newest crawl.

    Only ``exported_at`` orders crawls, so an export that arrives late never replaces a newer one.
    ``columns`` limits the carried clean columns: Catalyst cannot prune fields inside the
    aggregate's struct, so callers that need a few columns name them and the scan reads only those.
    """
    timed = with_crawl_time(clean, exports)
    keyed = with_listing_key(timed).where(F.col("listing_id").isNotNull())
    head = [*KEY, "export_id", "line_no", "exported_at"]
    rest = [c for c in (columns if columns is not None else clean.columns) if c not in head]
    return latest_rows(keyed.select(*head, *rest))


def snapshot_as_of(clean: DataFrame, exports: DataFrame, as_of, columns: list[str] | None = None) -> DataFrame:
    """``latest_listing_state`` restricted to exports crawled at or before ``as_of``."""
    earlier = exports.where(F.col("exported_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return latest_listing_state(clean, earlier, columns)

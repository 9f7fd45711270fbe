"""Named catalogue jobs over a data folder holding the raw and loaded tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame; the folder holds one
``<table>.parquet`` per table (``catalog_records``, ``catalog_exports``, ``games_current``,
``inbox_lines``, ``load_runs``, ``market_records``, ``market_exports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.dates import parse_release_date
from shelfline.functions.lists import LIST_COLUMNS, split_list
from shelfline.functions.numbers import whole_number_or_fail
from shelfline.functions.prices import is_free, parse_price
from shelfline.functions.reviews import is_scored, is_sparse, parse_review
from shelfline.functions.sink_text import encode_array_text
from shelfline.operators import (analytics, deliveries, graphs, history, listings, models, names, quality,
                                 rules, runs, similar, sketches)
from shelfline.operators.cleaning import (REVIEW_COLUMNS, REVIEW_PARTS, clean_catalog,
                                          drop_raw_reviews, expand_reviews, missing_tokens_to_null)
from shelfline.plans import table_jobs, version_history
from shelfline.plans.workspace import new_work_dir
from shelfline.sources import csv_lines, tables

RAW_KEYS = ["export_id", "line_no"]


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.catalog_records(spark, folder)


def kept(spark: SparkSession, folder: str) -> DataFrame:
    return quality.kept_records(raw(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_catalog(raw(spark, folder))


def latest(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The current catalogue; with ``columns``, only those clean columns are carried (and read)."""
    return listings.latest_listing_state(clean(spark, folder), tables.catalog_exports(spark, folder),
                                         list(columns) if columns else None)


def observations(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Each listing's row in each export that counts, with these clean columns; only they are read."""
    rows = clean(spark, folder).select(*RAW_KEYS, "url", *columns)
    return history.observations(rows, tables.catalog_exports(spark, folder))


# --- cleaning steps, one column group at a time -------------------------------------------------

def missing_tokens(spark, folder):
    t = missing_tokens_to_null(raw(spark, folder))
    return t.select(*RAW_KEYS, "url", "types", "name", "recent_reviews", "all_reviews", "release_date",
                    "popular_tags", "game_details", "languages", "achievements", "genre",
                    "mature_content", "original_price", "discount_price", "developer", "publisher")


def drop_untyped(spark, folder):
    return kept(spark, folder).select(*RAW_KEYS, "types")


def normalize_prices(spark, folder):
    k = kept(spark, folder)
    return k.select(*RAW_KEYS, parse_price(F.col("original_price")).alias("original_price"),
                    parse_price(F.col("discount_price")).alias("discount_price"))


def flag_free(spark, folder):
    price = parse_price(F.col("original_price"))
    return kept(spark, folder).select(*RAW_KEYS, price.alias("original_price"), is_free(price).alias("is_free"))


def _review_rows(spark, folder, which: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("review_column"), F.col(c).alias("text")) for c in REVIEW_COLUMNS])
    rows = kept(spark, folder).select(*RAW_KEYS, F.inline(cells)).where(F.col("text").isNotNull())
    parsed = rows.withColumn("r", parse_review(F.col("text")))
    matched = parsed.where(is_sparse(F.col("text")) if which == "sparse" else is_scored(F.col("text")))
    return matched.select(*RAW_KEYS, "review_column", F.col("r.summary").alias("summary"),
                          F.col("r.count").alias("count"), F.col("r.positive_pct").alias("positive_pct"))


def scored_reviews(spark, folder):
    return _review_rows(spark, folder, "scored")


def sparse_reviews(spark, folder):
    return _review_rows(spark, folder, "sparse")


def expand_review_columns(spark, folder):
    out = expand_reviews(kept(spark, folder))
    return out.select(*RAW_KEYS, *[f"{p}_review_{part}" for p in REVIEW_COLUMNS.values() for part in REVIEW_PARTS])


def release_dates(spark, folder):
    k = kept(spark, folder)
    parsed = parse_release_date(F.col("release_date"))
    return k.select(*RAW_KEYS, parsed.alias("release_date"),
                    (F.col("release_date").isNotNull() & parsed.isNull()).alias("invalid"))


def split_lists(spark, folder):
    return kept(spark, folder).select(*RAW_KEYS, *[split_list(F.col(c)).alias(c) for c in LIST_COLUMNS])


def whole_numbers(spark, folder):
    return kept(spark, folder).select(*RAW_KEYS, whole_number_or_fail(F.col("achievements")).alias("achievements"))


def fill_text(spark, folder):
    return kept(spark, folder).select(*RAW_KEYS, F.coalesce("mature_content", F.lit("")).alias("mature_content"))


def output_layout(spark, folder):
    """Position and name of every column of the clean output, for a raw table's layout."""
    r = raw(spark, folder)
    inputs = [c for c in r.columns if c not in RAW_KEYS]
    probe = expand_reviews(r.select(*inputs).limit(0).withColumn("is_free", F.lit(False)))
    names = drop_raw_reviews(probe).columns
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, column_name string")


def clean_catalog_rows(spark, folder):
    return clean(spark, folder)


# --- quality ---------------------------------------------------------------------------------------

def dropped_count(spark, folder):
    return quality.dropped_count(raw(spark, folder))


def invalid_date_count(spark, folder):
    return quality.invalid_date_count(kept(spark, folder))


def price_rejects(spark, folder):
    return quality.price_rejects(kept(spark, folder))


def review_rejects(spark, folder):
    return quality.review_rejects(kept(spark, folder))


def missing_token_census(spark, folder):
    return quality.missing_token_census(raw(spark, folder))


def column_null_profile(spark, folder):
    return quality.column_null_profile(raw(spark, folder))


def infer_types(spark, folder):
    return quality.infer_types(missing_tokens_to_null(raw(spark, folder)))


def date_failure_shapes(spark, folder):
    return quality.date_failure_shapes(kept(spark, folder))


def export_quality_report(spark, folder):
    return quality.export_quality_report(raw(spark, folder), tables.catalog_exports(spark, folder))


def encode_for_sink(spark, folder):
    g = tables.games_current(spark, folder)
    return g.select("url", *[encode_array_text(F.col(c)).alias(c) for c in LIST_COLUMNS])


# --- listings and state ----------------------------------------------------------------------------

def listing_key(spark, folder):
    return listings.listing_keys(raw(spark, folder))


def dedup_records(spark, folder):
    d = listings.dedup_records(raw(spark, folder), tables.catalog_exports(spark, folder))
    return d.select(*RAW_KEYS, "url", "types", "name", "recent_reviews", "all_reviews", "release_date",
                    "popular_tags", "game_details", "languages", "achievements", "genre",
                    "mature_content", "original_price", "discount_price")


def latest_listing_state(spark, folder):
    return latest(spark, folder)


def listing_snapshot_as_of(spark, folder, as_of: str = "2026-07-01 00:00:00"):
    snap = listings.snapshot_as_of(clean(spark, folder), tables.catalog_exports(spark, folder), as_of,
                                   ["url", "name", "original_price", "is_free", "all_review_count"])
    return snap.select(*listings.KEY, "export_id", "line_no", "exported_at", "url", "name",
                       "original_price", "is_free", "all_review_count")


def duplicate_keys_in_export(spark, folder):
    return analytics.duplicate_keys_in_export(raw(spark, folder))


def record_skew_report(spark, folder, k: int = 20):
    return analytics.record_skew_report(raw(spark, folder), k)


# --- reports over the current catalogue ------------------------------------------------------------

def genre_counts(spark, folder):
    return analytics.genre_counts(latest(spark, folder, "genre", "is_free", "all_review_positive_pct"))


def tag_counts(spark, folder):
    return analytics.tag_counts(latest(spark, folder, "popular_tags"))


def tag_pair_counts(spark, folder):
    return analytics.tag_pair_counts(latest(spark, folder, "popular_tags"))


def language_coverage(spark, folder):
    return analytics.language_coverage(latest(spark, folder, "languages"))


def developer_summary(spark, folder):
    return analytics.developer_summary(latest(spark, folder, "developer", "original_price", "all_review_positive_pct", "all_review_count"))


def publisher_summary(spark, folder):
    return analytics.publisher_summary(latest(spark, folder, "publisher", "developer", "is_free", "all_review_count"))


def release_year_counts(spark, folder):
    return analytics.release_year_counts(latest(spark, folder, "release_date", "is_free", "original_price"))


def kind_breakdown(spark, folder):
    return analytics.kind_breakdown(latest(spark, folder, "types", "is_free", "original_price"))


def discount_depth(spark, folder):
    return analytics.discount_depth(latest(spark, folder, "original_price", "discount_price"))


def price_bands(spark, folder, edges=None):
    return analytics.price_bands(latest(spark, folder, "original_price", "is_free"), edges)


def review_summary_distribution(spark, folder):
    return analytics.review_summary_distribution(latest(spark, folder, "all_review_summary", "all_review_positive_pct", "all_review_count"))


def top_reviewed_listings(spark, folder, k: int = 100):
    return analytics.top_reviewed_listings(latest(spark, folder, "name", "all_review_count", "all_review_positive_pct"), k)


def top_rated_per_genre(spark, folder, k: int = 10, min_reviews: int = 100):
    return analytics.top_rated_per_genre(latest(spark, folder, "genre", "all_review_positive_pct", "all_review_count"), k, min_reviews)


def mature_content_share(spark, folder):
    return analytics.mature_content_share(latest(spark, folder, "genre", "mature_content"))


def stale_listings(spark, folder, days: int = 30):
    return history.stale_listings(latest(spark, folder, "exported_at"), tables.catalog_exports(spark, folder), days)


# --- crawl history -----------------------------------------------------------------------------------

def price_change_events(spark, folder):
    return history.price_change_events(observations(spark, folder, "original_price"))


def free_to_paid_switches(spark, folder):
    return history.free_to_paid_switches(observations(spark, folder, "original_price", "is_free"))


def review_growth(spark, folder):
    return history.review_growth(observations(spark, folder, "all_review_count"))


def sale_periods(spark, folder):
    return history.sale_periods(observations(spark, folder, "original_price", "discount_price"))


def catalog_growth(spark, folder):
    return history.catalog_growth(kept(spark, folder), tables.catalog_exports(spark, folder))


def listing_history_scd2(spark, folder, days: int = 30):
    """The stored version history after two loads: older deliveries first, then those of the last ``days``."""
    root = new_work_dir(spark, "listing_history")
    exports = tables.catalog_exports(spark, folder)
    newest = exports.select(F.max("delivered_at")).scalar()
    recent = F.col("delivered_at") > newest - F.make_dt_interval(F.lit(days))
    version_history.create_history(spark, root)
    for part in (exports.where(~recent), exports.where(recent)):
        version_history.merge_crawls(history.keyed_rows(clean(spark, folder), part), root)
    return version_history.version_history(spark, root)


def export_lateness(spark, folder):
    return runs.export_lateness(tables.catalog_exports(spark, folder))


def load_run_summary(spark, folder):
    return runs.load_run_summary(tables.load_runs(spark, folder))


def resume_pending_exports(spark, folder):
    return runs.pending_exports(tables.catalog_exports(spark, folder), tables.load_runs(spark, folder))


def current_vs_latest_diff(spark, folder):
    compared = ["types", "name", "release_date", "original_price", "discount_price", "is_free",
                "all_review_summary", "all_review_count", "all_review_positive_pct"]
    return table_jobs.current_vs_latest(tables.games_current(spark, folder), latest(spark, folder, *compared),
                                        compared)


def clean_history_write(spark, folder):
    """Write the clean history partitioned by crawl date (twice, to show reruns replace dates)."""
    path = new_work_dir(spark, "clean_history")
    exports = tables.catalog_exports(spark, folder)
    rows = clean(spark, folder)
    table_jobs.write_clean_history(rows, exports, path)
    table_jobs.write_clean_history(rows, exports, path, export_ids=exports.limit(1))
    return table_jobs.history_summary(spark.read.parquet(path))


def quarantine_rejects(spark, folder):
    root = new_work_dir(spark, "quarantine")
    suffix = root.rsplit("/", 1)[-1][:12]
    clean_name, quarantine_name = f"clean_{suffix}", f"quarantine_{suffix}"
    table_jobs.route_quarantine(raw(spark, folder), clean_name, quarantine_name, root)
    return spark.table(quarantine_name).select("export_id", "line_no", "reasons")


def stage_counts(spark, folder):
    root = new_work_dir(spark, "stage_counts")
    counts = table_jobs.clean_and_load(raw(spark, folder), f"games_{root.rsplit('/', 1)[-1][:12]}", root)
    return spark.createDataFrame(counts.as_rows(), "seq int, stage string, rows bigint")


def approx_distinct_listings(spark, folder):
    return sketches.approx_distinct_listings(raw(spark, folder))


def approx_price_quantiles(spark, folder):
    return sketches.approx_price_quantiles(latest(spark, folder, "genre", "original_price"))


def approx_tag_heavy_hitters(spark, folder):
    return sketches.tag_heavy_hitters(kept(spark, folder))


def duplicate_name_listings(spark, folder):
    return names.duplicate_name_pairs(latest(spark, folder, "name"))


def similar_listings(spark, folder, k: int = 10):
    return similar.similar_listings(latest(spark, folder, *similar.ITEM_COLUMNS), k)


def studio_groups(spark, folder):
    cur = latest(spark, folder, "developer", "publisher")
    nodes = (cur.select(F.col("developer").alias("node"))
             .unionByName(cur.select(F.col("publisher").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = (cur.where(F.col("developer").isNotNull() & F.col("publisher").isNotNull())
             .select(F.col("developer").alias("src"), F.col("publisher").alias("dst")).distinct())
    labels = graphs.connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("name"),
                                                  F.col("component").alias("group_id"), "group_size")


def tag_rank(spark, folder):
    cur = latest(spark, folder, "popular_tags")
    pairs = analytics.tag_pair_counts(cur)
    nodes = cur.select(F.explode(F.array_distinct("popular_tags")).alias("node")).distinct()
    edges = (pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("listings").cast("double").alias("w"))
             .unionByName(pairs.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"),
                                       F.col("listings").cast("double").alias("w"))))
    return graphs.weighted_pagerank(nodes, edges).select(F.col("node").alias("tag"), "score")


def tag_association_rules(spark, folder):
    return rules.tag_association_rules(latest(spark, folder, "popular_tags"))


# --- second store --------------------------------------------------------------------------------------

def assemble_partial_deliveries(spark, folder):
    return deliveries.assemble_deliveries(tables.market_records(spark, folder), tables.market_exports(spark, folder))


def market_latest(spark, folder, *columns: str) -> DataFrame:
    """The second store's current catalogue; with ``columns``, only those clean columns are carried."""
    records = assemble_partial_deliveries(spark, folder).select(*RAW_KEYS, *tables.RAW_TEXT_COLUMNS)
    return listings.latest_listing_state(clean_catalog(records, check_empty=False), tables.market_exports(spark, folder),
                                         list(columns) if columns else None)


def compare_store_prices(spark, folder):
    columns = ["name", "original_price", "discount_price"]
    return names.compare_store_prices(latest(spark, folder, *columns), market_latest(spark, folder, *columns))


# --- CSV inbox held as a table of lines --------------------------------------------------------------

def inbox_file_checks(spark, folder):
    return csv_lines.file_checks(tables.inbox_lines(spark, folder))


def validate_source(spark, folder):
    return csv_lines.validate_sources(tables.inbox_lines(spark, folder))


def csv_scan(spark, folder):
    return csv_lines.scan_records(tables.inbox_lines(spark, folder))


def inbox_parse_records(spark, folder):
    columns = ["url", "types", "name", "recent_reviews", "all_reviews", "release_date", "popular_tags",
               "game_details", "languages", "achievements", "genre", "mature_content",
               "original_price", "discount_price"]
    return csv_lines.read_records(tables.inbox_lines(spark, folder), columns)


# --- models ---------------------------------------------------------------------------------------------

MODEL_COLUMNS = ["popular_tags", "genre", "game_details", "languages", "all_review_summary", "original_price",
                 "is_free", "all_review_positive_pct", "all_review_count"]

def listing_clusters(spark, folder, k: int = 8):
    return models.listing_segments(latest(spark, folder, *MODEL_COLUMNS), k)


def price_regressor(spark, folder):
    return models.fair_price(latest(spark, folder, *MODEL_COLUMNS))


def review_summary_classifier(spark, folder):
    return models.review_summary_predictions(latest(spark, folder, *MODEL_COLUMNS))

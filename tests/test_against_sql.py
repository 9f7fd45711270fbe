"""Catalogue jobs against independent SQL over the same tables (sf0.01 and the odd folder)."""

import os

import pytest
from pyspark.sql import functions as F

from shelfline.plans import catalog_jobs as jobs
from shelfline.plans import catalog_sql as sql
from tests.conftest import data_root
from tests.sql_compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]

CASES = [
    ("dropped_count", jobs.dropped_count, sql.DROPPED_COUNT_SQL, None),
    ("normalize_prices", jobs.normalize_prices, sql.NORMALIZE_PRICES_SQL, None),
    ("expand_reviews", jobs.expand_review_columns, sql.EXPAND_REVIEWS_SQL, None),
    ("listing_key", jobs.listing_key, sql.LISTING_KEY_SQL, None),
    ("dedup_records", jobs.dedup_records, sql.DEDUP_RECORDS_SQL, None),
    ("latest_listing_state", jobs.latest_listing_state, sql.LATEST_KEYS_SQL, None),
    ("genre_counts", jobs.genre_counts, sql.GENRE_COUNTS_SQL, None),
    ("tag_pair_counts", jobs.tag_pair_counts, sql.TAG_PAIR_COUNTS_SQL, None),
    ("price_change_events", jobs.price_change_events, sql.PRICE_CHANGE_EVENTS_SQL, None),
    ("listing_history_scd2", jobs.listing_history_scd2, sql.LISTING_HISTORY_SQL, None),
    ("export_quality_report", jobs.export_quality_report, sql.EXPORT_QUALITY_SQL, None),
    ("load_run_summary", jobs.load_run_summary, sql.LOAD_RUN_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,statement,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, statement, columns):
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), path, statement, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_lists_matches_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    df = jobs.split_lists(spark, path)
    flat = df.select("export_id", "line_no", *[F.array_join(c, "|").alias(c)
                                                for c in ["popular_tags", "game_details", "languages", "genre"]])
    assert_same_rows(flat, path, sql.SPLIT_LISTS_SQL)

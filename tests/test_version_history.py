"""The stored version history after several loads against one full build."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfline.operators.history import keyed_rows, listing_versions
from shelfline.plans import catalog_jobs as jobs
from shelfline.plans.version_history import VERSION, create_history, merge_crawls, version_history
from shelfline.sources import tables

ROWS = ("listing_kind string, listing_id long, exported_at timestamp_ntz, line_no long, export_id long, original_price double, "
        "discount_price double, is_free boolean, all_review_summary string")


def rows_of(df):
    rows = df.select(*VERSION).collect()
    assert len(rows) == len(set(rows))
    return set(rows)


def crawls(exports, listings=12, seed=1):
    """Made-up crawls: few values, so that versions last for several crawls; listing 0 occurs often in each."""
    rnd = random.Random(seed)
    return [("app", 0 if rnd.random() < 0.3 else rnd.randrange(listings), datetime(2026, 1, 1) + timedelta(days=9 * export), line, export,
             rnd.choice([None, 5.0, 5.0, 5.0]), 1.0, False, rnd.choice(["Mixed", "Mixed", None]))
            for export in exports for line in range(15)]


def test_late_exports_give_the_same_history_as_one_build(spark, scratch_dir):
    create_history(spark, scratch_dir)
    loads = [[3, 4, 9], [5, 10, 12], [1, 11]]
    for load in loads:
        merge_crawls(spark.createDataFrame(crawls(load, seed=load[0]), ROWS), scratch_dir)
    everything = [row for load in loads for row in crawls(load, seed=load[0])]
    assert rows_of(version_history(spark, scratch_dir)) == rows_of(listing_versions(spark.createDataFrame(everything, ROWS)))


def test_a_load_in_crawl_order_leaves_older_partitions_alone(spark, scratch_dir):
    create_history(spark, scratch_dir)
    merge_crawls(spark.createDataFrame(crawls(range(12)), ROWS), scratch_dir)
    april = spark.createDataFrame(crawls([13], seed=2), ROWS)
    assert merge_crawls(april, scratch_dir) == ["2026-04", "open"]
    before = rows_of(version_history(spark, scratch_dir))
    assert merge_crawls(april, scratch_dir) == []
    assert rows_of(version_history(spark, scratch_dir)) == before


def test_a_stopped_load_changes_nothing_and_can_be_repeated(spark, scratch_dir, monkeypatch):
    create_history(spark, scratch_dir)
    merge_crawls(spark.createDataFrame(crawls([1, 2, 5]), ROWS), scratch_dir)
    before = rows_of(version_history(spark, scratch_dir))
    late = spark.createDataFrame(crawls([3, 7], seed=4), ROWS)
    monkeypatch.setattr("shelfline.plans.version_history._rebuilt",
                        lambda recent, cuts: recent.select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(PySparkException):
        merge_crawls(late, scratch_dir)
    monkeypatch.undo()
    assert rows_of(version_history(spark, scratch_dir)) == before
    merge_crawls(late, scratch_dir)
    everything = spark.createDataFrame(crawls([1, 2, 5]) + crawls([3, 7], seed=4), ROWS)
    assert rows_of(version_history(spark, scratch_dir)) == rows_of(listing_versions(everything))


def test_an_empty_history(spark, scratch_dir):
    create_history(spark, scratch_dir)
    assert merge_crawls(spark.createDataFrame([], ROWS), scratch_dir) == []
    assert version_history(spark, scratch_dir).count() == 0


def test_the_catalogue_in_two_loads(spark, sf01):
    rows = keyed_rows(jobs.clean(spark, sf01), tables.catalog_exports(spark, sf01))
    assert rows_of(jobs.listing_history_scd2(spark, sf01)) == rows_of(listing_versions(rows))

"""Streaming jobs over a backlog of many small export files, made up for the test."""

import datetime as dt
import os

import pytest

from shelfline.sources.tables import RAW_TEXT_COLUMNS
from shelfline.streaming import jobs

EXPORTS = 6


@pytest.fixture(scope="module")
def exports(spark):
    """Crawled in another order than delivered; the last is a copy of the first."""
    crawled = [3, 1, 2, 5, 4, 3]
    rows = [(i, f"f{day}.csv", dt.datetime(2026, 3, day), dt.datetime(2026, 4, 1 + i)) for i, day in enumerate(crawled)]
    return spark.createDataFrame(rows, "export_id long, file_name string, exported_at timestamp_ntz, delivered_at timestamp_ntz")


@pytest.fixture()
def landing(spark, scratch_dir):
    def record(export_id, line_no):
        given = {"url": f"https://store.example.test/app/{line_no}/X/", "types": "app", "original_price": f"${export_id % 5}"}
        return (export_id, line_no, *(given.get(c, "") for c in RAW_TEXT_COLUMNS))

    for i in range(EXPORTS):
        spark.createDataFrame([record(i, n) for n in (2, 3, 3)], jobs.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
    return scratch_dir


def batches(root):
    return len([name for name in os.listdir(f"{root}/checkpoint/commits") if name.isdigit()])


def one_batch_or_many(spark, root, start, result):
    """The rows after one batch for the whole backlog, which must equal those after a batch per file."""
    start(jobs.record_stream(spark, f"{root}/landing"), root)
    assert batches(root) == 1
    start(jobs.record_stream(spark, f"{root}/landing", batch_bytes=1), f"{root}/single")
    assert batches(f"{root}/single") == EXPORTS
    rows = sorted(map(tuple, result(root).collect()))
    assert rows == sorted(map(tuple, result(f"{root}/single").collect()))
    return rows


def test_dedup_reads_a_backlog_together(spark, exports, landing):
    rows = one_batch_or_many(
        spark, landing, lambda stream, root: jobs.dedup_append(stream, exports, f"{root}/out", f"{root}/checkpoint"),
        lambda root: spark.read.parquet(f"{root}/out").select("export_id", "line_no"))
    assert rows == [(i, n) for i in range(EXPORTS - 1) for n in (2, 3)]


def test_price_changes_of_a_backlog(spark, exports, landing):
    rows = one_batch_or_many(
        spark, landing, lambda stream, root: jobs.price_changes(stream, exports, f"{root}/seen", f"{root}/out", f"{root}/checkpoint"),
        lambda root: jobs.price_events_table(spark, f"{root}/out").select("listing_id", "export_id", "old_price", "new_price"))
    assert rows == [(n, *change) for n in (2, 3) for change in ((0, 2.0, 0.0), (2, 1.0, 2.0), (3, 4.0, 3.0), (4, 0.0, 4.0))]
    folders = [names for _, _, names in os.walk(f"{landing}/out") if any(name.endswith(".parquet") for name in names)]
    assert folders and all(sum(name.endswith(".parquet") for name in names) == 1 for names in folders)


def test_quality_counts_of_a_backlog(spark, landing):
    rows = one_batch_or_many(
        spark, landing, lambda stream, root: jobs.quality_counts(stream, f"{root}/out", f"{root}/checkpoint"),
        lambda root: jobs.quality_counts_table(spark, f"{root}/out").select("export_id", "rows_in", "rows_out"))
    assert rows == [(i, 3, 3) for i in range(EXPORTS)]


def test_latest_state_of_a_backlog(spark, exports, landing):
    rows = one_batch_or_many(
        spark, landing, lambda stream, root: jobs.latest_state(stream, exports, f"{root}/out", f"{root}/checkpoint"),
        lambda root: jobs.latest_state_table(spark, f"{root}/out").select("listing_id", "export_id"))
    assert rows == [(2, 3), (3, 3)]


def test_clean_rows_of_a_backlog(spark, exports, landing):
    rows = one_batch_or_many(
        spark, landing, lambda stream, root: jobs.clean_append(stream, exports, f"{root}/out", f"{root}/checkpoint"),
        lambda root: spark.read.parquet(f"{root}/out").select("export_id", "line_no"))
    assert rows == [(i, n) for i in range(EXPORTS) for n in (2, 3, 3)]

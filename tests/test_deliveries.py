"""Crawl files put together from partial, repeated and corrected deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfline.operators.deliveries import assemble_deliveries
from shelfline.plans import catalog_jobs as jobs
from shelfline.sources import tables
from shelfline.sources.tables import RAW_TEXT_COLUMNS
from tests.conftest import data_root

DAY = dt.datetime(2026, 3, 1)


def deliveries(spark, rows, exports):
    records = spark.createDataFrame(rows, "export_id long, line_no long, name string, genre string")
    records = records.select("*", *[F.lit(None).cast("string").alias(c) for c in RAW_TEXT_COLUMNS
                                    if c not in records.columns])
    exports = spark.createDataFrame([(e, f, DAY, DAY + dt.timedelta(hours=h)) for e, f, h in exports],
                                    "export_id long, file_name string, exported_at timestamp_ntz, delivered_at timestamp_ntz")
    return records, exports


def test_copies_corrections_and_partial_deliveries(spark):
    records, exports = deliveries(
        spark,
        # Made-up records: delivery 7 arrives after 9, repeats line 2 and corrects lines 4 and 5.
        [(9, 2, "a", "x"), (9, 2, "a", "x"), (9, 4, "b", "x"), (9, 5, "c", None), (9, 8, "d", "x"),
         (7, 2, "a", "x"), (7, 4, "B", "x"), (7, 5, "c", ""), (7, 9, "e", "x"),
         (3, 2, "other file", "x"), (99, 2, "unknown delivery", "x")],
        [(9, "f.csv", 1), (7, "f.csv", 2), (3, "g.csv", 1), (4, "g.csv", 5)])
    got = {(r.file_name, r.line_no): (r.export_id, r.name, r.genre, r.deliveries, r.revised)
           for r in assemble_deliveries(records, exports).collect()}
    assert got == {("f.csv", 2): (7, "a", "x", 2, False), ("f.csv", 4): (7, "B", "x", 2, True),
                   ("f.csv", 5): (7, "c", "", 2, True), ("f.csv", 8): (9, "d", "x", 1, False),
                   ("f.csv", 9): (7, "e", "x", 1, False), ("g.csv", 2): (3, "other file", "x", 1, False)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_files_of_the_second_store(spark, name):
    folder = os.path.join(data_root(), name)
    exports = {e.export_id: e for e in tables.market_exports(spark, folder).collect()}
    held = {}
    for r in tables.market_records(spark, folder).collect():
        if e := exports.get(r.export_id):
            texts = tuple(r[c] for c in RAW_TEXT_COLUMNS)
            held.setdefault((e.file_name, e.exported_at, r.line_no), {})[(e.delivered_at, r.export_id)] = texts
    expected = {line: (max(d)[1], len(d), len(set(d.values())) > 1, *d[max(d)]) for line, d in held.items()}
    got = jobs.assemble_partial_deliveries(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r.file_name, r.exported_at, r.line_no): (r.export_id, r.deliveries, r.revised, *[r[c] for c in RAW_TEXT_COLUMNS])
            for r in got} == expected

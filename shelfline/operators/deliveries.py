"""Crawl files that arrive in several deliveries, each holding all, some or corrected lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.sources.tables import RAW_TEXT_COLUMNS

FILE = ["file_name", "exported_at"]


def record_digest() -> Column:
    """SHA-256 of all text columns; NULL and the empty string differ."""
    return F.sha2(F.to_json(F.struct(*RAW_TEXT_COLUMNS)), 256)


def assemble_deliveries(records: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per line of a crawl file, as the latest delivery that holds the line has it.

    ``export_id`` names that delivery, ``deliveries`` counts the deliveries holding the line, and
    ``revised`` tells whether any two of them differ in a text. A later delivery replaces the lines it
    holds and removes none. Map tasks combine a line's copies before the only shuffle of records.
    """
    timed = (records.select("export_id", "line_no", *RAW_TEXT_COLUMNS)
             .join(exports.select("export_id", *FILE, "delivered_at"), "export_id")
             .withColumn("digest", record_digest()))
    newest = F.max_by(F.struct("export_id", *RAW_TEXT_COLUMNS), F.struct("delivered_at", "export_id"))
    return (timed.groupBy(*FILE, "line_no")
            .agg(newest.alias("line"), F.size(F.collect_set("export_id")).cast("bigint").alias("deliveries"),
                 (F.min("digest") != F.max("digest")).alias("revised"))
            .select(*FILE, "line_no", "line.export_id", "deliveries", "revised",
                    *[f"line.{c}" for c in RAW_TEXT_COLUMNS]))

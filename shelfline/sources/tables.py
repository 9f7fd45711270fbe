"""Parquet tables of a catalogue data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Text columns of a raw catalogue export, in file order.
RAW_TEXT_COLUMNS = [
    "url", "types", "name", "desc_snippet", "recent_reviews", "all_reviews", "release_date",
    "developer", "publisher", "popular_tags", "game_details", "languages", "achievements", "genre",
    "game_description", "mature_content", "minimum_requirements", "recommended_requirements",
    "original_price", "discount_price",
]

# Columns the cleaning rules read; a source without one of them cannot be cleaned.
REQUIRED_COLUMNS = [
    "types", "recent_reviews", "all_reviews", "release_date", "popular_tags", "game_details",
    "languages", "achievements", "genre", "mature_content", "original_price", "discount_price",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def catalog_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV records of every export: ``export_id``, ``line_no`` and the text fields."""
    return read_table(spark, folder, "catalog_records")


def catalog_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered export file with its crawl and delivery times."""
    return read_table(spark, folder, "catalog_exports")


def games_current(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table as loaded by an earlier run."""
    return read_table(spark, folder, "games_current")


def inbox_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of CSV files waiting to be read."""
    return read_table(spark, folder, "inbox_lines")


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run log of the incremental load."""
    return read_table(spark, folder, "load_runs")


def market_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV records of the second store's deliveries, with the columns of ``catalog_records``."""
    return read_table(spark, folder, "market_records")


def market_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery of the second store; deliveries of one crawl share file name and crawl time."""
    return read_table(spark, folder, "market_exports")

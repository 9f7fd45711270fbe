"""The stored version history of listings: each load rewrites only the partitions whose versions it changes.

A history is a folder with three append-only tables:

* ``crawls``: position and tracked values of every row that was merged, by load and crawl month.
* ``versions``: by load and ``until``, the month in which a version ended, or ``open``.
* ``loads``: for every finished load, its exports and the values of ``until`` that it rewrote.

A load ends with the write of its single file in ``loads``. Until then it changes nothing, so a stopped load can
be repeated. Of each value of ``until``, the rows of the last finished load count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.history import ROW_ORDER, TRACKED, listing_versions
from shelfline.operators.listings import KEY
from shelfline.plans.workspace import staged

VALUES = "original_price double, discount_price double, is_free boolean, all_review_summary string"
SCHEMAS = {
    "crawls": "listing_kind string, listing_id bigint, exported_at timestamp_ntz, line_no bigint, export_id bigint, "
              f"{VALUES}, load string, month string",
    "versions": "listing_kind string, listing_id bigint, version_no bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                f"is_current boolean, {VALUES}, start_line_no bigint, start_export_id bigint, load string, until string",
    "loads": "load string, number int, until string, export_id bigint",
}
VERSION = [*KEY, "version_no", "valid_from", "valid_to", "is_current", *TRACKED]


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")


def create_history(spark: SparkSession, root: str) -> None:
    """An empty history in a new folder."""
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{table}")


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """The versions that count, with the position of the row that started each."""
    newest = (_read(spark, root, "loads").where(F.col("until").isNotNull())
              .groupBy("until").agg(F.max_by("load", "number").alias("load")))
    return _read(spark, root, "versions").join(newest, ["load", "until"], "left_semi").drop("load")


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing and period in which its tracked values stayed the same."""
    return _stored(spark, root).select(*VERSION)


def merge_crawls(rows: DataFrame, root: str) -> list[str]:
    """Merge keyed clean rows into the history; returns the values of ``until`` that were rewritten.

    Rows of exports that an earlier load merged are ignored, and exports may arrive in any order. A listing's
    versions stay as they are up to the one in which its first new row falls; that one and all later ones are built
    again from the crawls since then. So a load in crawl order reads the crawls of its own months and writes
    the open versions and those that end in these months.
    """
    spark, load = rows.sparkSession, uuid.uuid4().hex
    loads = _read(spark, root, "loads")
    merged = loads.where(F.col("export_id").isNotNull()).select("export_id").distinct()
    (rows.select(*KEY, *ROW_ORDER, *TRACKED).join(merged, "export_id", "left_anti")
     .withColumns({"load": F.lit(load), "month": _month(F.col("exported_at"))})
     .write.mode("append").partitionBy("load", "month").parquet(f"{root}/crawls"))
    crawls = _read(spark, root, "crawls")
    new = crawls.where(F.col("load") == load)
    since = new.agg(F.min("exported_at")).first()[0]
    if since is None:
        return []
    finished = loads.select("load").distinct().unionByName(spark.range(1).select(F.lit(load).alias("load")))
    recent = (crawls.where((F.col("month") >= f"{since:%Y-%m}") & (F.col("exported_at") >= F.lit(since)))
              .join(finished, "load", "left_semi").drop("load", "month"))

    stored = _stored(spark, root)
    cuts = staged(_cuts(stored, new), "version_cuts")
    rebuilt = staged(_rebuilt(recent, cuts), "versions")
    marked = (stored.join(cuts.select(*KEY, F.coalesce("seed.start", "first").alias("cut")), KEY, "left")
              .withColumn("replaced", F.coalesce(_start() >= F.col("cut"), F.lit(False))).drop("cut"))
    replaced, kept = (marked.where(c).select(rebuilt.columns) for c in ("replaced", "NOT replaced"))
    changed = replaced.unionByName(rebuilt).groupBy(*rebuilt.columns).count().where(F.col("count") == 1)
    untils = sorted(row.until for row in changed.select("until").distinct().collect())
    (kept.unionByName(rebuilt).where(F.col("until").isin(untils)).withColumn("load", F.lit(load))
     .write.mode("append").partitionBy("load", "until").parquet(f"{root}/versions"))

    number = (loads.agg(F.max("number")).first()[0] or 0) + 1
    log = (spark.createDataFrame([(until, None) for until in untils], "until string, export_id bigint")
           .unionByName(new.select(F.lit(None).cast("string").alias("until"), "export_id").distinct()))
    (log.select(F.lit(load).alias("load"), F.lit(number).alias("number"), "until", "export_id")
     .coalesce(1).write.mode("append").parquet(f"{root}/loads"))
    return untils


def _month(time: Column) -> Column:
    return F.date_format(time, "yyyy-MM")


def _start() -> Column:
    """The position of the row that started a version, comparable with that of a crawled row."""
    return F.struct(F.col("valid_from").alias("exported_at"), F.col("start_line_no").alias("line_no"),
                    F.col("start_export_id").alias("export_id"))


def _cuts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per listing with new rows, its ``first`` one's position and the version in which that falls, if any (``seed``)."""
    first = new.groupBy(*KEY).agg(F.min(F.struct(*ROW_ORDER)).alias("first"))
    seed = F.struct(_start().alias("start"), "version_no", *TRACKED)
    seeds = stored.join(first, KEY).where(_start() < F.col("first")).groupBy(*KEY).agg(F.max_by(seed, _start()).alias("seed"))
    return first.join(seeds, KEY, "left")


def _rebuilt(crawls: DataFrame, cuts: DataFrame) -> DataFrame:
    """The versions of listings with new rows, from their seeds on. A seed counts as a crawl, since it began with one."""
    since = crawls.join(cuts.select(*KEY, "first"), KEY).where(F.struct(*ROW_ORDER) >= F.col("first")).drop("first")
    seeds = cuts.where(F.col("seed").isNotNull()).select(*KEY, "seed.start.*", *[f"seed.{c}" for c in TRACKED])
    earlier = cuts.select(*KEY, (F.coalesce("seed.version_no", F.lit(1)) - 1).alias("earlier"))
    ended = F.when(F.col("is_current"), "open").otherwise(_month(F.col("valid_to")))
    return (listing_versions(since.unionByName(seeds)).join(earlier, KEY)
            .withColumns({"version_no": F.col("version_no") + F.col("earlier"), "until": ended}).drop("earlier"))

"""Streaming catalogue jobs.

Export files land in a folder (one or more parquet files per export, arriving in delivery order)
with the fixed all-text schema of raw records. Every job keeps its progress in a checkpoint
folder, so a stopped query restarts where it left off without losing or repeating input, and
every sink is exactly-once: the file sink's commit log, or ``foreachBatch`` writes keyed by the
batch id (a replayed batch overwrites its own output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.dates import is_invalid_date
from shelfline.functions.prices import is_price_reject
from shelfline.functions.reviews import is_review_reject
from shelfline.operators.cleaning import PRICE_COLUMNS, REVIEW_COLUMNS, clean_steps, missing_tokens_to_null
from shelfline.operators.history import price_change_events
from shelfline.operators.listings import KEY, RECENCY, counted_exports, latest_rows, with_listing_key
from shelfline.sources.tables import RAW_TEXT_COLUMNS

RAW_SCHEMA = "export_id bigint, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)
# Buckets of listing keys for the price-event table: a batch rewrites only the buckets it touches.
EVENT_BUCKETS = 64
# Size of the files that one micro-batch takes together.
BATCH_BYTES = 1 << 30


def record_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw records of export files as they land (fixed all-text schema, oldest files first).

    A micro-batch takes all files that wait, up to ``batch_bytes``. Each batch has a fixed cost, however
    small its files are, so a backlog of many exports is not read one file at a time.
    """
    return spark.readStream.schema(RAW_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(landing)


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _with_export(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Add each record's export columns; a record that arrives before its export fails the batch.

    Nothing of that batch is committed, so a restart with the complete exports table loads it.
    """
    joined = records.join(exports, "export_id", "left")
    unknown = F.raise_error(F.concat(F.lit("records of an unknown export: "), F.col("export_id").cast("string")))
    return joined.where(F.when(F.col("exported_at").isNull(), unknown.cast("boolean")).otherwise(F.lit(True)))


def clean_append(stream: DataFrame, exports: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Clean arriving records and append them to a history folder partitioned by export.

    A record with a non-whole ``achievements`` in a kept row fails the stream (nothing of that
    batch is committed) rather than being skipped.
    """
    cleaned = clean_steps(missing_tokens_to_null(stream, RAW_TEXT_COLUMNS))
    timed = _with_export(cleaned, exports.select("export_id", "exported_at"))
    writer = timed.writeStream.format("parquet").option("path", sink).partitionBy("export_id").outputMode("append")
    return _run(writer, checkpoint)


def dedup_append(stream: DataFrame, exports: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Drop repeated records and re-delivered exports before they reach the clean table.

    State: the (file name, crawl time, line) positions already seen. A re-delivered export has the
    same file name and crawl time as its original, so its records are recognised as repeats; an
    export that a copy with an earlier delivery (or, at the same time, a smaller id) supersedes is
    dropped whole.
    """
    counted = counted_exports(exports).select("export_id")
    known = _with_export(stream, exports.select("export_id", "file_name", "exported_at"))
    tagged = known.join(counted, "export_id", "left_semi")
    unique = tagged.dropDuplicates(["file_name", "exported_at", "line_no"])
    writer = (unique.drop("file_name", "exported_at").writeStream.format("parquet")
              .option("path", sink).outputMode("append"))
    return _run(writer, checkpoint)


def latest_state(stream: DataFrame, exports: DataFrame, changes: str, checkpoint: str) -> StreamingQuery:
    """Keep the newest clean row of every listing as streaming aggregation state.

    Each micro-batch emits the listings whose newest row changed; ``foreachBatch`` writes them
    under the batch id. ``latest_state_table`` folds that change log into one row per listing.
    The state keeps the greatest (exported_at, line_no, export_id), so a late export never
    overwrites a newer crawl, whatever the arrival order.
    """
    cleaned = clean_steps(missing_tokens_to_null(stream, RAW_TEXT_COLUMNS))
    timed = _with_export(cleaned, exports.select("export_id", "exported_at"))
    keyed = with_listing_key(timed).where(F.col("listing_id").isNotNull())
    head = [*KEY, "exported_at", "export_id", "line_no"]
    kept = ["url", "types", "name", "original_price", "discount_price", "is_free", "all_review_summary",
            "all_review_count", "all_review_positive_pct", "release_date"]
    newest = latest_rows(keyed.select(*head, *kept))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes))

    return _run(newest.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def latest_state_table(spark: SparkSession, changes: str) -> DataFrame:
    """One row per listing: the newest row among all emitted changes."""
    log = spark.read.parquet(changes).drop("batch_id")
    return latest_rows(log, KEY, RECENCY)


def quality_counts(stream: DataFrame, changes: str, checkpoint: str) -> StreamingQuery:
    """Running per-export quality counts, updated as each micro-batch completes."""
    t = missing_tokens_to_null(stream, RAW_TEXT_COLUMNS)
    kept = F.col("types").isNotNull()
    n_price = sum((is_price_reject(F.col(c)).cast("int") for c in PRICE_COLUMNS), F.lit(0))
    n_review = sum((is_review_reject(F.col(c)).cast("int") for c in REVIEW_COLUMNS), F.lit(0))
    counts = t.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~kept).alias("rows_dropped"),
        F.count_if(kept & is_invalid_date(F.col("release_date"))).alias("invalid_release_dates"),
        F.sum(F.when(kept, n_price).otherwise(0)).cast("bigint").alias("price_rejects"),
        F.sum(F.when(kept, n_review).otherwise(0)).cast("bigint").alias("review_rejects"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes))

    return _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def quality_counts_table(spark: SparkSession, changes: str) -> DataFrame:
    log = spark.read.parquet(changes)
    newest = log.groupBy("export_id").agg(F.max_by(F.struct(*[c for c in log.columns if c not in ("export_id", "batch_id")]),
                                                   "batch_id").alias("c"))
    return newest.select("export_id", "c.rows_in", "c.rows_dropped",
                         (F.col("c.rows_in") - F.col("c.rows_dropped")).alias("rows_out"),
                         "c.invalid_release_dates", "c.price_rejects", "c.review_rejects")


def price_changes(stream: DataFrame, exports: DataFrame, observed: str, events: str,
                  checkpoint: str) -> StreamingQuery:
    """Maintain price-change events as exports arrive, correct for late exports.

    Each batch appends its keyed observations (per listing, export and batch), then recomputes the
    events of every listing bucket the batch touched from all observations of those buckets and
    overwrites just those bucket folders. A late export that falls between two crawls therefore
    splits their event, and events it invalidates disappear.
    """
    counted = counted_exports(exports).select("export_id")
    cleaned = clean_steps(missing_tokens_to_null(stream, RAW_TEXT_COLUMNS))
    keyed = _with_export(with_listing_key(cleaned.select("export_id", "line_no", "url", "original_price"))
                         .where(F.col("listing_id").isNotNull()), exports.select("export_id", "exported_at"))
    keyed = keyed.join(counted, "export_id", "left_semi")
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(EVENT_BUCKETS))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = latest_rows(batch, keys=[*KEY, "export_id"], recency=["line_no"])
        rows = newest.withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(observed))
        touched = [r.bucket for r in spark.read.parquet(observed).where(F.col("batch_id") == batch_id)
                   .select("bucket").distinct().collect()]
        if not touched:
            return
        seen = spark.read.parquet(observed).where(F.col("bucket").isin(touched)).drop("batch_id")
        obs = latest_rows(seen, keys=[*KEY, "export_id"], recency=["line_no"])
        changed = price_change_events(obs).withColumn("bucket", bucket)
        # One marker row per touched bucket, so a bucket whose events all vanished is still replaced.
        markers = spark.createDataFrame([(b,) for b in touched], "bucket int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in changed.schema.fields if f.name != "bucket"],
            F.col("bucket").cast(changed.schema["bucket"].dataType).alias("bucket"))
        # The rows of a bucket are brought together first, or every task would write a file to every bucket.
        (changed.unionByName(markers).hint("rebalance", "bucket").write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(events))

    return _run(keyed.writeStream.outputMode("append").foreachBatch(write_batch), checkpoint)


def price_events_table(spark: SparkSession, events: str) -> DataFrame:
    return spark.read.parquet(events).where(F.col("listing_id").isNotNull()).drop("bucket")



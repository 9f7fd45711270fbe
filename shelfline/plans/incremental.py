"""The incremental load: exports that arrived since the last run are merged one by one, each in a logged run.

A store is a folder with two append-only tables, so it survives the session and a stop at any moment:

* ``rows``: a folder of rows for every run, with the listings that the run inserted or updated.
* ``run_log``: a row when a run starts and another when it ends.

A run's rows count only once the log says that it succeeded, which is a single write. So a stopped or
failed run leaves the catalogue as it was, and its export is loaded again. The rows of all pending runs are
prepared together, so the records are not read again for every run. No run rewrites the catalogue; ``publish``
does that once, after the last run.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.errors import EtlError, LoadError, TransformationError
from shelfline.functions.numbers import NOT_WHOLE, is_not_whole
from shelfline.operators.cleaning import clean_steps, missing_tokens_to_null
from shelfline.operators.listings import KEY, RECENCY, latest_rows, with_listing_key
from shelfline.operators.runs import pending_exports
from shelfline.plans.workspace import staged
from shelfline.sinks.tables import replace_table

log = logging.getLogger(__name__)

RUN_COLUMNS = ("run_id string, seq bigint, export_id bigint, attempt int, started_at timestamp_ntz, finished_at timestamp_ntz, "
               "status string, message string, rows_in bigint, rows_dropped bigint, rows_out bigint, inserted bigint, "
               "updated bigint, ignored bigint")
#: The folder of the rows that the catalogue held before the first run.
START = "start"


def _append(runs: DataFrame, root: str) -> None:
    known = [F.col(c) if c in runs.columns else F.lit(None).cast(kind).alias(c) for c, kind in map(str.split, RUN_COLUMNS.split(", "))]
    runs.select(known).coalesce(1).write.mode("append").parquet(f"{root}/run_log")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per run; a run without ``finished_at`` is at work or was stopped."""
    events = spark.read.schema(RUN_COLUMNS).parquet(f"{root}/run_log")
    last = F.max_by(F.struct(*events.columns), F.col("finished_at").isNotNull())
    return events.groupBy("run_id").agg(last.alias("run")).select("run.*")


def log_runs(exports: DataFrame, root: str, status: str, job: str, started_at: dt.datetime) -> None:
    """Log one run per export for a job that merges them together; call it when the job starts and when it has ended."""
    _append(exports.select("export_id").limit(0), root)  # so that there is a log to read
    earlier = (run_log(exports.sparkSession, root).where(~F.col("run_id").startswith(job))
               .groupBy("export_id").agg(F.max("attempt").alias("earlier")))
    ended = F.lit(None if status == "started" else dt.datetime.now(dt.UTC).replace(tzinfo=None)).cast("timestamp_ntz")
    _append(exports.join(earlier, "export_id", "left").select(
        F.concat_ws("-", F.lit(job), "export_id").alias("run_id"), "export_id", (F.coalesce("earlier", F.lit(0)) + 1).alias("attempt"),
        F.lit(started_at).cast("timestamp_ntz").alias("started_at"), ended.alias("finished_at"), F.lit(status).alias("status")), root)


def create_store(table: DataFrame, latest: DataFrame, runs: DataFrame, root: str) -> None:
    """Start a store from a loaded catalogue.

    ``latest`` are the listings already merged into it, with their crawl (see ``latest_listing_state``); they
    replace the table's own rows. ``runs`` is the log so far. Rows of the table itself count as the oldest.
    """
    own = with_listing_key(table).join(latest.select(*KEY), KEY, "left_anti")
    own = own.withColumns({c: F.lit(None).cast(latest.schema[c].dataType) for c in RECENCY})
    rows = own.unionByName(latest.select(own.columns)).withColumn("run", F.lit(START))
    rows.write.partitionBy("run").parquet(f"{root}/rows")
    _append(runs.withColumn("run_id", F.col("run_id").cast("string")), root)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    """The rows that count: those of the start and of runs that succeeded."""
    done = run_log(spark, root).where("status = 'succeeded'").select(F.col("run_id").alias("run"))
    done = done.unionByName(spark.range(1).select(F.lit(START).alias("run")))
    return spark.read.parquet(f"{root}/rows").join(done, "run", "left_semi")


def current_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after all runs that succeeded; rows of the start stay, repeats too, unless a run replaced them."""
    rows = _stored(spark, root)
    newest = latest_rows(rows.where(F.col("run") != START)).select(rows.columns)
    start = rows.where(F.col("run") == START)
    return start.join(newest.select(*KEY), KEY, "left_anti").select(rows.columns).unionByName(newest).drop("run", *KEY, *RECENCY)


def publish(spark: SparkSession, root: str, target: str) -> int:
    """Replace the table ``target`` with the current catalogue in one step."""
    return replace_table(current_catalogue(spark, root), target, f"{root}/published")


def _prepare(spark: SparkSession, root: str, records: DataFrame, runs: list[dict]) -> dict[str, dict]:
    """Write the new and newer listings of every run's export; returns the counts by run, or the error of a run.

    All exports are cleaned and compared together. Whether a listing is new to a run depends on the stored rows
    and on the runs before it, except for those that fail for their data. The rows wait for their runs: they
    count once the log says that the run succeeded.
    """
    of = "run string, seq bigint, export_id bigint, exported_at timestamp_ntz"
    tokens_null = missing_tokens_to_null(records)
    kept = F.col("types").isNotNull()

    def with_runs(some: list[dict]) -> DataFrame:
        table = spark.createDataFrame([(run["run_id"], run["seq"], run["export_id"], run["exported_at"]) for run in some], of)
        return tokens_null.join(F.broadcast(table), "export_id")

    found: dict[str, dict] = {}
    try:
        counted = {row.run: row.asDict() for row in with_runs(runs).groupBy("run").agg(
            F.count(F.lit(1)).alias("rows_in"), F.count_if(~kept).alias("rows_dropped"),
            F.first(F.when(kept & is_not_whole(F.col("achievements")), F.col("achievements")), True).alias("bad")).collect()}
        good = []
        for run in runs:
            counts = counted.get(run["run_id"], {"rows_in": 0, "rows_dropped": 0, "bad": None})
            figures = {c: counts[c] for c in ("rows_in", "rows_dropped")}
            rows_out = counts["rows_in"] - counts["rows_dropped"]
            if rows_out == 0:
                found[run["run_id"]] = figures | {"error": TransformationError("no record has a type", figures)}
            elif counts["bad"] is not None:
                found[run["run_id"]] = figures | {"error": TransformationError(f"achievements {NOT_WHOLE}: {counts['bad']}", figures)}
            else:
                found[run["run_id"]] = figures | {"rows_out": rows_out, "inserted": 0, "updated": 0, "ignored": 0}
                good.append(run)
        if not good:
            return found

        crawled = with_listing_key(with_runs(good).where(kept)).where(F.col("listing_id").isNotNull())
        at = F.max(F.struct(*RECENCY)).alias("at")
        held = _stored(spark, root).where(F.col("listing_id").isNotNull()).groupBy(*KEY).agg(at)
        held = held.select(*KEY, F.lit(None).cast("string").alias("run"), F.lit(0).cast("bigint").alias("seq"), "at")
        before = Window.partitionBy(*KEY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.max("at").over(before)
        change = F.when(earlier.isNull(), "inserted").when(earlier > F.col("at"), "ignored").otherwise("updated")
        changes = staged(crawled.groupBy(*KEY, "run", "seq").agg(at).unionByName(held).withColumn("change", change)
                         .where(F.col("run").isNotNull()).select(*KEY, "run", "change"), "incremental_changes")
        for row in changes.groupBy("run", "change").count().collect():
            found[row.run][row.change] = row["count"]

        clean = with_listing_key(clean_steps(with_runs(good))).where(F.col("listing_id").isNotNull()).drop("seq")
        new = latest_rows(clean.join(changes.where("change != 'ignored'"), [*KEY, "run"], "left_semi"), keys=[*KEY, "run"])
        new.hint("rebalance", "run").write.mode("append").partitionBy("run").parquet(f"{root}/rows")
        return found
    except PySparkException as error:
        if len(runs) == 1:
            read = {c: n for c, n in found.get(runs[0]["run_id"], {}).items() if c in ("rows_in", "rows_dropped")}
            return {runs[0]["run_id"]: {"error": LoadError(f"the merge failed: {error}", read)}}
    # One export can fail all; each is then prepared when its run starts.
    return {}


def _merge_export(spark: SparkSession, root: str, records: DataFrame, run: dict, prepared: dict[str, dict]) -> dict:
    """The counts of a run whose rows are written; raises the error of a run that can't succeed."""
    own = records.where(F.col("export_id") == run["export_id"])
    counts = prepared.get(run["run_id"]) or _prepare(spark, root, own, [run])[run["run_id"]]
    if "error" in counts:
        raise counts["error"]
    return counts


def load_pending(spark: SparkSession, root: str, records: DataFrame, exports: DataFrame) -> list[Row]:
    """Merge every export without a successful run, in order of delivery; returns the runs as logged.

    A failed run changes nothing and the next one starts. ``LoadError`` is raised after the last run if any failed.
    """
    runs = run_log(spark, root)
    attempts = {row.export_id: row.attempt for row in runs.groupBy("export_id").agg(F.max("attempt").alias("attempt")).collect()}
    crawls = exports.select("export_id", "exported_at")
    done, failed = [], 0
    pending = [
        {"run_id": uuid.uuid4().hex, "seq": export.seq, "export_id": export.export_id, "exported_at": export.exported_at}
        for export in pending_exports(exports, runs).join(crawls, "export_id").orderBy("seq").collect()]
    prepared = _prepare(spark, root, records, pending) if pending else {}
    columns = {part.split()[0]: None for part in RUN_COLUMNS.split(", ")}
    for export in pending:
        run = {c: export[c] for c in ("run_id", "seq", "export_id")} | {
            "attempt": (attempts.get(export["export_id"]) or 0) + 1, "status": "started",
            "started_at": dt.datetime.now(dt.UTC).replace(tzinfo=None)}
        _append(spark.createDataFrame([Row(**columns | run)], RUN_COLUMNS), root)
        try:
            run |= {"status": "succeeded"} | _merge_export(spark, root, records, export, prepared)
        except EtlError as error:
            failed += 1
            message, counts = error.args
            run |= {"status": "failed", "message": message} | counts
        run["finished_at"] = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        done.append(Row(**columns | run))
        _append(spark.createDataFrame(done[-1:], RUN_COLUMNS), root)
        log.info("export %s: %s", run["export_id"], run)
    if failed:
        raise LoadError(f"{failed} of {len(done)} runs failed; the run log tells why")
    return done

"""Export deliveries and the incremental load's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.dates import seconds_between
from shelfline.operators.listings import counted_exports
from shelfline.operators.sequences import running_sum


def export_lateness(exports: DataFrame) -> DataFrame:
    """Delivery lag, out-of-order arrival and re-delivery flags per export.

    ``out_of_order``: an export delivered strictly earlier has a strictly later crawl time. That is
    a running maximum of ``exported_at`` over strictly earlier delivery times. It runs per delivery
    day over one row per distinct delivery time, and a one-row-per-day table carries the maximum of
    all earlier days, so no task sees more than one day of deliveries.
    """
    lag = F.floor(seconds_between(F.col("exported_at"), F.col("delivered_at")))
    per_time = (exports.groupBy("delivered_at").agg(F.max("exported_at").alias("_latest_crawl"))
                .withColumn("_day", F.to_date("delivered_at")))
    before = Window.partitionBy("_day").orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    within = per_time.withColumn("_within_max", F.max("_latest_crawl").over(before))
    days = per_time.groupBy("_day").agg(F.max("_latest_crawl").alias("_day_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select("_day", F.max("_day_max").over(earlier_days).alias("_carry"))
    earlier = (within.join(carry, "_day", "left")
               .select("delivered_at", F.greatest("_within_max", "_carry").alias("_earlier_max")))
    first = counted_exports(exports).select("export_id", F.lit(False).alias("_counted_false"))
    return (exports.join(earlier, "delivered_at", "left")
                   .join(first, "export_id", "left")
                   .select("export_id", lag.cast("bigint").alias("lag_seconds"),
                           F.coalesce(F.col("_earlier_max") > F.col("exported_at"), F.lit(False)).alias("out_of_order"),
                           F.col("_counted_false").isNull().alias("is_redelivery")))


def load_run_summary(runs: DataFrame) -> DataFrame:
    seconds = seconds_between(F.col("started_at"), F.col("finished_at")).cast("double")
    return runs.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.coalesce(F.max(F.col("status") == "succeeded"), F.lit(False)).alias("succeeded"),
        F.max(F.col("finished_at").isNull()).alias("stopped"),
        F.min("started_at").alias("first_started"),
        F.coalesce(F.sum(F.when(F.col("finished_at").isNotNull(), seconds)), F.lit(0.0)).alias("run_seconds"))


def pending_exports(exports: DataFrame, runs: DataFrame) -> DataFrame:
    """Exports without a successful run, in the order the incremental load processes them."""
    per_export = runs.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "succeeded").alias("_done"),
        F.max_by("status", F.struct("attempt", "started_at")).alias("last_status"))
    todo = (exports.join(per_export, "export_id", "left")
                   .where(~F.coalesce(F.col("_done"), F.lit(False))))
    numbered = running_sum(todo, [], ["delivered_at", "export_id"], F.lit(1), F.to_date("delivered_at"), "seq")
    return numbered.select(F.col("seq").cast("bigint").alias("seq"), "export_id", "file_name", "delivered_at",
                           F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status")

"""Segmented order helpers against a plain per-key window (brute force) on made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.operators.runs import pending_exports
from shelfline.operators.sequences import running_count, with_neighbour


def _rows(n=400, keys=5, seed=3):
    rnd = random.Random(seed)
    # Key "hot" holds most rows, like a featured listing; values include NULLs.
    return [("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(keys)}", i, rnd.randrange(10),
             rnd.choice([None, 1.0, 2.0])) for i in range(n)]


def test_with_neighbour_matches_lag_and_lead(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, day long, v double")
    seg = F.col("t") / 37
    prev = with_neighbour(df, ["k"], ["t"], ["v", "t"], F.floor(seg))
    nxt = with_neighbour(df, ["k"], ["t"], ["t"], F.floor(seg), name="next", forward=True)
    w = Window.partitionBy("k").orderBy("t")
    expected = df.select("k", "t", F.lag("t").over(w).alias("p"), F.lead("t").over(w).alias("n"))
    got = (prev.select("k", "t", F.col("prev.t").alias("p"))
           .join(nxt.select("k", "t", F.col("next.t").alias("n")), ["k", "t"]))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_running_count_matches_window_sum(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, day long, v double").withColumn("flag", F.col("v").isNull())
    got = running_count(df, ["k"], ["t"], "flag", F.floor(F.col("t") / 50), "n")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("k", "t", F.sum(F.col("flag").cast("long")).over(w).alias("n"))
    assert sorted(got.select("k", "t", "n").collect()) == sorted(expected.collect())


def test_pending_exports_are_numbered_without_gaps(spark):
    exports = spark.range(100_000).select(
        F.col("id").alias("export_id"), F.lit("f").alias("file_name"),
        F.timestamp_add("MINUTE", F.col("id").cast("int") * 7 % 500_000, F.lit("2026-01-01").cast("timestamp"))
        .cast("timestamp_ntz").alias("delivered_at"))
    runs = spark.createDataFrame([], "export_id long, attempt int, started_at timestamp_ntz, status string")
    for adaptive in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        got = pending_exports(exports, runs).agg(F.min("seq"), F.max("seq"), F.count_distinct("seq"), F.count("seq")).first()
        assert tuple(got) == (1, 100_000, 100_000, 100_000)
    spark.conf.set("spark.sql.adaptive.enabled", "true")

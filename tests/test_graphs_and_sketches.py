"""Graph jobs and sketches against brute-force answers on made-up inputs and on the data folder."""

import os

from pyspark.sql import functions as F

from shelfline.operators.graphs import connected_components, weighted_pagerank
from shelfline.plans import catalog_jobs as jobs
from tests.conftest import data_root


def test_connected_components_small_graph(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("g", "g")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}


def test_pagerank_sums_to_one_and_is_symmetric(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcd"], "node string")
    pairs = [("a", "b", 1.0), ("b", "c", 1.0)]
    edges = spark.createDataFrame(pairs + [(d, s, w) for s, d, w in pairs], "src string, dst string, w double")
    scores = {r.node: r.score for r in weighted_pagerank(nodes, edges, tolerance=1e-12).collect()}
    assert abs(sum(scores.values()) - 1.0) < 1e-9
    assert abs(scores["a"] - scores["c"]) < 1e-9
    assert scores["b"] > scores["a"] > scores["d"]


def test_approx_distinct_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.01")
    est = {r.export_id: r.est_listings for r in jobs.approx_distinct_listings(spark, folder).collect()}
    keyed = jobs.listing_key(spark, folder).where(F.col("listing_id").isNotNull())
    exact = (jobs.raw(spark, folder).join(keyed, "url").groupBy("export_id")
             .agg(F.count_distinct("listing_kind", "listing_id").alias("n")).collect())
    for r in exact:
        assert abs(est[r.export_id] - r.n) <= 0.05 * r.n


def test_heavy_hitters_match_exact_shares(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r.tag: r.est_share for r in jobs.approx_tag_heavy_hitters(spark, folder).collect()}
    tags = jobs.split_lists(spark, folder).select(F.explode("popular_tags").alias("t"))
    total = tags.count()
    exact = {r.t: r["count"] / total for r in tags.groupBy("t").count().collect()}
    for t, share in exact.items():
        if share >= 0.02:
            assert abs(got[t] - share) <= 0.005
        if share < 0.015:
            assert t not in got


def test_price_quantiles_are_member_values(spark):
    folder = os.path.join(data_root(), "sf0.01")
    latest = jobs.latest(spark, folder)
    prices = {}
    for r in latest.where(F.col("original_price").isNotNull()).select(F.explode(F.array_distinct("genre")).alias("g"), "original_price").collect():
        prices.setdefault(r.g, []).append(r.original_price)
    for r in jobs.approx_price_quantiles(spark, folder).collect():
        values = sorted(prices[r.genre])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(x < v for x in values) / len(values)
            at_most = sum(x <= v for x in values) / len(values)
            assert v in values and below <= q + 0.01 and at_most >= q - 0.01



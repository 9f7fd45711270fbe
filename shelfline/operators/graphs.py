"""Graph jobs as iterated DataFrame joins: connected components and weighted PageRank.

Both loops cut the plan lineage with ``DataFrame.checkpoint()`` (into the session's checkpoint
directory) after every round, so neither the plan nor a lost executor's recomputation grows with
the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans.workspace import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node of its connected component.

    ``edges`` has columns ``src`` and ``dst`` (undirected). Large-star and small-star steps take turns:
    the first ties a node's larger neighbours to its smallest one, the second its smaller neighbours.
    The number of rounds grows with the logarithm of the longest chain; the loop ends when a round
    changes no edge. Minima are combined before each shuffle, and nodes with many neighbours are
    joined, never gathered.
    """
    checkpoint_root(nodes.sparkSession)
    u, v, low = F.col("u"), F.col("v"), F.col("low")
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    state = _edge_state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(v.alias("u"), u.alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        large = both.join(smallest, "u").where(v > u).select(v.alias("u"), low.alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(smallest, "u").where(v != low).select(v.alias("u"), low.alias("v"))
        pairs = small.unionByName(smallest.select("u", low.alias("v"))).distinct().checkpoint()
        before, state = state, _edge_state(pairs)
        if state == before:
            break
    return (nodes.join(pairs.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def _edge_state(pairs: DataFrame) -> tuple:
    """The number of edges and a checksum of them."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-10) -> DataFrame:
    """Stationary PageRank with uniform teleport over all nodes.

    ``edges``: ``src``, ``dst``, ``w`` (directed; add both directions for an undirected graph).
    A node passes its score to its out-neighbours in proportion to edge weight; a node without
    edges spreads its score over all nodes. Iterates until the L1 change is below ``tolerance``.
    """
    checkpoint_root(nodes.sparkSession)
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    shares = (edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"))
              .checkpoint())
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (nodes.select("node").join(has_out, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("score")).checkpoint())
    while True:
        dangling = ranks.where(~F.col("has_out")).select(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        flow = (shares.join(ranks.select(F.col("node").alias("src"), "score"), "src")
                .groupBy("dst").agg(F.sum(F.col("p") * F.col("score")).alias("inflow")))
        base = (1.0 - damping) / n
        new = (ranks.join(flow, ranks.node == flow.dst, "left")
               .select("node", "has_out", "score",
                       (F.lit(base) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(n)))
                       .alias("new_score")))
        new = new.checkpoint()
        delta = new.select(F.sum(F.abs(F.col("new_score") - F.col("score")))).first()[0]
        ranks = new.select("node", "has_out", F.col("new_score").alias("score"))
        if delta is None or delta < tolerance:
            break
    return ranks.select("node", "score")

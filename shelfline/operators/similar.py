"""Listings alike in tags and genres: an exact top-k similarity join.

Listings have about a dozen of rather few items, so most of them share some, and an index of items rules out
few pairs. The sets are compared as rows of 0/1 matrices instead: a matrix product counts the shared items of
millions of pairs at once. Blocks of bounded size are compared with each other in tasks of their own. Only
the best matches leave a task, so the work grows with the square of the distinct sets, but neither the memory
of a task nor the rows between tasks do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.vectors import runs
from shelfline.operators.listings import KEY
from shelfline.plans.workspace import staged

ITEM_COLUMNS = ["popular_tags", "genre"]
#: Sets in a block, about, and the least number of blocks, so that few sets use several tasks as well.
BLOCK = 1 << 15
LEAST_BLOCKS = 8
#: Sets that are compared at once, and the most cells of the matrix that holds them.
TILE = 2048
CELLS = 1 << 24


def similar_listings(latest: DataFrame, k: int = 10) -> DataFrame:
    """Per listing, the ``k`` others that share the largest part of their distinct tags and genres.

    Listings with the same items form one class, so copies are compared once. Listings without items have no
    matches.
    """
    listings = staged(_numbered_items(latest), "similar_items")
    order = Window.partitionBy("items").orderBy(*KEY)
    classes = staged(
        listings.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
        .groupBy("items").agg(F.sort_array(F.collect_list(F.struct(*KEY))).alias("members"))
        .select(F.col("members")[0].alias("class"), "items", "members"), "similar_classes")
    members = classes.select(F.col("class").alias("other"), "members")
    matches = _nearest_classes(classes, k + 1).join(members, "other").select("class", "similarity", "members")
    return _per_listing(listings.join(classes.select("items", "class"), "items"), matches, k)


def _numbered_items(latest: DataFrame) -> DataFrame:
    """Per listing, its distinct items as ascending numbers."""
    fields = [latest.select(*KEY, F.lit(c).alias("field"), F.explode(F.array_distinct(c)).alias("text"))
              for c in ITEM_COLUMNS]
    rows = staged(reduce(DataFrame.unionByName, fields).where(F.col("text").isNotNull()), "similar_texts")
    # One row per distinct item: the window runs over the vocabulary, not the listings.
    numbers = (rows.select("field", "text").distinct()
               .withColumn("item", F.row_number().over(Window.orderBy("field", "text"))))
    return (rows.join(numbers, ["field", "text"])
            .groupBy(*KEY).agg(F.sort_array(F.collect_list("item")).alias("items")))


class Sets:
    """Sets of item numbers, ordered by the key of their class."""

    def __init__(self, pieces: list[pa.RecordBatch]):
        table = pa.Table.from_batches(pieces).sort_by([(c, "ascending") for c in KEY]).combine_chunks()
        self.keys = table.select(KEY)
        items = table.column("items").combine_chunks()
        self.sizes = items.value_lengths().to_numpy()
        self.ends = np.concatenate(([0], np.cumsum(self.sizes)))
        self.items = items.flatten().to_numpy()

    def tiles(self, width: int) -> Iterator[slice]:
        """Stretches of sets whose matrix of so many columns has a bounded size."""
        step = max(1, min(TILE, CELLS // max(1, width)))
        return (slice(at, min(at + step, len(self.sizes))) for at in range(0, len(self.sizes), step))

    def matrix(self, tile: slice, known: np.ndarray) -> np.ndarray:
        """A row for each set and a column for each known item: 1 where the set has the item."""
        items = self.items[self.ends[tile.start] : self.ends[tile.stop]]
        rows = np.repeat(np.arange(tile.stop - tile.start), self.sizes[tile])
        columns = np.minimum(np.searchsorted(known, items), len(known) - 1)
        held = known[columns] == items
        out = np.zeros((tile.stop - tile.start, len(known)), dtype=np.float32)
        out[rows[held], columns[held]] = 1
        return out


def nearest_sets(own: Sets, others: Sets, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the set, place of the other and similarity of the ``k`` best matches of each own set, best first.

    Ties go to the earlier of the others. Sets that share nothing don't match.
    """
    # Quotients of larger numbers can lie too close together for the short type.
    kind = np.float32 if own.sizes.max() + others.sizes.max() < 2000 else np.float64
    rows, places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least = np.zeros(len(own.sizes))
    for there in others.tiles(len(np.unique(others.items))):
        known = np.unique(others.items[others.ends[there.start] : others.ends[there.stop]])
        table = others.matrix(there, known).T
        found = [(rows, places, scores)]
        for here in own.tiles(len(known)):
            shared = (own.matrix(here, known) @ table).astype(kind, copy=False)
            likeness = np.add.outer(own.sizes[here].astype(kind), others.sizes[there].astype(kind))
            likeness -= shared
            np.divide(shared, likeness, out=likeness)
            floor = least[here].astype(kind)
            hits = likeness > floor[:, None]
            if there.start == 0 and likeness.shape[1] > k:
                hits &= likeness >= np.partition(likeness, -k, axis=1)[:, -k, None]
            row, place = np.nonzero(hits)
            common = shared[row, place].astype(np.float64)
            row, place = row + here.start, place + there.start
            found.append((row, place, common / (own.sizes[row] + others.sizes[place] - common)))
        rows, places, scores = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((places, -scores, rows))
        rows, places, scores = rows[order], places[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        least[rows[rank == k - 1]] = scores[rank == k - 1]
        rows, places, scores = (part[rank < k] for part in (rows, places, scores))
    return rows, places, scores


def _nearest_classes(classes: DataFrame, k: int) -> DataFrame:
    """``class, other, similarity``: the ``k`` classes most like each one, itself included."""
    blocks = max(LEAST_BLOCKS, ceil(classes.count() / BLOCK))
    block = F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    others = classes.select(every.alias("a"), block.alias("b"), F.lit(False).alias("own"), "class.*", "items")
    own = classes.select(block.alias("a"), every.alias("b"), F.lit(True).alias("own"), "class.*", "items")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (others, own) in block_pairs(batches):
            rows, places, scores = nearest_sets(own, others, k)
            starts = np.searchsorted(rows, np.arange(len(own.sizes) + 1)).astype(np.int32)
            match = others.keys.take(places)
            found = pa.StructArray.from_arrays(
                [pa.array(-scores), *[match.column(c).combine_chunks() for c in KEY]], names=["distance", *KEY])
            yield from own.keys.append_column("found", pa.ListArray.from_arrays(pa.array(starts), found)).to_batches()

    pairs = others.unionByName(own).repartition(4 * blocks * blocks, "a", "b").sortWithinPartitions("a", "b", "own")
    kind = ", ".join(f"{c} {classes.schema['class'].dataType[c].dataType.simpleString()}" for c in KEY)
    best = (pairs.mapInArrow(compare, f"{kind}, found array<struct<distance double, {kind}>>")
            .groupBy(F.struct(*KEY).alias("class")).agg(F.sort_array(F.flatten(F.collect_list("found"))).alias("found")))
    return (best.select("class", F.explode(F.slice("found", 1, k)).alias("m"))
            .select("class", F.struct(*[F.col(f"m.{c}") for c in KEY]).alias("other"), (-F.col("m.distance")).alias("similarity")))


def block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple[Sets, Sets]]]:
    """The others and the own sets of each pair of blocks that has both; rows are sorted by pair, others first."""
    at, sides = None, ([], [])
    for (a, b, own), piece in runs(batches, "a", "b", "own"):
        if at != (a, b):
            if all(sides):
                yield at, (Sets(sides[0]), Sets(sides[1]))
            at, sides = (a, b), ([], [])
        sides[own].append(piece)
    if all(sides):
        yield at, (Sets(sides[0]), Sets(sides[1]))


def _per_listing(listings: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    """The ranked matches of each listing: those of its class without the listing itself."""
    best = Window.partitionBy("class").orderBy(F.desc("similarity"), "similar_kind", "similar_id")
    ranked = (matches.select("class", "similarity", F.inline("members").alias("similar_kind", "similar_id"))
              .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
              .groupBy("class").agg(F.sort_array(F.collect_list(
                  F.struct("n", "similar_kind", "similar_id", "similarity"))).alias("ranked")))
    others = F.filter("ranked", lambda m: (m.similar_kind != F.col("listing_kind")) | (m.similar_id != F.col("listing_id")))
    return (listings.join(ranked, "class")
            .select(*KEY, F.posexplode(F.slice(others, 1, k)).alias("position", "m"))
            .select(*KEY, (F.col("position") + 1).alias("rank"), "m.similar_kind", "m.similar_id", "m.similarity"))

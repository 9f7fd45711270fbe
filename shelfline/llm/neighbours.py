"""Approximate nearest neighbours by inner product, from forests of sorted hash strings.

Rows are dealt into blocks of bounded size. Each block holds a forest: in every tree, each vector has a
string of characters, and the strings are sorted. A character names the axis of a randomly turned space
that lies nearest to the vector, so similar vectors often share a prefix.

A query looks up the longest prefixes that it shares with a tree's strings. From there it ascends all
trees together, one character at a time, until the strings that share the prefix are enough candidates.
At the root every vector of the block is one. The candidates' exact inner products decide.

Every query visits every block, so the work grows with the number of queries times the number of rows.
Vectors are given one more component, which makes all of a block equally long: then the nearest by angle
has the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.vectors import is_usable, matrix, runs

TREES = 40
#: Characters of a string. Each takes one byte, so a string is one 32-bit number.
LENGTH = 4
#: Vectors have at most this many axes to choose from, each with two directions.
AXES = 64
#: A search goes on until it has this share of the block's vectors, and this many of them.
ENOUGH = 0.15
LEAST = 1024
#: Rows in a block, about, and the least number of blocks, so that small tables use several tasks as well.
BLOCK = 1 << 16
LEAST_BLOCKS = 8


def _turned_spaces(dimensions: int) -> np.ndarray:
    """Random axes for every tree and character, the same in every task."""
    draw = np.random.default_rng(dimensions)
    axes = min(AXES, dimensions)
    return np.stack([np.linalg.qr(draw.standard_normal((dimensions, axes)))[0] for _ in range(TREES * LENGTH)]).astype(np.float32)


def _strings(vectors: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """A row of strings for each tree: at each place the nearest axis, and in which direction it was nearest."""
    strings = np.zeros((TREES, len(vectors)), dtype=np.uint64)
    rows = np.arange(len(vectors))
    for i, space in enumerate(spaces):
        along = vectors @ space
        axis = np.abs(along).argmax(axis=1)
        character = axis * 2 + (along[rows, axis] > 0)
        strings[i // LENGTH] = (strings[i // LENGTH] << np.uint64(8)) | character.astype(np.uint64)
    return strings


class Forest:
    """The sorted strings of one block's vectors. Of equal vectors, only the ``k + 1`` smallest ids can be results."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate(([True], (vectors[1:] != vectors[:-1]).any(axis=1)))
        self.starts = np.flatnonzero(new)
        self.ends = np.minimum(np.append(self.starts[1:], len(ids)), self.starts + k + 1)
        self.ids, self.vectors, self.k = ids, vectors[self.starts].astype(np.float64), k
        squares = (self.vectors ** 2).sum(axis=1)
        longer = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.spaces = _turned_spaces(vectors.shape[1] + 1)
        strings = _strings(np.column_stack((self.vectors, longer)).astype(np.float32), self.spaces)
        self.order = strings.argsort(axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every query and tree, the first and last place of the strings with the prefix at which it stops."""
        strings = _strings(np.column_stack((queries, np.zeros(len(queries)))).astype(np.float32), self.spaces)
        size = self.strings.shape[1]
        enough = max(LEAST, ENOUGH * size)
        first, last = np.zeros((2, TREES, len(queries)), dtype=np.int64)
        last[:] = size
        waiting = np.ones(len(queries), dtype=bool)
        for left in range(LENGTH):  # characters cut off the end, in all trees alike
            shift = np.uint64(8 * left)
            prefix = strings >> shift
            low = np.stack([np.searchsorted(tree, p << shift) for tree, p in zip(self.strings, prefix, strict=True)])
            high = np.stack([np.searchsorted(tree, (p + np.uint64(1)) << shift) for tree, p in zip(self.strings, prefix, strict=True)])
            # A few trees with a crowd of near copies don't count for more than their part.
            found = np.minimum(high - low, 4 * enough / TREES).sum(axis=0)
            stop = waiting & (found >= enough)
            first[:, stop], last[:, stop] = low[:, stop], high[:, stop]
            waiting &= ~stop
        return first, last

    def search(self, own: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best candidates of each query, other than the query's own id."""
        first, last = self._ranges(queries)
        marked = np.zeros(len(self.starts), dtype=bool)
        for i, query in enumerate(queries.astype(np.float64)):
            marked[:] = False
            for tree in range(TREES):
                marked[self.order[tree, first[tree, i] : last[tree, i]]] = True
                if last[tree, i] - first[tree, i] == len(marked):
                    break
            candidates = np.flatnonzero(marked)
            scores = self.vectors[candidates] @ query
            if len(scores) > self.k + 1:  # rounding may differ between rows, so near ties stay for the exact order
                least = np.partition(scores, -self.k - 1)[-self.k - 1]
                candidates = candidates[scores >= least - 1e-9 * max(1.0, abs(least))]
            scores = (self.vectors[candidates] * query).sum(axis=1)
            copies = self.ends[candidates] - self.starts[candidates]
            places = np.repeat(self.starts[candidates] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
            ids, scores = self.ids[places], np.repeat(scores, copies)
            best = np.lexsort((ids, -scores))
            best = best[ids[best] != own[i]][: self.k]
            yield ids[best], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other rows with the largest inner product found.

    ``is_query`` tells which rows are queries; all rows are candidates. Ranks start at 1, and ties go to the
    smaller id. Ids are integers. Rows without an id take no part, nor do vectors that are null, empty or
    zero or hold a null or non-finite component. Vectors of different lengths are not compared. An id that occurs
    repeatedly is one query and one result, with its best score. Other columns only serve ``is_query``.
    """
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.abs(x).cast("double"))
    usable = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector"),
                            F.coalesce(is_query, F.lit(False)).alias("query"))
    usable = usable.where(F.col("id").isNotNull() & is_usable(F.col("vector"))).where(norm > 0)
    blocks = max(LEAST_BLOCKS, ceil(usable.count() / BLOCK))
    size = F.size("vector").alias("size")
    rows = usable.select(size, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("query"),
                         "id", "vector")
    queries = usable.where("query").select(size, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                           F.lit(True).alias("query"), "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, forest, at = [], None, None
        for (length, block, query), piece in runs(batches, "size", "block", "query"):
            if at != (length, block):
                held, forest, at = [], None, (length, block)
            if not query:
                held.append((piece.column("id").to_numpy(), matrix(piece.column("vector"))))
                continue
            if held:
                forest, held = Forest(*map(np.concatenate, zip(*held, strict=True)), k), []
            if forest:
                own = piece.column("id").to_numpy()
                found = list(forest.search(own, matrix(piece.column("vector"))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(own, [len(ids) for ids, _ in found])), pa.array(np.concatenate([ids for ids, _ in found])),
                     pa.array(np.concatenate([scores for _, scores in found]))], names=["query_id", "vec_id", "score"])

    found = (rows.unionByName(queries).repartition("size", "block").sortWithinPartitions("size", "block", "query")
             .mapInArrow(search, "query_id bigint, vec_id bigint, score double"))
    best = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

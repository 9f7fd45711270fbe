"""Benchmark contamination: passages of test items inside documents, exact, edited or paraphrased.

Word n-grams of the items are the seeds, except those far more frequent in the corpus than their
neighbours. Every document passage around a seed is aligned word by word with the item (Smith-Waterman),
so inserted, dropped and replaced words lower the score instead of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfline.llm.spans import as_text
from shelfline.llm.word_hashes import gram_hashes, word_hashes
from shelfline.plans.workspace import staged

WORDS = 3
#: An n-gram is a seed unless it is COMMON times as frequent as the rarest in every run of SPACING n-grams around it.
#: Copies, exact or edited, make n-grams unequal too, but phrases of everyday language far more so.
SPACING, COMMON = 4, 100
#: Longer items are compared in overlapping parts of so many words.
PART = 128
#: Words of a document around a seed that are compared.
REACH = PART
#: Seeds up to so many words apart share one passage.
TOGETHER = 64
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Alignment score, as a part of a perfect copy's, from which a document counts as contaminated.
LEAST_SCORE = 0.5
#: Entries of the filter that n-grams pass before the exact join. Its size is fixed, whatever the items are.
FILTER = 1 << 24


def _item_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for item, words in zip(batch["item_id"], word_hashes(batch["text"]), strict=True):
            for start in range(0, max(1, len(words) - PART // 2), PART // 2):
                part = words[start : start + PART]
                if len(part):
                    rows.append((item, start, part.view(np.int64), gram_hashes(part, WORDS).view(np.int64)))
        yield pd.DataFrame(rows, columns=["item_id", "part", "words", "grams"])


def _filter_of(grams: DataFrame) -> np.ndarray:
    """One bit for each remainder that the n-grams of a column ``gram`` leave."""
    places = grams.select(F.pmod("gram", F.lit(FILTER)).cast("int").alias("place")).distinct().toPandas()["place"]
    held = np.zeros(FILTER, dtype=bool)
    held[places] = True
    return np.packbits(held)


def _hits(texts: pd.Series, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text, its word hashes, its n-grams, and the places whose n-grams pass the filter."""
    for words in word_hashes(texts):
        grams = gram_hashes(words, WORDS)
        yield words, grams, np.flatnonzero(held[grams & np.uint64(FILTER - 1)])


def _count(packed):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            found = [grams[at] for _, grams, at in _hits(batch["text"], held)]
            grams, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.uint64), [])
            yield pd.DataFrame({"gram": grams.view(np.int64), "times": times})

    return run


def _passages(packed):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            rows = []
            for doc, (words, grams, at) in zip(batch["doc_id"], _hits(batch["text"], held), strict=True):
                while len(at):
                    near = at[at <= at[0] + TOGETHER]
                    first = max(0, int(near[0]) - REACH)
                    rows.append((doc, first, np.unique(grams[near]).view(np.int64),
                                 words[first : near[-1] + REACH].view(np.int64)))
                    at = at[len(near):]
            yield pd.DataFrame(rows, columns=["doc_id", "first_word", "grams", "passage"])

    return run


def alignment_scores(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """The best local alignment of each passage with its item, as a part of a perfect copy's score."""
    wide, high = max(map(len, passages)), max(map(len, items))
    text = np.zeros((len(passages), wide), dtype=np.int64)
    item = np.zeros((len(items), high), dtype=np.int64)
    inside, within = np.zeros(text.shape, dtype=bool), np.zeros(item.shape, dtype=bool)
    for i, (p, q) in enumerate(zip(passages, items, strict=True)):
        text[i, : len(p)], inside[i, : len(p)] = p, True
        item[i, : len(q)], within[i, : len(q)] = q, True
    slope = np.arange(wide, dtype=np.float32) * np.float32(-GAP)
    row, best = np.zeros((len(passages), wide + 1), dtype=np.float32), np.zeros(len(passages), dtype=np.float32)
    for j in range(high):
        same = (text == item[:, j : j + 1]) & inside & within[:, j : j + 1]
        cell = np.maximum(row[:, :-1] + np.where(same, np.float32(MATCH), np.float32(MISMATCH)), row[:, 1:] + GAP)
        # A gap along the passage costs the same for every word, so a running maximum covers all of them.
        row[:, 1:] = np.maximum.accumulate(np.maximum(cell, 0) + slope, axis=1) - slope
        best = np.maximum(best, row.max(axis=1))
    return best / (MATCH * np.array([len(q) for q in items]))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, first_word`` for every document that holds a copy of a test item.

    ``score`` is 1 for an exact copy and at least ``LEAST_SCORE``; ``first_word`` is where the compared
    passage begins, the first one of equal scores. Reads ``doc_id, text`` and ``item_id, text`` only. Null and blank texts match
    nothing, and repeated rows give one row. An item with fewer than ``WORDS`` words is never found.
    """
    spark = documents.sparkSession
    parts = staged(benchmark.select(as_text("item_id"), "text").mapInPandas(
        _item_parts, "item_id string, part int, words array<bigint>, grams array<bigint>"), "benchmark_parts")
    grams = parts.where(F.size("words") >= WORDS).select("item_id", "part", F.posexplode("grams").alias("at", "gram"))

    texts = documents.select(as_text("doc_id"), "text")
    packed = spark.sparkContext.broadcast(_filter_of(grams))
    times = texts.select("text").mapInPandas(_count(packed), "gram bigint, times bigint").groupBy("gram").agg(
        F.sum("times").alias("times"))
    order = Window.partitionBy("item_id", "part").orderBy("at")
    rarest = grams.join(times, "gram").withColumn("rarest", F.min("times").over(order.rowsBetween(0, SPACING - 1)))
    usual = rarest.withColumn("usual", F.max("rarest").over(order.rowsBetween(1 - SPACING, 0)))
    seeds = staged(usual.where(F.col("times") <= F.col("usual") * COMMON).select("item_id", "part", "gram").distinct(),
                   "benchmark_seeds")

    packed = spark.sparkContext.broadcast(_filter_of(seeds))
    passages = texts.mapInPandas(
        _passages(packed), "doc_id string, first_word int, grams array<bigint>, passage array<bigint>")
    pairs = (passages.select("*", F.explode("grams").alias("gram")).drop("grams").join(seeds, "gram")
             .drop("gram").distinct().join(parts.drop("grams"), ["item_id", "part"]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.iloc[start : start + 256]
                out = some[["doc_id", "item_id", "first_word"]].copy()
                out["score"] = alignment_scores(list(some["passage"]), list(some["words"])).astype(float)
                yield out[out["score"] >= LEAST_SCORE]

    scored = pairs.mapInPandas(score, "doc_id string, item_id string, first_word int, score double")
    return scored.groupBy(F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id"),
                          F.col("item_id").cast(benchmark.schema["item_id"].dataType).alias("item_id")).agg(
        F.max("score").alias("score"), F.max_by("first_word", F.struct("score", -F.col("first_word"))).alias("first_word"))

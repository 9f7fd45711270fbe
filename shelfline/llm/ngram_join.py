"""Groups of near-duplicate documents by an exact set-similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of distinct n-grams reaches a threshold;
links chain into groups. The join finds every link without comparing all pairs:

* Documents with equal sets count once, however many copies there are.
* Every set is ordered the same way, rare n-grams first, and only its prefix is joined: two sets that
  link must share an n-gram there. Frequencies come from all documents. They are counted in a table of
  fixed size by hash; n-grams that share a place in it count together, which keeps the order the same
  for all sets.
* Length, positional and suffix filters drop pairs that cannot link. The suffix filter compares in
  which hash ranges the two sets hold an odd number of n-grams: each range that differs stands for an
  n-gram that only one of them has. A sketch of fixed size serves while pairs are formed, and one with about
  as many ranges as the set has n-grams once they are.
* Sets that share an n-gram are first compared with a few common partners. Pairs that these links
  already connect need no comparison, so a large group of near copies costs a few links per copy.

Each remaining pair is verified once, on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.word_hashes import distinct, gram_hashes, word_hashes
from shelfline.operators.graphs import connected_components
from shelfline.plans.workspace import staged

#: The binary logarithm of the number of hash ranges that the suffix filter compares, and how many fit in a number.
RANGE_BITS = 9
WORD = 64
#: The binary logarithm of the size of the frequency table, and how many of its places one row carries.
PLACE_BITS = 20
TOGETHER = 16
#: Common partners with which the sets that share an n-gram are first compared. N-grams fall into classes with
#: partners of their own, since texts that share many n-grams would meet the same few partners at each of them.
PARTNERS = 2
CLASSES = 32
#: The binary logarithm of the size of the bitmap that marks the documents whose full sets are compared.
MARK_BITS = 26


def _set_id(grams: np.ndarray) -> int:
    """One hash for a whole set, from its ascending n-gram hashes."""
    places = np.arange(1, len(grams) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(((grams ^ places) * (places | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64))


def _ranks(texts: DataFrame, words: int) -> np.ndarray:
    """The rank of each place in the frequency table by the documents that hold its n-grams, in the upper bits.

    The place of an n-gram is the upper bits of its hash.
    """
    columns = [f"c{i}" for i in range(TOGETHER)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(1 << PLACE_BITS, dtype=np.int64)
        for batch in batches:
            grams = [distinct(gram_hashes(hashes, words)) for hashes in word_hashes(batch["text"])]
            held += np.bincount(_place(np.concatenate(grams)), minlength=len(held)) if grams else 0
        rows = held.reshape(-1, TOGETHER)
        used = np.flatnonzero(rows.any(axis=1))
        yield pd.DataFrame(rows[used], columns=columns).assign(row=used)

    counted = texts.select("text").mapInPandas(count, ", ".join(f"{c} bigint" for c in [*columns, "row"]))
    total = counted.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow().to_pandas()
    table = np.zeros(((1 << PLACE_BITS) // TOGETHER, TOGETHER), dtype=np.int64)
    table[total["row"]] = total[columns]
    ranks = np.unique(table.ravel(), return_inverse=True)[1].astype(np.uint64)
    return ranks << np.uint64(64 - PLACE_BITS)


def _place(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _rare_first(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The n-grams, rare ones first, as numbers that hold the rank and the rest of the hash."""
    return np.sort(ranks[_place(grams)] | (grams & np.uint64((1 << (64 - PLACE_BITS)) - 1)))


def _odd_ranges(grams: np.ndarray, range_bits: int = RANGE_BITS) -> np.ndarray:
    """One bit for every hash range: whether the set has an odd number of n-grams there.

    The lower bits of a hash are its range, so the two halves of a sketch together give the one of half its size.
    """
    ranges = 1 << range_bits
    counts = np.bincount((grams & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *[x.view(np.int64) for x in arrays]]))


def _sketches(words: int, similarity: Fraction, ranks):
    """For each text: set id, set size, the prefix of its set, and two sketches; the last three once for equal sets."""
    none = np.empty(0, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, prefixes, odd, fine, seen = [], [], [], [], [], set()
            for hashes in word_hashes(batch.column("text").to_pylist()):
                grams = distinct(gram_hashes(hashes, words))
                n, key = len(grams), _set_id(grams)
                new = n > 0 and key not in seen
                seen.add(key)
                keys.append(key)
                sizes.append(n)
                prefixes.append(_rare_first(grams, ranks.value)[: n - ceil(similarity * n) + 1] if new else none)
                odd.append(_odd_ranges(grams) if new else none)
                fine.append(_odd_ranges(grams, max(RANGE_BITS, n.bit_length())) if new else none)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()), *map(_lists, (prefixes, odd, fine))],
                names=["doc_id", "set_id", "n", "prefix", "odd", "fine"])

    return run


def _full_sets(words: int, marks):
    """Set id and n-grams of the texts whose document is marked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column("mark").to_numpy()
            marked = (marks.value[mark // WORD] >> (mark % WORD)) & 1 == 1
            texts = batch.column("text").filter(pa.array(marked)).to_pylist()
            sets = [distinct(gram_hashes(hashes, words)) for hashes in word_hashes(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.int64()), _lists(sets)], names=["set_id", "grams"])

    return run


def _mark() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << MARK_BITS))


def _marks(documents: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the marks of all given documents."""
    mark = documents.select(_mark().alias("mark"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("mark") % WORD).cast("int"))
    rows = mark.groupBy(F.floor(F.col("mark") / WORD).alias("row")).agg(F.bit_or(bit).alias("bits")).toArrow().to_pandas()
    marks = np.zeros((1 << MARK_BITS) // WORD, dtype=np.int64)
    marks[rows["row"]] = rows["bits"]
    return marks


def _similar_sizes(similarity: Fraction) -> tuple[Column, Column]:
    """Length and suffix filters on two sets ``a`` and ``b``, and how many n-grams they must share to link."""
    s = float(similarity) - 1e-9
    na, nb = F.col("a.n"), F.col("b.n")
    needed = F.ceil((na + nb) * (s / (1 + s)))
    apart = F.lit(0)
    for i in range((1 << RANGE_BITS) // WORD):
        apart = apart + F.bit_count(F.get("a.odd", F.lit(i)).bitwiseXOR(F.get("b.odd", F.lit(i))))
    return (F.least(na, nb) >= F.greatest(na, nb) * s) & (apart <= na + nb - 2 * needed), needed


def _may_link(pairs: DataFrame, sizes: DataFrame, similarity: Fraction) -> DataFrame:
    """The pairs ``src, dst`` whose sizes and finer sketches allow a link."""
    s = float(similarity) - 1e-9
    a, b = sizes.alias("a"), sizes.alias("b")
    na, nb = F.col("a.n"), F.col("b.n")

    def as_coarse_as(sketch: str, other: str) -> Column:
        half = (F.size(sketch) / 2).cast("int")
        joined = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(other), joined).otherwise(F.col(sketch))

    differing = F.zip_with(as_coarse_as("a.fine", "b.fine"), as_coarse_as("b.fine", "a.fine"),
                           lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, x: total + x)
    # Sets of similar size have sketches of the same size, or one twice as large as the other.
    similar = F.when(F.least(na, nb) >= F.greatest(na, nb) * s, apart <= na + nb - 2 * F.ceil((na + nb) * (s / (1 + s))))
    return (pairs.join(a, F.col("src") == F.col("a.set_id")).join(b, F.col("dst") == F.col("b.set_id"))
            .where(similar).select("src", "dst"))


def _partner_pairs(entries: DataFrame) -> DataFrame:
    """``src, dst``: every set with the common partners of its prefix n-grams."""
    kind = F.pmod("gram", F.lit(CLASSES))
    partner = [F.min_by("set_id", F.xxhash64("set_id", kind, F.lit(turn))) for turn in range(PARTNERS)]
    partners = entries.groupBy("gram").agg(F.array_distinct(F.array(*partner)).alias("partners"))
    pairs = entries.select("gram", "set_id").join(partners, "gram").select("set_id", F.explode("partners").alias("other"))
    return pairs.where("set_id != other").select(
        F.least("set_id", "other").alias("src"), F.greatest("set_id", "other").alias("dst")).distinct()


def _unconnected(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries of n-grams whose sets have several labels, with the labels."""
    labelled = entries.join(labels, "set_id")
    several = labelled.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return labelled.join(several.select("gram"), "gram", "left_semi")


def _other_pairs(labelled: DataFrame, similarity: Fraction) -> DataFrame:
    """``src, dst``: every pair of sets with different labels that share a prefix n-gram and may link, once.

    The positional filter takes the n-gram as the first one in common; that holds for one entry of
    every pair, so no link is lost.
    """
    a, b = labelled.alias("a"), labelled.alias("b")
    similar, needed = _similar_sizes(similarity)
    position = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= needed
    pairs = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.set_id") < F.col("b.set_id"))
                   & (F.col("a.label") != F.col("b.label")) & similar & position)
    return pairs.select(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst")).distinct()


def _verified(pairs: DataFrame, sizes: DataFrame, texts: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """The pairs whose full sets reach the similarity; only texts of paired sets are hashed.

    A bitmap of the documents that hold them goes to the tasks, so no text is shuffled. When it fills up,
    it lets further texts through, whose sets the join after it drops.
    """
    pairs = staged(_may_link(pairs, sizes, similarity), "ngram_pairs")
    paired = pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    marks = texts.sparkSession.sparkContext.broadcast(_marks(sizes.join(paired, "set_id", "left_semi")))
    sets = texts.select("text", _mark().alias("mark")).mapInArrow(_full_sets(words, marks), "set_id bigint, grams array<bigint>")
    sets = sets.repartition("set_id").join(paired, "set_id", "left_semi").dropDuplicates(["set_id"])

    # Both joins take the sets from the one shuffle above.
    first = sets.select(F.col("set_id").alias("src"), F.col("grams").alias("src_grams"))
    second = sets.select(F.col("set_id").alias("dst"), F.col("grams").alias("dst_grams"))
    common = F.size(F.array_intersect("src_grams", "dst_grams"))
    union = F.size("src_grams") + F.size("dst_grams") - common
    verified = (pairs.join(first, "src").join(second, "dst")
                .where(common * similarity.denominator >= union * similarity.numerator).select("src", "dst"))
    return staged(verified, "ngram_links")


def near_duplicate_groups(documents: DataFrame, words: int = 5, similarity: float = 0.8,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, set_id, n_shingles, component_id`` for every input row.

    ``component_id`` is the smallest id that links reach, the document's own included. A text with
    fewer than ``words`` words is one n-gram. A null or blank text has no n-grams and links with
    nothing, so it keeps its own id. Null ids are never the smallest unless a group has no other.
    N-grams are compared by 64-bit hashes. Other columns of the input are not read.
    """
    ratio = Fraction(str(similarity))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    ranks = documents.sparkSession.sparkContext.broadcast(_ranks(texts, words))
    sketched = staged(texts.mapInArrow(
        _sketches(words, ratio, ranks),
        f"doc_id {id_type}, set_id bigint, n int, prefix array<bigint>, odd array<bigint>, fine array<bigint>"), "ngram_sets")

    # Equal sets of different batches meet at their n-grams. A window needs the prefixes shuffled only once.
    listed = sketched.where("size(prefix) > 0")
    prefixes = listed.select("set_id", F.posexplode("prefix").alias("place", "gram"))
    same = Window.partitionBy("gram")
    shared = prefixes.select("*", F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"))
    entries = staged(shared.where("low < high").select("gram", "set_id", "place").dropDuplicates(["gram", "set_id"]), "ngram_entries")
    sizes = staged(listed.drop("prefix").join(entries.select("set_id").distinct(), "set_id", "left_semi")
                   .dropDuplicates(["set_id"]), "ngram_sizes")

    near = _verified(_partner_pairs(entries), sizes, texts, words, ratio)
    nodes = sizes.select(F.col("set_id").alias("node"))
    labels = staged(connected_components(nodes, near).toDF("set_id", "label"), "ngram_labels")
    labelled = _unconnected(entries, labels).join(sizes.select("set_id", "n", "odd"), "set_id")
    far = _verified(_other_pairs(labelled, ratio), sizes, texts, words, ratio)
    labels = staged(connected_components(nodes, near.unionByName(far)), "ngram_labels")

    lowest = sketched.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("lowest"))
    lowest = lowest.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    members = lowest.join(smallest, "component").select("set_id", "component_id")
    return (sketched.select("doc_id", "set_id", "n").join(members, "set_id", "left")
            .select("doc_id", "set_id", F.col("n").cast("long").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))

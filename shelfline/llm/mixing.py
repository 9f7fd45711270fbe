"""Mixing sources into one training order by a time-varying curriculum.

Every source has a weight schedule over the training run. Its integral says how many of the source's
words the run has asked for by any moment; inverting it gives each document the moment at which its
words are due. Documents are then range-sorted by that moment.

Only DataFrame functions run here. Sums inside a source are split by hash ranges of the documents, so
a source that holds most rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.sequences import running_sum
from shelfline.plans.workspace import staged

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: For each weight, how strongly the source is drawn on at the start and at the end of the run.
RAMPS = ((1.0, 0.5), (1.0, 1.0), (0.5, 1.0))
#: Every source's documents fall into 2**SEGMENT_BITS hash ranges that are summed apart.
SEGMENT_BITS = 12

BLANKS = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """The number of words, which are runs of characters other than the space and U+0009..U+000D."""
    one_each = F.regexp_replace(text, f"[{BLANKS}]*[^{BLANKS}]+[{BLANKS}]*", "x")
    blank = F.regexp_replace(one_each, f"^[{BLANKS}]+$", "")
    return F.coalesce(F.length(blank), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """``place, source, source_size, target`` from one row (source, source_size) per source.

    The sources share ``share`` times all words by weight. A target stops at ``most_repeats`` times the
    source's size, and the excess goes to the others by weight until no target is above its limit.
    """
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = ranked.withColumn("weight", F.get(weights, F.col("place") % len(WEIGHTS))).withColumn(
        "most", F.col("source_size") * F.lit(float(most_repeats)))
    # Sources reach their limits in the order of limit to weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(share)
    ranked = ranked.withColumn("level", (total - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                               / F.sum("weight").over(onward))
    # The level at the first source that stays below its limit holds for all such sources.
    free = F.when(F.col("level") < F.col("most") / F.col("weight"), F.col("level"))
    ranked = ranked.withColumn("shared", F.first(free, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return ranked.select("place", "source", "source_size",
                         F.coalesce(F.least("most", F.col("weight") * F.col("shared")), "most").alias("target"))


def moment_due(share: Column, start: Column, end: Column) -> Column:
    """When a source has given a share of its words, if its weight runs straight from start to end.

    The weight's integral, as a part of the whole, is a quadratic in time; this is its inverse.
    """
    return share * (start + end) / (start + F.sqrt(start * start + (end * end - start * start) * share))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    # A copy of the text's length, with a bar behind every word, tells where that word ends.
    shape = F.regexp_replace(F.regexp_replace(text, f"[^{BLANKS}]", "x"), f"[{BLANKS}]", " ")
    barred = F.regexp_replace(shape, "x ", "x|")
    return F.left(text, F.length(F.call_function("substring_index", barred, F.lit("|"), n.cast("int"))))


def _turns(documents: DataFrame, kept: Column, share: float, most_repeats: int) -> DataFrame:
    """``kept, draw, size, source_size, target, turns``; turns has the words and position of each use of a document.

    A source goes through its documents in hash order, again from the start if its target is larger,
    and the last document that it takes gives only the words still missing.
    """
    sized = staged(documents.select(kept.alias("kept"), "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id", "text").alias("draw")), "mixing_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, share, most_repeats), "mixing_targets")
    placed = sized.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    summed = running_sum(placed, ["place"], ["draw", "size"], F.col("size"),
                         F.shiftright("draw", 64 - SEGMENT_BITS), "until")

    start = F.col("until") - F.col("size")
    ramp = F.col("place") % len(RAMPS)
    at_start, at_end = (F.get(F.array(*[F.lit(r[i]) for r in RAMPS]), ramp) for i in (0, 1))

    def take(turn: Column) -> Column:
        begins = start + turn * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - begins))
        return F.struct(words.alias("words"), moment_due(
            F.least(F.lit(1.0), begins / F.col("target")), at_start, at_end).alias("position"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), take), lambda x: x["words"] > 0)
    return summed.select("kept", "draw", "size", "source_size", "target", turns.alias("turns"))


def mix_sources(documents: DataFrame, carry: tuple[str, ...] = ("doc_id",), share: float = 1.5,
                most_repeats: int = 2) -> DataFrame:
    """The documents in training order, with the carried columns and these:

    ``size`` (words of ``text``), ``source_size``, ``target`` (words the mix wants from the source),
    ``taken`` (words it takes from this document, repeats counted), and ``positions`` (a moment between
    0 and 1 for each time that the document is taken). Documents that the mix doesn't take come last.

    A null text has no words, and null is a source of its own. Repeated rows count each. Carried columns
    named like a result column give way to it. The result is the same in every run.
    """
    results = {"size", "source_size", "target", "taken", "positions"}
    kept = F.struct(*[F.col(c) for c in carry if c not in results], F.lit(0).alias("_"))
    taken = F.aggregate("turns", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    mixed = _turns(documents, kept, share, most_repeats).select(
        "kept", "draw", "size", "source_size", "target", taken.alias("taken"), F.col("turns.position").alias("positions"))
    # The hash spreads documents of one moment, or of none, over several tasks.
    return (mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "draw")
            .select("kept.*", "size", "source_size", "target", "taken", "positions").drop("_"))


def training_sequence(documents: DataFrame, carry: tuple[str, ...] = ("doc_id",), share: float = 1.5,
                      most_repeats: int = 2) -> DataFrame:
    """What a training run reads, in order: one row for each use of a document, with the carried columns and these:

    ``text``, ``words`` (that this use gives) and ``position`` (its moment, from 0 to 1). A text of which
    the mix takes only the first words ends there. Documents that the mix doesn't take are left out.
    """
    results = {"text", "words", "position"}
    kept = F.struct("text", *[F.col(c) for c in carry if c not in results])
    uses = _turns(documents, kept, share, most_repeats).select("kept", "draw", "size", F.explode("turns").alias("turn"))
    text = F.when(F.col("turn.words") < F.col("size"), first_words(F.col("kept.text"), F.col("turn.words"))).otherwise(
        F.col("kept.text"))
    return (uses.orderBy("turn.position", "draw").select("kept.*", "turn.words", "turn.position", text.alias("_text"))
            .withColumn("text", F.col("_text")).drop("_text"))

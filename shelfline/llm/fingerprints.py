"""Order-sensitive document fingerprints, whose likeness follows edit distance (Order MinHash).

A text's word k-mers are numbered by occurrence, so repeats count, and hashed into bins. Each bin keeps
its few smallest k-mers, puts them back in text order, and hashes them as one tuple. Moving, inserting
or replacing words changes tuples in proportion; plain sets of k-mers would not notice order or repeats.

Only DataFrame functions run here. Numbers of 64 bits hold a k-mer's hash in the upper and its place in
the text in the lower bits, so sorting them groups equal k-mers in text order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.sequences import with_neighbour
from shelfline.plans.workspace import staged

#: Words in a k-mer, k-mers in a tuple, and the binary logarithm of the number of bins.
KMER, TUPLE, BIN_BITS = 2, 2, 6
PLACE_BITS = 24
#: Bits of a tuple's hash that a fingerprint keeps for each bin.
KEPT_BITS = 26
#: Documents with ids in a range of this width find their successors together.
IDS_TOGETHER = 1024

#: A word, or a piece of one that is longer; texts without blanks so have k-mers too.
WORD = r"[^\x20\x09-\x0D]{1,16}"


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, an array with one number for every bin that has k-mers; null and empty texts have none."""
    place = (1 << PLACE_BITS) - 1
    hashed = ~place

    def nth(x: Column, i: Column) -> Column:
        # Equal k-mers stand together, so halving steps back find how many come before this one.
        same = lambda back: (F.get("_sorted", i - back).bitwiseAND(F.lit(hashed)) == x.bitwiseAND(F.lit(hashed)))
        count = F.aggregate("_steps", F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
        again = F.xxhash64(x.bitwiseAND(F.lit(hashed)), count).bitwiseAND(F.lit(hashed)).bitwiseOR(
            x.bitwiseAND(F.lit(place)))
        return F.when(same(F.lit(1)), again).otherwise(x)

    def kmer(word: Column, i: Column) -> Column:
        words = [word, *[F.get("_words", i + n) for n in range(1, KMER)]]
        return F.xxhash64(*words).bitwiseAND(F.lit(hashed)).bitwiseOR(i.cast("long").bitwiseAND(F.lit(place)))

    def in_place(x: Column) -> Column:
        hash_bits = 64 - BIN_BITS - PLACE_BITS
        return (F.shiftleft(_bin(x), 64 - BIN_BITS)
                .bitwiseOR(F.shiftleft(x.bitwiseAND(F.lit(place)), hash_bits))
                .bitwiseOR(F.shiftrightunsigned(x, PLACE_BITS).bitwiseAND(F.lit((1 << hash_bits) - 1))))

    def tuple_hash(x: Column, i: Column) -> Column:
        kept = F.lit((1 << (64 - BIN_BITS - PLACE_BITS)) - 1)
        earlier = [F.get("_placed", i - n) for n in range(TUPLE - 1, 0, -1)]
        members = [F.when(_bin(e) == _bin(x), e.bitwiseAND(kept)) for e in earlier] + [x.bitwiseAND(kept)]
        value = F.shiftleft(_bin(x), KEPT_BITS).bitwiseOR(
            F.xxhash64(*members).bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))
        following = F.get("_placed", i + 1)
        return F.when(following.isNull() | (_bin(following) != _bin(x)), value)

    # Each step is a column of its own, so that it is computed once and not for every element of the next.
    steps = F.array(*[F.lit(1 << n) for n in reversed(range(PLACE_BITS))])
    return (df.withColumn("_words", F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>")))
            .withColumn("_sorted", F.sort_array(F.transform("_words", kmer)))
            .withColumn("_steps", F.filter(steps, lambda s: s < F.size("_sorted")))
            .withColumn("_numbered", F.sort_array(F.transform("_sorted", nth)))
            .withColumn("_least", F.filter("_numbered", lambda x, i: (i < TUPLE) | (
                _bin(F.get("_numbered", i - TUPLE)) != _bin(x))))
            .withColumn("_placed", F.sort_array(F.transform("_least", in_place)))
            .withColumn(name, F.array_compact(F.transform("_placed", tuple_hash)))
            .drop("_words", "_sorted", "_steps", "_numbered", "_least", "_placed"))


def likeness(a: str, b: str) -> Column:
    """The share of bins, among those that either fingerprint has, with equal tuples; 1 for two empty ones."""
    bins = [F.transform(x, lambda v: F.shiftright(v, KEPT_BITS)) for x in (a, b)]
    either = F.size(F.array_union(*bins))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each bin."""
    return F.concat_ws("", F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 8, "0")))


def with_next_document(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` with each column's value in the document with the next higher id.

    The last document is followed by the first. Rows with one id follow each other by hash of the text;
    null ids come first. Ids are ordered within ranges of ``IDS_TOGETHER``, and the first document of
    every range is also sent to the range before it, so no task sees more than a range.
    """
    group = F.coalesce(F.floor(F.col("doc_id") / IDS_TOGETHER), F.lit(-(1 << 62)))
    firsts = documents.groupBy(group.alias("group")).agg(F.min("doc_id").alias("first_id"))
    firsts = with_neighbour(firsts, [], ["group"], ["group"], F.floor(F.col("group") / 4096), "before")
    firsts = staged(firsts.select("group", "first_id", F.col("before.group").alias("before")), "id_ranges")
    last = firsts.agg(F.max("group")).first()[0]
    firsts = firsts.select(F.col("first_id"), F.coalesce("before", F.lit(last)).alias("before"))

    sent = documents.join(firsts, documents["doc_id"].eqNullSafe(firsts["first_id"]), "left").drop("first_id")
    own = F.struct(group.alias("group"), F.lit(False).alias("lent"))
    lent = F.struct(F.col("before").alias("group"), F.lit(True).alias("lent"))
    sent = sent.withColumn("to", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, lent))))
    order = Window.partitionBy("to.group").orderBy("to.lent", "doc_id", "text_key")
    found = sent.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return found.where("NOT to.lent").drop("to", "before")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness.

    The edited text ends with the beginning of the next document in place of its own second half.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    A null text counts as empty. Reads ``doc_id`` and ``text`` only.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_fingerprint(texts.withColumn("text_key", F.xxhash64("text")), "text", "mark")
    paired = with_next_document(marked, ["text", "mark"])
    n_chars = F.length("text").cast("long")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    edited = paired.select("doc_id", n_chars.alias("n_chars"), "mark", "next_mark", edited.alias("edited"))
    return with_fingerprint(edited, "edited", "edited_mark").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("mark").alias("fingerprint"),
        as_text("edited_mark").alias("edited_fingerprint"), likeness("mark", "edited_mark").alias("near_edited"),
        likeness("mark", "next_mark").alias("near_next"))

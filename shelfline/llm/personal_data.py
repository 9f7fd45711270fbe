"""Personal data in texts: identifiers by pattern, and others by the contexts that they appear in.

Identifiers with a known shape are the seeds. The words around them form lexical patterns, and the
patterns and the identifier-like tokens that they surround form a graph. Scores pass along it in
rounds: a pattern is as sure as the tokens it surrounds, and a token as its patterns together. Tokens
found with a high score are seeds of further patterns in the next round.
Tokens that only sure patterns reveal are reported as ``context``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.spans import SPANS, as_text
from shelfline.plans.workspace import staged

KINDS = ("email", "ip", "card", "phone", "context")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Tokens that may identify somebody: six characters or more, with a digit.
TOKEN = re.compile(r"(?<![^\s\"'(\[<,;:=])(?=[A-Za-z._/@-]*+[0-9])[A-Za-z0-9][A-Za-z0-9._/@-]{4,}[A-Za-z0-9]")

#: Characters before and after an identifier in which its context lies.
BEFORE, AFTER = 80, 40
ROUNDS = 3
#: A pattern counts from so many different seeds on. From this score on it reveals tokens, and a token is a seed.
LEAST_SEEDS = 5
SURE = 0.8


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in DOTTED.finditer(text):
        parts, start = run[0].split("."), run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in parts[i : i + 4]):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_identifiers(text: str) -> Iterator[tuple[int, str, int, int]]:
    """Rank, kind, start and end of every identifier with a known shape, leftmost first for each kind."""
    for start, end in _emails(text):
        yield 0, "email", start, end
    if not DIGIT.search(text):
        return
    for start, end in _addresses(text):
        yield 1, "ip", start, end
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield 2, "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield 3, "phone", m.start(), m.end()


def _contexts(text: str, start: int, end: int) -> Iterator[str]:
    """Two patterns: the two words before a place, and the word on each side of it, if they lie whole within reach."""
    first, last = max(0, start - BEFORE), end + AFTER
    before, after = (DIGIT.sub("0", part.lower()).split() for part in (text[first:start], text[end:last]))
    if before and first and not text[first - 1].isspace() and not text[first].isspace():
        del before[0]
    if after and last < len(text) and not text[last - 1].isspace() and not text[last].isspace():
        del after[-1]
    if len(before) > 1:
        yield f"{before[-2]} {before[-1]} _"
    if before and after:
        yield f"{before[-1]} _ {after[0]}"


def surroundings(text: str, known: list) -> Iterator[tuple[int, int, int, bool, str]]:
    """Token hash, start, end, whether it is a seed, and pattern, for every seed and candidate token."""
    taken = sorted((start, end) for _, _, start, end in known)
    places = [(start, end, True) for start, end in taken]
    if DIGIT.search(text):
        at = 0
        for m in TOKEN.finditer(text):
            while at < len(taken) and taken[at][1] <= m.start():
                at += 1
            if at == len(taken) or taken[at][0] >= m.end():
                places.append((m.start(), m.end(), False))
    for start, end, seed in places:
        token = xxhash.xxh3_64_intdigest(text[start:end].encode("utf-8", "surrogatepass")) - (1 << 63)
        for pattern in _contexts(text, start, end):
            yield token, start, end, seed, pattern


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            known = list(known_identifiers(text)) if text else []
            rows.append((known, list(surroundings(text, known)) if text else []))
        yield pd.concat([batch[["doc_id", "text_key"]], pd.DataFrame(rows, columns=["known", "around"])], axis=1)


def _sureness(scores: DataFrame) -> DataFrame:
    """``pattern, sureness`` of the patterns that surround enough known or found identifiers."""
    return (scores.groupBy("pattern").agg(F.avg("score").alias("sureness"), F.count_if(F.col("score") >= SURE).alias("seeds"))
            .where(F.col("seeds") >= LEAST_SEEDS).drop("seeds"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, known, context`` for every row of ``doc_id, text``.

    ``known`` and ``context`` are arrays of spans (kind, start, end; code points, end exclusive);
    ``text_key`` is a hash of the text. Null and empty texts hold nothing. Repeated rows each get their
    spans, but count once as evidence. Other columns are not read.
    """
    texts = documents.select(as_text("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    found = texts.mapInPandas(_scan, f"doc_id string, text_key bigint, known {SPANS}, "
                              "around array<struct<token:bigint,start:int,end:int,seed:boolean,pattern:string>>")
    found = staged(found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType)), "personal_data")
    places = found.where(F.size("around") > 0).select("text_key", F.explode("around").alias("a")).select("text_key", "a.*")
    edges = staged(places.groupBy("pattern", "token").agg(F.max("seed").alias("seed")), "personal_data_graph")
    # A pattern around fewer tokens can never have enough seeds.
    usable = edges.groupBy("pattern").count().where(F.col("count") >= LEAST_SEEDS)
    edges = staged(edges.join(usable.select("pattern"), "pattern"), "personal_data_graph")
    scores = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        reached = edges.join(_sureness(scores), "pattern").groupBy("token").agg(
            F.when(F.max("seed"), 1.0).otherwise(
                1 - F.exp(F.sum(F.log(1.0 - F.least("sureness", F.lit(0.999)) * 0.9)))).alias("score"))
        scores = staged(edges.join(reached, "token", "left").withColumn(
            "score", F.coalesce("score", F.col("seed").cast("double"))), "personal_data_scores")
    sure = _sureness(scores).where(F.col("sureness") >= SURE)
    revealed = (places.where("NOT seed").join(sure, "pattern").select("text_key", "start", "end").distinct()
                .groupBy("text_key").agg(F.collect_list(F.struct(
                    F.lit(4).alias("rank"), F.lit("context").alias("kind"), "start", "end")).alias("context")))
    return found.join(revealed, "text_key", "left").select(
        "doc_id", "text_key", "known", F.coalesce("context", F.array().cast(SPANS)).alias("context"))

"""Text quality without hand labels: heuristics vote, a model weighs them, and a scorer learns from it.

Every heuristic calls a text good, bad or nothing. Expectation-maximisation over all votes estimates how
often each heuristic is right, and so how likely each text is good. A linear model on hashed sequences
of character classes learns those likelihoods and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.logistic import fit_logistic, sigmoid, with_constant
from shelfline.llm.sampling import draw

HEURISTICS = ("wording", "sentences", "symbols", "capitals", "shouts", "bars", "lines", "words")
BAD, SILENT, GOOD = 0, 1, 2
FEATURES = 512
#: At most about so many distinct texts train the scorer; the votes of all texts are weighed.
TRAINING_TEXTS = 8000
#: Words among which repeated ones are counted. The distinct share of any prose falls with the length that it is taken over.
WINDOW = 1000
#: Bytes turned into features at a time.
PIECE = 1 << 20

#: Characters by class; letters, digits and bytes of other alphabets have classes of their own.
CLASSES = (" \t", "\n\r", ".?", ",;:", "!", "|", "#$%&*@^~=+<>\\/", "'\"`", "()[]{}", "-_")
_CLASS = np.full(256, 14, dtype=np.uint32)
for _place, _chars in enumerate((*CLASSES, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789")):
    _CLASS[list(_chars.encode())] = _place
_CLASS[128:] = 10


def _distinct_share(parts: list[str]) -> float:
    return len(set(parts)) / max(1, len(parts))


def _distinct_words(words: list[str]) -> float:
    """The share of distinct words in successive windows, averaged by length."""
    return sum(len(set(words[i : i + WINDOW])) for i in range(0, len(words), WINDOW)) / max(1, len(words))


def heuristic_votes(text: str) -> list[int]:
    """The vote of each heuristic on one text; most know one kind of bad text and are silent otherwise."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    (blanks, breaks, stops, commas, shouts, bars, symbols, _, _, _, small, capitals, digits, *_) = np.bincount(
        _CLASS[raw], minlength=15)
    words, tokens = blanks + breaks + 1, text.split()
    plain = (blanks + breaks + stops + commas + small + capitals + digits) / max(1, len(raw))

    repeated = len(tokens) > 20 and _distinct_words(tokens) < 0.15

    def vote(good: bool, bad: bool) -> int:
        return BAD if bad else GOOD if good else SILENT

    return [vote(plain > 0.97 and not repeated, plain < 0.93), vote(False, words > 30 and stops < 0.002 * words),
            vote(False, symbols > 0.5 * words), vote(False, capitals > 0.5 * (small + capitals)),
            vote(False, shouts > 0.2 * words), vote(False, bars > 0.1 * words),
            vote(False, breaks > 3 and _distinct_share(text.split("\n")) < 0.5),
            vote(False, repeated)]


def features(text: str) -> np.ndarray:
    """Shares of hashed triples of character classes, and how many lines and words are distinct."""
    counts = np.zeros(FEATURES)
    raw = text.encode("utf-8", "surrogatepass")
    for start in range(0, len(raw), PIECE):
        c = _CLASS[np.frombuffer(raw[start : start + PIECE], dtype=np.uint8)]
        if len(c) > 2:
            triples = (c[:-2] * np.uint32(225) + c[1:-1] * np.uint32(15) + c[2:]) * np.uint32(0x9E3779B1)
            counts += np.bincount(triples >> np.uint32(23), minlength=FEATURES)
    distinct = [min(1.0, 4 * share) * 5 for share in (_distinct_share(text.split("\n")), _distinct_words(text.split()))]
    return np.append(np.sqrt(counts / max(1.0, counts.sum())) * 10, distinct)


def label_model(votes: np.ndarray, times: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely each row of votes means a good text; times: how many texts voted so.

    Every heuristic that casts a vote is right with a probability of its own, better than chance and
    whatever the text. The rounds estimate these and the share of good texts from each other.
    """
    cast, side = votes != SILENT, np.where(votes == GOOD, 1, -1)
    right, share = np.full(votes.shape[1], 0.8), 0.7
    good = np.zeros(len(votes))
    for _ in range(rounds):
        before = good
        good = sigmoid(np.log(share / (1 - share)) + (cast * side) @ np.log(right / (1 - right)))
        agree = np.where(side > 0, good[:, None], 1 - good[:, None]) * cast * times[:, None]
        right = ((agree.sum(axis=0) + 8) / ((cast * times[:, None]).sum(axis=0) + 10)).clip(0.7, 0.99)
        share = float(np.clip((good * times).sum() / times.sum(), 0.05, 0.95))
        if np.abs(good - before).max() < 1e-6:
            break
    return good


def score_quality(documents: DataFrame) -> DataFrame:
    """``doc_id, score, keep``: how likely each text is good, and whether that is more likely than not.

    Reads ``doc_id`` and ``text`` only. A null or blank text scores 0. Repeated rows each count.
    """
    texts = documents.select("doc_id", "text")

    @F.pandas_udf("string")
    def vote(some: pd.Series) -> pd.Series:
        return some.map(lambda text: "".join(map(str, heuristic_votes(text or ""))))

    # There are at most three votes to the power of the heuristics.
    patterns = texts.select(vote("text").alias("votes")).groupBy("votes").count().orderBy("votes").toPandas()
    if patterns.empty:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("keep"))
    table = np.array([[int(v) for v in row] for row in patterns["votes"]])
    likely = dict(zip(patterns["votes"], label_model(table, patterns["count"].to_numpy(dtype=float)), strict=True))

    part = TRAINING_TEXTS / int(patterns["count"].sum())
    chosen = texts.where(draw("text") < part).select("text").distinct()

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [t or "" for t in batch["text"]]
            yield pd.DataFrame({"x": [features(t) for t in known],
                                "y": [likely["".join(map(str, heuristic_votes(t)))] for t in known]})

    sample = chosen.mapInPandas(learn, "x array<double>, y double").toPandas()
    weights = np.zeros(FEATURES + 3) if sample.empty else fit_logistic(np.stack(sample["x"]), sample["y"].to_numpy())

    @F.pandas_udf("double")
    def score(some: pd.Series) -> pd.Series:
        return some.map(lambda t: float(sigmoid(with_constant(features(t)[None]) @ weights)[0]) if t and t.strip() else 0.0)

    return texts.select("doc_id", score("text").alias("score")).withColumn("keep", F.col("score") >= 0.5)

"""Language identification by the nearest of several centroids per language.

A text becomes a vector of character n-gram weights (TF-IDF, unit length). Each language has a few
centroids, found by clustering its training texts, so one language may hold unlike kinds of text. The
language of the nearest centroid by cosine wins, and a text that is far from all of them is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.sampling import draw
from shelfline.plans.workspace import staged

#: Hashed n-gram features.
FEATURES = 4096
LONGEST = 3
CENTROIDS = 4
#: A kind of text needs this part of its language's texts; fewer are odd or mislabelled ones.
LEAST_KIND = 0.05
#: About so many labelled texts of each language are used in training.
TEXTS_PER_LANGUAGE = 1500
#: A text is rejected below this part of the cosine that all but LOW_PERCENT of held-out texts of its length reach.
REJECT_BELOW = 0.5
LOW_PERCENT = 5
#: Length classes, by the binary logarithm of the number of n-grams.
CLASSES = 40
UNKNOWN = "und"

OTHER = re.compile(r"[\W\d_]+")
#: Letters, and a few numbers such as fractions.
LETTER = re.compile(r"[^\W\d_]")
#: Characters vectorised at a time.
PIECE = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the 1- to 3-character n-grams of a text's lower-case letters, by hashed feature."""
    counts = np.zeros(FEATURES, dtype=np.float32)
    for start in range(0, len(text), PIECE):
        letters = f" {OTHER.sub(' ', text[start:start + PIECE].lower())} "
        chars = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        hashed = np.zeros(len(chars), dtype=np.uint32)
        for n in range(min(LONGEST, len(chars))):
            hashed = hashed[: len(chars) - n] * np.uint32(31) + chars[n:] * _FACTORS[n]
            counts += np.bincount((hashed ^ (hashed >> np.uint32(15))) % np.uint32(FEATURES), minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter of any script; digits, fractions and other signs are none."""
    return isinstance(text, str) and any(found.group().isalpha() for found in LETTER.finditer(text))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(axis=-1) + 1).astype(int)


@dataclass
class LanguageModel:
    """Centroids with their languages, n-gram weights, and each centroid's least cosine by length class."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        found = []
        for start in range(0, len(texts), 256):
            some = texts.iloc[start : start + 256]
            known = np.array([bool(self.languages) and has_letter(t) for t in some])
            if not known.any():
                found.append(pd.DataFrame({"lang_pred": [UNKNOWN] * len(some), "score": 0.0, "rejected": True}))
                continue
            counts = np.stack([ngram_counts(t) if ok else np.zeros(FEATURES, np.float32)
                               for t, ok in zip(some, known, strict=True)])
            cosines = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
            best = cosines.argmax(axis=1)
            score = np.where(known, cosines.max(axis=1).clip(0, 1), 0.0)
            far = score < self.floors[best, np.minimum(_length_class(counts), CLASSES - 1)]
            found.append(pd.DataFrame({
                "lang_pred": np.where(known, np.array(self.languages, dtype=object)[best], UNKNOWN),
                "score": score.astype(float), "rejected": far | ~known}))
        return pd.concat(found) if found else pd.DataFrame({"lang_pred": [], "score": [], "rejected": []})


def _cluster(rows: np.ndarray) -> np.ndarray:
    """Spherical k-means from centres that lie far apart; rows have unit length. Centres of a few odd rows are left out."""
    centres = [_unit(rows.mean(axis=0))]
    for _ in range(min(CENTROIDS, len(rows)) - 1):
        farthest = (rows @ np.stack(centres).T).max(axis=1).argsort(kind="stable")
        centres.append(rows[farthest[int(LEAST_KIND * len(rows))]])
    centres = np.stack(centres)
    for _ in range(20):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(rows[nearest == k].mean(axis=0)) if (nearest == k).any() else centres[k]
                            for k in range(len(centres))])
    sizes = np.bincount((rows @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(sizes.max(), max(2, LEAST_KIND * len(rows)))]


def _held_out_floors(texts: list[str], vectors: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each length class, the cosine below which a text is too far from the language of these texts.

    Each half of the texts is compared with centroids of the other half, whole and cut to every shorter
    length, so short classes have as many cases as long ones. Classes beyond the longest text take the
    floor of their nearest neighbour. A single text cannot be held out; it gives no floors (NaN).
    """
    found: list[list[float]] = [[] for _ in range(CLASSES)]
    for half in range(2 if len(texts) > 1 else 0):
        centres = _cluster(vectors[1 - half :: 2])
        for text in texts[half::2]:
            lengths = [1 << n for n in range(1, min(len(text), PIECE).bit_length()) if 1 << n < len(text)]
            counts = np.stack([ngram_counts(text[:n]) for n in (*lengths, len(text))])
            nearest = (_unit(np.log1p(counts) * idf) @ centres.T).max(axis=1)
            for k, cosine in zip(np.minimum(_length_class(counts), CLASSES - 1), nearest, strict=True):
                found[k].append(float(cosine))
    known = [k for k in range(CLASSES) if found[k]]
    if not known:
        return np.full(CLASSES, np.nan)
    # Longer texts are nearer to their language, so a lower floor only comes from a few odd texts.
    lowest = np.maximum.accumulate([np.percentile(found[k], LOW_PERCENT) for k in known])
    return REJECT_BELOW * np.interp(range(CLASSES), known, lowest)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Train on the columns ``text`` and ``lang``; rows with a null in either teach nothing.

    Without any such row the model knows no language, and takes every text for an unknown one.

    Only a sample of at most about ``TEXTS_PER_LANGUAGE`` distinct texts for each language is read in
    full. Each language is clustered in a task of its own.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    # One row for each language, of which the model has several centroids each; so the texts stay where they are.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    sample = staged(known.join(sizes, "lang").where(draw("text") < F.lit(TEXTS_PER_LANGUAGE) / F.col("texts"))
                    .select("lang", "text").distinct(), "language_sample")

    def document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, texts = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                held += ngram_counts(text) > 0
                texts += 1
        yield pd.DataFrame({"feature": range(FEATURES), "held": held, "texts": texts})

    frequency = (sample.select("text").mapInPandas(document_frequency, "feature int, held long, texts long")
                 .groupBy("feature").agg(F.sum("held").alias("held"), F.sum("texts").alias("texts")).toPandas())
    idf = np.ones(FEATURES, dtype=np.float32)
    idf[frequency["feature"]] = np.log((1 + frequency["texts"]) / (1 + frequency["held"])) + 0.1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(filter(has_letter, rows["text"])) or list(rows["text"])
        vectors = _unit(np.log1p(np.stack([ngram_counts(t) for t in texts])) * idf)
        centres, floors = _cluster(vectors), _held_out_floors(texts, vectors, idf)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centres), "floors": [floors] * len(centres)})

    learned = (sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, floors array<double>")
               .orderBy("lang", "centroid").toPandas())
    if learned.empty:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), idf, np.zeros((0, CLASSES)))
    floors = np.stack(learned["floors"].map(np.asarray)).astype(float)
    # A language with a single text borrows the lowest floors of the others.
    held_out = ~np.isnan(floors[:, 0])
    floors[~held_out] = floors[held_out].min(axis=0) if held_out.any() else 0.0
    return LanguageModel(list(learned["lang"]), np.stack(learned["centroid"].map(np.asarray)).astype(np.float32), idf,
                         floors)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` for a text column.

    A null text, or one without a letter, is ``und`` with score 0, and is rejected.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    # Otherwise a filter on the result would make Spark run the model twice for every row.
    return predict.asNondeterministic()(text)

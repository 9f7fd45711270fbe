"""Toxicity by categories, with a chain of linear classifiers.

Each category's model sees which telling words a text has, and the probabilities of the categories
before it. In training those probabilities come from models that never saw the text (out of fold), so
later models learn how far they can trust the earlier ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.logistic import fit_logistic, sigmoid, with_constant
from shelfline.llm.sampling import draw
from shelfline.llm.word_hashes import distinct, word_hashes
from shelfline.plans.workspace import staged

#: About so many labelled texts are used in training.
TRAINING_TEXTS = 6000
#: A telling word stands in so many training texts. Its link with a category is so strong that, were no word linked
#: with it, a sample would show one like it in about this share of cases, however many words it has.
LEAST_TEXTS = 4
BY_CHANCE = 1e-3
FOLDS = 4

NO_WORD = re.compile(r"[\W\d_]+")


def _words(texts: pd.Series) -> Iterator[np.ndarray]:
    """The distinct words of each text by hash, without punctuation and digits."""
    return map(distinct, word_hashes(NO_WORD.sub(" ", t) if t else None for t in texts))


def telling_words(texts: list[np.ndarray], answers: np.ndarray) -> np.ndarray:
    """The words whose presence depends most on the 0/1 answers, in order of their hashes."""
    words, at = np.unique(np.concatenate(texts), return_inverse=True)
    toxic = np.repeat(answers, [len(t) for t in texts])
    held, both = np.bincount(at).astype(float), np.bincount(at, toxic)
    n, positive = len(answers), answers.sum()
    expected = held * positive / n
    spread = expected * (1 - held / n) * (1 - positive / n)
    chi = np.where(held >= LEAST_TEXTS, (both - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    # The tail of the chi-squared distribution falls with exp(-x / 2).
    return words[chi >= 2 * np.log(max(1, len(words)) / BY_CHANCE)]


def _presence(texts: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    found = np.zeros((len(texts), len(vocabulary)))
    for row, words in zip(found, texts, strict=True):
        if len(vocabulary) and len(words):
            at = np.searchsorted(words, vocabulary)
            row[:] = words[np.minimum(at, len(words) - 1)] == vocabulary
    return found


@dataclass
class ToxicityChain:
    """The telling words, and one weight vector per category in order."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        inputs = _presence(list(_words(texts)), self.vocabulary)
        for weights in self.weights:
            inputs = np.column_stack([inputs, sigmoid(with_constant(inputs) @ weights)])
        return pd.DataFrame(inputs[:, len(self.vocabulary):], columns=list(self.categories))


def fit_toxicity(labelled: DataFrame, categories: tuple[str, ...]) -> ToxicityChain:
    """Train on ``text`` and one 0/1 column per category; rows with a null in any of them teach nothing.

    The rows are collected, so pass a bounded sample, such as ``labelled_sample`` returns. Without any row
    to learn from, the model gives every text a probability of 0.
    """
    rows = labelled.dropna(subset=["text", *categories]).select("text", *categories).toPandas()
    if rows.empty:
        never = [np.append(np.zeros(earlier), -np.inf) for earlier in range(len(categories))]
        return ToxicityChain(categories, np.zeros(0, dtype=np.uint64), never)
    rows = rows.sort_values("text", ignore_index=True)
    texts = list(_words(rows["text"]))
    answers = rows[list(categories)].to_numpy(dtype=float)
    vocabulary = distinct(np.concatenate([telling_words(texts, y) for y in answers.T]))
    inputs, fold, weights = _presence(texts, vocabulary), np.arange(len(rows)) % FOLDS, []
    for y in answers.T:
        weights.append(fit_logistic(inputs, y))
        unseen = np.zeros(len(y))
        for k in range(FOLDS):
            unseen[fold == k] = sigmoid(with_constant(inputs[fold == k]) @ fit_logistic(inputs[fold != k], y[fold != k]))
        inputs = np.column_stack([inputs, unseen])
    return ToxicityChain(categories, vocabulary, weights)


def score_toxicity(documents: DataFrame, model: ToxicityChain) -> DataFrame:
    """``doc_id`` and a probability per category for every row; a null text is judged as an empty one."""

    @F.pandas_udf(", ".join(f"`{c}` double" for c in model.categories))
    def scores(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return documents.select("doc_id", scores("text").alias("scores")).select("doc_id", "scores.*")


def labelled_sample(documents: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """The documents with their labels, for about so many of the labelled ones, chosen by hash of the id."""
    chosen = draw("doc_id") < texts / max(1, labels.count())
    return documents.select("doc_id", "text").join(staged(labels.where(chosen), "label_sample"), "doc_id")

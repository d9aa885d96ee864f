"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are reliable, but the rest of a corpus is merely
unlabelled: it holds toxic documents that nobody has marked.  The classifier is
a linear model over the words present in a text.  It minimises the
class-prior-corrected risk: with prior p, positives P and unlabelled texts U,

    p * loss(P, toxic) + max(0, loss(U, clean) - p * loss(P, clean))

where the second term estimates the risk on clean texts and is kept from turning
negative, which is how a flexible model would otherwise overfit the positives.

Fitting uses a bounded sample (``max_positive`` and ``max_unlabelled`` distinct
texts); scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import fold, labelled_ids, limit_batches, read_table, sampled_texts
from gatehouse.llm.words import PUNCTUATION, hash_words

FOLDS = 5


class ToxicityModel(NamedTuple):
    """Weights by sorted word hash; ``bias`` alone scores a text without known words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts) -> np.ndarray:
        """Probability from 0 to 1 that each text is toxic; NULL counts as empty."""
        hashes, bounds = hash_words(texts, PUNCTUATION, ignore_case=True)
        rows = len(bounds) - 1
        if not len(self.words) or not len(hashes):
            return np.full(rows, _sigmoid(self.bias))
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        known = np.flatnonzero(self.words[at] == hashes)
        row = np.searchsorted(bounds, known, "right") - 1
        present = np.unique(row * len(self.words) + at[known])
        total = np.bincount(present // len(self.words), self.weights[present % len(self.words)], rows)
        return _sigmoid(total + self.bias)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_non_negative(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 300,
    rate: float = 0.1,
    decay: float = 1e-5,
) -> ToxicityModel:
    """Fit on the distinct word hashes of each text.

    Only words that stand in more positives than chance explains carry weight
    (Chernoff's bound on the count, at 1 in 20 for all words together).  Rare
    names in a few toxic texts therefore don't count.  Without positives every
    text scores 0.
    """
    if not positive or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -30.0)
    texts = [*positive, *unlabelled]
    words, count = np.unique(np.concatenate(texts), return_counts=True)
    seen = np.zeros(len(words))
    in_positive, times = np.unique(np.concatenate(positive), return_counts=True)
    seen[np.searchsorted(words, in_positive)] = times
    expected = count * len(positive) / len(texts)
    excess = seen * np.log(np.maximum(seen, 1) / expected) - seen + expected
    words = words[(seen > expected) & (excess > np.log(20 * max(np.sum(count > 1), 1)))]
    known = [np.flatnonzero(np.isin(words, text)) for text in texts]
    row = np.repeat(np.arange(len(texts)), [len(x) for x in known])
    column = np.concatenate(known)
    toxic = np.arange(len(texts)) < len(positive)
    n_pos, n_unl = len(positive), len(unlabelled)

    weights, bias = np.zeros(len(words)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(row, weights[column], len(texts)) + bias)
        clean_risk = -np.log(1 - p[~toxic]).mean() + prior * np.log(1 - p[toxic]).mean()
        # Derivative of the loss by the model's output, for each text.
        slope = np.where(toxic, -prior / n_pos, p / n_unl)
        if clean_risk < 0:  # held at zero: only the first term counts
            slope = np.where(toxic, -prior * (1 - p) / n_pos, 0.0)
        gradient = np.append(np.bincount(column, slope[row], len(words)) + decay * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        weights -= change[:-1]
        bias -= change[-1]
    return ToxicityModel(words, weights, bias)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = hash_words(batch["text"], PUNCTUATION, ignore_case=True)
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.record_batch({"words": pa.array(sets, pa.binary())})


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_positive: int = 3_000, max_unlabelled: int = 6_000
) -> ToxicityModel:
    """Learn from documents marked ``toxic`` and a sample of the others.

    The prior is the share of toxic texts among those others: what the labelled
    documents show, less the toxic ones that are labelled.  Copies of a text count
    once.
    """
    marked = labelled_ids(documents, labels, "toxic")
    found = marked.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not found["toxic"]:
        return fit_non_negative([], [], 0.5)
    toxic = marked.where("label = 1").select("doc_id")
    others = documents.select("doc_id").join(toxic, "doc_id", "left_anti")
    texts = [
        [
            np.frombuffer(r["words"], np.uint64)
            for r in sampled_texts(documents, ids, most).mapInArrow(_distinct_words, "words binary").collect()
        ]
        for ids, most in ((toxic, max_positive), (others, max_unlabelled))
    ]
    share, labelled = found["toxic"] / found["n"], found["n"] / max(documents.count(), found["n"])
    hidden = share * (1 - labelled) / max(1 - share * labelled, 1e-9)
    return fit_non_negative(*texts, min(max(hidden, 0.01), 0.5))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row, each over its whole text.

    Empty and NULL texts get the score of a text without any known word.
    """

    limit_batches(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.score(batch["text"]))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""

    limit_batches(documents.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch["text"]) < threshold))

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw a fifth of the labels.

    ``held_out`` marks that fifth; ``predicted`` is 1 from a score of 0.5.
    """
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train_toxicity(documents.where(fold(F.col("doc_id"), FOLDS) != 0), labels)
    return score_toxicity(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )

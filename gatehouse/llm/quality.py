"""Text quality by compression: does a text read like good or like bad documents?

One zstandard dictionary is built from good labelled text and one from bad.  A
text compresses better with the dictionary of its own kind, so the normalised
difference of the two compressed sizes tells the kinds apart; a logistic curve
fitted on other labelled texts turns it into a probability.

Texts are compressed in short independent blocks.  In a long frame the text
itself becomes the dictionary, and the difference would fade with length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import fold, labelled_ids, limit_batches, read_table, sampled_texts
from gatehouse.llm.words import utf8

FOLDS = 5
BLOCK_BYTES = 512
LEVEL = 3


class QualityModel(NamedTuple):
    """Two dictionaries, and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def difference(self, texts) -> np.ndarray:
        """(bad size - good size) / (bad size + good size) of each text; 0 if empty."""
        data, offsets = utf8(texts)
        data, out = memoryview(data), np.zeros(len(offsets) - 1)
        good, bad = _compressor(self.good), _compressor(self.bad)
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            with_good = with_bad = 0
            for at in range(start, end, BLOCK_BYTES):
                block = data[at : min(at + BLOCK_BYTES, end)]
                with_good += len(good.compress(block))
                with_bad += len(bad.compress(block))
            if end > start:
                out[i] = (with_bad - with_good) / (with_bad + with_good)
        return out

    def score(self, texts) -> np.ndarray:
        """Probability from 0 to 1 that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(texts) + self.offset, -30, 30)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_checksum=False,
        write_content_size=False,
        write_dict_id=False,
    )


def build_dictionary(blocks: list[bytes], size: int = 32_768) -> bytes:
    """A zstandard dictionary of the blocks; of too few blocks, their plain text."""
    if sum(map(len, blocks)) >= 8 * size:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    return b"".join(blocks)[-size:]


def fit_curve(difference: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic regression of ``good`` on ``difference``."""
    spread = difference.std() or 1.0
    x = np.column_stack([difference / spread, np.ones(len(difference))])
    beta = np.zeros(2)
    for _ in range(steps):  # Newton's method with a slight pull to 0, as kinds may separate fully
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - good) + 1e-2 * beta
        beta -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient)
    return float(beta[0] / spread), float(beta[1])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"].to_pylist()]
        cut = [[t[i : i + BLOCK_BYTES] for i in range(0, len(t), BLOCK_BYTES)] for t in texts]
        yield pa.record_batch({"block": pa.array([b for c in cut for b in c], pa.binary())})


def train_quality(
    documents: DataFrame, labels: DataFrame, max_texts: int = 6_000, max_blocks: int = 8_000
) -> QualityModel:
    """Learn from labelled documents: half for the dictionaries, half for the curve.

    Each dictionary is built from at most ``max_blocks`` blocks of at most
    ``max_texts`` texts, the curve from at most ``max_texts`` other ones.  Copies
    count once.  If one kind is missing, every text scores the share of good
    ones, or 0.5 without any label.
    """
    marked = labelled_ids(documents, labels, "quality")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    sample = {}
    for kind in (0, 1):
        texts = sampled_texts(documents, marked.where((half == 0) & (F.col("label") == kind)), max_texts)
        blocks = texts.mapInArrow(_blocks, "block binary").distinct()
        sample[kind] = [bytes(r["block"]) for r in blocks.orderBy(F.xxhash64("block")).limit(max_blocks).collect()]
    if not sample[0] or not sample[1]:
        found = marked.agg(F.avg("label").alias("good")).first()["good"]
        share = min(max(0.5 if found is None else found, 1e-6), 1 - 1e-6)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    model = QualityModel(build_dictionary(sample[1]), build_dictionary(sample[0]), 1.0, 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"label": batch["label"], "difference": pa.array(model.difference(batch["text"]))})

    rest = sampled_texts(documents, marked.where(half == 1), max_texts).select("text", "label")
    rows = rest.mapInArrow(measure, "label int, difference double").collect()
    if not rows:
        return model
    slope, offset = fit_curve(np.array([r["difference"] for r in rows]), np.array([r["label"] for r in rows]))
    return model._replace(slope=slope, offset=offset)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row, each over its whole text; NULL counts as empty."""

    limit_batches(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.score(batch["text"]))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from a model that never saw a fifth of the labels.

    ``held_out`` marks that fifth.  ``predicted`` is 1 from a score of 0.3: a
    corpus keeps doubtful texts and loses only those that look clearly bad.
    """
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train_quality(documents.where(fold(F.col("doc_id"), FOLDS) != 0), labels)
    return score_quality(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )

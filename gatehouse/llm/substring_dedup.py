"""Removing passages that already stand elsewhere in the corpus.

Every window of ``window`` consecutive words gets a Karp-Rabin hash.  A window
whose words also start earlier, in a document with a smaller id or earlier in
the same document, is a repeat; overlapping repeats merge into the longest
stretches, and those words are removed.

How the work is spread: window hashes are dealt to buckets by value, so equal
windows meet in one task.  A task packs its windows into a few binary columns
per bucket, about 11 bytes a window, and settles repeats within its own slice of
the documents first.  Of a passage that stands in a third of all documents, only
one window for each slice travels.

Documents are compared by ``doc_id``: rows that share one count as one document
and are each cut at the same words.  Rows without an id come before all others
and are told apart by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import document_key, read_table
from gatehouse.llm.words import hash_words, rolling, row_groups, utf8

SLICE_BYTES = 16 << 20
_PACKED = "bucket int, ids binary, bases binary, counts binary, gaps binary, hashes binary"


def _pack(ids: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Places sorted by document and start, as runs of small gaps."""
    gap = np.diff(starts, prepend=0)
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (gap[1:] > 65_535) | (gap[1:] < 0)
    first = np.flatnonzero(new)
    gap[first] = 0
    counts = np.diff(first, append=len(ids))
    return ids[first].tobytes(), starts[first].astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(), gap.astype(np.uint16).tobytes()


def _unpack(ids: bytes, bases: bytes, counts: bytes, gaps: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(counts, np.int32)
    gap = np.cumsum(np.frombuffer(gaps, np.uint16), dtype=np.int64)
    first = np.cumsum(counts) - counts
    starts = gap + np.repeat(np.frombuffer(bases, np.int32) - gap[first], counts)
    return np.repeat(np.frombuffer(ids, np.int64), counts), starts


def _windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and hash of every window, by document and start."""
    batch = batch.take(pc.sort_indices(batch["doc_id"]))
    hashes, bounds = hash_words(batch["text"])
    first = np.arange(max(len(hashes) - window + 1, 0))
    row = np.repeat(np.arange(len(batch)), np.diff(bounds))[: len(first)]
    whole = first + window <= bounds[row + 1]
    values = rolling(hashes, window)[whole]
    return batch["doc_id"].to_numpy()[row[whole]], (first - bounds[row])[whole], values


def _deal(window: int, buckets: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_groups(utf8(batch["text"])[1], SLICE_BYTES):
                ids, starts, hashes = _windows(batch.slice(a, b - a), window)
                order = np.argsort(hashes, kind="stable")
                repeat = np.zeros(len(hashes), bool)
                repeat[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
                # A repeat in another row of the same document at the same place is no earlier one.
                lead = order[np.maximum.accumulate(np.where(repeat[order], 0, np.arange(len(order))))]
                settled = np.zeros(len(hashes), bool)
                settled[order] = repeat[order] & ((ids[order] != ids[lead]) | (starts[order] != starts[lead]))
                rows = []
                open_ = np.flatnonzero(~repeat)
                bucket = ((hashes[open_] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
                by_bucket = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
                for k in range(buckets):
                    if len(mine := open_[by_bucket[cuts[k] : cuts[k + 1]]]):
                        rows.append((k, *_pack(ids[mine], starts[mine]), hashes[mine].tobytes()))
                if len(mine := np.flatnonzero(settled)):
                    rows.append((int(hashes[mine[0]] % np.uint64(buckets)), *_pack(ids[mine], starts[mine]), b""))
                if rows:
                    yield pa.record_batch(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 5, strict=True)],
                        names=["bucket", "ids", "bases", "counts", "gaps", "hashes"],
                    )

    return deal


def _spans(ids: np.ndarray, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge the windows of each document into (first, end) word spans, packed."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + window)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids))[: len(first)] - 1
    pairs = np.column_stack([starts[first], starts[last] + window]).astype(np.int32)
    owner = ids[first]
    cuts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.empty(0, int)
    packed = [pairs[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(owner)], strict=False)]
    return pa.record_batch({"doc_id": pa.array(owner[cuts], pa.int64()), "spans": pa.array(packed, pa.binary())})


def _find_repeats(window: int):
    def find(bucket: pa.Table) -> pa.Table:
        """Repeated windows of one bucket, as spans of each document."""
        columns = [bucket[c].to_pylist() for c in ("ids", "bases", "counts", "gaps")]
        places = [_unpack(*x) for x in zip(*columns, strict=True)]
        hashes = [np.frombuffer(h, np.uint64) for h in bucket["hashes"].to_pylist()]
        settled = [p for p, h in zip(places, hashes, strict=True) if not len(h)]
        asked = [(p, h) for p, h in zip(places, hashes, strict=True) if len(h)]
        ids = np.concatenate([p[0] for p, _ in asked] or [np.empty(0, np.int64)])
        starts = np.concatenate([p[1] for p, _ in asked] or [np.empty(0, np.int64)])
        value = np.concatenate([h for _, h in asked] or [np.empty(0, np.uint64)])
        order = np.argsort(value)
        same = value[order[1:]] == value[order[:-1]]
        shared = np.zeros(len(order), bool)
        shared[1:] |= same
        shared[:-1] |= same
        some = order[shared]
        some = some[np.lexsort((starts[some], ids[some], value[some]))]
        lead = np.ones(len(some), bool)
        lead[1:] = value[some[1:]] != value[some[:-1]]
        lead = some[np.maximum.accumulate(np.where(lead, np.arange(len(some)), 0))] if len(some) else some
        later = some[(ids[some] != ids[lead]) | (starts[some] != starts[lead])]
        return pa.Table.from_batches(
            [_spans(np.concatenate([ids[later], *(p[0] for p in settled)]), np.concatenate([starts[later], *(p[1] for p in settled)]), window)]
        )

    return find


def repeated_spans(documents: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, spans): word spans of each document that repeat earlier text.

    A row without an id stands under its :func:`~gatehouse.llm.tables.document_key`.
    ``spans`` is an array of packed int32 (first word, end) pairs; spans of
    different entries may overlap.  Equal windows meet in one of as many buckets
    as the session has shuffle partitions.
    """
    buckets = max(32, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = documents.select(document_key(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    return (
        rows.mapInArrow(_deal(window, buckets), _PACKED)
        .groupBy("bucket")
        .applyInArrow(_find_repeats(window), "doc_id long, spans binary")
        .groupBy("doc_id")
        .agg(F.collect_list("spans").alias("spans"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if spans.as_py():
                pairs = np.frombuffer(b"".join(spans.as_py()), np.int32).reshape(-1, 2)
                pairs = pairs[pairs[:, 0] < len(words)]
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, pairs[:, 0], 1)
                np.add.at(depth, np.minimum(pairs[:, 1], len(words)), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``documents``.

    Words are separated by ASCII white space and kept as they are; ``text`` joins
    those that remain with single spaces.  A NULL text has no words.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    spans = repeated_spans(documents, window).withColumnRenamed("doc_id", "key")
    joined = rows.join(spans, document_key(F.col("doc_id"), F.col("text")) == F.col("key"), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 20 or more repeated words go."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))

"""Near copies by SimHash fingerprints, compared at the words of a covering code.

A document's fingerprint has 64 bits; bit i is 1 if it is set in over half of the
hashes of the document's word shingles.  Two documents are linked if their
fingerprints differ in at most three bits.

Comparing all pairs is out of the question.  Instead:

* Of two 32-bit halves with at most three differing bits in all, one half
  differs in one bit at most.
* In the space of 32-bit halves, the anchors are the words of the Hamming code of
  length 31 with one free bit.  Every half lies within one bit (the covering
  radius) of its nearest anchor.
* A fingerprint is copied to every anchor within two bits of its half: covering
  radius plus the one bit that may differ.  At most 17 anchors qualify.  A linked
  pair therefore meets at the anchor nearest to either of them.
* Only fingerprints that meet at an anchor are compared, over all 64 bits.

Equal fingerprints are merged first, so any number of copies costs one comparison.
An anchor passes on a spanning set of its links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import document_key, limit_batches, read_table
from gatehouse.operators.components import connected_components
from gatehouse.sources.tables import ensure_checkpoint_dir

SEED = 42
MAX_BITS = 3


def fingerprint(text: str | None, shingle: int) -> int:
    """Fingerprint of one text as an unsigned 64-bit number; 0 without words.

    A to Z count as lower case; words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()]
    ends = [*gaps[shingle - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)])
    n, ones = len(starts), np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(np.frombuffer(hashes[at : at + (1 << 16)], np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, key, fingerprint) for every row; the fingerprint is a signed long.

    ``key`` tells documents apart, also those without an id.
    """

    limit_batches(documents.sparkSession)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "key": batch["key"], "fingerprint": pa.array(found.view(np.int64))})

    rows = documents.select(
        F.col("doc_id").cast("long"), document_key(F.col("doc_id"), F.col("text")).alias("key"), "text"
    )
    return rows.mapInArrow(make, "doc_id long, key long, fingerprint long")


_CHECKS = [np.uint32(sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)) for k in range(5)]
#: By syndrome: what to flip to reach each anchor within two bits; unused places are 0.
_FLIPS = np.zeros((32, 17), np.uint32)
_FLIPS[0, 1] = 1 << 31
for _s in range(1, 32):
    _near = 1 << (_s - 1)
    _pairs = [(1 << (i - 1)) | (1 << ((i ^ _s) - 1)) for i in range(1, 32) if i < (i ^ _s)]
    _FLIPS[_s] = [_near, _near | 1 << 31, *_pairs]
_N_FLIPS = np.array([2] + [17] * 31)


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits of each 32-bit half: row numbers and anchors."""
    syndrome = np.zeros(len(halves), np.int64)
    for k, check in enumerate(_CHECKS):
        syndrome |= (np.bitwise_count(halves & check) & 1).astype(np.int64) << k
    used = np.arange(17) < _N_FLIPS[syndrome][:, None]
    row, column = np.nonzero(used)
    return row, halves[row] ^ _FLIPS[syndrome[row], column]


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        for half in (0, 1):
            row, anchor = anchors((prints >> np.uint64(32 * half)).astype(np.uint32))
            yield pa.record_batch(
                {"anchor": pa.array(anchor.astype(np.int64) | half << 32), "fingerprint": pa.array(prints[row].view(np.int64))}
            )


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all distinct fingerprints that chains of near ones connect."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                links.append((np.full(near.sum(), one), left[near]))
                reached.extend(left[near])
                left = left[~near]
    return links


def _compare(max_bits: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each anchor; rows come sorted by anchor."""
        anchor, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _and_last(batches):
            if batch is not None:
                anchor = np.concatenate([anchor, batch["anchor"].to_numpy()])
                prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
                end = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            else:
                end = len(anchor)
            cuts = np.append(np.flatnonzero(np.diff(anchor[:end], prepend=-1)), end)
            size = np.diff(cuts)
            links = []
            pair = cuts[:-1][size == 2]
            near = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
            links.append((prints[near], prints[near + 1]))
            for i in np.flatnonzero(size > 2):
                links += spanning_links(prints[cuts[i] : cuts[i + 1]], max_bits)
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*links, strict=True))
            if len(a):
                yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})
            anchor, prints = anchor[end:], prints[end:]

    return compare


def _and_last(batches):
    yield from batches
    yield None


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``fingerprint`` within ``max_bits``."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors find differences of up to 3 bits")
    return (
        prints.select("fingerprint").distinct()
        .mapInArrow(_replicate, "anchor long, fingerprint long")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(max_bits), "a long, b long")
        .distinct()
    )


def near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, key, fingerprint, component_id, component_key) for every row.

    A component holds all documents that chains of links reach; it is named by
    its smallest ``doc_id`` (NULL if no member has one) and its smallest ``key``.
    Texts without words have fingerprint 0 and are linked like any other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle).checkpoint()
    groups = connected_components(near_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    by_print = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.min("key").alias("key"))
    grouped = by_print.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("id").alias("component_id"), F.min("key").alias("component_key"))
    named = grouped.select("fingerprint", "component").join(names, "component").drop("component")
    return prints.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "component_id", "component_key")


def drop_near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest id.

    Where rows repeat with their id and text, one of them stays.
    """
    kept = near_copies(documents, shingle, max_bits).where("key = component_key")
    found = kept.agg(F.count("*").alias("rows"), F.count_distinct("key").alias("keys")).first()
    rows = documents.join(
        kept.select(F.col("key").alias("__kept_key")).distinct(),
        document_key(documents["doc_id"], documents["text"]) == F.col("__kept_key"),
        "left_semi",
    )
    return rows if found["rows"] == found["keys"] else rows.dropDuplicates(["doc_id", "text"])


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy component of every document (3-word shingles, 3 bits)."""
    found = near_copies(read_table(spark, root, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

"""Finding benchmark items inside documents by greedy string tiling.

Every run of ``min_match`` words of an item is a seed.  A document that shares
seeds with an item is tiled against it: the longest match that touches no words
marked so far is marked, again and again, until no match of ``min_match`` words is
left.  The share of the item's words that get marked is its coverage.  Tiles may
stand in any order, so a passage whose sentences were shuffled is still found.

Case and punctuation don't count.  Items with fewer than ``min_match`` words prove
nothing and are never found.  Equal texts are searched once.  An empty benchmark or
table gives no matches.

On Spark, seeds of documents and items are joined by hash, and each pair that shares
one is tiled by itself.  A bitmap of a fixed size first sorts out seeds that no item
has, so of most documents nothing travels, and of the others only the passages around
such seeds.  A benchmark too large for the bitmap costs more shuffling, but no more
stages and no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import limit_batches, read_table
from gatehouse.llm.words import PUNCTUATION, hash_words, rolling
from gatehouse.sources.tables import ensure_checkpoint_dir

MIN_MATCH = 5
COVERAGE = 0.5
#: Size of the bitmap of seeds.
FILTER_BITS = 1 << 26
#: Results with more rows than this are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Stands between passages that are no neighbours in their document.
_GAP = np.uint64(0x2545F4914F6CDD1D)


def _words(texts):
    return hash_words(pc.utf8_lower(texts), PUNCTUATION)


def _windows(words: np.ndarray, marked: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the windows without a marked word."""
    before = np.append(0, np.cumsum(marked))
    starts = np.flatnonzero(before[width:] == before[:-width])
    return starts, rolling(words, width)[starts]


def tile(document: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH) -> int:
    """Words of the item that greedy tiling marks; both are arrays of word hashes.

    Of equally long matches the first in the document is marked, at its first place in
    the item.  Time grows with the sum of both lengths for every length of tile, also
    in texts that repeat one word.
    """
    in_document, in_item = np.zeros(len(document), bool), np.zeros(len(item), bool)
    longest = min(len(document), len(item))
    while longest >= min_match:
        low = min_match - 1
        while low < longest:
            width = (low + longest + 1) // 2
            if np.isin(_windows(document, in_document, width)[1], _windows(item, in_item, width)[1]).any():
                low = width
            else:
                longest = width - 1
        if longest >= min_match:
            _mark(document, item, in_document, in_item, longest)
        longest -= 1
    return int(in_item.sum())


def _mark(document: np.ndarray, item: np.ndarray, in_document: np.ndarray, in_item: np.ndarray, width: int) -> None:
    """Mark matches of ``width`` words that don't overlap."""
    starts, hashes = _windows(item, in_item, width)
    places: dict[int, list[int]] = {}
    for q, h in zip(starts[::-1].tolist(), hashes[::-1].tolist(), strict=True):
        places.setdefault(h, []).append(q)
    starts, found = _windows(document, in_document, width)
    shared, free = np.isin(found, hashes), 0
    for p, h in zip(starts[shared].tolist(), found[shared].tolist(), strict=True):
        if p < free:
            continue
        left = places[h]
        while left and in_item[left[-1] : left[-1] + width].any():
            left.pop()
        if left:
            q, free = left.pop(), p + width
            in_document[p:free] = in_item[q : q + width] = True


def _hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = _words(batch["text"])
        words = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.record_batch([batch["item"], batch["item_id"], pa.array(words, pa.binary())], names=["item", "item_id", "item_words"])


def _item_seeds(min_match: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(rolling(np.frombuffer(w, np.uint64), min_match)).view(np.int64) for w in batch["item_words"].to_pylist()]
            item = np.repeat(batch["item"].to_numpy(), [len(s) for s in found])
            yield pa.record_batch([pa.array(np.concatenate([*found, np.empty(0, np.int64)])), pa.array(item)], names=["seed", "item"])

    return seeds


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Bits at the places of all seeds, as 64-bit words."""
    place = F.pmod("seed", F.lit(FILTER_BITS)).alias("place")
    words = seeds.select(place).groupBy(F.expr("place div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    found, bitmap = words.toArrow(), np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _passages(bitmap: np.ndarray, min_match: int):
    """Documents with possible seeds: those seeds, and the words that belong to one."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = _words(batch["text"])
            windows = rolling(hashes, min_match)
            place = windows % np.uint64(FILTER_BITS)
            hit = np.flatnonzero(bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
            row = np.searchsorted(bounds, hit, "right") - 1
            whole = hit + min_match <= bounds[row + 1]
            hit, row = hit[whole], row[whole]
            found, cuts = np.unique(row, return_index=True)
            seeds, words = [], []
            for starts in np.split(hit, cuts[1:]) if len(found) else []:
                seeds.append(np.unique(windows[starts]).view(np.int64))
                at = np.unique(starts[:, None] + np.arange(min_match))
                words.append(np.insert(hashes[at], np.flatnonzero(np.diff(at) > 1) + 1, _GAP).tobytes())
            yield pa.record_batch(
                [batch["key"].take(pa.array(found)), pa.array(seeds, pa.list_(pa.int64())), pa.array(words, pa.binary())],
                names=["key", "seeds", "words"],
            )

    return passages


def _tile_pairs(min_match: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = []
            for words, item in zip(batch["words"], batch["item_words"], strict=True):
                item = np.frombuffer(item.as_py(), np.uint64)
                covered.append(tile(np.frombuffer(words.as_py(), np.uint64), item, min_match) / len(item))
            yield pa.record_batch([batch["key"], batch["item_id"], pa.array(covered, pa.float64())], names=["of_key", "item_id", "coverage"])

    return run


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _best_items(documents: DataFrame, benchmark: DataFrame, min_match: int) -> DataFrame:
    """(of_key, item_id, coverage): for texts that share seeds, the item they cover most."""
    ensure_checkpoint_dir(documents.sparkSession)
    limit_batches(documents.sparkSession)
    items = (
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
        .select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
        .mapInArrow(_hash_items, "item long, item_id long, item_words binary").checkpoint()
    )
    seeds = items.mapInArrow(_item_seeds(min_match), "seed long, item long")
    passages = (
        documents.select(_text_key(F.col("text")).alias("key"), "text")
        .mapInArrow(_passages(_bitmap(seeds), min_match), "key long, seeds array<long>, words binary")
        .groupBy("key").agg(F.first("seeds").alias("seeds"), F.first("words").alias("words")).checkpoint()
    )
    pairs = passages.select("key", F.explode("seeds").alias("seed")).join(seeds, "seed").select("key", "item").distinct()
    tiled = pairs.join(items, "item").join(passages.select("key", "words"), "key").select("key", "item_id", "words", "item_words")
    most = F.max(F.struct("coverage", -F.col("item_id"), "item_id")).alias("most")
    return (
        tiled.mapInArrow(_tile_pairs(min_match), "of_key long, item_id long, coverage double")
        .groupBy("of_key").agg(most).select("of_key", "most.item_id", "most.coverage").checkpoint()
    )


def _sized(rows: DataFrame) -> DataFrame:
    """Rows to join with: broadcast if they are few."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def benchmark_coverage(documents: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH) -> DataFrame:
    """(doc_id, item_id, coverage) for every row: the item it covers most.

    Without shared seeds the item is NULL and the coverage 0.  Of equal
    coverages the smallest item id is named.
    """
    best = _sized(_best_items(documents, benchmark, min_match))
    rows = documents.select(F.col("doc_id").cast("long"), _text_key(F.col("text")).alias("key"))
    return rows.join(best, F.col("key") == F.col("of_key"), "left").select(
        "doc_id", "item_id", F.coalesce("coverage", F.lit(0.0)).alias("coverage")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH, coverage: float = COVERAGE
) -> DataFrame:
    """The rows, with all their columns, that cover no item up to ``coverage``."""
    best = _best_items(documents, benchmark, min_match)
    leaks = best.where(F.col("coverage") >= coverage).select(F.col("of_key").alias("__leak"))
    return documents.join(_sized(leaks), _text_key(documents["text"]) == F.col("__leak"), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the benchmark item it covers most and whether that is a leak.

    A document leaks an item if tiles of five or more words cover half of it.
    """
    found = benchmark_coverage(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumn("contaminated", F.col("coverage") >= COVERAGE)

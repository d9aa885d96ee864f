"""Language-model scores from a hierarchical Pitman-Yor model of the whole corpus.

The next word is drawn in the restaurant of the word before it; every distinct word
has its own.  Each of them orders its dishes (words) from one parent restaurant that
all share, and the parent draws from a uniform base.  How many tables serve a word
decides how much of its count is trusted and how much is passed up.  Tables are
sampled by Gibbs steps: given the rest, the number of tables of c customers who eat
the same dish has the distribution

    P(t)  ~  S(c, t) * a**t

with generalised Stirling numbers S and a, the weight of opening a table.  Scores use
table numbers averaged over several samples.

On Spark: the most frequent words, a bounded number, are known to every task by short
codes; the others go by their hash.  Each pair (word before, word) is counted in one
bucket: that of the word before if it is rare, else that of the word if it is rare, else
one by the hash of the pair, so a common word's pairs are spread over all buckets.  A
bucket thus has all that follows its rare words.  In each round buckets send sums only
for the second words of rare pairs; sums for frequent words are added up for all.  The
pairs themselves stay where they are, on the executors' disks.

The log probability of a word after another is that of passing up from the one, plus
that of the other in the parent, plus an addition if the pair was seen.  Texts are sent
to the buckets as pairs, and each bucket returns its part of every text's sum.

A text is its words (A to Z in lower case, separated by ASCII white space) and an end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import fold, read_table
from gatehouse.llm.words import SPACE, hash_words, mix, row_groups, utf8
from gatehouse.sources.tables import ensure_checkpoint_dir

FOLDS, HELD_OUT = 7, 2
ROUNDS, SAMPLES = 2, 3
#: Words with short codes, and pairs that are looked up where a text is read.  Neither changes a result.
CODED_WORDS, CODED_PAIRS = 1 << 16, 1 << 16
#: Pairs with at least this share of all tokens are looked up where a text is read.
FREQUENT = 1e-5
STRENGTH = 10.0
SLICE_BYTES = 16 << 20
BUCKET_TOKENS = 4_000_000
_END = np.uint64(0x5851F42D4C957F2D)
_RARE = np.uint64(1 << 63)
_EXACT = 256


class Totals(NamedTuple):
    """What a bucket must know of all others."""

    tokens: float
    words: float
    tables: float
    root_tables: float
    discount: float
    root_discount: float

    def base_opening(self) -> float:
        """Weight of opening a table for one word in the parent restaurant."""
        return (STRENGTH + self.root_discount * self.root_tables) / (self.words + 1)

    def parent(self, ordered: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Predictive probability in the parent restaurant of words with so many orders and tables there."""
        return (ordered - self.root_discount * root + self.base_opening()) / (self.tables + STRENGTH)


def tokens_of(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token, ends included, and of the one before it, and the rows' bounds."""
    hashes, bounds = hash_words(texts, SPACE, ignore_case=True)
    rows = len(bounds) - 1
    ends = bounds[1:] + np.arange(rows)
    token = np.empty(len(hashes) + rows, np.uint64)
    word = np.ones(len(token), bool)
    word[ends] = False
    token[word], token[ends] = hashes, _END
    return token, np.append(_END, token[:-1]), bounds + np.arange(rows + 1)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _stirling(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers S(c, t) for c and t up to 256."""
    table = np.full((_EXACT + 1, _EXACT + 1), -np.inf)
    table[0, 0] = 0.0
    for c in range(_EXACT):
        with np.errstate(divide="ignore"):
            stay = table[c] + np.log(np.maximum(c - discount * np.arange(_EXACT + 1), 0))
        table[c + 1, 1:] = np.logaddexp(stay[1:], table[c, :-1])
    return table


def sample_tables(customers: np.ndarray, opening: np.ndarray, discount: float, stirling: np.ndarray, rng) -> np.ndarray:
    """Draw the number of tables for each count of customers who share a dish.

    Exact up to 256 customers; of larger groups, the others are seated after the
    first 256 in batches that grow with the group.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated = np.minimum(customers, _EXACT)
    order = np.argsort(seated, kind="stable")
    cuts = np.searchsorted(seated[order], np.arange(_EXACT + 2))
    for c in range(2, _EXACT + 1):
        for at in range(cuts[c], cuts[c + 1], 1 << 14):
            who = order[at : min(at + (1 << 14), cuts[c + 1])]
            weight = stirling[c, 1 : c + 1] + np.log(opening[who])[:, None] * np.arange(1, c + 1)
            weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            drawn = rng.random(len(who)) * weight[:, -1]
            tables[who] = 1 + (weight < drawn[:, None]).sum(axis=1)
    rest = np.flatnonzero(customers > _EXACT)
    seated = np.full(len(rest), _EXACT, np.int64)
    while len(rest):
        batch = np.minimum(customers[rest] - seated, seated // 8)
        chance = opening[rest] / (seated - discount * tables[rest] + opening[rest])
        tables[rest] += rng.binomial(batch, np.minimum(chance, 1))
        seated += batch
        more = seated < customers[rest]
        rest, seated = rest[more], seated[more]
    return tables


def _slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in row_groups(utf8(batch["text"])[1], size):
            yield batch.slice(a, b - a)


def _pack(column: np.ndarray) -> bytes:
    """Compressed values; like bytes of neighbours stand together."""
    if not len(column):
        return b""
    planes = np.ascontiguousarray(column.view(np.uint8).reshape(len(column), -1).T)
    return len(column).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes | None, kind) -> np.ndarray:
    if not packed:
        return np.empty(0, kind)
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _find(asked: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the asked keys there are, and the places of all in the sorted ``keys``."""
    if not len(keys):
        return np.zeros(len(asked), bool), np.zeros(len(asked), np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return keys[at] == asked, at


def _coded(hashes: np.ndarray, coded: np.ndarray) -> np.ndarray:
    """The place of each word in the list of coded words, or its hash marked as rare."""
    found, at = _find(hashes, coded)
    return np.where(found, at.astype(np.uint64), hashes | _RARE)


def _coded_pairs(texts, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, _, bounds = tokens_of(texts)
    word = _coded(hashes, coded)
    return np.append(_coded(np.array([_END]), coded), word[:-1]), word, bounds


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(20)) % np.uint64(1 << 32) % np.uint64(buckets)).astype(np.int32)


def _homes(before: np.ndarray, word: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair."""
    return _bucket(np.where(before >= _RARE, before, np.where(word >= _RARE, word, _pair_keys(before, word))), buckets)


def _common_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that may be among the most frequent, and under NULL the number of tokens."""
    for batch in _slices(batches):
        words, counts = np.unique(tokens_of(batch["text"])[0], return_counts=True)
        common = counts > counts.sum() / (8 * CODED_WORDS)
        names = pa.array([None, *words[common].view(np.int64).tolist()], pa.int64())
        yield pa.record_batch({"word": names, "tokens": pa.array([int(counts.sum()), *counts[common].tolist()], pa.int64())})


def _count(buckets: int, coded: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            before, word, _ = _coded_pairs(batch["text"], coded)
            _, first, counts = np.unique(_pair_keys(before, word), return_index=True, return_counts=True)
            before, word = before[first], word[first]
            home = _homes(before, word, buckets)
            order = np.lexsort((word, before, home))
            cuts = np.searchsorted(home[order], np.arange(buckets + 1))
            columns = {"before": before[order], "word": word[order], "counts": counts[order].astype(np.uint32)}
            parts = {n: pa.array([_pack(c[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for n, c in columns.items()}
            yield pa.record_batch({"bucket": pa.array(range(buckets), pa.int32()), **parts})

    return count


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([_unpack(x, kind) for x in table[name].to_pylist()] or [np.empty(0, kind)])


_PAIRS = "bucket int, names binary, asked binary, before binary, word binary, counts binary"


def _merge(buckets: int, size: int):
    """Each pair of a bucket once, as places in a list of words.

    The list has the ``size`` coded words, the bucket's own rare words (``names``) and
    the second words of rare pairs (``asked``), in the order of their buckets.
    """

    def merge(table: pa.Table) -> pa.Table:
        before, word = _joined(table, "before", np.uint64), _joined(table, "word", np.uint64)
        _, first, inverse = np.unique(_pair_keys(before, word), return_index=True, return_inverse=True)
        counts = np.bincount(inverse, _joined(table, "counts", np.uint32), len(first)).astype(np.int64)
        before, word = before[first], word[first]
        rare, rare_word = before >= _RARE, word >= _RARE
        names = np.unique(before[rare])
        asked = np.unique(word[rare & rare_word])
        order = np.argsort(_bucket(asked, buckets), kind="stable")
        place = np.empty(len(asked), np.int64)
        place[order] = np.arange(len(asked))
        before_at, word_at = before.astype(np.int64), word.astype(np.int64)
        before_at[rare] = size + np.searchsorted(names, before[rare])
        # A rare word is followed by another word or an end, so its own bucket knows it.
        own = ~rare & rare_word
        word_at[own] = size + np.searchsorted(names, word[own])
        both = rare & rare_word
        word_at[both] = size + len(names) + place[np.searchsorted(asked, word[both])]
        order_pairs = np.lexsort((word_at, before_at))
        columns = {"names": names, "asked": asked[order]}
        columns |= {n: c[order_pairs].astype(np.uint32) for n, c in (("before", before_at), ("word", word_at))}
        columns["counts"] = counts[order_pairs]
        return pa.table({"bucket": table["bucket"][:1], **{n: pa.array([_pack(c)], pa.binary()) for n, c in columns.items()}})

    return merge


class Known(NamedTuple):
    """Totals, and by coded word the weight of passing up and the parent's probability."""

    totals: Totals
    opening: np.ndarray
    parent: np.ndarray


class Pairs:
    """Pairs of one bucket, each once, and the words in them."""

    def __init__(self, table: pa.Table, size: int):
        self.number, self.size = table["bucket"][0].as_py(), size
        self.names, self.asked = (_joined(table, c, np.uint64) for c in ("names", "asked"))
        self.before, self.word = (_joined(table, c, np.uint32).astype(np.int64) for c in ("before", "word"))
        self.counts = _joined(table, "counts", np.int64)
        self.own = size + len(self.names)
        self.again = self.counts > 1

    def tables(self, kept: bytes | None) -> np.ndarray:
        """Tables of each pair: one if it was seen once, else as kept."""
        tables = np.ones(len(self.counts))
        if kept:
            tables[self.again] = _unpack(kept, np.float32)
        return tables

    def sums(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(at, values, self.own + len(self.asked))

    def answers(self, table: pa.Table, known: Known) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables of each pair, and by word the weight of passing up and the parent's probability."""
        rows = sorted(table.select(["sender", "mine", "kept", "ordered", "root"]).to_pylist(), key=lambda r: (not r["mine"], r["sender"]))
        tables = self.tables(rows[0]["kept"])
        ordered, root = (np.concatenate([_unpack(r[c], np.float32) for r in rows]).astype(np.float64) for c in ("ordered", "root"))
        own = self.sums(self.before, tables)[self.size : self.own]
        opening = np.concatenate([known.opening, STRENGTH + known.totals.discount * own])
        return tables, opening, np.concatenate([known.parent, known.totals.parent(ordered, root)])


_SENT = "bucket int, sender int, kept binary, names binary, ordered binary"
_ANSWER = "bucket int, sender int, mine boolean, kept binary, ordered binary, root binary, facts array<double>, coded array<binary>, often array<binary>"


def _send(pairs: Pairs, tables: np.ndarray, buckets: int) -> pa.Table:
    """Tables for the bucket itself, and sums over rare pairs for the buckets of their second words."""
    cuts = np.searchsorted(_bucket(pairs.asked, buckets), np.arange(buckets + 1))
    ordered = pairs.sums(pairs.word, tables)[pairs.own :].astype(np.float32)
    rows = [(pairs.number, -1, _pack(tables[pairs.again].astype(np.float32)), b"", b"")]
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            rows.append((k, pairs.number, b"", _pack(pairs.asked[a:b]), _pack(ordered[a:b])))
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 3]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["bucket", "sender", "kept", "names", "ordered"])


def _first_seating(buckets: int, size: int):
    def seat(table: pa.Table) -> pa.Table:
        pairs = Pairs(table, size)
        return _send(pairs, np.ones(len(pairs.counts)), buckets)

    return seat


def _seating(buckets: int, size: int, known: Known, turn: int, samples: int):
    def seat(table: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = Pairs(table, size)
        tables, opening, parent = pairs.answers(answers, known)
        discount, again = known.totals.discount, pairs.again
        rng, stirling = np.random.default_rng([turn, pairs.number]), _stirling(discount)
        weight = (opening[pairs.before] * parent[pairs.word])[again]
        drawn = [sample_tables(pairs.counts[again], weight, discount, stirling, rng) for _ in range(samples)]
        # Rounded as they are kept, so that all sums are of the same numbers.
        tables[again] = np.mean(drawn, axis=0).astype(np.float32)
        return _send(pairs, tables, buckets)

    return seat


def root_tables(ordered: np.ndarray, totals: Totals, number: int) -> np.ndarray:
    """Tables of the parent restaurant, averaged over samples."""
    rng, stirling = np.random.default_rng(number), _stirling(totals.root_discount)
    opening, customers = np.full(len(ordered), totals.base_opening()), np.rint(ordered).astype(np.int64)
    return np.mean([sample_tables(customers, opening, totals.root_discount, stirling, rng) for _ in range(SAMPLES)], axis=0)


def _answering(size: int, totals: Totals | None, last: bool):
    """Orders and parent tables of a bucket's rare words, for itself and for all that asked."""

    def answer(table: pa.Table, sent: pa.Table) -> pa.Table:
        pairs = Pairs(table, size)
        rows = sorted(sent.select(["sender", "kept", "names", "ordered"]).to_pylist(), key=lambda r: r["sender"])
        tables, asked = pairs.tables(rows[0]["kept"]), rows[1:]
        by_word = pairs.sums(pairs.word, tables)
        ordered, places = by_word[size : pairs.own], []
        for r in asked:
            places.append(np.searchsorted(pairs.names, _unpack(r["names"], np.uint64)))
            ordered[places[-1]] += _unpack(r["ordered"], np.float32)
        root = root_tables(ordered, totals, pairs.number) if totals else np.minimum(ordered, 1)
        facts = [
            pairs.counts.sum(), tables.sum(), (pairs.counts == 1).sum(), (pairs.counts == 2).sum(),
            len(ordered), root.sum(), (ordered == 1).sum(), (ordered == 2).sum(),
        ]
        coded = [_pack(x[:size]) for x in (pairs.sums(pairs.before, pairs.counts), pairs.sums(pairs.before, tables), by_word)]
        often = np.flatnonzero((pairs.before < size) & (pairs.word < size) & (pairs.counts >= FREQUENT * totals.tokens)) if last else []
        often = [_pack(x[often]) for x in (pairs.before, pairs.word, pairs.counts, tables)] if len(often) else None
        ordered, root = ordered.astype(np.float32), root.astype(np.float32)
        found = [(pairs.number, pairs.number, True, rows[0]["kept"], _pack(ordered), _pack(root), None, None, None)]
        found += [(r["sender"], pairs.number, False, b"", _pack(ordered[at]), _pack(root[at]), None, None, None) for r, at in zip(asked, places, strict=True)]
        found.append((-1, pairs.number, False, b"", b"", b"", [float(x) for x in facts], coded, often))
        return _answer_table(found)

    return answer


def _answer_table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.bool_(), *[pa.binary()] * 3, pa.list_(pa.float64()), *[pa.list_(pa.binary())] * 2]
    names = ["bucket", "sender", "mine", "kept", "ordered", "root", "facts", "coded", "often"]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _add_up(table: pa.Table) -> pa.Table:
    """One row with the sums of several buckets for the coded words."""
    rows = sorted(table.to_pylist(), key=lambda r: r["sender"])
    coded = [_pack(np.sum([_unpack(r["coded"][i], np.float64) for r in rows], axis=0)) for i in range(3)]
    often = [r["often"] for r in rows if r["often"]]
    kinds = np.int64, np.int64, np.int64, np.float64
    often = [_pack(np.concatenate([_unpack(o[i], k) for o in often])) for i, k in enumerate(kinds)] if often else None
    return _answer_table([(-1, rows[0]["sender"], False, b"", b"", b"", np.sum([r["facts"] for r in rows], axis=0).tolist(), coded, often)])


def _discount(once: float, twice: float) -> float:
    """Ney's estimate from what was seen once and twice."""
    return min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.5


class Model(NamedTuple):
    """Pairs and answers in buckets, and what is known of coded words and of frequent pairs.

    ``pairs`` stay on the executors' disks until ``pairs.unpersist()``.
    """

    pairs: DataFrame
    answers: DataFrame
    buckets: int
    words: np.ndarray
    counts: np.ndarray
    known: Known
    often: np.ndarray
    added: np.ndarray

    @property
    def totals(self) -> Totals:
        return self.known.totals


def train_language_model(documents: DataFrame) -> Model:
    """Count the pairs of words of all texts and sample the seating."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    common = (
        documents.select("text").mapInArrow(_common_words, "word long, tokens long")
        .groupBy("word").agg(F.sum("tokens").alias("tokens")).orderBy(F.col("word").isNotNull(), F.desc("tokens"), "word").limit(CODED_WORDS).toArrow()
    )
    tokens = common["tokens"][0].as_py() if len(common) else 0
    words = np.unique(np.append(common["word"].drop_null().to_numpy().view(np.uint64), _END))
    size, buckets = len(words), max(16, -(-tokens // BUCKET_TOKENS))
    pairs = (
        documents.select("text").mapInArrow(_count(buckets, words), "bucket int, before binary, word binary, counts binary")
        .groupBy("bucket").applyInArrow(_merge(buckets, size), _PAIRS)
        # Dealt by bucket once more, as Spark then knows that later rounds find them in place.
        # With more partitions than buckets, few large ones meet in one task.
        .repartition(max(128, buckets), "bucket").persist(StorageLevel.DISK_ONLY)
    )
    sent, totals = pairs.groupBy("bucket").applyInArrow(_first_seating(buckets, size), _SENT), None
    for turn in range(ROUNDS + 2):
        last = turn == ROUNDS + 1
        answers = pairs.groupBy("bucket").cogroup(sent.groupBy("bucket")).applyInArrow(_answering(size, totals, last), _ANSWER).checkpoint()
        sums = answers.where("bucket = -1").groupBy(F.col("sender") % 8).applyInArrow(_add_up, _ANSWER).toArrow()
        row = _add_up(sums).to_pylist()[0] if len(sums) else {"facts": [0.0] * 8, "coded": [_pack(np.zeros(size))] * 3, "often": None}
        counts, own, ordered = (_unpack(x, np.float64) for x in row["coded"])
        tokens, tables, once, twice, rare, rare_root, root_once, root_twice = row["facts"]
        root = root_tables(ordered, totals, buckets) if totals else np.minimum(ordered, 1)
        if totals:
            discounts = totals.discount, totals.root_discount
        else:
            discounts = _discount(once, twice), _discount(root_once + (ordered == 1).sum(), root_twice + (ordered == 2).sum())
        totals = Totals(tokens, rare + (counts > 0).sum(), tables, rare_root + root.sum(), *discounts)
        known = Known(totals, STRENGTH + totals.discount * own, totals.parent(ordered, root))
        if not last:
            work = _seating(buckets, size, known, turn, SAMPLES if turn == ROUNDS else 1)
            sent = pairs.groupBy("bucket").cogroup(answers.where("bucket >= 0").groupBy("bucket")).applyInArrow(work, _SENT)
    before, word, seen = (_unpack(x, np.int64) for x in (row["often"] or [b""] * 4)[:3])
    seated = _unpack((row["often"] or [b""] * 4)[3], np.float64)
    top = np.argsort(-seen, kind="stable")[:CODED_PAIRS]
    before, word, seen, seated = before[top], word[top], seen[top], seated[top]
    keys, added = _pair_keys(before.astype(np.uint64), word.astype(np.uint64)), _addition(seen, seated, known.opening[before] * known.parent[word], totals)
    order = np.argsort(keys)
    return Model(pairs, answers.where("bucket >= 0"), buckets, words, counts, known, keys[order], added[order])


def _addition(counts: np.ndarray, tables: np.ndarray, passed_up: np.ndarray, totals: Totals) -> np.ndarray:
    """What having seen a pair adds to its log probability."""
    return np.log10(1 + (counts - totals.discount * tables) / passed_up)


def _word_scores(counts: np.ndarray, opening: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Log probability of passing up from a word, plus that of the word in the parent.

    Each word of a text is drawn once and is once the word before; so is the end.
    """
    return np.log10(opening / (counts + STRENGTH) * parent)


_ASKED = "bucket int, slice long, ids array<long>, rows binary, before binary, word binary, sums binary"
_PART = "slice long, bucket int, ids array<long>, rows binary, sums binary"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _read(model: Model):
    """Add up what is known of coded words and frequent pairs; pack the other pairs by bucket.

    A slice of texts has one row with their ids, lengths and sums, and one for each
    bucket with its pairs and the texts (by place in the slice) they are in.
    """
    buckets, words, counts, known, often, added = model[2:]
    # A coded word that wasn't seen in training is as new as any other.
    scores = np.where(counts > 0, _word_scores(counts, known.opening, known.parent), _unseen(known.totals))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(_slices(batches, SLICE_BYTES // 2)):
            name = (TaskContext.get().partitionId() << 32) + number
            before, word, bounds = _coded_pairs(batch["text"], words)
            size = np.diff(bounds)
            rows = np.repeat(np.arange(len(size)), size)
            coded = before < _RARE
            at, row = before[coded].astype(np.int64), rows[coded]
            values = counts[at] > 0, np.log10(counts[at] + 1), scores[at]
            sums = np.array([np.bincount(row, x, len(size)) for x in values])
            found, hit = _find(_pair_keys(before, word), often)
            sums[2] += np.bincount(rows[found], added[hit[found]], len(size))
            before, word, rows = before[~found], word[~found], rows[~found].astype(np.uint32)
            home = _homes(before, word, buckets)
            order = np.lexsort((word, before, home))
            cuts = np.searchsorted(home[order], np.arange(buckets + 1))
            packed = [(name % buckets, name, batch["doc_id"].to_pylist(), _pack(size), b"", b"", _pack(sums.ravel()))]
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    packed.append((k, name, None, *(_pack(c[order[a:b]]) for c in (rows, before, word)), b""))
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
            names = ["bucket", "slice", "ids", "rows", "before", "word", "sums"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*packed, strict=True), kinds, strict=True)], names=names)

    return read


def _unseen(totals: Totals) -> float:
    """Log probability of a word that was never seen."""
    return float(np.log10(totals.base_opening() / (totals.tables + STRENGTH)))


def _finish(model: Model):
    """Add up the values of the pairs that came to a bucket, for each slice of texts."""
    size, known = len(model.words), model.known

    def finish(table: pa.Table, more: pa.Table) -> pa.Table:
        asked = more.filter(more["slice"].is_valid())
        keys = names = np.empty(0, np.uint64)
        counts = added = scores = np.empty(0)
        if len(table):
            pairs = Pairs(table, size)
            tables, opening, parent = pairs.answers(more.filter(more["slice"].is_null()), known)
            names, own = pairs.names, slice(size, pairs.own)
            # Every occurrence of a word is once the word before.
            counts = pairs.sums(pairs.before, pairs.counts)[own]
            scores = _word_scores(counts, opening[own], parent[own])
            added = _addition(pairs.counts, tables, opening[pairs.before] * parent[pairs.word], known.totals)
            listed = np.concatenate([np.arange(size, dtype=np.uint64), names, pairs.asked])
            keys = _pair_keys(listed[pairs.before], listed[pairs.word])
            order = np.argsort(keys)
            keys, added = keys[order], added[order]
        done = []
        for r in asked.to_pylist():
            if r["ids"] is not None:
                done.append((r["slice"], -1, r["ids"], r["rows"], r["sums"]))
                continue
            rows, before, word = _unpack(r["rows"], np.uint32), _unpack(r["before"], np.uint64), _unpack(r["word"], np.uint64)
            sums = np.zeros((3, rows.max() + 1))
            seen, at = _find(_pair_keys(before, word), keys)
            sums[2] += np.bincount(rows[seen], added[at[seen]], sums.shape[1])
            rare = before >= _RARE
            rows, (seen, at) = rows[rare], _find(before[rare], names)
            sums[2] += np.bincount(rows[~seen], minlength=sums.shape[1]) * _unseen(known.totals)
            for i, x in enumerate((np.ones(len(names)), np.log10(counts + 1), scores)):
                sums[i] += np.bincount(rows[seen], x[at[seen]], sums.shape[1])
            done.append((r["slice"], r["bucket"], None, b"", _pack(sums.ravel())))
        kinds = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        columns = zip(*done, strict=True) if done else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["slice", "bucket", "ids", "rows", "sums"])

    return finish


def _total(totals: Totals):
    """Scores of the texts of a slice from the sums of all buckets."""

    def total(table: pa.Table) -> pa.Table:
        first, *others = sorted(table.to_pylist(), key=lambda r: r["bucket"])
        size, sums = _unpack(first["rows"], np.int64), _unpack(first["sums"], np.float64).reshape(3, -1)
        for r in others:
            part = _unpack(r["sums"], np.float64).reshape(3, -1)
            sums[:, : part.shape[1]] += part
        base = sums[1] - size * np.log10(totals.tokens + totals.words + 1)
        columns = pa.array(first["ids"], pa.int64()), size, np.rint(sums[0]).astype(np.int64), base, sums[2]
        return pa.table(list(columns), names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return total


def score_language_model(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that
    of single words with add-one smoothing; ``n_known`` tokens were seen in training.
    An empty or NULL text is a single end.  Perplexity is 10 ** (-score / n_tokens).
    """
    asked = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_read(model), _ASKED)
    more = asked.unionByName(model.answers.drop("facts", "coded", "often"), allowMissingColumns=True)
    parts = model.pairs.groupBy("bucket").cogroup(more.groupBy("bucket")).applyInArrow(_finish(model), _PART)
    return parts.groupBy("slice").applyInArrow(_total(model.totals), _SCORES)


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of training."""
    documents = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = train_language_model(documents.where(~held_out))
    return score_language_model(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )

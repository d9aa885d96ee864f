"""SentencePiece encoding and decoding of whole texts with a merge-type vocabulary.

A text starts as single characters.  An agenda holds the adjacent pairs that form a
piece of the vocabulary, the best score first and of equals the leftmost.  Its top is
merged, the pairs beside the new symbol are scored anew, and so on until the agenda
is empty.  A character that is then left and is no piece becomes its UTF-8 bytes.

Where no piece has a word break behind another character, nothing merges across such
a break.  A text is then encoded word by word: each distinct word once, and many words
together, whose agendas are the rows of a matrix.  A word too long for that has its
agenda in a heap.  With other vocabularies, a whole text is one word.

Every Arrow batch is checked against the sentencepiece library: all words that are new
to the worker, and one text in ``CHECK_EVERY`` as a whole.  A difference raises an
error, as a model could not use such ids.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import read_table
from gatehouse.llm.words import row_groups, utf8

BREAK = "▁"
CHECK_EVERY = 50
SLICE_BYTES = 4 << 20
#: Words and ids that a worker remembers.
REMEMBERED_WORDS, REMEMBERED_IDS = 400_000, 4_000_000
#: Characters of the longest word whose agenda is a row of a matrix, and cells of a matrix.
ROW, CELLS = 256, 1 << 18
_RUNS = re.compile(f"{BREAK}({BREAK}*[^{BREAK}]*)")
_NEVER = np.iinfo(np.int32).max


def _one_mark_a_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_a_byte", _one_mark_a_byte)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Vocabulary:
    """A vocabulary file, ready to encode and decode, with the words met so far."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = library.vocab_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        values = {i: int(pieces[i][1:-1], 16) for i in range(size) if library.is_byte(i)}
        if len(values) != 256 or any(library.is_unused(i) for i in range(size)):
            raise ValueError("the vocabulary needs a piece for every byte and none that is unused")
        self.byte_ids = np.array(sorted(values, key=values.get), np.int64)
        self.silent = np.array([library.is_control(i) for i in range(size)])
        ids = {p: i for i, p in enumerate(pieces) if not (self.silent[i] or i in values or i == library.unk_id())}
        self.led = np.array([p.startswith(BREAK) for p in pieces]) & library.normalize("a").startswith(BREAK)
        self.by_word = self.led.any() and not any(BREAK in p.lstrip(BREAK) for p in ids)
        self._set_merges(ids)
        shown = [bytes([values[i]]) if i in values else p.replace(BREAK, " ").encode() for i, p in enumerate(pieces)]
        shown[library.unk_id()] = " ⁇ ".encode()
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_sizes = np.array([len(s) for s in shown])
        self.shown_starts = np.cumsum(self.shown_sizes) - self.shown_sizes
        self.shown_sizes[self.silent] = 0
        self._forget()

    def _set_merges(self, ids: dict[str, int]) -> None:
        """Number the symbols, and rank the pairs that merge by the merged piece's score."""
        # Characters inside pieces are symbols too, even where they are no piece themselves.
        more = sorted({c for p in ids for c in p} - ids.keys())
        symbols = ids | {c: self.size + i for i, c in enumerate(more)}
        self.base = self.size + len(more) + 1
        self.characters = np.full(0x110000, self.base - 1, np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = i
        scores = {i: -self.library.get_score(i) for i in ids.values()}
        ranks = {s: rank for rank, s in enumerate(sorted(set(scores.values())))}
        self.merges = {
            symbols[p[:cut]] * self.base + symbols[p[cut:]]: (ranks[scores[i]], i)
            for p, i in ids.items() for cut in range(1, len(p)) if p[:cut] in symbols and p[cut:] in symbols
        }
        self.pairs = np.array([*sorted(self.merges), np.iinfo(np.int64).max])
        found = [self.merges.get(k, (_NEVER, -1)) for k in self.pairs.tolist()]
        self.ranks, self.merged = np.array(found, np.int32).T.copy()

    def _forget(self) -> None:
        self.numbers, self.ids, self.bounds = Numbers(), np.empty(0, np.int32), np.zeros(1, np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; a pair that doesn't merge ranks last."""
        asked = left.astype(np.int64) * self.base + right
        at = np.searchsorted(self.pairs, asked)
        at[self.pairs[at] != asked] = len(self.pairs) - 1
        return self.ranks[at], self.merged[at]

    def _merge_together(self, words: list[str]) -> np.ndarray:
        """The symbols of each word after all merges; -1 stands where one was merged away."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        inside = np.arange(width + 1) < sizes[:, None]
        # At least one place without a symbol ends each row.
        symbols = np.full(inside.shape, self.base - 1, np.int32)
        symbols[inside] = self.characters[_points("".join(words))]
        after = np.tile(np.arange(1, width + 2, dtype=np.int32), (len(words), 1))
        before = after - 2
        agenda, merged = self._look_up(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(words))
        while len(rows):
            top = agenda[rows].argmin(axis=1)
            more = agenda[rows, top] != _NEVER
            rows, top = rows[more], top[more]
            gone = after[rows, top]
            follower = after[rows, gone]
            symbols[rows, top], symbols[rows, gone] = merged[rows, top], -1
            after[rows, top], before[rows, follower] = follower, top
            agenda[rows, gone] = _NEVER
            agenda[rows, top], merged[rows, top] = self._look_up(symbols[rows, top], symbols[rows, follower])
            some = before[rows, top] >= 0
            beside, right = rows[some], top[some]
            left = before[beside, right]
            agenda[beside, left], merged[beside, left] = self._look_up(symbols[beside, left], symbols[beside, right])
        return symbols[inside]

    def _merge_alone(self, word: str) -> np.ndarray:
        """The same for one word of any length."""
        symbols, end, get = self.characters[_points(word)].tolist(), len(word), self.merges.get
        after, before, merged = list(range(1, end + 1)), list(range(-1, end)), [-1] * end
        # Rank and place in one number; what differs from a place's number in ``now`` is outdated.
        now, agenda = [-1] * end, []

        def score(left: int, right: int) -> None:
            rank, merged[left] = get(symbols[left] * self.base + symbols[right], (_NEVER, -1))
            now[left] = rank << 32 | left if rank != _NEVER else -1
            if rank != _NEVER:
                agenda.append(now[left])

        for i in range(end - 1):
            score(i, i + 1)
        heapify(agenda)
        while agenda:
            if now[left := (top := heappop(agenda)) & 0xFFFFFFFF] != top:
                continue
            gone = after[left]
            symbols[left], symbols[gone], now[left], now[gone] = merged[left], -1, -1, -1
            after[left] = follower = after[gone]
            before[follower] = left
            for a, b in ((left, follower), (before[left], left)):
                if a >= 0 and b < end:
                    size = len(agenda)
                    score(a, b)
                    if len(agenda) > size:
                        heappush(agenda, agenda.pop())
        return np.array(symbols, np.int32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids in the order of the words."""
        by_size = sorted(range(len(words)), key=lambda i: len(words[i]))
        order, parts, at = [], [], 0
        while at < len(by_size):
            size = len(words[by_size[at]])
            some = by_size[at : at + (max(1, CELLS // (size + 4)) if size <= ROW else 1)]
            if size <= ROW:
                some = [i for i in some if len(words[i]) <= min(ROW, size + 4)]
            mine = [words[i] for i in some]
            parts.append((self._merge_together(mine) if size <= ROW else self._merge_alone(mine[0]), mine))
            order += some
            at += len(some)
        symbols = np.concatenate([s for s, _ in parts])
        texts = [w for _, mine in parts for w in mine]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in texts])[symbols >= 0]
        points, symbols = _points("".join(texts))[symbols >= 0], symbols[symbols >= 0]
        unknown = symbols >= self.size
        sizes = np.where(unknown, 1 + sum((points > most).astype(int) for most in (0x7F, 0x7FF, 0xFFFF)), 1)
        ids, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
        if unknown.any():
            data = points[unknown].tobytes().decode("utf-32-le").encode()
            ids[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer(data, np.uint8)]
        # Back to the order of the words.
        counts = np.bincount(owner, minlength=len(texts))
        starts, back = np.cumsum(counts) - counts, np.argsort(order)
        self.ids = np.concatenate([self.ids, ids[_ranges(starts[back], counts[back])]])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts[back])])

    def _words(self, text: str) -> list[str]:
        """The normalised text, cut before each run of word breaks, without the first break of each run."""
        text = self.library.normalize(text)
        if not self.by_word:
            return [text] if text else []
        return _RUNS.findall(text) if BREAK * 2 in text else text.split(BREAK)[1:]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the texts' bounds among them."""
        if len(self.numbers) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        known, numbers, counts = len(self.numbers), [], []
        for text in texts:
            words = self._words(text)
            numbers += map(self.numbers.__getitem__, words)
            counts.append(len(words))
        new = list(self.numbers)[known:] if len(self.numbers) > known else []
        if new:
            self._learn([BREAK + w for w in new] if self.by_word else new)
            self._check_words(new, known)
        numbers = np.array(numbers, np.int64)
        sizes = self.bounds[numbers + 1] - self.bounds[numbers]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *counts])]
        ids = self.ids[_ranges(self.bounds[numbers], sizes)]
        for i in range(0, len(texts), CHECK_EVERY):
            if ids[bounds[i] : bounds[i + 1]].tolist() != self.library.encode(texts[i]):
                raise ValueError(f"the sentencepiece library encodes a text otherwise: {texts[i][:80]!r}")
        return ids, bounds

    def _check_words(self, words: list[str], first: int) -> None:
        """Compare new words with the library, which puts the first break before a text by itself."""
        if self.by_word:
            want = self.library.encode([w.replace(BREAK, " ") for w in words], num_threads=1)
            for i, ids in enumerate(want, first):
                # A single break alone is an empty text to the library.
                if ids and self.ids[self.bounds[i] : self.bounds[i + 1]].tolist() != ids:
                    raise ValueError(f"the sentencepiece library encodes a word otherwise: {words[i - first]!r}")

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each row of ids; a byte that is no UTF-8 shows as U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < self.size:
            raise ValueError("an id is not in the vocabulary")
        sizes, starts = self.shown_sizes[ids], self.shown_starts[ids]
        # The break that encoding puts before a text goes again.
        heard = np.append(np.flatnonzero(~self.silent[ids]), len(ids))
        first = heard[np.searchsorted(heard, bounds[:-1])]
        first = first[first < bounds[1:]]
        first = first[self.led[ids[first]]]
        sizes[first] -= 1
        starts[first] += 1
        data = self.shown[_ranges(starts, sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        texts = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            data = data.tobytes()
            texts = [data[a:b].decode(errors="one_mark_a_byte") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(texts, pa.string()) if isinstance(texts, list) else texts.cast(pa.string())


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model file's content, which a worker keeps over its tasks."""
    return Vocabulary(model)


def default_model() -> bytes:
    """The merge-type model in the folder that ``TOKENIZER_DIR`` names."""
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def read_model(path: str) -> bytes:
    """Content of a model file; tasks get it with their code, so only the caller needs the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) of every row, without begin or end ids.

    An empty or NULL text has no ids.  Repeated rows, rows without ``doc_id`` and empty
    tables are kept as they are; other columns are left out.  Memory follows the
    longest text, whatever the length of the others.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_groups(utf8(batch["text"])[1], SLICE_BYTES):
                part = batch.slice(a, b - a)
                ids, bounds = vocabulary(model).encode(part["text"].fill_null("").to_pylist())
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) of every row of (doc_id, ids); NULL or no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            for a, b in row_groups(4 * bounds, SLICE_BYTES):
                part = batch.slice(a, b - a)
                ids = part["ids"].flatten().to_numpy()
                text = vocabulary(model).decode(ids, bounds[a : b + 1] - bounds[a])
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": part["ids"], "text": text})

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they give back."""
    model = default_model()
    tokens = encode_texts(read_table(spark, root, "documents"), model)
    return decode_ids(tokens, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )

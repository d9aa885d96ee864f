"""Encoding and decoding against the sentencepiece library, on texts made up for the test."""

import random

import numpy as np
import pytest

from gatehouse.llm import pieces

TEXTS = [
    "", None, " ", "  two  breaks ", "a\nb\t c", "▁x ▁▁ y", "ﬁ Ａ é é", "a\0b", "<s> </s> <0x0A> <unk>", "\U0001F600\U0001F9FF",
    "a" * 3_000, "-" * 700, "漢字かな交じり文", "the" * 500, " " * 500 + "q", "word " * 5_000,
]


@pytest.fixture(scope="module")
def model():
    return pieces.default_model()


@pytest.fixture(scope="module")
def vocabulary(model):
    return pieces.vocabulary(model)


def random_texts(count):
    dice = random.Random(5)
    letters = "aabcdeeehiilmnoorsttu     ▁.,'\n\té中\U0001F600"
    return ["".join(dice.choices(letters, k=dice.randrange(1, 400))) for _ in range(count)]


def test_documents_encode_and_decode_as_in_the_library(spark, model, vocabulary):
    texts = TEXTS + random_texts(200)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = pieces.decode_ids(pieces.encode_texts(documents, model), model).collect()
    assert len(found) == len(rows)
    known = {i: t or "" for i, t, _ in rows}
    for row in found:
        want = vocabulary.library.encode(known[row.doc_id])
        assert row.ids == want
        assert row.text == vocabulary.library.decode(want)


def test_long_and_short_words_merge_alike(vocabulary):
    for text in random_texts(100):
        word = pieces.BREAK + text.replace(" ", "")
        together, alone = vocabulary._merge_together([word, "ab"]), vocabulary._merge_alone(word)
        assert together[: len(word)].tolist() == alone.tolist()


def test_any_ids_decode_as_in_the_library(vocabulary):
    dice = random.Random(2)
    rows = [[dice.choice([dice.randrange(300), dice.randrange(vocabulary.size)]) for _ in range(dice.randrange(9))] for _ in range(2_000)]
    bounds = np.cumsum([0, *map(len, rows)])
    found = vocabulary.decode(np.array([i for r in rows for i in r], np.int32), bounds).to_pylist()
    assert found == [vocabulary.library.decode(r) for r in rows]


def test_a_worker_may_forget_its_words(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 10)
    for text in random_texts(20):
        assert vocabulary.encode([text])[0].tolist() == vocabulary.library.encode(text)


def test_a_difference_from_the_library_is_an_error(model, monkeypatch):
    other = pieces.Vocabulary(model)
    # The worst pairs first; the last entry stands for pairs that don't merge.
    monkeypatch.setattr(other, "ranks", np.append(other.ranks[:-1].max() - other.ranks[:-1], other.ranks[-1]))
    with pytest.raises(ValueError, match="otherwise"):
        other.encode(["nevertheless, international understanding strengthens everybody"])


def test_no_documents_give_no_rows(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode_ids(pieces.encode_texts(none, model), model).count() == 0

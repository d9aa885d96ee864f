"""Corpus operators against plain Python on small made-up documents.

All texts here are invented for the tests, with odd rows among them: NULL and empty
texts, a row without an id, repeated rows, a very long text and extra columns.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gatehouse.llm import (
    decontaminate, language_model, licenses, mixing, order_minhash, quality, sharding, simhash,
    substring_dedup, toxicity,
)
from gatehouse.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, key string, shard int, score double"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("ba", "da", "fe", "go", "ni", "pu", "ly")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    shared = prose(1, 40)
    texts = [prose(i, 60) for i in range(2, 14)]
    texts += [texts[0], texts[0] + " end", shared + " x " + prose(50, 30), "y\n" + shared + "\tz", "la " * 3000, "", " \n", None, None]
    made = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "k", 1, 0.5) for i, t in enumerate(texts)]
    return [*made, made[3], (None, prose(99, 30), None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_a_direct_search(documents, rows, none):
    seen, want = {}, {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen[window] = True
        want[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    got = substring_dedup.remove_repeated_passages(documents).collect()
    assert len(got) == len(rows)
    assert all((r.n_words, r.n_removed, r.text) == want[r.doc_id] for r in got)
    assert substring_dedup.remove_repeated_passages(none).count() == 0


def test_packed_places_survive_long_gaps():
    ids, starts = np.array([1, 1, 1, 5]), np.array([3, 70_000, 200_000, 0])
    back = substring_dedup._unpack(*substring_dedup._pack(ids, starts))
    assert back[0].tolist() == ids.tolist() and back[1].tolist() == starts.tolist()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(documents, rows, none):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    want = {i: i for i in prints if i is not None}
    for _ in want:
        want = {i: min(want[j] for j in want if (prints[i] ^ prints[j]).bit_count() <= 3) for i in want}
    got = simhash.near_copies(documents).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], c) for i, c in want.items()}
    kept = simhash.drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert simhash.drop_near_copies(none).count() == 0


def test_any_two_halves_one_bit_apart_share_an_anchor():
    rng = np.random.default_rng(3)
    half = rng.integers(0, 1 << 32, 500, dtype=np.uint64).astype(np.uint32)
    other = half ^ (np.uint32(1) << rng.integers(0, 32, 500).astype(np.uint32))
    (row, a), (row_b, b) = simhash.anchors(half), simhash.anchors(other)
    assert all(set(a[row == i]) & set(b[row_b == i]) for i in range(500))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}}


def test_leaks_are_found_whole_and_reordered(spark, documents, rows):
    items = {1: prose(200, 12), 2: prose(201, 20), 3: "too short"}
    a, b = items[2].split()[:10], items[2].split()[10:]
    leaks = {900: f"see {items[1].upper()}!", 901: " ".join([*b, "mid", *a]), 902: " ".join(a[:5]), 903: "too short"}
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in leaks.items()], SCHEMA).unionByName(documents)
    benchmark = spark.createDataFrame([*items.items(), (None, "x"), (4, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.coverage) for r in decontaminate.benchmark_coverage(docs, benchmark).collect()}
    assert found[900] == (1, 1.0) and found[901] == (2, 1.0) and found[902] == (2, 0.25) and found[903] == (None, 0.0)
    assert decontaminate.drop_contaminated(docs, benchmark).count() == len(rows) + 2


def test_license_places_match_a_direct_search(spark):
    texts = ["x Under the  MIT-license! " * 3, prose(5, 90) + " CC BY NC 4", "mit license the under", "", None, "é" * 9,
             prose(6, 40) + " licensed under the GNU general public license, version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
        places = [k for t in licenses.TEMPLATES if t.phrase for k in range(len(words)) if words[k : k + len(t.text.split())] == t.text.split()]
        assert (got[i].n_words, got[i].places) == (len(words), sorted(places))
    assert got[6].labels == ["gpl"] and got[6].phrase_labels == [] and got[2].labels == []


def test_mix_keeps_every_document_and_the_limit(documents, none):
    mix = mixing.mix_plan(documents, max_repeats=2.0)
    assert mix.select("key").distinct().count() == documents.select("doc_id", "text").distinct().count()
    assert mix.agg(F.max("pass")).first()[0] <= 1
    assert mixing.mix_documents(documents).columns == documents.columns
    assert mixing.mix_documents(none).count() == 0
    flat = mixing.choose_mix([800, 100, 100], target_entropy=math.log(3))
    assert flat.exponent == 0.0 and mixing.choose_mix([800, 100, 100], max_repeats=1.0).exponent == pytest.approx(1.0, abs=1e-6)


def test_shards_are_even_and_slots_have_no_gaps(spark, none):
    docs = spark.createDataFrame([(i, prose(i, 20 + i % 9), None, f"s{i % 4}", None, None, None) for i in range(900)], SCHEMA)
    got = sharding.assign_shards(docs, 7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 900 and len(sizes) == 7 and sizes.max() / sizes.min() < 1.05
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.add_shard(docs, 7).columns == [*(c for c in docs.columns if c != "shard"), "shard"]
    assert sharding.add_shard(none, 4).count() == 0


def test_shards_split_a_dominant_group_of_copies(spark):
    # Made-up corpus: half of all rows hold the same text, some none, and rows repeat.
    texts = [(i, "the same text again" if i % 2 else prose(i, 3)) for i in range(3000)]
    docs = spark.createDataFrame([*texts, *texts[:40], (5000, None), (5001, ""), (None, None), (None, "x")], "doc_id long, text string")
    got = sharding.assign_shards(docs, 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == docs.count() and len(sizes) == 5 and sizes.max() / sizes.min() < 1.1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    placed = sharding.add_shard(docs, 5)
    assert placed.drop("shard").exceptAll(docs).count() == 0 and placed.count() == docs.count()
    again = placed.groupBy("shard").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1)).collect()
    assert dict(again) == sizes.to_dict()


def test_order_fingerprints_follow_edits(spark):
    text = prose(8, 300)
    half = text[: len(text) // 2]
    pairs = [(text, text), (text, half + prose(9, 150)), (text, prose(10, 300)), ("", None), ("", text), ("a b a b a b a b " * 20, "a b " * 80)]
    found = order_minhash.with_fingerprints(spark.createDataFrame(pairs, "one string, two string"), {"one": "f", "two": "g"})
    alike = [r[0] for r in found.select(order_minhash.likeness(F.col("f"), F.col("g"))).collect()]
    assert alike[0] == alike[3] == alike[5] == 1.0 and alike[4] == 0.0 and alike[1] > 0.05 > alike[2]


def test_order_fingerprints_notice_swapped_halves_of_short_texts(spark):
    pairs = []
    for n in (52, 81):
        for seed in range(30):
            words = prose(seed, n).split()
            pairs.append((n, " ".join(words), " ".join(words[n // 2 :] + words[: n // 2])))
    pairs += [(0, t, t) for t in ("one", "one two three four", "one two three four five")]
    found = order_minhash.with_fingerprints(spark.createDataFrame(pairs, "n int, one string, two string"), {"one": "f", "two": "g"})
    alike = dict(found.groupBy("n").agg(F.avg(order_minhash.likeness(F.col("f"), F.col("g")))).collect())
    assert alike[0] == 1.0 and 0.3 < alike[52] < 0.6 and 0.3 < alike[81] < 0.6, alike


def labelled(spark, marked, plain, column):
    texts = [(i, marked(i), 1) for i in range(150)] + [(i, plain(i), 0) for i in range(150, 600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts] + [(900, None), (901, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in texts] + [(3, 1), (None, 1), (901, None)], f"doc_id long, {column} int")


def test_toxic_words_are_learned_from_positives(spark):
    docs, labels = labelled(spark, lambda i: prose(i, 40) + " grobian " + prose(i + 1, 9), lambda i: prose(i, 50), "toxic")
    model = toxicity.train_toxicity(docs.where("doc_id % 3 > 0"), labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i < 150) for i in range(0, 600, 3)) and got[900] == got[901] < 0.5
    assert toxicity.drop_toxic(docs, model).count() == 452
    assert toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels.where("toxic = 0"))).count() == 602


def test_quality_tells_noise_from_prose(spark):
    docs, labels = labelled(spark, lambda i: prose(i, 80), lambda i: prose(i, 60).replace(" ", " %% || ").upper(), "quality")
    model = quality.train_quality(docs.where("doc_id % 3 > 0"), labels)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == (i < 150) for i in range(0, 600, 3)]) > 0.97 and got[900] == got[901]
    assert quality.train_quality(docs, labels.where("quality = 1")).score(pa.array(["x"]))[0] > 0.99


def test_language_model_counts_exactly_and_beats_single_words(documents, rows, none):
    texts = [r[1] for r in rows]
    tokens = [[*(t or "").lower().encode().split(), None] for t in texts]
    count = Counter(w for t in tokens for w in t)
    total = sum(count.values()) + len(count) + 1
    want = {r[0]: (len(t), sum(math.log10((count[w] + 1) / total) for w in t)) for r, t in zip(rows, tokens, strict=True)}
    got = language_model.score_language_model(documents, language_model.train_language_model(documents)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_tokens == r.n_known == want[r.doc_id][0] and r.base_score == pytest.approx(want[r.doc_id][1])
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    empty = language_model.score_language_model(documents, language_model.train_language_model(none)).first()
    assert empty.n_known == 0 and empty.score <= 0


def test_language_model_learns_what_follows_each_word(spark):
    # Made-up words in a fixed circle: each is always followed by the same one.
    circle = [f"w{i}" for i in range(600)]
    texts = [(i, " ".join((circle * 2)[i * 7 % 600 :][:300])) for i in range(300)]
    mixed = (-1, " ".join(random.Random(4).sample(circle, 300)))
    model = language_model.train_language_model(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {r.doc_id: r.score / r.n_tokens for r in language_model.score_language_model(spark.createDataFrame([*texts, mixed], "doc_id long, text string"), model).collect()}
    assert min(got[i] for i, _ in texts) > math.log10(0.5) and got[-1] < math.log10(1 / 600)


def test_language_model_gives_rare_words_the_same_scores_as_coded_ones(spark, monkeypatch):
    texts = [(i, prose(i % 70, 80)) for i in range(200)] + [(None, "once only"), (500, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)

    def scores():
        model = language_model.train_language_model(documents.where("doc_id % 3 > 0"))
        rows = language_model.score_language_model(documents, model).collect()
        return sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id))

    coded = scores()
    monkeypatch.setattr(language_model, "CODED_WORDS", 12)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 500)
    rare = scores()
    assert len(rare) == len(coded) == len(texts)
    for a, b in zip(coded, rare, strict=True):
        assert a[:3] == b[:3] and a.base_score == pytest.approx(b.base_score)
        assert abs(a.score - b.score) < 0.05 * a.n_tokens


def test_language_model_sends_few_bytes_for_a_pair():
    ranks = np.random.default_rng(2).zipf(1.3, 200_000) % 20_000
    words = [f"w{i}" for i in ranks]
    batch = pa.record_batch({"text": [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]})
    coded = np.unique(np.append(language_model.tokens_of(pa.array([" ".join(f"w{i}" for i in range(5_000))]))[0], language_model._END))
    sent = list(language_model._count(16, coded)([batch]))
    pairs = len(set(zip(words[:-1], words[1:], strict=True)))
    assert sum(len(x) for b in sent for c in ("before", "word", "counts") for x in b[c].to_pylist()) < 8 * pairs


def test_table_numbers_follow_their_distribution():
    # c = 3, discount d: S(3,1) = (1-d)(2-d), S(3,2) = 3(1-d), S(3,3) = 1.
    d, a = 0.5, 0.7
    weights = np.array([(1 - d) * (2 - d) * a, 3 * (1 - d) * a**2, a**3])
    drawn = language_model.sample_tables(np.full(40_000, 3), np.full(40_000, a), d, language_model._stirling(d), np.random.default_rng(1))
    assert np.allclose(np.bincount(drawn.astype(int), minlength=4)[1:] / 40_000, weights / weights.sum(), atol=0.01)


def test_hashes_of_words_do_not_depend_on_their_neighbours():
    from gatehouse.llm.words import hash_word_list, hash_words

    hashes, bounds = hash_words(pa.array(["ab  cd", None, "", "\tcd\n", "é ab"]))
    ab, cd = hash_word_list(["ab", "cd"])
    assert bounds.tolist() == [0, 2, 2, 2, 3, 5] and hashes[[0, 1, 2, 4]].tolist() == [ab, cd, cd, ab]
    assert hashlib.sha256(hashes.tobytes()).digest() == hashlib.sha256(hash_words(pa.array(["ab cd", "cd", "é", "ab"])).hashes.tobytes()).digest()


def test_license_join_equals_comparing_every_block_with_every_template(spark):
    # Made-up texts: passages of templates with words dropped, moved and strewn among others.
    dice, passages = random.Random(4), [t.text.split() for t in licenses.TEMPLATES]
    texts = [None, "", "MIT"]
    for _ in range(150):
        words = dice.choice(passages)
        kept = [w for w in words if dice.random() < dice.choice((0.75, 0.95, 1.0))]
        if dice.random() < 0.3:
            dice.shuffle(kept)
        texts.append(" ".join([*prose(dice.random(), dice.randrange(50)).split(), *kept, *prose(dice.random(), dice.randrange(50)).split()]))
    texts.append("the of and " * 20_000 + " ".join(passages[3]))
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, label string, first int")
    stride, want = max(map(len, passages)), set()
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        for first in range(0, len(words), stride):
            block = words[first : first + 2 * stride]
            for number, template in enumerate(licenses.TEMPLATES):
                wanted = set(template.text.split())
                shared = len(wanted & set(block))
                if not template.phrase and shared >= licenses.CONTAINMENT * len(wanted) - 1e-9:
                    want.add((i, first, number, round(shared / len(wanted), 9)))
    found = licenses.license_blocks(documents).where("places IS NULL").collect()
    assert {(r.key, r.first, r.template, round(r.contained, 9)) for r in found} == want and len(want) > 100

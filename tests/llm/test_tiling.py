"""Greedy tiling against the plain method, and its search through Spark."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from gatehouse.llm import decontaminate


def plain_tiling(document, item, least):
    """Mark the longest free match, the first of equals, until none is left."""
    used, covered = set(), set()
    while True:
        best = (least - 1, 0, 0)
        for p in range(len(document)):
            for q in range(len(item)):
                n = 0
                while p + n < len(document) and q + n < len(item) and document[p + n] == item[q + n] and p + n not in used and q + n not in covered:
                    n += 1
                if n > best[0]:
                    best = (n, p, q)
        n, p, q = best
        if n < least:
            return len(covered)
        used |= set(range(p, p + n))
        covered |= set(range(q, q + n))


def test_tiles_equal_the_plain_method():
    dice = random.Random(3)
    for _ in range(150):
        kinds = dice.choice([1, 2, 3, 6])
        document, item = (np.array(dice.choices(range(1, kinds + 1), k=dice.randrange(0, 40)), np.uint64) for _ in range(2))
        assert decontaminate.tile(document, item, 3) == plain_tiling(document.tolist(), item.tolist(), 3)


def test_a_million_repeated_words_finish():
    began = time.time()
    assert decontaminate.tile(np.full(1_000_000, 7, np.uint64), np.full(2_000, 7, np.uint64)) == 2_000
    assert time.time() - began < 60


def test_search_equals_tiling_every_document_with_every_item(spark):
    # Made-up words; documents hold parts of items in any order, among others.
    dice = random.Random(8)
    items = {i: dice.choices("abcdefghijklmnopqrst", k=dice.randrange(3, 30)) for i in range(60)}
    texts = {}
    for n in range(80):
        a, b = (items[dice.randrange(60)] for _ in range(2))
        texts[n] = [*a[len(a) // 2 :], "x", *b[: dice.randrange(len(b))], *dice.choices("abcdefghijklmnopqrst", k=20), *a[: len(a) // 2]]
    texts |= {80: texts[0], 81: [], 82: ["a"] * 5000}
    docs = spark.createDataFrame([*((i, " ".join(t)) for i, t in texts.items()), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.coverage) for r in decontaminate.benchmark_coverage(docs, benchmark).collect()}
    assert len(got) == 84 and got[None] == (None, 0.0)
    for i, text in texts.items():
        if i < 82:
            covered = {k: plain_tiling(text, item, 5) / len(item) for k, item in items.items()}
            best = max(covered.values())
            assert got[i] == ((min(k for k in covered if covered[k] == best), best) if best else (None, 0.0))
    assert decontaminate.drop_contaminated(docs.withColumn("key", F.lit(1)), benchmark.limit(0)).count() == 84
    assert decontaminate.benchmark_coverage(docs.limit(0), benchmark).count() == 0

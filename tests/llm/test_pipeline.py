"""The whole pipeline over made-up documents, odd ones among them."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("ba", "da", "fe", "go", "ni", "pu", "ly")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    leak = prose(900, 60)
    clean = {i: prose(i, 150) for i in range(100)}
    rude = {i: f"{prose(i, 60)} vexdolt grumscab {prose(i + 1_000, 60)} vexdolt" for i in range(100, 160)}
    odd = {
        200: clean[7], 201: clean[7], 202: clean[8].replace(" ", "\n").upper(),  # copies
        210: None, 211: "", 212: " \n", 220: prose(220, 60_000), 230: f"{prose(230, 40)} {leak} {prose(231, 40)}",
    }
    texts = clean | rude | odd
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 10 else None, len(t or "")) for i, t in texts.items()]
    # Half of the documents, so that the share of rude ones is that of the corpus.
    labels = [(i, 1, int(i in rude)) for i in range(0, 160, 2)]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, leak), (2, prose(901, 50)), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_effect_and_clean_documents_stay(spark, root):
    out = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in out}
    assert set(range(100)) | {220} <= kept
    assert kept.isdisjoint({*range(100, 160), 200, 201, 202, 230})
    assert len(kept & {210, 211, 212}) <= 1  # texts without words are copies of each other
    assert {r.shard for r in out} <= set(range(corpus_pipeline.SHARDS))


def test_stages_return_the_columns_of_documents(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, root).columns == documents.columns


def test_no_documents_give_no_shards(spark, root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

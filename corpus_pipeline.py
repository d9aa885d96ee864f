"""From raw documents to training shards, in five stages.

Each stage takes the session, the documents that the stage before it kept and the
folder of input tables, and returns a DataFrame.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm.decontaminate import drop_contaminated
from gatehouse.llm.mixing import mix_documents
from gatehouse.llm.sharding import add_shard
from gatehouse.llm.simhash import drop_near_copies
from gatehouse.llm.tables import read_table
from gatehouse.llm.toxicity import drop_toxic, train_toxicity
from gatehouse.sources.tables import materialize, new_workspace

SHARDS = 16


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    return drop_near_copies(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold half or more of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    return mix_documents(docs, max_repeats=2.0)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard; shards have near equal bytes."""
    return add_shard(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's result is written below the shared folder of the cluster and read
    again, so a lost executor never costs more than the stage at work.
    """
    folder = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs

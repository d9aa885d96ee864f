"""Reading corpus tables and splitting their rows for fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def limit_batches(session: SparkSession, rows: int = 1_000) -> None:
    """Send at most so many rows to a Python worker at once.

    Spark's default of 10,000 suits short rows; as many whole documents would fill
    an executor's memory.  A lower setting of the session stays as it is.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(session.conf.get(setting)) <= rows:
        session.conf.set(setting, rows)


def fold(doc_id: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of ``doc_id`` as text: the fold of a document.

    A NULL id belongs to fold 0.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_ids(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of documents with a 0/1 value of ``label``; no text is read.

    Labels that repeat for one document count once; the larger value holds.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    return known.join(documents.select("doc_id"), "doc_id", "left_semi")


def sampled_texts(documents: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """Distinct texts, with the other columns of ``ids``, of at most ``most`` documents.

    The documents are the first by a hash of their id, whatever way rows are
    stored.  Only their ids are sent around, so the corpus is not shuffled.
    """
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), "doc_id").drop("doc_id").dropDuplicates(["text"])


def document_key(doc_id: Column, text: Column) -> Column:
    """``doc_id``, or for a NULL one a negative number made from the text.

    Rows without an id stay apart unless their texts are equal, and come before
    all rows whose id isn't negative.
    """
    made = F.xxhash64(text).bitwiseOR(F.lit(-(1 << 63)))
    return F.coalesce(doc_id.cast("long"), made)

"""Mixing sources to target weights, with token shares flattened by a temperature.

A source with token share p gets the weight p ** exponent, normalised.  Exponent 1
keeps the natural mix; smaller ones lift small sources, at the price of repeating
their documents.  The exponent is bisected: the smallest one at which no source is
repeated more than ``max_repeats`` times, or the one that meets a target entropy.

The weights are then realised within a token budget.  Each source is laid out in
passes; a pass permutes the source's documents in blocks of about ``BLOCK_ROWS``.
Whole passes take every document, and the last one stops where the source's
budget is met.  Only totals of blocks are summed up in order, so a source with a
third of all documents is spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.tables import document_key, read_table

BLOCK_ROWS = 1_000


class Mix(NamedTuple):
    """Exponent of the shares, sum of the raised shares, and tokens to emit."""

    exponent: float
    scale: float
    budget: float


def _bisect(meets: Callable[[float], bool]) -> float:
    """The smallest exponent from 0 to 1 that ``meets`` a condition which holds above it."""
    if meets(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if meets(middle) else (middle, high)
    return high


def choose_mix(
    tokens: list[int], max_repeats: float = 2.0, target_entropy: float | None = None, budget: float | None = None
) -> Mix:
    """Find the exponent for sources with these token counts.

    Without a ``budget`` the mix is as long as it must be to use every document at
    least once.  ``target_entropy`` (in nats) replaces the repetition limit; one
    that the natural mix exceeds already leaves it as it is.
    """
    total = sum(tokens)
    if not total:
        return Mix(1.0, 1.0, 0.0)
    shares = [t / total for t in tokens if t]

    def weights(exponent: float) -> list[float]:
        raised = [p**exponent for p in shares]
        return [r / sum(raised) for r in raised]

    def length(exponent: float) -> float:
        return budget or total * max(p / w for p, w in zip(shares, weights(exponent), strict=True))

    def repeats(exponent: float) -> float:
        return max(length(exponent) * w / (p * total) for p, w in zip(shares, weights(exponent), strict=True))

    if target_entropy is None:
        exponent = _bisect(lambda x: repeats(x) <= max_repeats)
    else:
        exponent = _bisect(lambda x: -sum(w * math.log(w) for w in weights(x)) <= target_entropy)
    return Mix(exponent, sum(p**exponent for p in shares), length(exponent))


def count_words(text: Column) -> Column:
    """Words separated by ASCII white space; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_plan(
    documents: DataFrame,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row for each time that a document enters the mix.

    Columns: doc_id, key (tells documents without an id apart), source, tokens,
    pass (0 for the first), block, and position from 0 to 1.  Read in the order of
    ``position``, the mix keeps its weights all along.  Documents of a NULL source
    form a source of their own.  Documents without words go along in whole passes.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"),
        document_key(F.col("doc_id"), F.col("text")).alias("key"),
        "source",
        count_words(F.col("text")).alias("tokens"),
    )
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("total"), F.count("*").alias("rows"))
    found = totals.collect()
    mix = choose_mix([r["total"] for r in found], max_repeats, target_entropy, budget)
    all_tokens = float(sum(r["total"] for r in found) or 1)
    share = F.col("total") / all_tokens
    # Passes over the source: its part of the budget over its tokens.
    passes = F.when(
        F.col("total") > 0, mix.budget * F.pow(share, F.lit(mix.exponent)) / mix.scale / F.col("total")
    ).otherwise(1.0)
    rates = totals.select(
        F.col("source").alias("name"),
        # The budget rounds: a pass that lacks a billionth is whole.
        F.round(passes, 9).alias("passes"),
        F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"),
        "total",
    )
    order = F.xxhash64("key", "pass", F.lit(seed))
    laid = (
        rows.join(rates, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int"))))
        .withColumn("block", F.pmod(order, F.col("blocks")))
        .withColumn("order", order)
    )
    whole = F.col("pass") < F.floor("passes")
    part = laid.where(~whole)
    in_source = Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        part.groupBy(F.col("source").alias("name"), "block").agg(F.sum("tokens").alias("tokens"))
        .select("name", F.col("block").alias("at"), F.coalesce(F.sum("tokens").over(in_source), F.lit(0)).alias("before"))
    )
    in_block = Window.partitionBy("source", "block").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, -1)
    room = (F.col("passes") - F.floor("passes")) * F.col("total")
    taken = (
        part.drop("name").join(before, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("at")))
        .where(F.col("before") < room)
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(in_block), F.lit(0)))
        .where(F.col("before") < room)
    )
    place = (F.col("block") + (F.shiftrightunsigned("order", 11) / float(1 << 53))) / F.col("blocks")
    return (
        laid.where(whole).select(*(columns := ["doc_id", "key", "source", "tokens", "pass", "block", "order", "passes", "blocks"]))
        .unionByName(taken.select(*columns))
        .withColumn("position", F.least((F.col("pass") + place) / F.greatest("passes", F.lit(1e-9)), F.lit(1.0)))
        .drop("order", "passes", "blocks")
    )


def mix_documents(documents: DataFrame, max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """The documents with all their columns, each as often as the mix takes it.

    No document is left out.  Rows that share an id and a text are mixed as one.
    """
    times = mix_plan(documents, max_repeats, seed=seed).groupBy("key", "pass").agg(F.count("*").alias("rows"))
    times = times.groupBy("key").agg(F.count("*").cast("int").alias("__times")).withColumnRenamed("key", "__key")
    joined = documents.join(times, document_key(documents["doc_id"], documents["text"]) == F.col("__key"))
    repeated = joined.withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return repeated.select(*[documents[c] for c in documents.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all documents: small sources lifted, none read over twice."""
    return mix_plan(read_table(spark, root, "documents"), max_repeats=2.0).drop("key")

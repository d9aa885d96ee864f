"""Finding license statements by an exact set-similarity join.

A text is read as overlapping blocks of words.  A block meets a license template
if it holds at least ``containment`` of the template's distinct words.  Checking
every block against every template is avoided by filters that lose no match:

* Prefix: words are ordered by how many documents hold them, rarest first.  A
  template of n words, of which k must be present, has to share one of its
  n - k + 1 rarest words with the block.  Only these are joined.
* Length: a block with fewer than k distinct words can't hold k of them.
* Position: what a template and a block share stands, in this order, from their
  rarest shared word on.  So neither may have fewer than k words left from there.

Candidates are then verified by intersecting the word sets.  Phrases, such as
"under the mit license", are templates whose words must also stand consecutively;
every place of a phrase is reported.

All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import document_key, read_table

CONTAINMENT = 0.8


class Template(NamedTuple):
    """Words of a license statement; ``phrase``: they must stand consecutively."""

    label: str
    text: str
    phrase: bool = False


TEMPLATES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
    # Passages of public license texts and notices.
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2", "licensed under the apache license version 2 0"),
    Template("gpl", "licensed under the gnu general public license version"),
    Template("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    Template("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    Template("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("epl", "made available under the terms of the eclipse public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


def license_words(text: Column) -> Column:
    """Words of a text: ASCII letters and digits and all other characters, A to Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _literal(words) -> Column:
    return F.array(*[F.lit(w) for w in words])


def license_blocks(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each text block that meets a template.

    Columns: key (see :func:`~gatehouse.llm.tables.document_key`), first (number
    of the block's first word), block (its words), template (number), label,
    contained (share of the template's words that the block holds), places (starts
    of the phrase in the document, for phrases only).  Blocks overlap by half; a
    place is listed with the first block that holds all of it.
    """
    sets = [sorted(set(t.text.split())) for t in templates]
    stride = max(len(t.text.split()) for t in templates)
    vocabulary = {w for s in sets for w in s}
    rows = documents.select(document_key(F.col("doc_id"), F.col("text")).alias("key"), license_words(F.col("text")).alias("words"))
    held = rows.select(F.explode(F.array_intersect("words", _literal(sorted(vocabulary)))).alias("word"))
    frequency = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    ranked = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))

    prefixes, plans = [], []
    for i, (template, words) in enumerate(zip(templates, sets, strict=True)):
        ordered = [w for w in ranked if w in words]
        needed = -int(-containment * len(words) // 1)
        plans.append((i, template.label, template.phrase, len(words), needed, _literal(template.text.split())))
        # From a word of the prefix on, the template has enough words left.
        prefixes += [(w, i) for at, w in enumerate(ordered) if len(words) - at >= needed]
    by_word: dict[str, list[int]] = {}
    for word, i in prefixes:
        by_word.setdefault(word, []).append(i)
    session = documents.sparkSession
    index = session.range(1).select(
        F.explode(F.array(*[F.struct(F.lit(w).alias("word"), F.array(*map(F.lit, ids)).alias("templates")) for w, ids in by_word.items()])).alias("x")
    ).select("x.word", F.explode("x.templates").alias("template"))
    details = session.range(1).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(phrase).alias("phrase"),
                        F.lit(size).alias("size"), F.lit(needed).alias("needed"), words.alias("wanted"),
                    )
                    for i, label, phrase, size, needed, words in plans
                ]
            )
        ).alias("x")
    ).select("x.*")

    blocks = (
        rows.where(F.arrays_overlap("words", _literal(sorted(by_word))))
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(stride))))
        .select("key", "first", F.slice("words", F.col("first") + 1, F.lit(2 * stride)).alias("block"))
        .where(F.arrays_overlap("block", _literal(sorted(by_word))))
        .dropDuplicates(["key", "first", "block"])
    )
    shared = F.size(F.array_intersect("block", "wanted"))
    length = F.size("wanted")
    starts = F.filter(
        F.transform(F.sequence(F.lit(1), F.least(F.size("block") - length + 1, F.lit(stride))), lambda p: F.when(F.slice("block", p, length) == F.col("wanted"), F.col("first") + p - 1)),
        lambda p: p.isNotNull(),
    )
    # The block's words of any template, rarest first.
    return (
        blocks.withColumn("known", F.array_intersect(_literal(ranked), "block"))
        .select("key", "first", "block", F.size("known").alias("known"), F.posexplode("known").alias("at", "word"))
        .join(index, "word")
        .groupBy("key", "first", "block", "template").agg(F.max(F.col("known") - F.col("at")).alias("left"))
        .join(details, "template")
        .where(F.size(F.array_distinct("block")) >= F.col("needed"))
        .where(F.col("left") >= F.col("needed"))
        .where(shared >= F.col("needed"))
        .withColumn("places", F.when(F.col("phrase") & (F.size("block") >= length), starts))
        .where(~F.col("phrase") | (F.size("places") > 0))
        .select("key", "first", "block", "template", "label", (shared / F.col("size")).alias("contained"), "places")
    )


def find_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License statements of every row of ``documents``.

    Columns: doc_id, n_words, places (sorted starts of all phrases), phrase_labels
    and labels (sorted arrays; labels also counts templates that aren't phrases),
    score (largest share of a template found; 0 without any).
    """
    found = license_blocks(documents, templates, containment)
    by_document = found.groupBy(F.col("key").alias("found_key")).agg(
        F.sort_array(F.flatten(F.collect_list(F.coalesce("places", F.array().cast("array<int>"))))).alias("places"),
        F.sort_array(F.collect_set(F.when(F.col("places").isNotNull(), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("contained").alias("score"),
    )
    rows = documents.select(
        F.col("doc_id").cast("long"),
        document_key(F.col("doc_id"), F.col("text")).alias("key"),
        F.size(license_words(F.col("text"))).cast("long").alias("n_words"),
    )
    none = F.array().cast("array<string>")
    return rows.join(by_document, F.col("key") == F.col("found_key"), "left").select(
        "doc_id", "n_words",
        F.coalesce("places", F.array().cast("array<int>")).alias("places"),
        F.coalesce("phrase_labels", none).alias("phrase_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and statements of every document, with the phrases' places."""
    return find_licenses(read_table(spark, root, "documents")).select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )

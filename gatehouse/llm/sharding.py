"""Cutting a corpus into shards of equal bytes that keep similar documents together.

Documents are points in a space of metadata: source, language and size.  A k-d tree
halves that space again and again: each node is cut along its widest dimension at
the weighted median of its bytes, until every leaf is one shard.  Medians come from
counts over ever finer intervals, one grouped count for all nodes of a level at a
time, so no task sees a node's documents together.

Copies of a text share one point and stay in one shard, unless they alone fill more
than half of one; such a group is dealt out in small pieces.  These pieces and groups
over a fiftieth of a shard are too coarse for medians: about a hundred for each shard
exist at most, they are placed first, and the cuts leave room for them.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.tables import document_key, read_table
from gatehouse.sources.tables import ensure_checkpoint_dir

#: Bits of a coordinate: 16 for the value, 24 that tell equal values apart.
_BITS = 40
_STEPS = (14, 13, 13)


def _coordinate(value: Column, kind: T.DataType, text_hash: Column) -> Column:
    if isinstance(kind, T.NumericType):
        place = F.least(F.log2(F.greatest(value.cast("double"), F.lit(0.0)) + 1) * 1024, F.lit(65_535.0))
    else:
        place = F.crc32(value.cast("string").cast("binary")) % 65_536
    return F.shiftleft(F.coalesce(place, F.lit(0)).cast("long"), 24) + F.pmod(text_hash, F.lit(1 << 24))


def _measured(documents: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Small facts about each row: ids, size and place in the metadata space."""
    text = F.coalesce("text", F.lit(""))
    group, size = F.xxhash64(text), F.octet_length(text).cast("long") + 1
    kinds = {f.name: f.dataType for f in documents.schema}
    return documents.select(
        F.col("doc_id").cast("long"),
        document_key(F.col("doc_id"), F.col("text")).alias("key"),
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        group.alias("group"),
        F.array(
            _coordinate(size, T.LongType(), group),
            *[_coordinate(F.col(d), kinds[d], group) for d in dimensions if d in kinds],
        ).alias("place"),
    )


def _large_groups(rows: DataFrame, target: float) -> DataFrame:
    """(large, pieces) of groups over half a shard; no more than two for each shard exist."""
    weight = rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > target / 2)
    found = weight.select("group", F.ceil(F.col("bytes") / (target / 50)).cast("int")).collect()
    return rows.sparkSession.createDataFrame([tuple(r) for r in found], "large long, pieces int")


def _with_piece(rows: DataFrame, large: DataFrame) -> DataFrame:
    """Rows with the number of their piece, from 1, or 0 in groups that stay whole.

    Rows then find their shard by group and piece, so those of a large group never meet
    in one task.
    """
    piece = F.coalesce(F.pmod(F.xxhash64("key"), F.col("pieces")) + 1, F.lit(0)).cast("int")
    return rows.join(F.broadcast(large), F.col("group") == F.col("large"), "left").withColumn("piece", piece).drop("large", "pieces")


def _medians(points: DataFrame, nodes: dict[int, int], room: list[float]) -> list[tuple[int, int, int]]:
    """(node, dimension, cut) for each node with points; those below the cut stay left.

    A node is named by its first shard; ``nodes`` gives the end of its shards.
    """
    session = points.sparkSession
    inside = points.where(F.col("node").isin(list(nodes)))
    spread = inside.select("node", "bytes", F.posexplode("place").alias("dimension", "value"))
    widest = (
        spread.groupBy("node", "dimension").agg(F.sum("bytes").alias("bytes"), (F.max("value") - F.min("value")).alias("width"))
        .groupBy("node").agg(F.max(F.struct("width", -F.col("dimension"), "dimension", "bytes")).alias("x")).collect()
    )
    state = []
    for r in widest:
        a, b = r["node"], nodes[r["node"]]
        left, both = sum(room[a : (a + b) // 2]), sum(room[a:b])
        state.append((a, r["x"]["dimension"], 0, float(r["x"]["bytes"] * (left / both if both else 0.5))))
    if not state:
        return []
    shift = _BITS
    for bits in _STEPS:
        shift -= bits
        asked = session.createDataFrame(state, "node int, dimension int, low long, goal double")
        value = F.get("place", "dimension")
        step = F.shiftright(value - F.col("low"), shift)
        counted = (
            inside.join(asked, "node").where((value >= F.col("low")) & (step < (1 << bits)))
            .groupBy("node", "dimension", "low", "goal", step.alias("step")).agg(F.sum("bytes").alias("bytes"))
        )
        reached = F.sum("bytes").over(Window.partitionBy("node").orderBy("step"))
        # The interval in which the goal is reached, or the last one.
        found = (
            counted.withColumn("reached", reached).groupBy("node", "dimension", "low", "goal")
            .agg(
                F.coalesce(
                    F.min(F.when(F.col("reached") >= F.col("goal"), F.struct("step", "bytes", "reached"))),
                    F.max(F.struct("step", "bytes", "reached")),
                ).alias("at")
            )
            .collect()
        )
        state = [
            (r["node"], r["dimension"], r["low"] + (r["at"]["step"] << shift), r["goal"] - (r["at"]["reached"] - r["at"]["bytes"]))
            for r in found
        ]
        last = {r["node"]: r["at"]["bytes"] for r in found}
    # The point at the cut goes to the side that it leaves more even.
    return [(node, dimension, low + int(goal > last[node] / 2)) for node, dimension, low, goal in state]


def _assign(rows: DataFrame, shards: int, target: float) -> DataFrame:
    """(group, piece, shard): where each piece of each group of equal texts goes."""
    session = rows.sparkSession
    points = (
        rows.groupBy("group", "piece")
        .agg(F.sum("size").alias("bytes"), F.min(F.struct("key", "place")).alias("first"))
        .select("group", "piece", "bytes", F.col("first.place").alias("place"), F.lit(0).alias("node"))
        .checkpoint()
    )
    first = (F.col("bytes") > target / 50) | (F.col("piece") > 0)
    heavy = points.where(first).select("group", "piece", "bytes").collect()
    room, loads = [target] * shards, [(0, s) for s in range(shards)]
    placed = []
    for r in sorted(heavy, key=lambda r: (-r["bytes"], r["group"], r["piece"])):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + r["bytes"], shard))
        room[shard] = max(target - load - r["bytes"], 0)
        placed.append((r["group"], r["piece"], shard))
    done = session.createDataFrame(placed, "group long, piece int, shard int")
    light = points.where(~first)
    nodes = {0: shards}
    while open_nodes := {a: b for a, b in nodes.items() if b - a > 1}:
        moves = [(a, d, cut, (a + nodes[a]) // 2) for a, d, cut in _medians(light, open_nodes, room)]
        for a, b in open_nodes.items():
            nodes |= {a: (a + b) // 2, (a + b) // 2: b}
        if moves:
            cuts = session.createDataFrame(moves, "node int, dimension int, cut long, right int")
            right = F.get("place", "dimension") >= F.col("cut")
            light = (
                light.join(cuts, "node", "left")
                .withColumn("node", F.when(right, F.col("right")).otherwise(F.col("node")))
                .select(*points.columns).checkpoint()
            )
    return done.unionByName(light.select("group", "piece", F.col("node").alias("shard")))


def _target(rows: DataFrame, shards: int) -> float:
    """Bytes that a shard should hold."""
    return max((rows.agg(F.sum("size")).first()[0] or 0) / shards, 1)


def assign_shards(documents: DataFrame, shards: int, dimensions: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 bytes plus one; a NULL text has none.  Slots
    number the rows of a shard from 0 without gaps.  Dimensions that the table
    lacks are left out; NULL values share one place.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = _measured(documents, dimensions).checkpoint()
    target = _target(rows, shards)
    rows = _with_piece(rows, _large_groups(rows, target))
    located = rows.join(_assign(rows, shards, target), ["group", "piece"]).select("doc_id", "key", "size", "text_crc32", "shard")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    located = located.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"))
    earlier = Window.partitionBy("in_shard").orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        located.groupBy(F.col("shard").alias("in_shard"), F.col("part").alias("in_part")).count()
        .select("in_shard", "in_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key"))
    return (
        located.withColumn("number", number)
        .join(offsets, (F.col("shard") == F.col("in_shard")) & (F.col("part") == F.col("in_part")))
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
    )


def add_shard(documents: DataFrame, shards: int, dimensions: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The documents with all their columns and their ``shard``.

    A column of that name is replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = _measured(documents, dimensions).checkpoint()
    target = _target(rows, shards)
    large = _large_groups(rows, target)
    assigned = _assign(_with_piece(rows, large), shards, target)
    row = F.struct(*[documents[c] for c in documents.columns if c != "shard"])
    group, key = F.xxhash64(F.coalesce(documents["text"], F.lit(""))), document_key(documents["doc_id"], documents["text"])
    keyed = _with_piece(documents.select(row.alias("row"), group.alias("group"), key.alias("key")), large)
    return keyed.join(assigned, ["group", "piece"]).select("row.*", "shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    found = assign_shards(read_table(spark, root, "documents"), shards=16)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )

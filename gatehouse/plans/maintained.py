"""A stored feature table that is kept up to date by merging new clicks.

There are two tables: ``user_pages``, the state that can be merged, and
``clickstream_features``, built from it.  A merge adds the pages of its clicks to the one
and the new features of its users to the other; the latest row of a user holds.  So what
is written grows with the clicks, not with the number of merges times the table.  Both
tables are clustered by user, and a merge reads the state without shuffling it.

Rows carry the number of their merge, and a merge adds one file to each bucket of users.
If it is repeated after a stop, it skips the buckets that it had already reached, so no
click counts twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions import lit_instant, utc_date
from gatehouse.operators.features import FEATURE_COLUMNS
from gatehouse.operators.incremental import features_from_pages, merge_page_counts, page_counts
from gatehouse.sources.schemas import USER_FEATURES
from gatehouse.sources.tables import Clustering, Warehouse

PAGES, FEATURES, MERGES = "user_pages", "clickstream_features", "received_days"
#: Buckets by user.  More suit a larger table; the number is fixed once it is stored.
BUCKETS = 32

_PAGES_SCHEMA = (
    "user_id string, page_url string, total_events long, page_views long, clicks long, signups long, purchases long, "
    "first_seen timestamp, last_seen timestamp, merge_id long, bucket int"
)
_FEATURES_SCHEMA = (
    "user_id string, total_events long, page_views long, clicks long, signups long, purchases long, unique_pages long, "
    "first_seen timestamp, last_seen timestamp, merge_id long, bucket int"
)
_MERGES_SCHEMA = "merge_id long, afresh boolean, day date, stream_partition int, after_offset long, last_offset long, rows long"


def _clustering(schema: str, buckets: int) -> Clustering:
    return Clustering(schema, "bucket", "user_id", buckets)


def _of_merge(rows: DataFrame, merge_id: int, buckets: int) -> DataFrame:
    """Rows with their bucket.  Spark clusters by the same hash, so a merge adds one file to each."""
    return rows.withColumns({"bucket": F.pmod(F.hash("user_id"), F.lit(buckets)), "merge_id": F.lit(merge_id).cast("long")})


def merge_into_features(
    wh: Warehouse, clicks: DataFrame, merge_id: int, since: int = 0, buckets: int = BUCKETS, repeated: bool = True
) -> None:
    """Merge ``clicks`` into the stored features of their users.

    Merges are numbered in order; repeating the last one changes nothing.  Merges before
    ``since`` are left out, so one with its own number there starts afresh.  ``repeated`` may
    be off for a merge that surely never started before, which saves a look at its buckets.
    """

    def add(name: str, schema: str, rows: DataFrame) -> DataFrame:
        rows, stored = _of_merge(rows, merge_id, buckets), wh.read_appended(name, schema) if repeated else None
        if stored is not None:
            reached = stored.filter(F.col("merge_id") >= merge_id).select("bucket").distinct().collect()
            rows = rows.filter(~F.col("bucket").isin([r.bucket for r in reached]))
        return wh.write_partitions(name, rows, _clustering(schema, buckets))

    pages = add(PAGES, _PAGES_SCHEMA, page_counts(clicks).repartition(buckets, "user_id"))
    state = merge_page_counts(pages.filter(F.col("merge_id").between(since, merge_id)), latest=["merge_id"])
    features = features_from_pages(state, latest=["merge_id"])
    add(FEATURES, _FEATURES_SCHEMA, features.filter(F.col("merge_id") == merge_id))


def state_is_lost(wh: Warehouse) -> bool:
    """Whether users have features but no state that further clicks could be merged into."""
    features, pages = wh.read_appended(FEATURES, _FEATURES_SCHEMA), wh.read_appended(PAGES, _PAGES_SCHEMA)
    if features is None or pages is None:
        return features is not None
    return not features.select("bucket").distinct().join(pages.select("bucket").distinct(), "bucket", "left_anti").isEmpty()


def stored_features(wh: Warehouse) -> DataFrame:
    """The feature table as it stands; empty before the first merge."""
    stored = wh.read_appended(FEATURES, _FEATURES_SCHEMA)
    if stored is None:
        return wh.spark.createDataFrame([], USER_FEATURES)
    merges = wh.read_appended(MERGES, _MERGES_SCHEMA)
    if merges is not None:
        last = stored.agg(F.max("merge_id")).first()[0]
        stored = stored.filter(F.col("merge_id") >= _since(_fresh_starts(merges), last))
    latest = stored.groupBy("user_id").agg(F.max_by(F.struct(*FEATURE_COLUMNS), "merge_id").alias("latest"))
    return latest.select("user_id", "latest.*")


def _fresh_starts(merges: DataFrame) -> list[int]:
    """Numbers of the merges that took the place of all before them."""
    return [m.merge_id for m in merges.filter("afresh").select("merge_id").distinct().collect()]


def _since(starts: list[int], merge_id: int) -> int:
    """The first merge that still counts in merge ``merge_id``."""
    return max((s for s in starts if s <= merge_id), default=0)


def _apply(wh: Warehouse, dated: DataFrame, parts: list, since: int, buckets: int, repeated: bool) -> None:
    """Merge the clicks that the entries of one merge name."""
    days = [p.day for p in parts]
    received = (F.col("received_at") >= lit_instant(min(days))) & (F.col("received_at") < lit_instant(max(days) + timedelta(days=1)))
    ranges = wh.spark.createDataFrame(parts, _MERGES_SCHEMA).select("day", "stream_partition", "after_offset", "last_offset")
    rows = dated.filter(received).join(ranges, ["day", "stream_partition"])
    inside = (F.col("stream_offset") > F.col("after_offset")) & (F.col("stream_offset") <= F.col("last_offset"))
    merge_into_features(wh, rows.filter(inside), parts[0].merge_id, since, buckets, repeated)


def merge_received_days(wh: Warehouse, clicks: DataFrame, one_at_a_time: bool = True, buckets: int = BUCKETS) -> int:
    """Merge clicks into the stored features, one UTC date of ``received_at`` after another.

    What a merge takes is written down before it starts: per day and stream partition,
    the offsets that were not merged yet.  A day may therefore grow after it was merged,
    and a merge that was interrupted is completed by the next run.  If clicks turn up
    below an offset that was merged, or state is lost, the features are built afresh.  ``clicks`` must still
    hold the days that were merged before.  With ``one_at_a_time`` off, all pending days
    are merged together, which gives the same table.  Returns the number of new merges.
    """
    dated = clicks.withColumn("day", utc_date("received_at"))
    merges = wh.read_appended(MERGES, _MERGES_SCHEMA)
    number, starts, lost = -1, [], state_is_lost(wh)
    if merges is not None:
        number, starts = merges.agg(F.max("merge_id")).first()[0], _fresh_starts(merges)
        done = wh.read_appended(PAGES, _PAGES_SCHEMA)
        reached = -1 if done is None else done.agg(F.max("merge_id")).first()[0]
        unfinished = [] if lost else merges.filter(F.col("merge_id") >= reached).collect()
        for merge_id in sorted({m.merge_id for m in unfinished}):
            _apply(wh, dated, [m for m in unfinished if m.merge_id == merge_id], _since(starts, merge_id), buckets, repeated=True)
    else:
        merges = wh.spark.createDataFrame([], _MERGES_SCHEMA)

    last = F.max_by(F.struct("last_offset", "rows"), "merge_id")
    known = merges.groupBy("day", "stream_partition").agg(last.alias("known"))
    offset, before = F.col("stream_offset"), F.col("known.last_offset")
    # One row for each day and stream partition, however many clicks there are.
    found = (
        dated.join(known, ["day", "stream_partition"], "left")
        .groupBy("day", "stream_partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max(offset).alias("last_offset"),
            F.first(before).alias("after_offset"),
            F.first("known.rows").alias("known_rows"),
            F.count_if(offset <= before).alias("old_rows"),
        )
        .orderBy("day", "stream_partition")
        .collect()
    )
    afresh = lost or any(f.known_rows is not None and f.old_rows != f.known_rows for f in found)
    pending = [f for f in found if afresh or f.rows != f.known_rows]
    groups = {}
    for f in pending:
        groups.setdefault(f.day if one_at_a_time and not afresh else None, []).append(f)
    entry = T.Row("merge_id", "afresh", "day", "stream_partition", "after_offset", "last_offset", "rows")
    planned = []
    for merge_id, parts in enumerate(groups.values(), number + 1):
        after = [-1 if afresh or p.after_offset is None else p.after_offset for p in parts]
        planned.append([entry(merge_id, afresh, p.day, p.stream_partition, a, p.last_offset, p.rows) for p, a in zip(parts, after, strict=True)])
    if planned:
        wh.append(MERGES, wh.spark.createDataFrame([e for parts in planned for e in parts], _MERGES_SCHEMA).coalesce(1))
    if afresh:
        starts.append(number + 1)
    for parts in planned:
        _apply(wh, dated, parts, _since(starts, parts[0].merge_id), buckets, repeated=False)
    return len(planned)

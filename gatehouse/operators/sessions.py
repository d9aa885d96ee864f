"""Sessions: a user's events split wherever more than a gap of inactivity passes.

Inputs are clicks with a user and a time; deliveries sharing an ``event_id``
count once, at the time of the first delivery received.  A session starts at
a user's first event and at every event more than ``gap`` after the previous
one; events exactly ``gap`` apart stay together.

Sessionising is sequential per user, and one automated user may hold a large
share of all rows, so the job never sorts a whole user in one task.  Events
are cut into (user, time bucket) groups instead:

1. within a bucket, a window finds the gaps and the session starts inside it;
2. one summary row per (user, bucket) - first and last time, last start -
   is enough to carry the open session from bucket to bucket; a per-user
   window over those summaries holds one row per active bucket, not per event;
3. each event's session start is its in-bucket start or, before the first
   in-bucket start, the start carried in; sessions are then plain aggregates.

The bucket width (default one hour) bounds the largest sort a task does; the
result does not depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import utc_date
from gatehouse.operators.clicks import CLICK_COLUMNS, distinct_events

GAP_SECONDS = 30 * 60
_POSITION = ("received_at", "stream_partition", "stream_offset")


def session_events(
    clicks: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Each usable event, as first delivered, with the start time of its session (``session_start``)."""
    usable = clicks.filter(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    events = distinct_events(usable.select(*CLICK_COLUMNS)).select(
        "user_id", "event_id", "event_type", "page_url", "event_timestamp", *_POSITION
    )
    gap = gap_seconds * 1_000_000
    us = F.unix_micros("event_timestamp")
    events = events.withColumn("_us", us).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000))
    )

    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("_us")
    upto_here = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    prev = F.lag("_us").over(in_bucket)
    marked = events.withColumn(
        "_local_start", F.when(prev.isNotNull() & (F.col("_us") - prev > F.lit(gap)), F.col("_us"))
    ).withColumn("_start_in_bucket", F.max("_local_start").over(upto_here))

    buckets = marked.groupBy("user_id", "_bucket").agg(
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.max("_local_start").alias("_last_local_start"),
    )
    by_user = Window.partitionBy("user_id").orderBy("_bucket")
    before = by_user.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_user)
    starts_new = prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap))
    carried = buckets.withColumn("_starts_new", starts_new).withColumn(
        "_open_at_end",
        F.coalesce(F.col("_last_local_start"), F.when(F.col("_starts_new"), F.col("_first"))),
    )
    carried = carried.withColumn(
        "_head_start",
        F.when(F.col("_starts_new"), F.col("_first")).otherwise(
            F.last("_open_at_end", ignorenulls=True).over(before)
        ),
    ).select(F.col("user_id").alias("_b_user"), F.col("_bucket").alias("_b_bucket"), "_head_start")

    joined = marked.join(
        carried,
        (F.col("user_id") == F.col("_b_user")) & (F.col("_bucket") == F.col("_b_bucket")),
        "inner",
    )
    start_us = F.coalesce(F.col("_start_in_bucket"), F.col("_head_start"))
    return joined.select(
        "user_id",
        "event_id",
        "event_type",
        "page_url",
        "event_timestamp",
        *_POSITION,
        F.timestamp_micros(start_us).alias("session_start"),
    )


def user_sessions(
    clicks: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session: ``user_id, session_start, session_end, events, pages, has_purchase``."""
    events = session_events(clicks, gap_seconds, bucket_seconds)
    return events.groupBy("user_id", "session_start").agg(
        F.max("event_timestamp").alias("session_end"),
        F.count("event_id").alias("events"),
        F.count_distinct("page_url").alias("pages"),
        F.coalesce(F.max(F.col("event_type") == F.lit("purchase")), F.lit(False)).alias("has_purchase"),
    )


def session_features(sessions: DataFrame) -> DataFrame:
    """Per-user engagement from ``user_sessions`` output."""
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")).cast("double") / 1e6
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("events").cast("double")).alias("avg_session_events"),
        F.avg(seconds).alias("avg_session_seconds"),
        F.max(seconds).alias("max_session_seconds"),
        F.count_if("has_purchase").alias("purchase_sessions"),
    )


def _joined_starts(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """``pieces`` with the start of the session that each belongs to (``_start``)."""
    by_user = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reached) > F.lit(gap_seconds * 1_000_000)
    opens = F.when(reached.isNull() | apart, F.col("session_start"))
    return pieces.withColumn("_opens", opens).withColumn(
        "_start", F.max("_opens").over(by_user.rowsBetween(Window.unboundedPreceding, 0))
    )


def join_session_pieces(pieces: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of clicks that were cut into sessions part by part.

    ``pieces`` holds ``user_id, session_start, session_end, events`` of any split of
    the clicks; pieces at most ``gap_seconds`` apart belong to one session.
    """
    return (
        _joined_starts(pieces, gap_seconds)
        .groupBy("user_id", F.col("_start").alias("session_start"))
        .agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"))
    )


def session_pages(events: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """One row per session and page, of sessions that are cut at every time bucket.

    ``events`` holds each event once.  ``session_end`` is the last visit of the page; the
    latest of a session ends it.  :func:`join_session_pages` joins what the buckets cut.
    """
    us = F.unix_micros("event_timestamp")
    in_bucket = Window.partitionBy("user_id", F.floor(us / F.lit(bucket_seconds * 1_000_000))).orderBy("event_timestamp")
    before = F.lag(us).over(in_bucket)
    opens = F.when(before.isNull() | (us - before > F.lit(gap_seconds * 1_000_000)), F.col("event_timestamp"))
    marked = events.withColumn("_opens", opens).withColumn(
        "session_start", F.max("_opens").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    return marked.groupBy("user_id", "session_start", "page_url").agg(
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.col("event_type") == F.lit("purchase")).alias("has_purchase"),
    )


def join_session_pages(pages: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Join sessions that were cut part by part, given and returned as ``session_pages``.

    The sessions of a user are put in order without their pages, which may be many.
    """
    key = ["user_id", "session_start"]
    spans = pages.groupBy(*key).agg(F.max("session_end").alias("session_end"))
    starts = _joined_starts(spans, gap_seconds).select(*key, "_start")
    return (
        pages.join(starts, key)
        .groupBy("user_id", F.col("_start").alias("session_start"), "page_url")
        .agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"), F.max("has_purchase").alias("has_purchase"))
    )


def sessions_from_pages(pages: DataFrame) -> DataFrame:
    """Sessions with an estimate of their distinct pages, from ``session_pages`` output."""
    return pages.groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.approx_count_distinct("page_url").alias("pages"),
        F.max("has_purchase").alias("has_purchase"),
    )


def compare_sessions(clicks: DataFrame, late: Column, batch: DataFrame, streamed: DataFrame) -> DataFrame:
    """Per UTC date: clicks, those that are ``late``, and sessions of both kinds.

    ``equal_sessions`` agree in user, start, end and number of events.
    """
    columns = ["user_id", "session_start", "session_end", "events"]
    both = batch.select(*columns, F.lit(1).alias("b"), F.lit(0).alias("s")).unionByName(
        streamed.select(*columns, F.lit(0).alias("b"), F.lit(1).alias("s"))
    )
    sessions = both.groupBy(*columns).agg(F.sum("b").alias("b"), F.sum("s").alias("s"))
    none = F.lit(0)
    facts = clicks.select(
        utc_date("event_timestamp").alias("event_date"), F.lit(1).alias("events"), late.cast("int").alias("dropped"),
        none.alias("b"), none.alias("s"),
    ).unionByName(
        sessions.select(utc_date("session_start").alias("event_date"), none.alias("events"), none.alias("dropped"), "b", "s")
    )
    return facts.groupBy("event_date").agg(
        F.sum("events").alias("events"),
        F.sum("dropped").alias("dropped_events"),
        F.sum("b").alias("batch_sessions"),
        F.sum("s").alias("stream_sessions"),
        F.sum(F.least("b", "s")).alias("equal_sessions"),
    )

"""Landed click history: deduplication, quarantine, delivery audits and traffic.

Deduplication keeps, per ``event_id``, the delivery received first (ties by
stream partition, then offset).  It is a ``min`` over a struct led by that
ordering, so it aggregates map-side like any other ``min`` and never gathers
all deliveries of a key - or all rows of a hot user - into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import MICROS_PER_HOUR, MICROS_PER_SECOND, normalize_text, url_path, utc_date
from gatehouse.operators.features import TYPE_COUNTS

CLICK_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "page_url",
    "event_timestamp",
    "received_at",
    "stream_partition",
    "stream_offset",
)
EVENT_FIELDS = ("user_id", "event_type", "page_url", "event_timestamp")


def first_delivery() -> Column:
    """Struct whose ``min`` is the first delivery, carrying every click column."""
    return F.struct(
        F.col("received_at").alias("k_received"),
        F.col("stream_partition").alias("k_partition"),
        F.col("stream_offset").alias("k_offset"),
        *[F.col(c) for c in CLICK_COLUMNS],
    )


def first_deliveries(clicks: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per ``event_id`` (NULL a group of its own): its first delivery.

    With ``with_counts`` a ``deliveries`` column counts every row of the event,
    exact copies included.
    """
    aggs = [F.min(first_delivery()).alias("first")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
    grouped = clicks.groupBy(F.col("event_id").alias("_event_key")).agg(*aggs)
    extra = ["deliveries"] if with_counts else []
    return grouped.select(*[F.col(f"first.{c}").alias(c) for c in CLICK_COLUMNS], *extra)


def distinct_events(clicks: DataFrame) -> DataFrame:
    """First delivery per non-NULL ``event_id``; rows without an id pass through."""
    keyed = clicks.filter(F.col("event_id").isNotNull())
    return first_deliveries(keyed).unionByName(
        clicks.filter(F.col("event_id").isNull()).select(*CLICK_COLUMNS)
    )


def quarantine_reason(future_allowance_hours: float = 1.0) -> Column:
    """First reason a raw click is unusable, or NULL for a usable one."""
    allowance = int(future_allowance_hours * MICROS_PER_HOUR)
    ahead = F.unix_micros("event_timestamp") - F.unix_micros("received_at")
    return (
        F.when(F.col("event_id").isNull() | (F.col("event_id") == ""), F.lit("missing_event_id"))
        .when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("event_timestamp").isNull(), F.lit("missing_time"))
        .when(ahead > F.lit(allowance), F.lit("future_time"))
    )


def with_quarantine_reason(clicks: DataFrame) -> DataFrame:
    """Every raw click with a ``reason`` column (NULL when usable)."""
    return clicks.select(*CLICK_COLUMNS, quarantine_reason().alias("reason"))


def lateness_by_receive_day(clicks: DataFrame) -> DataFrame:
    """How late events arrive, per UTC date of ``received_at``.

    Lateness is ``received_at - event_timestamp``; rows fall into exactly one
    of no_time, early, on_time (< 1 min), late_minutes (< 1 h), late_hours
    (< 24 h) and late_days.
    """
    late_us = F.unix_micros("received_at") - F.unix_micros("event_timestamp")
    minute = 60 * MICROS_PER_SECOND
    day = 24 * MICROS_PER_HOUR
    return clicks.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_timestamp").isNull()).alias("no_time"),
        F.count_if(late_us < 0).alias("early"),
        F.count_if((late_us >= 0) & (late_us < minute)).alias("on_time"),
        F.count_if((late_us >= minute) & (late_us < MICROS_PER_HOUR)).alias("late_minutes"),
        F.count_if((late_us >= MICROS_PER_HOUR) & (late_us < day)).alias("late_hours"),
        F.count_if(late_us >= day).alias("late_days"),
        (F.max(late_us).cast("double") / F.lit(float(MICROS_PER_SECOND))).alias("max_late_seconds"),
    )


def offset_audit(clicks: DataFrame) -> DataFrame:
    """Missing and repeated offsets per stream partition.

    Offsets are first counted per (partition, offset) - a map-side reducible
    aggregate - and then summarised per partition.
    """
    per_offset = clicks.groupBy("stream_partition", "stream_offset").agg(F.count(F.lit(1)).alias("n"))
    summary = per_offset.groupBy("stream_partition").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("stream_offset").alias("distinct_offsets"),
        F.min("stream_offset").alias("min_offset"),
        F.max("stream_offset").alias("max_offset"),
        F.count_if(F.col("n") > 1).alias("repeated_offsets"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
    return summary.select(
        "stream_partition",
        "rows",
        "distinct_offsets",
        "min_offset",
        "max_offset",
        missing.alias("missing_offsets"),
        "repeated_offsets",
    )


def redeliveries(clicks: DataFrame) -> DataFrame:
    """Events delivered more than once, and whether their deliveries disagree.

    ``conflicting`` compares user, type, page and time with NULL equal to
    NULL: the deliveries agree exactly when the min and max of the struct of
    those fields are NULL-safe equal, which needs no distinct count.
    """
    fields = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    per_event = (
        clicks.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.struct("stream_partition", "stream_offset")).alias("positions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.min(fields).alias("_lo"),
            F.max(fields).alias("_hi"),
        )
    )
    return per_event.filter(F.col("deliveries") > 1).select(
        "event_id",
        "deliveries",
        "positions",
        "first_received",
        "last_received",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def daily_event_counts(clicks: DataFrame) -> DataFrame:
    """Rows and distinct users per UTC event date and exact event type."""
    return clicks.groupBy(utc_date("event_timestamp").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    )


def daily_active_users(clicks: DataFrame) -> DataFrame:
    """Distinct users, rows and distinct purchasers per UTC event date."""
    purchaser = F.when(F.col("event_type") == F.lit("purchase"), F.col("user_id"))
    return (
        clicks.filter(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(purchaser).alias("purchasers"),
        )
    )


def page_popularity(clicks: DataFrame) -> DataFrame:
    """Page views, events and distinct users per normalised site path."""
    return (
        clicks.filter(F.col("page_url").isNotNull())
        .groupBy(url_path("page_url").alias("path"))
        .agg(
            F.count_if(F.col("event_type") == F.lit("page_view")).alias("views"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def top_users(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most rows (ties by id) and their share of all rows.

    The denominator counts every row, NULL users included, and enters the
    plan as a scalar subquery: a plain count, which reads no column data.  Only the ``k`` winners reach the final
    ranking, which is a top-k rather than a sort of all users.
    """
    per_user = clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    all_rows = clicks.agg(F.count(F.lit(1))).scalar()
    ranked = (
        per_user.filter(F.col("user_id").isNotNull())
        .orderBy(F.desc("events"), F.asc("user_id"))
        .limit(k)
    )
    order = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events").cast("double") / all_rows.cast("double")).alias("share"),
    )


def event_type_value_audit(clicks: DataFrame) -> DataFrame:
    """Each raw event type with rows, users, normalised form and the feature it feeds.

    ``counted_as`` names the per-type feature the exact value is counted in
    (NULL for values only counted in the total); ``known_when_normalized``
    tells whether trimming and lower-casing would make it a counted type.
    """
    counted_as = F.lit(None).cast("string")
    for feature, value in TYPE_COUNTS:
        counted_as = F.when(F.col("event_type") == F.lit(value), F.lit(feature)).otherwise(counted_as)
    known = [value for _, value in TYPE_COUNTS]
    return (
        clicks.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"))
        .select(
            "event_type",
            "rows",
            "users",
            normalize_text("event_type").alias("normalized"),
            counted_as.alias("counted_as"),
            F.coalesce(normalize_text("event_type").isin(known), F.lit(False)).alias("known_when_normalized"),
        )
    )


def page_url_quality_daily(clicks: DataFrame, long_url_chars: int = 200) -> DataFrame:
    """Shapes of raw page URLs per UTC day of receipt: what normalisation must undo."""
    url = F.col("page_url")
    path = F.regexp_replace(url, r"^https?://[^/]*", "")
    return clicks.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(url.isNull()).alias("null_url"),
        F.count_if(url.rlike(r"^https?://")).alias("absolute"),
        F.count_if(F.instr(url, "?") > 0).alias("with_query"),
        # Not a regular expression: looking for its start at every character takes long on long URLs.
        F.count_if(path.endswith("/") & (F.length(path) > 1) & (F.instr(url, "?") == 0)).alias("trailing_slash"),
        F.count_if(url != F.lower(url)).alias("upper_case"),
        F.count_if(F.length(url) > F.lit(long_url_chars)).alias("long_url"),
        F.count_if(url.rlike(r"[^\x00-\x7F]")).alias("non_ascii"),
    )

"""Behaviour features over the last days before each date.

A window of W days before a date D holds the events of the days D - W to D - 1.
Seen from an event of day d, it counts for the dates d + 1 to d + W.  So every
count rises on day d + 1 and falls again on day d + W + 1, and its value on any
date is the running total of these changes.  A distinct page works alike: only
its latest visit before D counts, which ends with the next visit.

This costs a few rows for each user, page and active day, however long the
windows are and however many dates are asked for; no event is joined with the
dates that it counts for.  The first grouping is keyed by user, page and day, and the
changes are first added up for each slice of a user's pages, so a user with a large
share of all rows is spread over many tasks.  The running totals hold at most two rows
for each day of a user.  The number of partitions follows the number of events, so that
a task needs no more memory when there are more of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import lit_instant, utc_date
from gatehouse.operators.features import COUNT_FEATURES, TYPE_COUNTS


#: Events for each partition, and the parts that a user's pages are dealt into.
PARTITION_EVENTS = 250_000
PAGE_SLICES = 8


def trailing_columns(windows: Sequence[int]) -> list[str]:
    """Names of the feature columns: each count feature for each window length in days."""
    return [f"{name}_{days}d" for days in windows for name in COUNT_FEATURES]


def _changes(windows: Sequence[int]) -> list[Column]:
    """The days on which one row of daily counts changes the windows' values, and by how much."""
    columns, zero = trailing_columns(windows), F.lit(0).cast("bigint")
    pages = F.col("page_url").isNotNull().cast("bigint")
    counts = {name: F.col(name) for name in COUNT_FEATURES if name != "unique_pages"}

    def change(on: Column, values: dict[str, Column]) -> Column:
        return F.struct(on.alias("on"), *[values.get(c, zero).alias(c) for c in columns])

    rises = {f"{name}_{days}d": c for days in windows for name, c in (counts | {"unique_pages": pages}).items()}
    changes = [change(F.col("day") + 1, rises)]
    for days in windows:
        last = F.col("day") + days
        changes.append(change(last + 1, {f"{name}_{days}d": -c for name, c in counts.items()}))
        # The next visit of the page takes over; ``least`` skips it if there is none.
        changes.append(change(F.least(last, "next_visit") + 1, {f"unique_pages_{days}d": -pages}))
    return changes


def trailing_features(clicks: DataFrame, first: date, last: date, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Count features of every user over the days before each date from ``first`` to ``last``.

    One row per date and user with events in the longest window, NULL being a user of
    its own: ``as_of_date``, ``user_id`` and the columns of :func:`trailing_columns`.
    Dates and days are UTC; events without a time are in no window.
    """
    if not windows or min(windows) < 1 or first > last:
        raise ValueError("windows need at least one day, and the first date must not lie behind the last")
    event_type, ts = F.col("event_type"), F.col("event_timestamp")
    inside = (ts >= lit_instant(first - timedelta(days=max(windows)))) & (ts < lit_instant(last))
    events = clicks.filter(inside).select("user_id", "page_url", "event_type", F.unix_date(utc_date(ts)).alias("day"))
    partitions = max(clicks.sparkSession.sparkContext.defaultParallelism, -(-events.count() // PARTITION_EVENTS))
    by_page = Window.partitionBy("user_id", "pages", "page_url").orderBy("day")
    daily = (
        events.repartition(partitions, "user_id", "page_url", "day")
        .groupBy("user_id", "page_url", "day")
        .agg(F.count(F.lit(1)).alias("total_events"), *[F.count_if(event_type == v).alias(n) for n, v in TYPE_COUNTS])
        .withColumn("pages", F.pmod(F.xxhash64("page_url"), F.lit(PAGE_SLICES)))
        .repartition(partitions, "user_id", "pages")
        .withColumn("next_visit", F.lead("day").over(by_page))
    )
    end = F.lit((last - date(1970, 1, 1)).days)
    start = F.lit((first - date(1970, 1, 1)).days)
    columns, by_day = trailing_columns(windows), Window.partitionBy("user_id").orderBy("on")
    sums = [F.sum(c).alias(c) for c in columns]
    changes = (
        daily.select("user_id", "pages", F.inline(F.array(*_changes(windows))))
        .filter(F.col("on") <= end)
        .groupBy("user_id", "pages", "on")
        .agg(*sums)
        .repartition(partitions, "user_id")
        .groupBy("user_id", "on")
        .agg(*sums)
    )
    # Values hold from the day of one change to the day before the next.
    since = F.greatest("on", start)
    until = F.coalesce(F.col("next_on") - 1, end)
    return (
        changes.select(
            "user_id",
            "on",
            *[F.sum(c).over(by_day).alias(c) for c in columns],
            F.lead("on").over(by_day).alias("next_on"),
        )
        .filter((F.col(f"total_events_{max(windows)}d") > 0) & (since <= until))
        .select(F.explode(F.sequence(since, until)).alias("on"), "user_id", *columns)
        .select(F.date_from_unix_date("on").alias("as_of_date"), "user_id", *columns)
    )

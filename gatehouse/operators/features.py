"""Per-user behaviour features from raw click history.

Eight features per ``user_id`` (NULL is a user of its own): event total, four
per-type counts, distinct pages, first and last event time.  All rows count,
redeliveries included; only the exact values 'page_view', 'click', 'signup'
and 'purchase' feed the per-type counts.

Plan shape: one scan, a partial aggregate, and the two exchanges Spark uses
for a single distinct aggregate - first on ``(user_id, page_url)``, then on
``user_id``.  Because the first exchange is keyed by page as well, a user
holding a large share of all rows is spread over many tasks; by the second
exchange each task has collapsed that user to one partial row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import lit_instant, utc_date

FEATURE_COLUMNS = (
    "total_events",
    "page_views",
    "clicks",
    "signups",
    "purchases",
    "unique_pages",
    "first_seen",
    "last_seen",
)
COUNT_FEATURES = FEATURE_COLUMNS[:6]
# Feature column and the exact event_type value it counts.
TYPE_COUNTS = (
    ("page_views", "page_view"),
    ("clicks", "click"),
    ("signups", "signup"),
    ("purchases", "purchase"),
)


def feature_aggregates(keep: Column | None = None) -> list[Column]:
    """The eight feature aggregates, counting only rows where ``keep`` holds."""
    event_type = F.col("event_type")
    ts = F.col("event_timestamp")

    def only(c: Column) -> Column:
        return c if keep is None else F.when(keep, c)

    def count_where(cond: Column) -> Column:
        return F.count_if(cond if keep is None else cond & keep)

    total = F.count(F.lit(1)) if keep is None else F.count_if(keep)
    return [
        total.alias("total_events"),
        *[count_where(event_type == F.lit(value)).alias(name) for name, value in TYPE_COUNTS],
        F.count_distinct(only(F.col("page_url"))).alias("unique_pages"),
        F.min(only(ts)).alias("first_seen"),
        F.max(only(ts)).alias("last_seen"),
    ]


def user_features(clicks: DataFrame) -> DataFrame:
    """Eight features per user over every row of ``clicks``."""
    return clicks.groupBy("user_id").agg(*feature_aggregates())


def features_as_of(clicks: DataFrame, cutoff) -> DataFrame:
    """``user_features`` over rows with ``event_timestamp`` strictly before ``cutoff``.

    Rows without a time are left out.  The comparison is on the bare column,
    so it is pushed into the Parquet scan.
    """
    return user_features(clicks.filter(F.col("event_timestamp") < lit_instant(cutoff)))


def preview(features: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows by ``user_id`` (NULL first); a top-n, not a full sort."""
    return features.orderBy(F.asc_nulls_first("user_id")).limit(n)


def feature_completeness(clicks: DataFrame, features: DataFrame) -> DataFrame:
    """Whether ``features`` covers every user of ``clicks`` with fresh values.

    One row: ``missing_users`` (in clicks, not in features), ``extra_users``
    (the reverse), ``stale_users`` (in both but ``total_events`` or
    ``last_seen`` differ, NULL equal to NULL) and ``ready``.  Users match on
    ``user_id`` with NULL matching NULL.  Only the two compared aggregates are
    recomputed from clicks, which needs no distinct count.
    """
    actual = clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("a_total"), F.max("event_timestamp").alias("a_last")
    )
    stored = features.select(
        F.col("user_id").alias("f_user"),
        F.col("total_events").alias("f_total"),
        F.col("last_seen").alias("f_last"),
        F.lit(True).alias("f_present"),
    )
    joined = actual.withColumn("a_present", F.lit(True)).join(
        stored, actual["user_id"].eqNullSafe(stored["f_user"]), "full_outer"
    )
    in_a = F.col("a_present").isNotNull()
    in_f = F.col("f_present").isNotNull()
    stale = in_a & in_f & (
        ~F.col("a_total").eqNullSafe(F.col("f_total")) | ~F.col("a_last").eqNullSafe(F.col("f_last"))
    )
    counts = joined.agg(
        F.count_if(in_a & ~in_f).alias("missing_users"),
        F.count_if(in_f & ~in_a).alias("extra_users"),
        F.count_if(stale).alias("stale_users"),
    )
    return counts.withColumn(
        "ready",
        (F.col("missing_users") == 0) & (F.col("extra_users") == 0) & (F.col("stale_users") == 0),
    )


def completeness_at_cutoff(clicks: DataFrame, cutoff) -> DataFrame:
    """``feature_completeness`` of ``features_as_of(clicks, cutoff)`` against ``clicks``.

    Both sides come from the same rows, so one aggregation per user gives the
    totals and last times with and without the cutoff, and the comparison
    needs no join.  The result equals the general check.
    """
    ts = F.col("event_timestamp")
    before = ts < lit_instant(cutoff)
    per_user = clicks.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("a_total"),
        F.max(ts).alias("a_last"),
        F.count_if(before).alias("f_total"),
        F.max(F.when(before, ts)).alias("f_last"),
    )
    in_f = F.col("f_total") > 0
    stale = in_f & (
        (F.col("a_total") != F.col("f_total")) | ~F.col("a_last").eqNullSafe(F.col("f_last"))
    )
    counts = per_user.agg(
        F.count_if(~in_f).alias("missing_users"),
        F.lit(0).cast("bigint").alias("extra_users"),
        F.count_if(stale).alias("stale_users"),
    )
    return counts.withColumn(
        "ready",
        (F.col("missing_users") == 0) & (F.col("extra_users") == 0) & (F.col("stale_users") == 0),
    )


def _as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def features_at_dates(clicks: DataFrame, dates: list) -> DataFrame:
    """``features_as_of`` at UTC midnight of every date in ``dates``, in one pass.

    Output: ``as_of_date`` plus the feature columns, one row per date and user
    with events before that midnight.  Instead of one scan per date, events are
    reduced once to per user-and-day partials, distinct pages to the first day
    each (user, page) pair was seen, and running totals per user are laid out
    over the requested dates.  Per-user windows here hold one row per active
    day, so a very active user does not make a large window.
    """
    cutoffs = sorted({_as_date(d) for d in dates})
    last_cutoff = cutoffs[-1]
    ts = F.col("event_timestamp")
    before = clicks.filter(ts < lit_instant(last_cutoff))
    day = utc_date(ts)

    # Per (user, day): counts, first and last time, and the pages first seen
    # that day.  The pages' first days come from their own (user, page)
    # aggregate and join the event rows through a union, so one grouping
    # (NULL user included, as a group of its own) produces the daily row.
    first_days = (
        before.filter(F.col("page_url").isNotNull())
        .groupBy("user_id", "page_url")
        .agg(F.min(day).alias("day"))
    )
    zero = F.lit(0).cast("bigint")
    event_rows = before.select(
        "user_id",
        day.alias("day"),
        F.lit(1).cast("bigint").alias("total_events"),
        *[(F.col("event_type") == F.lit(v)).cast("bigint").alias(n) for n, v in TYPE_COUNTS],
        ts.alias("ts"),
        zero.alias("new_pages"),
    )
    page_rows = first_days.select(
        "user_id",
        "day",
        zero.alias("total_events"),
        *[zero.alias(n) for n, _ in TYPE_COUNTS],
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(1).cast("bigint").alias("new_pages"),
    )
    per_day = event_rows.unionByName(page_rows).groupBy("user_id", "day").agg(
        F.sum("total_events").alias("total_events"),
        *[F.coalesce(F.sum(n), zero).alias(n) for n, _ in TYPE_COUNTS],
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.sum("new_pages").alias("new_pages"),
    )
    running = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    following = Window.partitionBy("user_id").orderBy("day")
    cumulative = per_day.select(
        "user_id",
        "day",
        *[F.sum(c).over(running).alias(c) for c in ("total_events", "page_views", "clicks", "signups", "purchases")],
        F.sum("new_pages").over(running).alias("unique_pages"),
        F.min("first_seen").over(running).alias("first_seen"),
        F.max("last_seen").over(running).alias("last_seen"),
        F.lead("day").over(following).alias("next_day"),
    )
    # A user's totals through day d apply to every cutoff date D with
    # d < D <= next active day (or the last cutoff).
    cutoff_array = F.array(*[F.lit(c) for c in cutoffs])
    upper = F.coalesce(F.col("next_day"), F.lit(last_cutoff))
    applies = F.filter(cutoff_array, lambda c: (c > F.col("day")) & (c <= upper))
    return cumulative.select(
        F.explode(applies).alias("as_of_date"),
        "user_id",
        *[F.col(c).cast("bigint").alias(c) for c in COUNT_FEATURES],
        "first_seen",
        "last_seen",
    )


def date_range(start, end) -> list[date]:
    first, last = _as_date(start), _as_date(end)
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def feature_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per count feature: users, mean and lower median in two feature tables.

    Columns: ``feature, users_a, users_b, mean_a, mean_b, median_a, median_b,
    mean_change`` where ``mean_change = (mean_b - mean_a) / mean_a`` (NULL
    when ``mean_a`` is 0).  The lower median is ``percentile_disc(0.5)``: the
    smallest value with at least half the rows at or below it.
    """

    def long_form(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(
            *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("value")) for c in COUNT_FEATURES]
        )
        return df.select(F.lit(side).alias("side"), F.inline(pairs))

    stacked = long_form(before, "a").unionByName(long_form(after, "b"))
    stats = stacked.groupBy("feature").agg(
        F.count_if(F.col("side") == "a").alias("users_a"),
        F.count_if(F.col("side") == "b").alias("users_b"),
        F.avg(F.when(F.col("side") == "a", F.col("value"))).alias("mean_a"),
        F.avg(F.when(F.col("side") == "b", F.col("value"))).alias("mean_b"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN side = 'a' THEN value END)")
        .cast("bigint")
        .alias("median_a"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN side = 'b' THEN value END)")
        .cast("bigint")
        .alias("median_b"),
    )
    change = F.when(F.col("mean_a") != 0, (F.col("mean_b") - F.col("mean_a")) / F.col("mean_a"))
    return stats.withColumn("mean_change", change)


__all__ = [
    "FEATURE_COLUMNS",
    "COUNT_FEATURES",
    "TYPE_COUNTS",
    "date_range",
    "feature_aggregates",
    "completeness_at_cutoff",
    "feature_completeness",
    "feature_drift",
    "features_as_of",
    "features_at_dates",
    "preview",
    "user_features",
]

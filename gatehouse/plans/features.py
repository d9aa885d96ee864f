"""Feature jobs: the daily feature table, point-in-time rebuilds, backfills,
incremental maintenance, completeness and drift checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import features as feat
from gatehouse.operators.serving import serving_skew
from gatehouse.operators.trailing import trailing_features
from gatehouse.plans.maintained import merge_received_days, stored_features
from gatehouse.sources.catalog import ensure_database, publish_view, replace_table
from gatehouse.sources.tables import Warehouse, new_workspace, read_raw

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2024-03-18 00:00:00"
FEATURE_TABLE = "clickstream_features"


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "clickstream_raw")


def _warehouse(spark: SparkSession, warehouse: str | None, job: str) -> Warehouse:
    return Warehouse(spark, warehouse or new_workspace(spark, job))


@dataclass
class FeatureTableReport:
    input_rows: int
    row_count: int
    feature_count: int
    preview: list


def build_feature_table(clicks: DataFrame, wh: Warehouse, name: str = FEATURE_TABLE, build=feat.user_features):
    """Daily job body: rebuild and replace the feature table, report its counts
    and a 10-row preview.  Returns ``(table, report)``.

    Input rows are counted on the input, for which Spark reads no column of a Parquet
    table; a build that loses rows shows in the report.
    """
    input_rows = clicks.count()
    table = wh.overwrite(name, build(clicks), note="daily rebuild")
    counts = table.agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_events").alias("events")).first()
    row_count = counts.row_count
    if input_rows != (counts.events or 0):
        log.warning("feature table %s: its users have %s events, but %d rows were read", name, counts.events, input_rows)
    feature_count = len(table.columns) - 1
    preview = feat.preview(table).collect()
    log.info("feature table %s: %d input rows, %d users, %d features", name, input_rows, row_count, feature_count)
    for row in preview:
        log.info("preview: %s", row)
    return table, FeatureTableReport(input_rows, row_count, feature_count, preview)


def catalog_feature_run(spark: SparkSession, root: str, namespace: str = "gatehouse") -> DataFrame:
    """Save the raw tables under names, build the features from them by name and save these too.

    Each named table in ``namespace`` replaces an earlier one.  Returns their names
    with the rows and columns that they read back with.
    """
    ensure_database(spark, namespace, location=new_workspace(spark, "catalog"))
    saved = {name: replace_table(read_raw(spark, root, name), name, namespace) for name in ("customers_raw", "clickstream_raw")}
    by_name = user_features(spark, f"table:{namespace}")
    saved[FEATURE_TABLE] = replace_table(by_name, FEATURE_TABLE, namespace)
    counts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(table.columns)).alias("column_count")
        )
        for name, table in saved.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def user_features(spark: SparkSession, root: str) -> DataFrame:
    """Eight behaviour features per user over the full click history."""
    return feat.user_features(_clicks(spark, root))


def clickstream_feature_table(
    spark: SparkSession, root: str, warehouse: str | None = None, publish_as: str | None = None
) -> DataFrame:
    """Daily job: rebuild ``clickstream_features`` and return the written rows.

    With ``publish_as`` (``schema.name``) the catalog view of that name shows the
    new version afterwards.
    """
    wh = _warehouse(spark, warehouse, "clickstream_feature_table")
    table, _ = build_feature_table(_clicks(spark, root), wh)
    if publish_as:
        database, _, name = publish_as.rpartition(".")
        publish_view(spark, wh.table(FEATURE_TABLE), name, database or "default")
    return table


def feature_table_stats(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Users and features of the written feature table (counted after the write)."""
    wh = _warehouse(spark, warehouse, "feature_table_stats")
    table = wh.overwrite(FEATURE_TABLE, feat.user_features(_clicks(spark, root)))
    return table.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "feature_count", F.lit(len(table.columns) - 1).cast("int")
    )


def feature_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First ``n`` feature rows in user order (NULL user first)."""
    return feat.preview(feat.user_features(_clicks(spark, root)), n)


def features_as_of(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per-user features as they stood at ``cutoff``."""
    return feat.features_as_of(_clicks(spark, root), cutoff)


def feature_completeness(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Check the features rebuilt at ``cutoff`` against all raw clicks.

    Both sides derive from the raw clicks, so this runs as one aggregation;
    ``gatehouse.operators.features.feature_completeness`` checks a stored table.
    """
    return feat.completeness_at_cutoff(_clicks(spark, root), cutoff)


def feature_drift_report(
    spark: SparkSession, root: str, cutoff_a="2024-03-11 00:00:00", cutoff_b=DEFAULT_CUTOFF
) -> DataFrame:
    """Distribution of each count feature at two cutoffs."""
    clicks = _clicks(spark, root)
    return feat.feature_drift(feat.features_as_of(clicks, cutoff_a), feat.features_as_of(clicks, cutoff_b))


def feature_backfill_daily(
    spark: SparkSession,
    root: str,
    start="2024-01-02",
    end="2024-03-25",
    warehouse: str | None = None,
) -> DataFrame:
    """The daily feature table of every date in [start, end], one partition each.

    All dates come from one pass over the clicks; each date is written as its
    own ``as_of_date`` partition, and rerunning a date replaces only it.
    """
    wh = _warehouse(spark, warehouse, "feature_backfill_daily")
    rows = feat.features_at_dates(_clicks(spark, root), feat.date_range(start, end))
    stored = wh.write_partitions("features_daily", rows, "as_of_date")
    return stored.filter(F.col("as_of_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).select("as_of_date", "user_id", *feat.FEATURE_COLUMNS)


def trailing_user_features(
    spark: SparkSession, root: str, start="2024-01-02", end="2024-03-25", windows: Sequence[int] = (7, 28)
) -> DataFrame:
    """Features of every user over the days before each date in [start, end].

    Lifetime totals hide whether a user is active now; these don't.
    """
    dates = feat.date_range(start, end)
    return trailing_features(_clicks(spark, root), dates[0], dates[-1], windows)


def feature_serving_skew(spark: SparkSession, root: str, start="2024-01-02", end="2024-03-25") -> DataFrame:
    """Per run date and feature, users whose features changed once late clicks had arrived."""
    dates = feat.date_range(start, end)
    return serving_skew(_clicks(spark, root), dates[0], dates[-1])


def incremental_user_features(
    spark: SparkSession, root: str, warehouse: str | None = None, one_at_a_time: bool = True
) -> DataFrame:
    """Maintain the feature table by merging one received day after another instead of rebuilding it."""
    wh = _warehouse(spark, warehouse, "incremental_user_features")
    merge_received_days(wh, _clicks(spark, root), one_at_a_time)
    return stored_features(wh)


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the jobs above return, over the raw tables registered
# as views under their own names.  Tests compare each job with its statement.

_FEATURE_AGGREGATES = """count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'signup') AS signups,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT page_url) AS unique_pages,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen"""

USER_FEATURES_SQL = f"""
SELECT user_id, {_FEATURE_AGGREGATES}
FROM clickstream_raw GROUP BY user_id
"""

FEATURE_TABLE_STATS_SQL = """
SELECT count(*) AS row_count, CAST(8 AS INTEGER) AS feature_count
FROM (SELECT DISTINCT user_id FROM clickstream_raw)
"""

FEATURE_PREVIEW_SQL = USER_FEATURES_SQL + "ORDER BY user_id ASC NULLS FIRST LIMIT 10"

FEATURES_AS_OF_SQL = f"""
SELECT user_id, {_FEATURE_AGGREGATES}
FROM clickstream_raw WHERE event_timestamp < TIMESTAMPTZ '2024-03-18 00:00:00+00' GROUP BY user_id
"""

FEATURE_COMPLETENESS_SQL = """
WITH f AS (SELECT user_id, count(*) AS total_events, max(event_timestamp) AS last_seen, true AS present
           FROM clickstream_raw WHERE event_timestamp < TIMESTAMPTZ '2024-03-18 00:00:00+00' GROUP BY user_id),
a AS (SELECT user_id, count(*) AS total_events, max(event_timestamp) AS last_seen, true AS present
      FROM clickstream_raw GROUP BY user_id),
j AS (SELECT a.present AS in_a, f.present AS in_f, a.total_events AS a_total, f.total_events AS f_total,
             a.last_seen AS a_last, f.last_seen AS f_last
      FROM a FULL OUTER JOIN f ON a.user_id IS NOT DISTINCT FROM f.user_id),
c AS (SELECT count(*) FILTER (WHERE in_a AND in_f IS NULL) AS missing_users,
             count(*) FILTER (WHERE in_f AND in_a IS NULL) AS extra_users,
             count(*) FILTER (WHERE in_a AND in_f AND (a_total IS DISTINCT FROM f_total
                                                      OR a_last IS DISTINCT FROM f_last)) AS stale_users
      FROM j)
SELECT *, missing_users = 0 AND extra_users = 0 AND stale_users = 0 AS ready FROM c
"""

FEATURE_BACKFILL_DAILY_SQL = f"""
WITH d AS (SELECT CAST(range AS DATE) AS as_of_date
           FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-03-26', INTERVAL 1 DAY))
SELECT d.as_of_date, c.user_id, {_FEATURE_AGGREGATES}
FROM d JOIN clickstream_raw AS c ON c.event_timestamp < timezone('UTC', CAST(d.as_of_date AS TIMESTAMP))
GROUP BY d.as_of_date, c.user_id
"""


def _window_sql(days: int) -> str:
    inside = f"event_timestamp >= timezone('UTC', CAST(d.as_of_date - {days} AS TIMESTAMP))"
    types = {"page_views": "page_view", "clicks": "click", "signups": "signup", "purchases": "purchase"}
    counts = [f"count(*) FILTER (WHERE {inside} AND event_type = '{t}') AS {name}_{days}d" for name, t in types.items()]
    pages = f"count(DISTINCT page_url) FILTER (WHERE {inside}) AS unique_pages_{days}d"
    return ",\n       ".join([f"count(*) FILTER (WHERE {inside}) AS total_events_{days}d", *counts, pages])


TRAILING_USER_FEATURES_SQL = f"""
WITH d AS (SELECT CAST(range AS DATE) AS as_of_date
           FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-03-26', INTERVAL 1 DAY))
SELECT d.as_of_date, c.user_id,
       {_window_sql(7)},
       {_window_sql(28)}
FROM d JOIN clickstream_raw AS c
  ON c.event_timestamp < timezone('UTC', CAST(d.as_of_date AS TIMESTAMP))
 AND c.event_timestamp >= timezone('UTC', CAST(d.as_of_date - 28 AS TIMESTAMP))
GROUP BY d.as_of_date, c.user_id
"""

_SKEW_FEATURES = ", ".join(f"('{c}', s.{c} IS DISTINCT FROM b.{c})" for c in feat.FEATURE_COLUMNS)

FEATURE_SERVING_SKEW_SQL = f"""
WITH d AS (SELECT CAST(range AS DATE) AS run_date, timezone('UTC', range + INTERVAL 6 HOUR) AS run_at
           FROM range(TIMESTAMP '2024-01-02', TIMESTAMP '2024-03-26', INTERVAL 1 DAY)),
b AS (SELECT run_date, user_id, {_FEATURE_AGGREGATES}
      FROM d JOIN clickstream_raw ON event_timestamp < run_at GROUP BY run_date, user_id),
s AS (SELECT run_date, user_id, {_FEATURE_AGGREGATES}
      FROM d JOIN clickstream_raw ON event_timestamp < run_at AND received_at < run_at GROUP BY run_date, user_id),
j AS (SELECT b.run_date, s.run_date IS NOT NULL AS served, f.*
      FROM b LEFT JOIN s ON s.run_date = b.run_date AND s.user_id IS NOT DISTINCT FROM b.user_id,
      LATERAL (VALUES {_SKEW_FEATURES}) AS f(feature, differs)),
c AS (SELECT run_date, feature, count(*) FILTER (WHERE served) AS served_users,
             count(*) FILTER (WHERE NOT served) AS missing_users,
             count(*) FILTER (WHERE served AND differs) AS changed_users
      FROM j GROUP BY run_date, feature)
SELECT d.run_date, n.feature, coalesce(served_users, 0) AS served_users, coalesce(missing_users, 0) AS missing_users,
       coalesce(changed_users, 0) AS changed_users,
       CASE WHEN served_users > 0 THEN changed_users / served_users END AS changed_rate
FROM d CROSS JOIN (SELECT unnest({list(feat.FEATURE_COLUMNS)}) AS feature) AS n
LEFT JOIN c ON c.run_date = d.run_date AND c.feature = n.feature
"""

_DRIFT_FEATURES = ("total_events", "page_views", "clicks", "signups", "purchases", "unique_pages")

FEATURE_DRIFT_REPORT_SQL = f"""
WITH fa AS (SELECT user_id, {_FEATURE_AGGREGATES} FROM clickstream_raw
            WHERE event_timestamp < TIMESTAMPTZ '2024-03-11 00:00:00+00' GROUP BY user_id),
fb AS (SELECT user_id, {_FEATURE_AGGREGATES} FROM clickstream_raw
       WHERE event_timestamp < TIMESTAMPTZ '2024-03-18 00:00:00+00' GROUP BY user_id),
l AS (
  SELECT 'a' AS side, feature, value FROM (UNPIVOT (SELECT {", ".join(_DRIFT_FEATURES)} FROM fa)
                                            ON {", ".join(_DRIFT_FEATURES)} INTO NAME feature VALUE value)
  UNION ALL
  SELECT 'b', feature, value FROM (UNPIVOT (SELECT {", ".join(_DRIFT_FEATURES)} FROM fb)
                                   ON {", ".join(_DRIFT_FEATURES)} INTO NAME feature VALUE value)),
s AS (SELECT feature,
             count(*) FILTER (WHERE side = 'a') AS users_a, count(*) FILTER (WHERE side = 'b') AS users_b,
             avg(value) FILTER (WHERE side = 'a') AS mean_a, avg(value) FILTER (WHERE side = 'b') AS mean_b,
             CAST(quantile_disc(value, 0.5) FILTER (WHERE side = 'a') AS BIGINT) AS median_a,
             CAST(quantile_disc(value, 0.5) FILTER (WHERE side = 'b') AS BIGINT) AS median_b
      FROM l GROUP BY feature)
SELECT *, CASE WHEN mean_a <> 0 THEN (mean_b - mean_a) / mean_a END AS mean_change FROM s
"""

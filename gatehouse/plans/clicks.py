"""Click-history jobs: profiles, delivery audits, cleaning and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import approx, clicks as ops, flow, journeys, profile, quality, sessions
from gatehouse.sources.messages import (
    message_quality_hourly as message_quality,
    messages_to_clicks,
    one_per_position,
    unreadable_messages,
    with_parsed_payload,
)
from gatehouse.sources.tables import Warehouse, new_workspace, read_raw


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "clickstream_raw")


def _warehouse(spark: SparkSession, warehouse: str | None, job: str) -> Warehouse:
    return Warehouse(spark, warehouse or new_workspace(spark, job))


def clickstream_profile(spark: SparkSession, root: str) -> DataFrame:
    """Event count, distinct users and distinct event types of the raw clicks."""
    return profile.clickstream_profile(_clicks(spark, root))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw click rows per exact event type, most frequent first."""
    return profile.value_counts(_clicks(spark, root), "event_type")


def dedupe_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id: its first delivery and the number of deliveries."""
    return ops.first_deliveries(_clicks(spark, root), with_counts=True)


def clickstream_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Split raw clicks into a clean table and a quarantine table with reasons.

    Returns both tables' rows together, each with its ``reason`` (NULL for
    clean rows).
    """
    wh = _warehouse(spark, warehouse, "clickstream_quarantine")
    judged = ops.with_quarantine_reason(_clicks(spark, root))
    clean = wh.overwrite("clicks_clean", judged.filter(F.col("reason").isNull()).drop("reason"))
    held = wh.overwrite("clicks_quarantine", judged.filter(F.col("reason").isNotNull()))
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(held)


def _usable_clicks(spark: SparkSession, root: str) -> DataFrame:
    return _clicks(spark, root).filter(ops.quarantine_reason().isNull())


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users reaching each step from page view to purchase, per week of their first page view."""
    return journeys.conversion_funnel(_usable_clicks(spark, root))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new users still active in every following week."""
    return journeys.weekly_retention(_usable_clicks(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """How late click events arrive, per UTC day of receipt."""
    return ops.lateness_by_receive_day(_clicks(spark, root))


def stream_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing and repeated offsets per stream partition of the landed clicks."""
    return ops.offset_audit(_clicks(spark, root))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once and whether the deliveries disagree."""
    return ops.redeliveries(_clicks(spark, root))


def message_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable, incomplete and replayed stream messages per publish hour."""
    return message_quality(read_raw(spark, root, "click_messages"))


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct users per UTC event date and raw event type."""
    return ops.daily_event_counts(_clicks(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users, rows and purchasers per UTC event date."""
    return ops.daily_active_users(_clicks(spark, root))


def page_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Views, events and reach per normalised site path."""
    return ops.page_popularity(_clicks(spark, root))


def top_users_by_events(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most active users and their share of all click rows."""
    return ops.top_users(_clicks(spark, root), k)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per-user sessions split by more than thirty minutes of inactivity."""
    return sessions.user_sessions(_clicks(spark, root))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Moves from page to page within sessions, with those that enter and leave the site."""
    return flow.page_flow(_clicks(spark, root).filter(F.col("event_id").isNotNull()))


def session_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-user engagement features summarised from sessions."""
    return sessions.session_features(sessions.user_sessions(_clicks(spark, root)))


def clickstream_validation_gate(
    spark: SparkSession,
    root: str,
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """Row-count and NULL-rate checks per UTC day of received clicks."""
    return quality.daily_click_gate(_clicks(spark, root), min_rows, max_null_rate)


def unified_click_events(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Landed history plus the parsed stream tail, one row per event id.

    Unreadable messages are written to a quarantine table, once per position.
    """
    wh = _warehouse(spark, warehouse, "unified_click_events")
    parsed = with_parsed_payload(one_per_position(read_raw(spark, root, "click_messages")))
    wh.overwrite("message_quarantine", unreadable_messages(parsed))
    candidates = _clicks(spark, root).unionByName(messages_to_clicks(parsed))
    return ops.first_deliveries(candidates.filter(F.col("event_id").isNotNull()))


def event_type_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw event type with its frequency, normalised form and the feature it feeds."""
    return ops.event_type_value_audit(_clicks(spark, root))


def page_url_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day of receipt, how many raw page URLs need normalising, and why."""
    return ops.page_url_quality_daily(_clicks(spark, root))


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users and exact rows per UTC event date."""
    return approx.approx_daily_users(_clicks(spark, root))


def approx_unique_pages_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pages and exact rows per user."""
    return approx.approx_pages_per_user(_clicks(spark, root))


def approx_events_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated quantiles of rows per user, with the exact number of users."""
    return approx.events_per_user_quantiles(_clicks(spark, root))


def approx_top_pages(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Approximately most frequent raw page URLs, from one pass."""
    return approx.frequent_values(_clicks(spark, root), "page_url", k=k)


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the jobs above return, over the raw tables registered
# as views under their own names.  Tests compare each job with its statement.

_UTC_DATE = "CAST(timezone('UTC', {c}) AS DATE)"
_UTC_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', {c})))"
_ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

CLICKSTREAM_PROFILE_SQL = """
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users, count(DISTINCT event_type) AS event_types
FROM clickstream_raw
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS cnt FROM clickstream_raw
GROUP BY event_type ORDER BY cnt DESC, event_type ASC NULLS LAST
"""

DEDUPE_CLICKSTREAM_SQL = """
SELECT event_id, user_id, event_type, page_url, event_timestamp, received_at, stream_partition, stream_offset,
       deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, stream_partition, stream_offset) AS rn,
             count(*) OVER (PARTITION BY event_id) AS deliveries
      FROM clickstream_raw)
WHERE rn = 1
"""

CLICKSTREAM_QUARANTINE_SQL = """
SELECT event_id, user_id, event_type, page_url, event_timestamp, received_at, stream_partition, stream_offset,
       CASE WHEN event_id IS NULL OR event_id = '' THEN 'missing_event_id'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN event_timestamp IS NULL THEN 'missing_time'
            WHEN event_timestamp > received_at + INTERVAL 1 HOUR THEN 'future_time' END AS reason
FROM clickstream_raw
"""

LATE_EVENT_REPORT_SQL = f"""
WITH l AS (SELECT {_UTC_DATE.format(c='received_at')} AS received_date, event_timestamp,
                  epoch_us(received_at) - epoch_us(event_timestamp) AS us FROM clickstream_raw)
SELECT received_date, count(*) AS rows,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS no_time,
       count(*) FILTER (WHERE us < 0) AS early,
       count(*) FILTER (WHERE us >= 0 AND us < 60000000) AS on_time,
       count(*) FILTER (WHERE us >= 60000000 AND us < 3600000000) AS late_minutes,
       count(*) FILTER (WHERE us >= 3600000000 AND us < 86400000000) AS late_hours,
       count(*) FILTER (WHERE us >= 86400000000) AS late_days,
       max(us) / 1000000.0 AS max_late_seconds
FROM l GROUP BY received_date
"""

STREAM_OFFSET_AUDIT_SQL = """
WITH p AS (SELECT stream_partition, stream_offset, count(*) AS n FROM clickstream_raw GROUP BY 1, 2)
SELECT stream_partition, CAST(sum(n) AS BIGINT) AS rows, count(stream_offset) AS distinct_offsets,
       min(stream_offset) AS min_offset, max(stream_offset) AS max_offset,
       max(stream_offset) - min(stream_offset) + 1 - count(stream_offset) AS missing_offsets,
       count(*) FILTER (WHERE n > 1) AS repeated_offsets
FROM p GROUP BY stream_partition
"""

REDELIVERY_REPORT_SQL = """
SELECT event_id, count(*) AS deliveries, count(DISTINCT (stream_partition, stream_offset)) AS positions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (user_id, event_type, page_url, event_timestamp)) > 1 AS conflicting
FROM clickstream_raw WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(*) > 1
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT {_UTC_DATE.format(c='event_timestamp')} AS event_date, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM clickstream_raw GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_UTC_DATE.format(c='event_timestamp')} AS event_date, count(DISTINCT user_id) AS active_users,
       count(*) AS events, count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers
FROM clickstream_raw WHERE event_timestamp IS NOT NULL GROUP BY 1
"""

PAGE_POPULARITY_SQL = """
WITH p AS (
  SELECT regexp_replace(lower(split_part(regexp_replace(page_url, '^https?://[^/]*', ''), '?', 1)),
                        '(?s)(.)/$', '\\1') AS path, event_type, user_id
  FROM clickstream_raw WHERE page_url IS NOT NULL)
SELECT path, count(*) FILTER (WHERE event_type = 'page_view') AS views, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM p GROUP BY path
"""

TOP_USERS_BY_EVENTS_SQL = """
WITH u AS (SELECT user_id, count(*) AS events FROM clickstream_raw WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT count(*) AS n FROM clickstream_raw)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       CAST(events AS DOUBLE) / n AS share
FROM u, t ORDER BY rank LIMIT 20
"""

_SESSIONS_SQL = """
WITH f AS (SELECT * FROM clickstream_raw WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
e AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, stream_partition, stream_offset)
               AS rn FROM f WHERE event_id IS NOT NULL) WHERE rn = 1
      UNION ALL SELECT * FROM f WHERE event_id IS NULL),
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS brk
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid
      FROM g),
sessions AS (
  SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
         count(event_id) AS events, count(DISTINCT page_url) AS pages,
         coalesce(bool_or(event_type = 'purchase'), false) AS has_purchase
  FROM s GROUP BY user_id, sid)
"""

SESSION_WINDOW_VALIDATION_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, stream_partition, stream_offset) AS n
           FROM clickstream_raw WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
c AS (SELECT *, coalesce(received_at - event_timestamp > INTERVAL 2 HOUR, false) AS late FROM r WHERE n = 1),
k AS (SELECT 'batch' AS kind, user_id, event_timestamp AS t FROM c
      UNION ALL SELECT 'stream', user_id, event_timestamp FROM c WHERE NOT late),
g AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM k WINDOW w AS (PARTITION BY kind, user_id ORDER BY t)),
i AS (SELECT *, sum(opens) OVER (PARTITION BY kind, user_id ORDER BY t) AS session FROM g),
s AS (SELECT kind, user_id, min(t) AS a, max(t) AS b, count(*) AS events FROM i GROUP BY kind, user_id, session),
e AS (SELECT user_id, a, b, events FROM s GROUP BY ALL HAVING count(*) = 2),
f AS (SELECT {_UTC_DATE.format(c='event_timestamp')} AS event_date, 1 AS events, CAST(late AS INTEGER) AS dropped,
             0 AS batch, 0 AS stream, 0 AS equal FROM c
      UNION ALL SELECT {_UTC_DATE.format(c='a')}, 0, 0, CAST(kind = 'batch' AS INTEGER), CAST(kind = 'stream' AS INTEGER), 0 FROM s
      UNION ALL SELECT {_UTC_DATE.format(c='a')}, 0, 0, 0, 0, 1 FROM e)
SELECT event_date, CAST(sum(events) AS BIGINT) AS events, CAST(sum(dropped) AS BIGINT) AS dropped_events,
       CAST(sum(batch) AS BIGINT) AS batch_sessions, CAST(sum(stream) AS BIGINT) AS stream_sessions,
       CAST(sum(equal) AS BIGINT) AS equal_sessions
FROM f GROUP BY event_date
"""

_PATH_SQL = r"regexp_replace(lower(split_part(regexp_replace(page_url, '^https?://[^/]*', ''), '?', 1)), '(?s)(.)/$', '\1')"

PAGE_FLOW_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, stream_partition, stream_offset) AS n
           FROM clickstream_raw WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
      FROM r WHERE n = 1 WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
i AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session FROM g),
v AS (SELECT user_id, {_PATH_SQL} AS path, lag({_PATH_SQL}) OVER w AS before, lead({_PATH_SQL}) OVER w AS after
      FROM i WHERE event_type = 'page_view' AND page_url IS NOT NULL
      WINDOW w AS (PARTITION BY user_id, session ORDER BY event_timestamp, received_at, stream_partition, stream_offset)),
m AS (SELECT user_id, before AS from_path, path AS to_path FROM v
      UNION ALL SELECT user_id, path, NULL FROM v WHERE after IS NULL)
SELECT from_path, to_path, count(*) AS moves, count(DISTINCT user_id) AS users FROM m GROUP BY ALL
"""

USER_SESSIONS_SQL = _SESSIONS_SQL + "SELECT * FROM sessions"

SESSION_FEATURES_SQL = (
    _SESSIONS_SQL
    + """
SELECT user_id, count(*) AS sessions, avg(events) AS avg_session_events,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS avg_session_seconds,
       max((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS max_session_seconds,
       count(*) FILTER (WHERE has_purchase) AS purchase_sessions
FROM sessions GROUP BY user_id
"""
)

CLICKSTREAM_VALIDATION_GATE_SQL = f"""
WITH d AS (SELECT {_UTC_DATE.format(c='received_at')} AS received_date, count(*) AS row_count,
                  CAST(count(*) FILTER (WHERE user_id IS NULL) AS DOUBLE) / count(*) AS user_null_rate,
                  CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS DOUBLE) / count(*) AS time_null_rate
           FROM clickstream_raw GROUP BY 1)
SELECT *, row_count >= 1000 AND user_null_rate <= 0.05 AND time_null_rate <= 0.05 AS passed FROM d
"""

_PARSED_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT ON (stream_partition, stream_offset) * FROM click_messages),
o AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT'
                     ELSE false END AS is_obj FROM m),
j AS (SELECT *,
        CASE WHEN is_obj THEN json_type(payload, '$.event_id') END AS id_type,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.event_id') END AS id_text,
        CASE WHEN is_obj THEN json_type(payload, '$.event_timestamp') END AS ts_type,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.event_timestamp') END AS ts_text
      FROM o),
parsed AS (
  SELECT *, is_obj AND id_type = 'VARCHAR' AND id_text <> '' AS readable,
         CASE WHEN ts_type = 'VARCHAR' AND regexp_matches(ts_text, '{_ISO_WITH_ZONE}')
                THEN TRY_CAST(ts_text AS TIMESTAMPTZ)
              WHEN ts_type IN ('UBIGINT', 'BIGINT')
                THEN timezone('UTC', make_timestamp(CAST(ts_text AS BIGINT) * 1000)) END AS ts
  FROM j),
message_clicks AS (
  SELECT id_text AS event_id, json_extract_string(payload, '$.user_id') AS user_id,
         json_extract_string(payload, '$.event_type') AS event_type,
         json_extract_string(payload, '$.page_url') AS page_url, ts AS event_timestamp,
         published_at AS received_at, stream_partition, stream_offset
  FROM parsed WHERE readable)
"""

INGEST_CLICK_MESSAGES_SQL = _PARSED_MESSAGES_SQL + "SELECT * FROM message_clicks"

UNIFIED_CLICK_EVENTS_SQL = (
    _PARSED_MESSAGES_SQL
    + """
, candidates AS (
  SELECT event_id, user_id, event_type, page_url, event_timestamp, received_at, stream_partition, stream_offset
  FROM clickstream_raw
  UNION ALL SELECT * FROM message_clicks)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, stream_partition, stream_offset) AS rn
  FROM candidates WHERE event_id IS NOT NULL)
WHERE rn = 1
"""
)

MESSAGE_QUALITY_HOURLY_SQL = f"""
WITH o AS (SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT'
                          ELSE false END AS is_obj FROM click_messages),
j AS (SELECT *,
        CASE WHEN is_obj THEN json_type(payload, '$.event_id') END AS id_type,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.event_id') END AS id_text,
        CASE WHEN is_obj THEN json_type(payload, '$.event_timestamp') END AS ts_type,
        CASE WHEN is_obj THEN json_extract_string(payload, '$.event_timestamp') END AS ts_text
      FROM o),
q AS (SELECT *,
        (ts_type = 'VARCHAR' AND regexp_matches(ts_text, '{_ISO_WITH_ZONE}')
           AND TRY_CAST(ts_text AS TIMESTAMPTZ) IS NOT NULL)
        OR ts_type IN ('UBIGINT', 'BIGINT') AS good_time
      FROM j)
SELECT {_UTC_HOUR.format(c='published_at')} AS window_start, count(*) AS messages,
       count(DISTINCT (stream_partition, stream_offset)) AS positions,
       count(*) FILTER (WHERE NOT is_obj) AS bad_payload,
       count(*) FILTER (WHERE is_obj AND NOT coalesce(id_type = 'VARCHAR' AND id_text <> '', false)) AS no_event_id,
       count(*) FILTER (WHERE is_obj AND NOT coalesce(good_time, false)) AS bad_time
FROM q GROUP BY 1
"""

STREAMING_DEDUPE_EVENTS_SQL = """
SELECT event_id, user_id, event_type, page_url, event_timestamp, received_at, stream_partition, stream_offset
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, stream_partition, stream_offset) AS rn
      FROM clickstream_raw WHERE event_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT event_id, user_id, event_type, page_url, event_timestamp, received_at, stream_partition, stream_offset
FROM clickstream_raw WHERE event_id IS NULL
"""

EVENT_TYPE_VALUE_AUDIT_SQL = """
SELECT event_type, count(*) AS rows, count(DISTINCT user_id) AS users,
       lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS normalized,
       CASE event_type WHEN 'page_view' THEN 'page_views' WHEN 'click' THEN 'clicks'
                       WHEN 'signup' THEN 'signups' WHEN 'purchase' THEN 'purchases' END AS counted_as,
       coalesce(lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g'))
                IN ('page_view', 'click', 'signup', 'purchase'), false) AS known_when_normalized
FROM clickstream_raw GROUP BY event_type
"""

PAGE_URL_QUALITY_DAILY_SQL = f"""
SELECT {_UTC_DATE.format(c='received_at')} AS received_date, count(*) AS rows,
       count(*) FILTER (WHERE page_url IS NULL) AS null_url,
       count(*) FILTER (WHERE regexp_matches(page_url, '^https?://')) AS absolute,
       count(*) FILTER (WHERE strpos(page_url, '?') > 0) AS with_query,
       count(*) FILTER (WHERE regexp_matches(regexp_replace(page_url, '^https?://[^/]*', ''), '(?s).+/$')
                          AND strpos(page_url, '?') = 0) AS trailing_slash,
       count(*) FILTER (WHERE page_url <> lower(page_url)) AS upper_case,
       count(*) FILTER (WHERE length(page_url) > 200) AS long_url,
       count(*) FILTER (WHERE regexp_matches(page_url, '[^\\x00-\\x7F]')) AS non_ascii
FROM clickstream_raw GROUP BY 1
"""

CONVERSION_FUNNEL_SQL = f"""
WITH u AS (SELECT user_id, event_type, event_timestamp AS t FROM ({CLICKSTREAM_QUARANTINE_SQL}) WHERE reason IS NULL),
v AS (SELECT user_id, min(t) AS viewed FROM u WHERE event_type = 'page_view' GROUP BY 1),
c AS (SELECT v.user_id, viewed, min(t) AS clicked
      FROM v LEFT JOIN u ON u.user_id = v.user_id AND event_type = 'click' AND t >= viewed GROUP BY 1, 2),
s AS (SELECT c.user_id, viewed, clicked, min(t) AS signed_up
      FROM c LEFT JOIN u ON u.user_id = c.user_id AND event_type = 'signup' AND t >= clicked GROUP BY 1, 2, 3),
p AS (SELECT s.user_id, viewed, clicked, signed_up, min(t) AS purchased
      FROM s LEFT JOIN u ON u.user_id = s.user_id AND event_type = 'purchase' AND t >= signed_up GROUP BY 1, 2, 3, 4)
SELECT CAST(date_trunc('week', {_UTC_DATE.format(c='viewed')}) AS DATE) AS cohort_week, count(*) AS viewed,
       count(clicked) AS clicked, count(signed_up) AS signed_up, count(purchased) AS purchased
FROM p GROUP BY 1
"""

WEEKLY_RETENTION_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_UTC_DATE.format(c='event_timestamp')}) AS DATE) AS week
           FROM ({CLICKSTREAM_QUARANTINE_SQL}) WHERE reason IS NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM u GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY 1),
g AS (SELECT cohort_week, cohort_users,
             unnest(range((date_diff('day', cohort_week, (SELECT max(week) FROM u)) // 7) + 1)) AS week_number FROM n),
a AS (SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS week_number, count(*) AS active
      FROM u JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, week_number, cohort_users, coalesce(active, 0) AS active_users,
       coalesce(active, 0) / cohort_users AS retention
FROM g LEFT JOIN a USING (cohort_week, week_number)
"""

"""Customer jobs: profiles, quality gates, publishing, landing and upserts.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
raw tables, plus keyword parameters.  Jobs that write take ``warehouse``,
the folder for their output tables; by default a fresh folder below the
cluster's shared folder (``spark.checkpoint.dir``) is used.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions import lit_instant, seconds_between
from gatehouse.operators import erasure, identity, profile, quality, records
from gatehouse.operators.quality import DataQualityError
from gatehouse.sources.catalog import ensure_database, replace_table, switch_view
from gatehouse.sources.ingest import combine_customer_sources, conform_signups
from gatehouse.sources.schemas import CUSTOMERS_RAW
from gatehouse.sources.tables import VersionedTable, Warehouse, materialize, new_workspace, read_raw
from gatehouse.streaming.jobs import drain_into, file_stream

log = logging.getLogger(__name__)


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "customers_raw")


def _warehouse(spark: SparkSession, warehouse: str | None, job: str) -> Warehouse:
    return Warehouse(spark, warehouse or new_workspace(spark, job))


def _materialized_row(spark: SparkSession, row, schema) -> DataFrame:
    """A one-row DataFrame from an already collected aggregate row."""
    return spark.createDataFrame([tuple(row)], schema)


# ---------------------------------------------------------------- profiles


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, NULL emails, NULL percentage and distinct status values."""
    return profile.customer_profile(_customers(spark, root))


def validation_metrics(spark: SparkSession, root: str, column: str = "email") -> DataFrame:
    """Row count, NULL count and NULL rate of one customer column."""
    return quality.validation_metrics(_customers(spark, root), column)


def validation_checks(
    spark: SparkSession,
    root: str,
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """Each quality check with observed value, threshold and outcome; never raises."""
    checks = [quality.min_rows(min_rows), quality.max_null_rate("email", max_null_rate)]
    return quality.check_results(_customers(spark, root), checks)


def customer_contact_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per record: active flag, missing-email flag and the usable contact email."""
    return profile.contact_flags(_customers(spark, root))


def table_summary(spark: SparkSession, root: str, table: str = "customers_raw") -> DataFrame:
    """Per-column row count, NULL count, NULL rate and type of a raw table."""
    return profile.table_summary(read_raw(spark, root, table))


def hourly_validation(
    spark: SparkSession, root: str, min_rows: int = 10, max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE
) -> DataFrame:
    """The customer quality checks applied to each UTC landing hour."""
    return quality.validate_by_window(_customers(spark, root), "landed_at", "email", min_rows, max_null_rate)


def null_rates_by_column_hourly(spark: SparkSession, root: str) -> DataFrame:
    """NULL rate of every customer column per UTC landing hour."""
    return profile.null_rates_by_window(_customers(spark, root), "landed_at")


def status_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every raw status value with frequency, customers and normalised form."""
    return profile.status_value_audit(_customers(spark, root))


def email_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank, malformed and unnormalised emails per source."""
    return profile.email_quality_by_source(_customers(spark, root))


def customer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose landed records disagree on name, email or status."""
    return records.conflicts(_customers(spark, root))


def customer_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of sources, how often their latest records of one customer disagree."""
    return records.source_agreement(_customers(spark, root))


def customer_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer, the latest landed record winning."""
    return records.current_state(_customers(spark, root))


def customer_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each customer's name, email and status as records land."""
    return records.change_history(_customers(spark, root))


def source_freshness(spark: SparkSession, root: str, as_of="2024-04-01 00:00:00") -> DataFrame:
    """Batches, rows and hours since the last landing, per customer source."""
    per_source = _customers(spark, root).groupBy("source").agg(
        F.count_distinct("landed_at").alias("batches"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    hours = seconds_between(lit_instant(as_of), F.col("last_landed")) / F.lit(3600.0)
    return per_source.withColumn("hours_since_last", hours)


def customer_signup_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up references matched against landed customer ids."""
    signups = read_raw(spark, root, "signup_feed")
    known = _customers(spark, root).select(F.col("customer_id").alias("_known")).distinct()
    per_ref = signups.groupBy("customer_ref").agg(
        F.count(F.lit(1)).alias("sends"),
        F.min("signed_up_at").alias("first_signed_up"),
        F.max("landed_at").alias("last_landed"),
    )
    matched = per_ref.join(known, F.col("customer_ref") == F.col("_known"), "left")
    return matched.select(
        "customer_ref",
        "sends",
        F.col("_known").isNotNull().alias("in_customers"),
        "first_signed_up",
        "last_landed",
    )


# ---------------------------------------------------------------- gates


def validate_customers(
    spark: SparkSession,
    root: str,
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """Quality gate on the raw customer table.

    One pass computes ``row_count, null_count, null_rate, passed,
    failed_check``; a failure raises ``DataQualityError`` naming the check
    (row count first).  Nothing is dropped, repaired or written.
    """
    report = quality.gate_report(_customers(spark, root), "email", min_rows, max_null_rate)
    row = quality.enforce_gate(report, min_rows, max_null_rate)
    return _materialized_row(spark, row, report.schema)


def signup_feed_validation(
    spark: SparkSession,
    root: str,
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """The customer quality gate applied to the sign-up feed's email column."""
    signups = read_raw(spark, root, "signup_feed")
    report = quality.gate_report(signups, "email_address", min_rows, max_null_rate)
    row = quality.enforce_gate(report, min_rows, max_null_rate)
    return _materialized_row(spark, row, report.schema)


def customer_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-status summary, produced only after the validation gate passed.

    When the gate fails the report is not produced: the result is empty (the
    hourly job, ``customer_quality_run``, raises instead).
    """
    customers = _customers(spark, root)
    summary = profile.customer_summary(customers)
    try:
        row = quality.enforce_gate(quality.gate_report(customers))
    except DataQualityError as failure:
        log.error("customer summary not produced: %s", failure)
        return spark.createDataFrame([], summary.schema)
    log.info("customer validation passed: %s rows, null rate %.4f", row.row_count, row.null_rate)
    return summary


def customer_quality_run(
    spark: SparkSession,
    root: str,
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """Hourly job: validate the landed customers, then report per status.

    On failure the run raises ``DataQualityError`` and produces no report.
    """
    customers = _customers(spark, root)
    row = quality.enforce_gate(
        quality.gate_report(customers, "email", min_rows, max_null_rate), min_rows, max_null_rate
    )
    log.info("customer validation passed: %s rows, null rate %.4f", row.row_count, row.null_rate)
    return profile.customer_summary(customers)


# ---------------------------------------------------------------- publishing


def publish_if_valid(
    candidate: DataFrame,
    name: str,
    namespace: str,
    column: str = "email",
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """Save ``candidate`` as a table, validate the saved copy and show it as ``namespace.name``.

    ``name`` is a view, and pointing it at the new table is a single catalog statement.  On
    failure ``DataQualityError`` is raised, and readers of the view keep the version before;
    so they do if the run crashes.  The namespace must exist.
    """
    staged = f"{name}_{uuid.uuid4().hex[:12]}"
    report = quality.gate_report(replace_table(candidate, staged, namespace), column, min_rows, max_null_rate)
    quality.enforce_gate(report, min_rows, max_null_rate)
    return switch_view(candidate.sparkSession, name, staged, namespace)


def gated_publish_customers(
    spark: SparkSession,
    root: str,
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
    namespace: str = "gatehouse_published",
) -> DataFrame:
    """Publish ``customers_raw`` as the new version of ``customers`` in ``namespace`` if valid.

    Returns the published rows.  If a check fails, ``DataQualityError`` ends the
    job and the previous version stays readable.
    """
    ensure_database(spark, namespace, location=new_workspace(spark, "published"))
    return publish_if_valid(_customers(spark, root), "customers", namespace, "email", min_rows, max_null_rate)


# ---------------------------------------------------------------- landing and upserts


def _all_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed customer records and the conformed sign-up feed."""
    return combine_customer_sources(_customers(spark, root), conform_signups(read_raw(spark, root, "signup_feed")))


def missing_landing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of hours in which a customer source landed nothing."""
    return quality.missing_hours(_all_sources(spark, root))


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids that share an email, directly or through others, as one group."""
    return identity.identity_groups(_all_sources(spark, root))


def customer_cleaning_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Clean the records of all sources into one table; quarantine those that name no customer.

    Quarantined rows keep their original values.
    """
    wh = _warehouse(spark, warehouse, "customer_cleaning_run")
    landed = _all_sources(spark, root)
    wh.overwrite("customers_quarantine", landed.filter(records.trimmed("customer_id").isNull()))
    return wh.overwrite("customers_clean", records.cleaned(landed))


def customer_erasure_run(
    spark: SparkSession, root: str, customer_ids: Sequence[str] | None = None, warehouse: str | None = None
) -> DataFrame:
    """Erase customers who must be forgotten, with all records under their other ids or without one.

    ``customer_ids`` defaults to the customers whose current status is closed.  Rewrites the
    landed, current and history tables (``customers_landed``, ``customers_current``,
    ``customers_history``) without these persons and returns the landed records that stay.
    Erased ids are remembered in ``erased_customers``, so their records stay out when they
    land again.
    """
    wh = _warehouse(spark, warehouse, "customer_erasure_run")
    landed = _all_sources(spark, root)
    if customer_ids is None:
        current = records.current_state(_customers(spark, root))
        ids = current.filter(F.lower(records.trimmed("status")) == "closed").select("customer_id")
    else:
        ids = spark.createDataFrame([(i,) for i in customer_ids], "customer_id string")
    before = wh.read("erased_customers")
    keys = erasure.keys_of_persons(landed, ids if before is None else ids.union(before))
    keys = materialize(keys, f"{new_workspace(spark, 'erased')}/keys")
    erased = keys.filter(F.col("key").startswith(erasure.ID)).select(F.substr("key", F.lit(len(erasure.ID) + 1)).alias("customer_id"))
    wh.overwrite("erased_customers", erased)
    kept = wh.overwrite("customers_landed", erasure.erase(landed, keys))
    wh.overwrite("customers_current", records.current_state(kept))
    wh.overwrite("customers_history", records.change_history(kept))
    return kept


def ingest_customer_sources(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append landed customer records and the conformed sign-up feed to the landing table."""
    return land_customer_files(spark, root, _warehouse(spark, warehouse, "ingest_customer_sources"))


def land_customer_files(spark: SparkSession, root: str, wh: Warehouse, name: str = "customer_landing") -> DataFrame:
    """Append the files of both customer sources that have not landed yet; returns the landing table.

    Each source is a file stream whose checkpoint remembers the files it has read, so a
    run costs as much as what is new, not as the history.  Landing again adds nothing.  A
    batch that comes in several files is completed by the later ones; a record that was
    sent twice stays twice.  A file must not change once it has landed.
    """

    def land(source: str, conform: Callable[[DataFrame], DataFrame], number: Callable[[int], int]) -> None:
        def append(batch: DataFrame, batch_id: int) -> None:
            wh.write_batch(name, combine_customer_sources(conform(batch)), number(batch_id))

        drain_into(file_stream(spark, root, source), append, f"{wh.root}/_checkpoints/{name}_{source}")

    # Each source numbers its batches from 0; those of the second one count down from -1.
    land("customers_raw", lambda rows: rows, lambda batch_id: batch_id)
    land("signup_feed", conform_signups, lambda batch_id: -1 - batch_id)
    landed = wh.read_batches(name)
    return spark.createDataFrame([], CUSTOMERS_RAW) if landed is None else landed.select(*CUSTOMERS_RAW.fieldNames())


def upsert_batches(target: VersionedTable, landed: DataFrame, one_at_a_time: bool = False) -> int:
    """Merge landing batches (one source at one ``landed_at``) into ``target``.

    Every version records the batches it holds and their row counts.  A batch with
    the same count is skipped, so a rerun changes nothing; new batches are merged.
    If a merged batch has changed, the customers in it are rebuilt from all their
    ``landed`` rows.  Pending batches go in one commit by default; as the merge is
    associative, ``one_at_a_time`` - a commit for each ``landed_at``, in order -
    builds the same table.  Returns the number of commits made.
    """
    keyed = landed.filter(F.col("customer_id").isNotNull()).withColumn("_batch", F.struct("source", "landed_at"))
    counts = keyed.groupBy("_batch").agg(F.count(F.lit(1)).alias("_rows"))
    merged = target.read("batches")
    if merged is None:
        pending = counts.withColumn("_grown", F.lit(False))
    else:
        before = merged.withColumnRenamed("_rows", "_before")
        pending = (
            counts.join(before, "_batch", "left").filter(~F.col("_rows").eqNullSafe(F.col("_before")))
            .select("_batch", "_rows", F.col("_before").isNotNull().alias("_grown"))
        )
    if pending.isEmpty():
        return 0
    groups = [F.lit(True)]
    if one_at_a_time:
        # One entry per landing batch: metadata, bounded by the number of batches.
        times = pending.select(F.unix_micros("_batch.landed_at").alias("at")).distinct().orderBy("at").collect()
        groups = [F.unix_micros("_batch.landed_at").eqNullSafe(F.lit(r["at"])) for r in times]
    for group in groups:
        current, done, batches = target.read(), target.read("batches"), pending.filter(group)
        grown = batches.filter("_grown")
        state = records.merge_current(current, keyed.join(batches.filter("NOT _grown"), "_batch", "left_semi"))
        held = batches.select("_batch", "_rows")
        if done is not None:
            held = done.join(batches, "_batch", "left_anti").unionByName(held)
        if not grown.isEmpty():
            touched = keyed.join(grown, "_batch", "left_semi").select("customer_id").distinct()
            theirs = keyed.join(touched, "customer_id", "left_semi").join(held, "_batch", "left_semi")
            state = state.join(touched, "customer_id", "left_anti").unionByName(records.current_state(theirs))
        target.commit({"data": state, "batches": held}, note="upsert")
    return len(groups)


def upsert_customer_batches(
    spark: SparkSession, root: str, warehouse: str | None = None, one_at_a_time: bool = False
) -> DataFrame:
    """Merge every landing batch of ``customers_raw`` into the current customer table."""
    target = _warehouse(spark, warehouse, "upsert_customer_batches").table("customers_current")
    upsert_batches(target, _customers(spark, root), one_at_a_time)
    return target.read().select(*records.CURRENT_COLUMNS)


def customer_landing_run(
    spark: SparkSession,
    root: str,
    min_rows: int = quality.DEFAULT_MIN_ROWS,
    max_null_rate: float = quality.DEFAULT_MAX_NULL_RATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Hourly job: land both sources, validate the landed rows, then upsert.

    A failed gate raises ``DataQualityError`` and leaves the current table
    unchanged; re-running the same hour lands and merges nothing new.
    """
    wh = _warehouse(spark, warehouse, "customer_landing_run")
    landing = land_customer_files(spark, root, wh)
    quality.enforce_gate(quality.gate_report(landing, "email", min_rows, max_null_rate), min_rows, max_null_rate)
    target = wh.table("customers_current")
    upsert_batches(target, landing)
    return target.read().select(*records.CURRENT_COLUMNS)


__all__ = [
    "customer_change_history",
    "customer_cleaning_run",
    "customer_conflicts",
    "customer_contact_flags",
    "customer_erasure_run",
    "customer_identity_groups",
    "customer_current_state",
    "customer_landing_run",
    "customer_profile",
    "customer_quality_run",
    "customer_signup_overlap",
    "customer_summary_report",
    "email_quality_by_source",
    "gated_publish_customers",
    "hourly_validation",
    "ingest_customer_sources",
    "land_customer_files",
    "missing_landing_hours",
    "null_rates_by_column_hourly",
    "publish_if_valid",
    "signup_feed_validation",
    "source_freshness",
    "status_value_audit",
    "table_summary",
    "upsert_batches",
    "upsert_customer_batches",
    "validate_customers",
    "validation_checks",
    "validation_metrics",
]


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the jobs above return, over the raw tables registered
# as views under their own names.  Tests compare each job with its statement.

_UTC_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', {c})))"
_SOURCE_RANK = (
    "CASE source WHEN 'crm' THEN 0 WHEN 'billing' THEN 1 WHEN 'support' THEN 2 "
    "WHEN 'partner_api' THEN 3 WHEN 'web_signup' THEN 4 ELSE 5 END"
)
_LATEST_LAST = (
    "landed_at, rk, source NULLS FIRST, email NULLS FIRST, status NULLS FIRST, "
    "name NULLS FIRST, created_at NULLS FIRST"
)
_LATEST_FIRST = (
    "landed_at DESC, rk DESC, source DESC NULLS LAST, email DESC NULLS LAST, status DESC NULLS LAST, "
    "name DESC NULLS LAST, created_at DESC NULLS LAST"
)

CUSTOMER_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       CAST(sum(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_emails,
       round(CAST(sum(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS DOUBLE) / count(*) * 100, 2) AS null_pct,
       count(DISTINCT status) AS status_values
FROM customers_raw
"""

VALIDATION_METRICS_SQL = """
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE email IS NULL) AS null_count,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST(count(*) FILTER (WHERE email IS NULL) AS DOUBLE) / count(*) END AS null_rate
FROM customers_raw
"""

VALIDATE_CUSTOMERS_SQL = f"""
WITH m AS ({VALIDATION_METRICS_SQL})
SELECT row_count, null_count, null_rate,
       row_count >= 1000 AND null_rate <= 0.05 AS passed,
       CASE WHEN row_count < 1000 THEN 'min_rows' WHEN null_rate > 0.05 THEN 'max_null_rate' END AS failed_check
FROM m
"""

VALIDATION_CHECKS_SQL = f"""
WITH m AS ({VALIDATION_METRICS_SQL})
SELECT 'min_rows' AS check_name, CAST(row_count AS DOUBLE) AS observed, CAST(1000 AS DOUBLE) AS threshold,
       row_count >= 1000 AS passed FROM m
UNION ALL
SELECT 'max_null_rate', null_rate, CAST(0.05 AS DOUBLE), null_rate <= 0.05 FROM m
"""

CUSTOMER_SUMMARY_SQL = """
SELECT status, count(*) AS customers, count(email) AS with_email,
       1.0 - CAST(count(email) AS DOUBLE) / count(*) AS null_rate,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM customers_raw GROUP BY status
"""

CUSTOMER_CONTACT_FLAGS_SQL = """
SELECT customer_id, coalesce(status = 'active', false) AS is_active, email IS NULL AS email_missing,
       CASE WHEN status = 'active' THEN email END AS contact_email
FROM customers_raw
"""

_CUSTOMER_COLUMNS = (
    ("customer_id", "string"),
    ("name", "string"),
    ("email", "string"),
    ("status", "string"),
    ("created_at", "timestamp"),
    ("source", "string"),
    ("landed_at", "timestamp"),
)

TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) END "
    f"AS null_rate FROM customers_raw"
    for c, t in _CUSTOMER_COLUMNS
)

HOURLY_VALIDATION_SQL = f"""
WITH h AS (
  SELECT {_UTC_HOUR.format(c='landed_at')} AS window_start, count(*) AS row_count,
         count(*) FILTER (WHERE email IS NULL) AS null_count
  FROM customers_raw GROUP BY 1)
SELECT window_start, row_count, null_count, CAST(null_count AS DOUBLE) / row_count AS null_rate,
       row_count >= 10 AND CAST(null_count AS DOUBLE) / row_count <= 0.05 AS passed
FROM h
"""

NULL_RATES_BY_COLUMN_HOURLY_SQL = (
    "WITH h AS (SELECT "
    + _UTC_HOUR.format(c="landed_at")
    + " AS window_start, count(*) AS rows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c, _ in _CUSTOMER_COLUMNS)
    + " FROM customers_raw GROUP BY 1)\n"
    + "\nUNION ALL\n".join(
        f"SELECT window_start, '{c}' AS column_name, rows, n_{c} AS nulls, "
        f"CAST(n_{c} AS DOUBLE) / rows AS null_rate FROM h"
        for c, _ in _CUSTOMER_COLUMNS
    )
)

STATUS_VALUE_AUDIT_SQL = """
SELECT status, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) AS normalized
FROM customers_raw GROUP BY status
"""

EMAIL_QUALITY_BY_SOURCE_SQL = """
WITH e AS (
  SELECT source, email, regexp_matches(email, '^\\s*$') AS blank FROM customers_raw)
SELECT source, count(*) AS rows,
       count(*) FILTER (WHERE email IS NULL) AS null_email,
       count(*) FILTER (WHERE blank) AS empty_email,
       count(*) FILTER (WHERE NOT blank AND length(email) - length(replace(email, '@', '')) <> 1) AS no_at,
       count(*) FILTER (WHERE NOT blank AND email <> lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')))
         AS not_normalized,
       CAST(count(*) FILTER (WHERE email IS NULL) AS DOUBLE) / count(*) AS null_rate
FROM e GROUP BY source
"""

CUSTOMER_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS records,
       CAST(count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS names,
       CAST(count(DISTINCT email) + max(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS emails,
       CAST(count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS statuses,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM customers_raw WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(DISTINCT (name, email, status)) > 1
"""

CUSTOMER_SOURCE_AGREEMENT_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, source ORDER BY landed_at DESC NULLS LAST,
                                        email DESC NULLS LAST, status DESC NULLS LAST) AS n
           FROM customers_raw WHERE customer_id IS NOT NULL),
l AS (SELECT * FROM r WHERE n = 1),
c AS (SELECT a.source AS source_a, b.source AS source_b, count(*) AS customers,
             count(*) FILTER (WHERE a.email IS DISTINCT FROM b.email) AS email_differs,
             count(*) FILTER (WHERE a.status IS DISTINCT FROM b.status) AS status_differs
      FROM l AS a JOIN l AS b ON a.customer_id = b.customer_id AND a.source < b.source GROUP BY ALL)
SELECT *, CAST(email_differs AS DOUBLE) / customers AS email_rate,
       CAST(status_differs AS DOUBLE) / customers AS status_rate
FROM c
"""

SOURCE_FRESHNESS_SQL = """
SELECT source, count(DISTINCT landed_at) AS batches, count(*) AS rows,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(max(landed_at))) / 3600000000.0 AS hours_since_last
FROM customers_raw GROUP BY source
"""

CUSTOMER_SIGNUP_OVERLAP_SQL = """
SELECT customer_ref, count(*) AS sends,
       customer_ref IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL) AS in_customers,
       min(signed_up_at) AS first_signed_up, max(landed_at) AS last_landed
FROM signup_feed GROUP BY customer_ref
"""

CUSTOMER_CURRENT_STATE_SQL = f"""
WITH r AS (SELECT *, {_SOURCE_RANK} AS rk FROM customers_raw WHERE customer_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_LATEST_FIRST}) AS rn,
             count(*) OVER (PARTITION BY customer_id) AS records FROM r)
SELECT customer_id, name, email, status, created_at, source, landed_at, records FROM o WHERE rn = 1
"""

CUSTOMER_CHANGE_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, name, email, status, created_at, source, landed_at
           FROM customers_raw WHERE customer_id IS NOT NULL),
k AS (SELECT *, {_SOURCE_RANK} AS rk FROM d),
o AS (SELECT *, row_number() OVER w AS rn, lag(name) OVER w AS pn, lag(email) OVER w AS pe,
             lag(status) OVER w AS ps
      FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY {_LATEST_LAST})),
s AS (SELECT * FROM o
      WHERE rn = 1 OR name IS DISTINCT FROM pn OR email IS DISTINCT FROM pe OR status IS DISTINCT FROM ps)
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, name, email, status,
       landed_at AS valid_from, lead(landed_at) OVER v AS valid_to
FROM s WINDOW v AS (PARTITION BY customer_id ORDER BY {_LATEST_LAST})
"""

INGEST_CUSTOMER_SOURCES_SQL = """
SELECT customer_id, name, email, status, created_at, source, landed_at FROM customers_raw
UNION ALL
SELECT customer_ref, full_name, email_address, CAST(NULL AS VARCHAR), signed_up_at, 'web_signup', landed_at
FROM signup_feed
"""

GATED_PUBLISH_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, status, created_at, source, landed_at FROM customers_raw
WHERE (SELECT passed FROM ({VALIDATE_CUSTOMERS_SQL}))
"""

CUSTOMER_LANDING_RUN_SQL = f"""
WITH u AS ({INGEST_CUSTOMER_SOURCES_SQL}),
g AS (SELECT count(*) >= 1000
             AND CAST(count(*) FILTER (WHERE email IS NULL) AS DOUBLE) / count(*) <= 0.05 AS passed FROM u),
r AS (SELECT *, {_SOURCE_RANK} AS rk FROM u WHERE customer_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_LATEST_FIRST}) AS rn,
             count(*) OVER (PARTITION BY customer_id) AS records FROM r)
SELECT customer_id, name, email, status, created_at, source, landed_at, records FROM o
WHERE rn = 1 AND (SELECT passed FROM g)
"""

MISSING_LANDING_HOURS_SQL = f"""
WITH h AS (SELECT DISTINCT source, {_UTC_HOUR.format(c='landed_at')} AS hour FROM ({INGEST_CUSTOMER_SOURCES_SQL})),
p AS (SELECT source, hour, lag(hour) OVER (PARTITION BY source ORDER BY hour) + INTERVAL 1 HOUR AS gap_start FROM h)
SELECT source, gap_start, hour AS gap_end, date_diff('hour', gap_start, hour) AS missing_hours
FROM p WHERE gap_start < hour
"""

CUSTOMER_CLEANING_RUN_SQL = f"""
WITH t AS (SELECT nullif(trim(customer_id, chr(32) || chr(9) || chr(10) || chr(13)), '') AS customer_id,
                  nullif(trim(name, chr(32) || chr(9) || chr(10) || chr(13)), '') AS name,
                  lower(nullif(trim(email, chr(32) || chr(9) || chr(10) || chr(13)), '')) AS email,
                  lower(nullif(trim(status, chr(32) || chr(9) || chr(10) || chr(13)), '')) AS status,
                  created_at, source, landed_at
           FROM ({INGEST_CUSTOMER_SOURCES_SQL}))
SELECT DISTINCT * FROM t WHERE customer_id IS NOT NULL
"""

"""Data-quality checks: metrics, gates and per-window validation.

A check is a name, an aggregate that measures something over a table, a
threshold and a direction.  Any list of checks compiles to ONE aggregation,
so validating a table costs a single scan whatever the number of checks.
Validation never drops, repairs or writes rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import MICROS_PER_HOUR, rate, utc_date, utc_hour_start

DEFAULT_MIN_ROWS = 1000
DEFAULT_MAX_NULL_RATE = 0.05


class DataQualityError(ValueError):
    """A quality gate failed; names the failed check and the observed value."""

    def __init__(self, check: str, observed: float, threshold: float):
        self.check = check
        self.observed = observed
        self.threshold = threshold
        super().__init__(f"check {check} failed: observed {observed!r}, threshold {threshold!r}")


@dataclass(frozen=True)
class Check:
    """One quality check: ``passes(observed, threshold)`` must hold."""

    name: str
    observed: Column
    threshold: float
    passes: Callable[[Column, Column], Column]


def min_rows(threshold: int = DEFAULT_MIN_ROWS) -> Check:
    """The table holds at least ``threshold`` rows (exactly the threshold passes)."""
    return Check("min_rows", F.count(F.lit(1)).cast("double"), float(threshold), lambda o, t: o >= t)


def max_null_rate(column: str = "email", threshold: float = DEFAULT_MAX_NULL_RATE) -> Check:
    """At most ``threshold`` of the rows have a NULL ``column``; '' is not NULL."""
    observed = rate(F.count_if(F.col(column).isNull()), F.count(F.lit(1)))
    return Check("max_null_rate", observed, float(threshold), lambda o, t: o <= t)


def default_checks(column: str = "email") -> list[Check]:
    return [min_rows(DEFAULT_MIN_ROWS), max_null_rate(column, DEFAULT_MAX_NULL_RATE)]


def check_results(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check - ``check_name, observed, threshold, passed`` - in one scan."""
    measured = df.agg(*[c.observed.alias(f"_observed_{i}") for i, c in enumerate(checks)])
    rows = [
        F.struct(
            F.lit(c.name).alias("check_name"),
            F.col(f"_observed_{i}").cast("double").alias("observed"),
            F.lit(c.threshold).alias("threshold"),
            F.coalesce(c.passes(F.col(f"_observed_{i}"), F.lit(c.threshold)), F.lit(False)).alias(
                "passed"
            ),
        )
        for i, c in enumerate(checks)
    ]
    return measured.select(F.inline(F.array(*rows)))


def validate(df: DataFrame, checks: list[Check]) -> list:
    """Run all checks in one pass; raise at the first failed one, in list order."""
    results = check_results(df, checks).collect()
    for row in results:
        if not row.passed:
            raise DataQualityError(row.check_name, row.observed, row.threshold)
    return results


def validation_metrics(df: DataFrame, column: str = "email") -> DataFrame:
    """One row: ``row_count``, ``null_count`` of ``column`` and their ratio."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(column).isNull()).alias("null_count"),
    ).withColumn("null_rate", rate("null_count", "row_count"))


def _with_verdict(metrics: DataFrame, min_rows_: int, max_null_rate_: float) -> DataFrame:
    rows_ok = F.col("row_count") >= F.lit(min_rows_)
    nulls_ok = F.col("null_rate") <= F.lit(float(max_null_rate_))
    return metrics.select(
        "*",
        (rows_ok & nulls_ok).alias("passed"),
        F.when(~rows_ok, F.lit("min_rows")).when(~nulls_ok, F.lit("max_null_rate")).alias(
            "failed_check"
        ),
    )


def gate_report(
    df: DataFrame,
    column: str = "email",
    min_rows: int = DEFAULT_MIN_ROWS,
    max_null_rate: float = DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """Row-count and NULL-rate gate as one row.

    Columns: ``row_count, null_count, null_rate, passed, failed_check``.  The
    row count is judged first, so it is the failed check when both fail.
    """
    return _with_verdict(validation_metrics(df, column), min_rows, max_null_rate)


def enforce_gate(
    report: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    max_null_rate: float = DEFAULT_MAX_NULL_RATE,
):
    """Collect a one-row gate report; raise ``DataQualityError`` if it failed.

    The thresholds only label the error; the report already holds the verdict.
    """
    row = report.first()
    if not row.passed:
        if row.failed_check == "min_rows":
            raise DataQualityError("min_rows", row.row_count, min_rows)
        raise DataQualityError("max_null_rate", row.null_rate, max_null_rate)
    return row


def validate_by_window(
    df: DataFrame,
    time_col: str = "landed_at",
    column: str = "email",
    min_rows: int = 10,
    max_null_rate: float = DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """The row-count and NULL-rate checks per UTC clock hour of ``time_col``.

    Hours without rows give no row.  Columns: ``window_start, row_count,
    null_count, null_rate, passed``.
    """
    hourly = df.groupBy(utc_hour_start(time_col).alias("window_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(column).isNull()).alias("null_count"),
    )
    hourly = hourly.withColumn("null_rate", rate("null_count", "row_count"))
    passed = (F.col("row_count") >= F.lit(min_rows)) & (F.col("null_rate") <= F.lit(float(max_null_rate)))
    return hourly.withColumn("passed", passed)


def daily_click_gate(
    clicks: DataFrame,
    min_rows: int = DEFAULT_MIN_ROWS,
    max_null_rate: float = DEFAULT_MAX_NULL_RATE,
) -> DataFrame:
    """Row count and NULL rates of ``user_id`` and ``event_timestamp`` per UTC
    date of ``received_at``, with a ``passed`` flag (bounds inclusive)."""

    daily = clicks.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("user_id").isNull()).alias("_null_users"),
        F.count_if(F.col("event_timestamp").isNull()).alias("_null_times"),
    )
    limit = F.lit(float(max_null_rate))
    return daily.select(
        "received_date",
        "row_count",
        rate("_null_users", "row_count").alias("user_null_rate"),
        rate("_null_times", "row_count").alias("time_null_rate"),
    ).withColumn(
        "passed",
        (F.col("row_count") >= F.lit(min_rows))
        & (F.col("user_null_rate") <= limit)
        & (F.col("time_null_rate") <= limit),
    )


def missing_hours(df: DataFrame, source: str = "source", time: str = "landed_at") -> DataFrame:
    """Unbroken stretches of UTC hours in which a source landed nothing.

    Only hours between a source's first and last hour with rows count.  Columns:
    ``source, gap_start, gap_end, missing_hours``.  Rows are reduced to one per
    source and hour before they are put in order.
    """
    hours = df.select(F.col(source).alias("source"), utc_hour_start(time).alias("gap_end")).distinct()
    previous = F.lag("gap_end").over(Window.partitionBy("source").orderBy("gap_end"))
    gap_start = F.unix_micros(previous) + F.lit(MICROS_PER_HOUR)
    return (
        hours.withColumn("start", gap_start)
        .filter(F.col("start") < F.unix_micros("gap_end"))
        .select(
            "source",
            F.timestamp_micros("start").alias("gap_start"),
            "gap_end",
            F.round((F.unix_micros("gap_end") - F.col("start")) / MICROS_PER_HOUR).cast("long").alias("missing_hours"),
        )
    )

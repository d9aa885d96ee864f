"""Profiles of raw tables: counts, NULLs, distinct values and per-group summaries.

Every profile is a single aggregation over one scan; per-column profiles are
unpivoted afterwards with ``inline`` over an array of structs, which costs no
extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions import normalize_text, rate, utc_hour_start


def customer_profile(customers: DataFrame) -> DataFrame:
    """One row: ``total_rows, null_emails, null_pct, status_values``.

    ``null_pct`` divides before multiplying by 100 and rounds half-up to two
    places.  ``null_emails`` and ``null_pct`` are NULL on an empty table.
    """
    nulls = F.sum(F.when(F.col("email").isNull(), F.lit(1)).otherwise(F.lit(0))).cast("bigint")
    return customers.agg(
        F.count(F.lit(1)).alias("total_rows"),
        nulls.alias("null_emails"),
        F.round(F.try_divide(nulls.cast("double"), F.count(F.lit(1)).cast("double")) * 100, 2).alias(
            "null_pct"
        ),
        F.count_distinct("status").alias("status_values"),
    )


def clickstream_profile(clicks: DataFrame) -> DataFrame:
    """One row: ``total_events, unique_users, event_types`` (exact distincts)."""
    return clicks.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("event_type").alias("event_types"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(column, cnt)`` most frequent first; ties by value, NULL last."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last(column))
    )


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, data_type, row_count, null_count, null_rate``."""
    fields = df.schema.fields
    measured = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"),
            F.col(f"_nulls_{i}").alias("null_count"),
            rate(F.col(f"_nulls_{i}"), F.col("_rows")).alias("null_rate"),
        )
        for i, f in enumerate(fields)
    ]
    return measured.select(F.inline(F.array(*rows)))


def null_rates_by_window(df: DataFrame, time_col: str = "landed_at") -> DataFrame:
    """NULL count and rate of every column per UTC clock hour of ``time_col``.

    Columns: ``window_start, column_name, rows, nulls, null_rate``.
    """
    fields = df.schema.fields
    hourly = df.groupBy(utc_hour_start(time_col).alias("window_start")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_nulls_{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_nulls_{i}").alias("nulls"),
            rate(F.col(f"_nulls_{i}"), F.col("_rows")).alias("null_rate"),
        )
        for i, f in enumerate(fields)
    ]
    return hourly.select("window_start", F.inline(F.array(*rows)))


def status_value_audit(customers: DataFrame) -> DataFrame:
    """Each raw status with ``rows``, distinct ``customers`` and its normalised form."""
    return customers.groupBy("status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
    ).withColumn("normalized", normalize_text("status"))


def email_quality_by_source(customers: DataFrame) -> DataFrame:
    """Missing, blank, malformed and unnormalised emails per source."""
    email = F.col("email")
    blank = email.rlike(r"^\s*$")
    present = email.isNotNull() & ~blank
    at_signs = F.length(email) - F.length(F.regexp_replace(email, "@", ""))
    return customers.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(email.isNull()).alias("null_email"),
        F.count_if(blank).alias("empty_email"),
        F.count_if(present & (at_signs != 1)).alias("no_at"),
        F.count_if(present & (email != normalize_text(email))).alias("not_normalized"),
    ).withColumn("null_rate", rate("null_email", "rows"))


def customer_summary(customers: DataFrame) -> DataFrame:
    """Per exact status value: ``customers, with_email, null_rate, first_created, last_created``."""
    summary = customers.groupBy("status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("email").alias("with_email"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return summary.select(
        "status",
        "customers",
        "with_email",
        (F.lit(1.0) - rate("with_email", "customers")).alias("null_rate"),
        "first_created",
        "last_created",
    )


def contact_flags(customers: DataFrame) -> DataFrame:
    """Per record: ``customer_id, is_active, email_missing, contact_email``."""
    active = F.coalesce(F.col("status") == F.lit("active"), F.lit(False))
    return customers.select(
        "customer_id",
        active.alias("is_active"),
        F.col("email").isNull().alias("email_missing"),
        F.when(active, F.col("email")).alias("contact_email"),
    )

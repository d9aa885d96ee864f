"""Cheap estimates over very large click histories.

* distinct users per day: HyperLogLog++ (``approx_count_distinct``) with a
  0.5% relative standard deviation, so a 5% error bound is ten deviations away;
* distinct pages per user: a HyperLogLog sketch of 2**14 registers per user;
* quantiles: Greenwald-Khanna (``percentile_approx``) with rank error 1e-4;
* frequent values: a frequent-items sketch of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions import utc_date

DISTINCT_RSD = 0.005
PAGE_SKETCH_BITS = 14


def approx_daily_users(clicks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users and exact rows per UTC event date.

    At a 0.5% relative standard deviation the sketch has 65,536 registers
    (48 KiB per day), so the 5% bound is ten deviations away, and a day with
    few users is undercounted only if two of them share a register.
    """
    return (
        clicks.filter(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_pages_per_user(clicks: DataFrame) -> DataFrame:
    """Estimated distinct pages and exact rows per user.

    One sketch per user and task is shuffled, not the user's pages.
    """
    return clicks.groupBy("user_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("page_url", F.lit(PAGE_SKETCH_BITS))), F.lit(0))
        .cast("double").alias("approx_pages"),
        F.count(F.lit(1)).alias("events"),
    )


def events_per_user_quantiles(
    clicks: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Estimated quantiles of rows per non-NULL user, with the exact user count."""
    per_user = (
        clicks.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    probs = [float(p) for p in probabilities]
    summary = per_user.agg(
        F.percentile_approx("c", probs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("users"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))
    return summary.select(F.inline(pairs), "users").select(
        F.col("p").cast("double").alias("p"), F.col("value").cast("bigint").alias("value"), "users"
    )


def frequent_values(
    df: DataFrame, column: str, k: int = 10, min_share: float = 0.005, tracked: int = 10_000
) -> DataFrame:
    """Approximate most frequent non-NULL values of ``column``, in one pass.

    Returns at most ``k`` rows ``(column, approx_count)`` ordered by the estimate,
    keeping only values whose estimate reaches ``min_share`` of the non-NULL rows.
    Each task tracks at most ``tracked`` values.
    """
    present = df.filter(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
    summary = present.agg(
        F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    return (
        summary.select(F.explode("top").alias("x"), "rows")
        .filter(F.col("x.count") >= F.col("rows") * F.lit(min_share))
        .select(F.col("x.item").alias(column), F.col("x.count").cast("bigint").alias("approx_count"))
        .orderBy(F.desc("approx_count"), F.asc(column))
    )

"""User journeys over weeks: the conversion funnel and weekly retention.

Weeks are UTC weeks, named by their Monday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import utc_date

FUNNEL_STEPS = ("page_view", "click", "signup", "purchase")
#: Parts that one user's events are dealt to before they are joined.
SPREAD = 16


def utc_week(ts: Column | str) -> Column:
    """Monday of the UTC week of a timestamp."""
    return F.trunc(utc_date(ts), "week")


def funnel_times(clicks: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, spread: int = SPREAD) -> DataFrame:
    """(user_id, reached_0, reached_1, ...): when each user reached each step.

    The first step is reached at the user's earliest event of that type, each
    further one at the earliest event of its type at or after the step before.
    Steps not reached are NULL; users without the first step are left out.

    A user's events are dealt to ``spread`` parts and reduced there first, so an
    automated client with a large share of all clicks doesn't end in one task.
    """
    ts = F.col("event_timestamp")
    reached = (
        clicks.filter((F.col("event_type") == steps[0]) & F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.min(ts).alias("reached_0"))
    )
    for number, step in enumerate(steps[1:], start=1):
        before = [f"reached_{i}" for i in range(number)]
        events = clicks.filter(F.col("event_type") == step).select(
            F.col("user_id").alias("_user"), F.pmod(F.xxhash64(ts), F.lit(spread)).cast("int").alias("_of"), ts.alias("_at")
        )
        parts = reached.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        follows = (F.col("user_id") == F.col("_user")) & (F.col("_part") == F.col("_of")) & (F.col("_at") >= F.col(before[-1]))
        reached = (
            parts.join(events, follows, "left")
            .groupBy("user_id", "_part", *before).agg(F.min("_at").alias("_at"))
            .groupBy("user_id", *before).agg(F.min("_at").alias(f"reached_{number}"))
        )
    return reached


def conversion_funnel(clicks: DataFrame) -> DataFrame:
    """Users who viewed, clicked, signed up and purchased, per week of their first page view."""
    return funnel_times(clicks).groupBy(utc_week("reached_0").alias("cohort_week")).agg(
        F.count("reached_0").alias("viewed"),
        F.count("reached_1").alias("clicked"),
        F.count("reached_2").alias("signed_up"),
        F.count("reached_3").alias("purchased"),
    )


def weekly_retention(clicks: DataFrame) -> DataFrame:
    """Share of each week's new users that is active in every week from then on.

    Columns: ``cohort_week, week_number, cohort_users, active_users, retention``.
    Weeks without activity are listed, up to the last week of the input.  The
    clicks are shuffled once, as one set of weeks per user.
    """
    week = utc_week("event_timestamp")
    users = clicks.groupBy("user_id").agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("weeks"))
    active = users.select("cohort_week", F.explode("weeks").alias("week")).groupBy("cohort_week", "week").count()
    cohorts = active.groupBy("cohort_week").agg(
        F.max("week").alias("last_week"), F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("active")
    )
    # One row per week from here on.
    last_week = F.max("last_week").over(Window.partitionBy(F.lit(0)))
    weeks = cohorts.withColumn("last_week", last_week).select(
        "cohort_week", "active", F.explode(F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    cohort_users = F.try_element_at("active", "cohort_week")
    active_users = F.coalesce(F.try_element_at("active", "week"), F.lit(0).cast("long"))
    return weeks.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        cohort_users.alias("cohort_users"),
        active_users.alias("active_users"),
        (active_users / cohort_users).alias("retention"),
    )

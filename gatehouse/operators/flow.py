"""How users move from page to page within their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import url_path, utc_hour_start
from gatehouse.operators.sessions import session_events


def page_flow(clicks: DataFrame) -> DataFrame:
    """Moves between site paths: ``from_path, to_path, moves, users``.

    A session's page views, in order, make one move each from the view before, and a last
    one that leaves the site.  NULL stands for outside.  Sessions count an event once.

    An automated client may stay in one session for months.  So views are put in order
    within an hour of a session; the hours of a session are joined by their first and
    last view.
    """
    order = ["event_timestamp", "received_at", "stream_partition", "stream_offset"]
    views = (
        session_events(clicks)
        .filter((F.col("event_type") == "page_view") & F.col("page_url").isNotNull())
        .select("user_id", "session_start", utc_hour_start("event_timestamp").alias("hour"), F.struct(*order).alias("at"), url_path("page_url").alias("path"))
    )
    hour = ["user_id", "session_start", "hour"]
    within = views.select("user_id", F.lag("path").over(Window.partitionBy(*hour).orderBy("at")).alias("from_path"), F.col("path").alias("to_path"))
    hours = views.groupBy(*hour).agg(F.min_by("path", "at").alias("first"), F.max_by("path", "at").alias("last"))
    by_session = Window.partitionBy("user_id", "session_start").orderBy("hour")
    joined = hours.select(
        "user_id",
        "last",
        F.lag("last").over(by_session).alias("from_path"),
        F.col("first").alias("to_path"),
        F.lead("hour").over(by_session).isNull().alias("leaves"),
    )
    out = F.struct(F.col("last").alias("from_path"), F.lit(None).cast("string").alias("to_path"))
    entered = F.struct("from_path", "to_path")
    between = joined.select("user_id", F.inline(F.when(F.col("leaves"), F.array(entered, out)).otherwise(F.array(entered))))
    moves = within.filter(F.col("from_path").isNotNull()).unionByName(between)
    # Counted by user first, so that a common move doesn't bring all its users together.
    by_user = moves.groupBy("from_path", "to_path", "user_id").agg(F.count(F.lit(1)).alias("moves"))
    return by_user.groupBy("from_path", "to_path").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))

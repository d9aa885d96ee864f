"""How features that a daily run had in hand differ from those rebuilt later.

A run sees the events that happened and were received before it.  Events that arrive
late are missing from it, but are there when the features are rebuilt for training.  A
model that learns from the one and is served the other is misled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions import MICROS_PER_DAY, MICROS_PER_HOUR, rate
from gatehouse.operators.features import FEATURE_COLUMNS, TYPE_COUNTS

SIDES = ("served", "rebuilt")
_COUNTS = ("total_events", *[name for name, _ in TYPE_COUNTS])
_TIMES = {"first_seen": F.min, "last_seen": F.max}
_EPOCH = date(1970, 1, 1)


def _first_run_after(ts: str, run_hour: int) -> Column:
    """Day, from 1970 on, of the first run after an instant."""
    return (F.floor((F.unix_micros(ts) - run_hour * MICROS_PER_HOUR) / F.lit(MICROS_PER_DAY)) + 1).cast("int")


def _by_side(counts: dict[str, Column], times: dict[str, Column]) -> Column:
    """A row for each side, dated by the first run that has it, with the other side's values empty."""
    nothing = {**{c: F.lit(0).cast("bigint") for c in (*_COUNTS, "unique_pages")}, **{c: F.lit(None).cast("timestamp") for c in _TIMES}}
    rows = []
    for side in SIDES:
        values = {f"{s}_{c}": (counts | times).get(c, nothing[c]) if s == side else nothing[c] for s in SIDES for c in nothing}
        rows.append(F.struct(F.col(side).alias("run"), *[v.alias(k) for k, v in values.items()]))
    return F.inline(F.array(*rows))


def serving_skew(clicks: DataFrame, first: date, last: date, run_hour: int = 6) -> DataFrame:
    """Users whose served features differ from the rebuilt ones, per date of a run and feature.

    The run of a date takes place at ``run_hour`` UTC.  Columns: ``run_date, feature,
    served_users, missing_users`` (only in the rebuilt features), ``changed_users`` and
    ``changed_rate``.  Every date has a row for each feature.

    Each event joins the running totals of a user twice: in the first run after it
    happened and in the first that also had received it.  Totals then hold until the
    user's next change, so the work follows the events, not users times dates.
    """
    begin, end = ((d - _EPOCH).days for d in (first, last))
    happened = F.greatest(_first_run_after("event_timestamp", run_hour), F.lit(begin))
    received = F.greatest(happened, _first_run_after("received_at", run_hour))
    by_page = (
        clicks.filter(F.col("event_timestamp").isNotNull())
        .select("*", happened.alias("rebuilt"), received.alias("served"))
        .filter(F.col("rebuilt") <= end)
        .groupBy("user_id", "page_url", *SIDES)
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            *[F.count_if(F.col("event_type") == v).alias(n) for n, v in TYPE_COUNTS],
            *[f("event_timestamp").alias(n) for n, f in _TIMES.items()],
        )
    )
    events = by_page.select("user_id", _by_side({c: F.col(c) for c in _COUNTS}, {c: F.col(c) for c in _TIMES}))
    seen = by_page.filter(F.col("page_url").isNotNull()).groupBy("user_id", "page_url").agg(*[F.min(s).alias(s) for s in SIDES])
    pages = seen.select("user_id", _by_side({"unique_pages": F.lit(1).cast("bigint")}, {}))

    by_user = Window.partitionBy("user_id").orderBy("run")
    merge = {f"{s}_{c}": _TIMES.get(c, F.sum) for s in SIDES for c in FEATURE_COLUMNS}
    totals = (
        events.unionByName(pages)
        .filter(F.col("run") <= end)
        .groupBy("user_id", "run")
        .agg(*[f(c).alias(c) for c, f in merge.items()])
        .select("run", F.lead("run", 1, end + 1).over(by_user).alias("until"), *[f(c).over(by_user).alias(c) for c, f in merge.items()])
    )
    in_hand = F.col("served_total_events") > 0
    facts = {"served_users": in_hand, "missing_users": ~in_hand}
    facts |= {c: in_hand & ~F.col(f"served_{c}").eqNullSafe(F.col(f"rebuilt_{c}")) for c in FEATURE_COLUMNS}
    flags = totals.select("run", "until", *[f.cast("bigint").alias(c) for c, f in facts.items()])
    # A fact holds from its run until the user's next change.
    steps = F.array(F.struct(F.col("run").alias("on"), *facts), F.struct(F.col("until").alias("on"), *[(-F.col(c)).alias(c) for c in facts]))
    changes = flags.select(F.inline(steps)).groupBy("on").agg(*[F.sum(c).alias(c) for c in facts])
    dates = clicks.sparkSession.range(begin, end + 1).select(F.col("id").cast("int").alias("on"))
    # One row for each date from here on.
    in_order = Window.partitionBy(F.lit(0)).orderBy("on")
    daily = dates.join(changes, "on", "left").select(
        F.date_from_unix_date("on").alias("run_date"), *[F.coalesce(F.sum(c).over(in_order), F.lit(0)).alias(c) for c in facts]
    )
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("changed_users")) for c in FEATURE_COLUMNS])
    return daily.select("run_date", "served_users", "missing_users", F.inline(features)).select(
        "run_date", "feature", "served_users", "missing_users", "changed_users",
        F.when(F.col("served_users") > 0, rate("changed_users", "served_users")).alias("changed_rate"),
    )

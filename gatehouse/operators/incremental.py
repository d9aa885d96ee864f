"""Per-user features that can be merged.

Counts, first and last times of two sets of clicks merge by addition and comparison,
a number of distinct pages doesn't.  So the state that is kept has one row per user
and page (NULL pages are one): merging adds up equal rows, and a user's features are
sums over the user's pages.  After any sequence of merges they equal ``user_features``
over all merged clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.features import FEATURE_COLUMNS, TYPE_COUNTS

_COUNTS = ("total_events", *[name for name, _ in TYPE_COUNTS])
_KEY = ("user_id", "page_url")


def _largest(columns: Sequence[str]) -> list[Column]:
    return [F.max(c).alias(c) for c in columns]


def page_counts(clicks: DataFrame) -> DataFrame:
    """Counts, first and last time of every user and page.

    The grouping is keyed by page as well, so a user with a large share of all clicks
    is spread over many tasks.
    """
    return clicks.groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(F.col("event_type") == F.lit(v)).alias(n) for n, v in TYPE_COUNTS],
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def merge_page_counts(*parts: DataFrame, latest: Sequence[str] = ()) -> DataFrame:
    """Add up the rows of several results of :func:`page_counts`; of the columns ``latest``, the largest value stays."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    times = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    return rows.groupBy(*_KEY).agg(*[F.sum(c).alias(c) for c in _COUNTS], *times, *_largest(latest))


def features_from_pages(pages: DataFrame, latest: Sequence[str] = ()) -> DataFrame:
    """The eight features per user from one row per user and page, and the largest value of the columns ``latest``."""
    features = pages.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in _COUNTS],
        F.count("page_url").alias("unique_pages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *_largest(latest),
    )
    return features.select("user_id", *FEATURE_COLUMNS, *latest)

"""Trailing windows against plain counts of the same clicks."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from gatehouse.operators import trailing
from gatehouse.operators.features import COUNT_FEATURES
from gatehouse.operators.trailing import trailing_columns, trailing_features
from gatehouse.plans import features
from gatehouse.sources.schemas import CLICKSTREAM_RAW
from oracle import assert_same

TYPES = ("page_view", "click", "signup", "purchase")


def counted(rows, first, last, windows):
    """Count every window of every date directly."""
    found = {}
    for n in range((last - first).days + 1):
        end = datetime.combine(first + timedelta(days=n), datetime.min.time())
        for user in {r[1] for r in rows}:
            values = []
            for days in windows:
                mine = [r for r in rows if r[1] == user and r[4] and end - timedelta(days=days) <= r[4] < end]
                values += [len(mine), *[sum(r[2] == t for r in mine) for t in TYPES], len({r[3] for r in mine} - {None})]
            if values[list(windows).index(max(windows)) * 6]:
                found[end.date(), user] = tuple(values)
    return found


@pytest.mark.parametrize("windows", [(1, 3), (7, 2), (5,)])
def test_windows_match_plain_counts(spark, windows):
    # Made-up clicks: revisited pages, edges of days, a NULL user, pages, types and times.
    days = [0, 0, 1, 1, 3, 4, 4, 8, 9, 15, None]
    rows = defaultdict(list)
    for user in ("ann", "bo", None):
        for i, day in enumerate(days):
            at = None if day is None else datetime(2024, 1, 1) + timedelta(days=day + 2 * (user == "bo"), hours=23 * (i % 2))
            page = ["/a", "/b", None, "/a"][i % 4]
            rows[user].append((f"e{i}", user, [*TYPES, "Click", None][i % 6], page, at, datetime(2024, 2, 1), 0, i))
    rows = [r for some in rows.values() for r in some]
    clicks = spark.createDataFrame(rows, CLICKSTREAM_RAW).repartition(3)
    first, last = date(2024, 1, 2), date(2024, 1, 20)
    got = trailing_features(clicks, first, last, windows)
    assert got.columns == ["as_of_date", "user_id", *trailing_columns(windows)]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == counted(rows, first, last, windows)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, sample):
    root = str(data_dir / sample)
    assert_same(features.trailing_user_features(spark, root), features.TRAILING_USER_FEATURES_SQL, root)


def test_a_window_over_everything_equals_the_features_of_that_day(spark, data_dir):
    root = str(data_dir / "sf0.001")
    day = "2024-03-25"
    window = features.trailing_user_features(spark, root, day, day, windows=(5_000,))
    whole = features.features_as_of(spark, root, f"{day} 00:00:00").select("user_id", *COUNT_FEATURES)
    assert sorted(map(tuple, window.drop("as_of_date").collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_bad_ranges_are_refused(spark):
    none = spark.createDataFrame([], CLICKSTREAM_RAW)
    for first, last, windows in [(2, 1, (7,)), (1, 2, ()), (1, 2, (0, 3))]:
        with pytest.raises(ValueError):
            trailing_features(none, date(2024, 1, first), date(2024, 1, last), windows)
    assert trailing_features(none, date(2024, 1, 1), date(2024, 1, 3)).count() == 0


def test_more_events_make_more_partitions_not_larger_ones(spark, monkeypatch):
    # Made-up clicks: 300 of 30 users in ten days.
    rows = [(f"e{i}", f"u{i % 30}", TYPES[i % 4], f"/{i % 7}", datetime(2024, 1, 1 + i % 10), datetime(2024, 2, 1), 0, i) for i in range(300)]
    clicks = spark.createDataFrame(rows, CLICKSTREAM_RAW)
    few = trailing_features(clicks, date(2024, 1, 2), date(2024, 1, 20))
    monkeypatch.setattr(trailing, "PARTITION_EVENTS", 10)
    many = trailing_features(clicks, date(2024, 1, 2), date(2024, 1, 20))
    assert many.rdd.getNumPartitions() == 30 > few.rdd.getNumPartitions()
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few.collect()))

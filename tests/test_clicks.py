"""Delivery audits on made-up clicks: lateness buckets, offsets, redeliveries."""

import time
from datetime import datetime, timedelta

from gatehouse.operators import clicks as ops
from gatehouse.sources.schemas import CLICKSTREAM_RAW

R = datetime(2024, 3, 1, 12, 0)


def frame(spark, rows):
    """Made-up deliveries: (event_id, user, type, page, event time, received, partition, offset)."""
    return spark.createDataFrame(rows, CLICKSTREAM_RAW)


def test_lateness_bucket_edges(spark):
    lags = [timedelta(seconds=-1), timedelta(0), timedelta(minutes=1), timedelta(hours=1), timedelta(hours=24)]
    rows = [(f"e{i}", "u", "click", "/", R - lag, R, 0, i) for i, lag in enumerate(lags)]
    rows.append(("e9", "u", "click", "/", None, R, 0, 9))
    r = ops.lateness_by_receive_day(frame(spark, rows)).first()
    assert (r.rows, r.no_time, r.early, r.on_time, r.late_minutes, r.late_hours, r.late_days) == (6, 1, 1, 1, 1, 1, 1)
    assert r.max_late_seconds == 86400.0


def test_offsets_missing_and_repeated(spark):
    rows = [(f"e{o}", "u", "click", "/", R, R, 3, o) for o in (10, 11, 11, 14)]
    r = ops.offset_audit(frame(spark, rows)).first()
    assert (r.rows, r.distinct_offsets, r.min_offset, r.max_offset, r.missing_offsets, r.repeated_offsets) == (
        4, 3, 10, 14, 2, 1,
    )


def test_redeliveries_compare_fields_with_null_equal_null(spark):
    rows = [
        ("same", "u", "click", None, R, R, 0, 1),
        ("same", "u", "click", None, R, R + timedelta(minutes=5), 1, 7),
        ("differs", "u", "click", "/a", R, R, 0, 2),
        ("differs", "u", "click", None, R, R + timedelta(minutes=1), 0, 3),
        ("once", "u", "click", "/a", R, R, 0, 4),
        ("copy", "u", "click", "/a", R, R, 0, 5),
        ("copy", "u", "click", "/a", R, R, 0, 5),
    ]
    got = {r.event_id: (r.deliveries, r.positions, r.conflicting) for r in ops.redeliveries(frame(spark, rows)).collect()}
    assert got == {"same": (2, 2, False), "differs": (2, 2, True), "copy": (2, 1, False)}


def test_url_shapes_take_time_in_proportion_to_the_length(spark):
    # Made-up URLs; the last one is far longer than real ones.
    urls = ["/", "/a/", "//", "https://x.test/", "https://x.test/a/", "/a/?q=/", "/a\n/", "/" + "a" * 400_000]
    clicks = frame(spark, [(f"e{i}", "u", "click", url, R, R, 0, i) for i, url in enumerate(urls)])
    started = time.monotonic()
    r = ops.page_url_quality_daily(clicks).first()
    assert (r.rows, r.trailing_slash, r.long_url) == (8, 4, 1)
    assert time.monotonic() - started < 20

"""Sessions: the bucketed job equals a plain sequential sessioniser."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import sessions
from gatehouse.sources.schemas import CLICKSTREAM_RAW
from gatehouse.sources.tables import read_raw

T0 = datetime(2024, 2, 1, 23, 0)


def brute_force(rows, gap=timedelta(minutes=30)):
    """Sequential reference: rows are (event_id, user, type, page, ts, received, partition, offset)."""
    first = {}
    loose = []
    for r in rows:
        if r[1] is None or r[4] is None:
            continue
        if r[0] is None:
            loose.append(r)
            continue
        key = (r[5], r[6], r[7])
        if r[0] not in first or key < (first[r[0]][5], first[r[0]][6], first[r[0]][7]):
            first[r[0]] = r
    events = list(first.values()) + loose
    out = []
    for user in {e[1] for e in events}:
        mine = sorted((e for e in events if e[1] == user), key=lambda e: e[4])
        current = []
        for e in mine:
            if current and e[4] - current[-1][4] > gap:
                out.append(current)
                current = []
            current.append(e)
        out.append(current)
    return sorted(
        (
            s[0][1],
            s[0][4],
            s[-1][4],
            sum(1 for e in s if e[0] is not None),
            len({e[3] for e in s if e[3] is not None}),
            any(e[2] == "purchase" for e in s),
        )
        for s in out
    )


def made_up_rows():
    """Click rows made up for the test, with redeliveries, missing values and gap edges."""
    minutes = [0, 10, 40, 70, 100, 131, 161, 200, 230, 260, 290, 320, 360, 2000, 2030]
    rows = []
    for i, m in enumerate(minutes):
        ts = T0 + timedelta(minutes=m)
        rows.append((f"e{i}", "u1", "purchase" if i == 5 else "click", f"/p{i % 3}", ts, ts, 0, i))
    rows.append(("e3", "u1", "click", "/late", T0 + timedelta(minutes=5000), T0 + timedelta(days=9), 1, 99))
    rows.append((None, "u1", "click", None, T0 + timedelta(minutes=2040), T0, 2, 1))
    rows.append(("e50", "u2", "click", None, T0, T0, 2, 2))
    rows.append(("e51", None, "click", "/x", T0, T0, 2, 3))
    rows.append(("e52", "u2", "click", "/x", None, T0, 2, 4))
    # exactly thirty minutes apart stays one session
    rows.append(("e53", "u3", "click", "/a", T0, T0, 3, 1))
    rows.append(("e54", "u3", "click", "/b", T0 + timedelta(minutes=30), T0, 3, 2))
    return rows


@pytest.mark.parametrize("bucket_seconds", [60, 600, 3600, 86400])
def test_matches_brute_force_for_any_bucket(spark, bucket_seconds):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, CLICKSTREAM_RAW)
    got = sorted(map(tuple, sessions.user_sessions(df, bucket_seconds=bucket_seconds).collect()))
    assert got == brute_force(rows)


def test_matches_brute_force_on_sample(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.001"), "clickstream_raw")
    rows = [tuple(r) for r in df.collect()]
    got = sorted(map(tuple, sessions.user_sessions(df, bucket_seconds=900).collect()))
    assert got == brute_force(rows)


def test_session_features_summarise_sessions(spark):
    df = spark.createDataFrame(made_up_rows(), CLICKSTREAM_RAW)
    feats = {r.user_id: r for r in sessions.session_features(sessions.user_sessions(df)).collect()}
    assert feats["u3"].sessions == 1 and feats["u3"].max_session_seconds == 1800.0
    assert feats["u1"].purchase_sessions == 1
    assert sessions.session_features(sessions.user_sessions(df)).filter(F.col("user_id").isNull()).count() == 0


def test_pieces_join_across_any_split(spark, data_dir):
    clicks = read_raw(spark, str(data_dir / "sf0.001"), "clickstream_raw").filter("event_id IS NOT NULL")
    clicks = clicks.dropDuplicates(["event_id"]).cache()
    columns = ["user_id", "session_start", "session_end", "events"]
    parts = [sessions.user_sessions(clicks.filter(F.pmod(F.xxhash64("event_id"), F.lit(3)) == k)) for k in range(3)]
    joined = sessions.join_session_pieces(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    whole = sessions.user_sessions(clicks)
    assert set(map(tuple, joined.select(*columns).collect())) == set(map(tuple, whole.select(*columns).collect()))

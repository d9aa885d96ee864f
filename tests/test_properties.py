"""Property tests: the distributed forms agree with plain Python on generated rows."""

import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.functions import url_path
from gatehouse.operators import sessions
from gatehouse.sources.schemas import CLICKSTREAM_RAW
from test_sessions import brute_force

T0 = datetime(2024, 2, 1)


def python_url_path(url):
    if url is None:
        return None
    url = re.sub(r"^https?://[^/]*", "", url)
    url = url.split("?", 1)[0].lower()
    if len(url) > 1 and url.endswith("/"):
        url = url[:-1]
    return url


url_text = st.one_of(
    st.none(),
    st.builds(
        lambda scheme, host, path, query, slash: f"{scheme}{host}{path}{slash}{query}",
        st.sampled_from(["", "http://", "https://", "HTTP://"]),
        st.sampled_from(["", "shop.test", "h.example:8080"]),
        st.text(alphabet="/abcXYZé?=&-_.", max_size=12),
        st.sampled_from(["", "?x=1", "?utm=a/b", "?"]),
        st.sampled_from(["", "/", "//"]),
    ),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(urls=st.lists(url_text, min_size=1, max_size=30))
def test_url_path_matches_python(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "page_url string")
    got = [r.path for r in df.select(url_path("page_url").alias("path")).collect()]
    assert got == [python_url_path(u) for u in urls]


# made-up click events: (user, minutes after T0, event id number, delivery delay minutes)
event = st.tuples(
    st.sampled_from(["u1", "u2", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=600)),
    st.integers(min_value=0, max_value=40),
    st.integers(min_value=0, max_value=3),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(event, min_size=1, max_size=40), bucket=st.sampled_from([300, 1800, 3600, 86400]))
def test_sessions_match_sequential_walk(spark, events, bucket):
    rows = []
    for i, (user, minute, eid, delay) in enumerate(events):
        ts = None if minute is None else T0 + timedelta(minutes=minute)
        received = T0 + timedelta(minutes=(minute or 0) + delay)
        event_id = None if eid == 0 else f"e{eid}"
        rows.append((event_id, user, "purchase" if eid % 5 == 0 else "click", f"/p{eid % 4}", ts, received, i % 3, i))
    df = spark.createDataFrame(rows, CLICKSTREAM_RAW)
    got = sorted(map(tuple, sessions.user_sessions(df, bucket_seconds=bucket).collect()))
    assert got == brute_force(rows)
    assert sessions.user_sessions(df).filter(F.col("events") < 0).count() == 0


def python_reason(event_id, user_id, event_ts, received):
    if event_id is None or event_id == "":
        return "missing_event_id"
    if user_id is None:
        return "missing_user"
    if event_ts is None:
        return "missing_time"
    if event_ts - received > timedelta(hours=1):
        return "future_time"
    return None


click_row = st.tuples(
    st.sampled_from([None, "", "e1", "e2"]),
    st.sampled_from([None, "u1"]),
    st.one_of(st.none(), st.integers(min_value=-5000, max_value=5000)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(click_row, min_size=1, max_size=30))
def test_quarantine_reason_matches_python(spark, rows):
    from gatehouse.operators.clicks import with_quarantine_reason

    received = T0 + timedelta(days=1)
    data = [
        (eid, uid, "click", "/", None if m is None else received + timedelta(minutes=m / 60), received, 0, i)
        for i, (eid, uid, m) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, CLICKSTREAM_RAW)
    got = [r.reason for r in with_quarantine_reason(df).orderBy("stream_offset").collect()]
    assert got == [python_reason(r[0], r[1], r[4], r[5]) for r in data]


def python_event_time(text):
    """Reference parser: ISO-8601 with a zone, or whole epoch milliseconds."""
    from datetime import timezone

    if text is None:
        return None
    if re.fullmatch(r"-?\d{1,15}", text):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(text))
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})", text):
        try:
            parsed = datetime.fromisoformat(text.replace("Z", "+00:00"))
        except ValueError:
            return None  # shaped like a time but not a real one, such as month 13
        return parsed.astimezone(timezone.utc).replace(tzinfo=None)
    return None


time_text = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=4_000_000_000_000).map(str),
    st.builds(
        lambda dt, frac, zone: dt.strftime("%Y-%m-%dT%H:%M:%S") + frac + zone,
        st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2090, 1, 1)),
        st.sampled_from(["", ".5", ".123", ".123456"]),
        st.sampled_from(["Z", "+00:00", "+02:00", "-05:30", ""]),
    ),
    st.sampled_from(["", "not a time", "2024-03-25 00:00:00Z", "2024-13-01T00:00:00Z"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(time_text, min_size=1, max_size=30))
def test_event_time_parser_matches_python(spark, texts):
    from gatehouse.functions import event_time_from_text

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.ts for r in df.select("i", event_time_from_text("t").alias("ts")).orderBy("i").collect()]
    assert got == [python_event_time(t) for t in texts]

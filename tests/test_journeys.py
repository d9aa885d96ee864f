"""Funnel, retention, landing gaps, cleaning and identity groups on made-up records."""

from datetime import date, datetime, timezone

from gatehouse.operators import identity, journeys, quality, records
from gatehouse.plans import customers
from gatehouse.sources.schemas import CUSTOMERS_RAW


def at(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def test_funnel_steps_must_follow_each_other(spark):
    rows = [
        ("a", "page_view", at(1)), ("a", "click", at(1)), ("a", "signup", at(9)), ("a", "purchase", at(10)),
        ("b", "click", at(1)), ("b", "page_view", at(2)), ("b", "purchase", at(3)),
        ("c", "page_view", at(8)), ("c", "click", at(9)), ("c", "purchase", at(9, 1)), ("c", "signup", at(9, 2)),
        ("d", "click", at(1)),
    ]
    clicks = spark.createDataFrame(rows * 2, "user_id string, event_type string, event_timestamp timestamp")
    got = {tuple(r) for r in journeys.conversion_funnel(clicks).collect()}
    assert got == {(date(2024, 1, 1), 2, 1, 1, 1), (date(2024, 1, 8), 1, 1, 1, 0)}


def test_retention_lists_weeks_without_activity(spark):
    rows = [("a", at(1)), ("a", at(16)), ("b", at(7, 23)), ("c", at(15))]
    clicks = spark.createDataFrame(rows * 2, "user_id string, event_timestamp timestamp")
    got = {tuple(r) for r in journeys.weekly_retention(clicks).collect()}
    first = date(2024, 1, 1)
    assert got == {(first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 1, 0.5), (date(2024, 1, 15), 0, 1, 1, 1.0)}


def test_gaps_lie_between_hours_with_rows(spark):
    rows = [("crm", at(1, 1)), ("crm", at(1, 2)), ("crm", at(1, 5)), ("crm", at(1, 7)), ("web", at(1, 1))]
    got = quality.missing_hours(spark.createDataFrame(rows, "source string, landed_at timestamp")).collect()
    assert sorted((r.source, r.gap_start.hour, r.gap_end.hour, r.missing_hours) for r in got) == [("crm", 3, 5, 2), ("crm", 6, 7, 1)]


def test_cleaning_twice_changes_nothing(spark):
    rows = [
        (" c1\n", "Ann ", " A@X.org", "Active", None, "crm", at(1)),
        ("c1", "Ann", "a@x.org\t", " active", None, "crm", at(1)),
        ("c1", "ann", "", None, None, "crm", at(1)),
        (" \t", "Bo", "b@x.org", None, None, "crm", at(1)),
    ]
    once = records.cleaned(spark.createDataFrame(rows, CUSTOMERS_RAW))
    assert {r[:4] for r in once.collect()} == {("c1", "Ann", "a@x.org", "active"), ("c1", "ann", None, None)}
    assert sorted(records.cleaned(once).collect(), key=str) == sorted(once.collect(), key=str)


def test_shared_emails_chain_customers(spark):
    rows = [("c3", "x@a"), ("c2", " X@A "), ("c2", "y@a"), ("c1", "y@a"), ("c4", ""), ("c5", " "), ("c6", None), ("c7", "z@a"), (None, "z@a")]
    got = {tuple(r) for r in identity.identity_groups(spark.createDataFrame(rows * 2, "customer_id string, email string")).collect()}
    assert got == {
        ("c1", "c1", 3, 2), ("c2", "c1", 3, 2), ("c3", "c1", 3, 2),
        ("c4", "c4", 1, 0), ("c5", "c5", 1, 0), ("c6", "c6", 1, 0), ("c7", "c7", 1, 1),
    }


def test_identity_groups_match_a_plain_search(spark, data_dir):
    root = str(data_dir / "sf0.001")
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in customers._all_sources(spark, root).collect():
        if r.customer_id is not None:
            find((1, r.customer_id))
            email = (r.email or "").strip(" \t\r\n").lower()
            if email:
                parent[find((1, r.customer_id))] = find((2, email))
    groups: dict = {}
    for kind, name in list(parent):
        groups.setdefault(find((kind, name)), ([], []))[kind - 1].append(name)
    want = {(c, min(ids), len(ids), len(emails)) for ids, emails in groups.values() for c in ids}
    assert {tuple(r) for r in customers.customer_identity_groups(spark, root).collect()} == want

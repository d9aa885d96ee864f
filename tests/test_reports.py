"""Reports over a few made-up rows, with answers worked out by hand."""

from datetime import date, datetime, timedelta

import pytest

from gatehouse.plans import clicks, customers, features
from gatehouse.sources.schemas import CLICKSTREAM_RAW, CUSTOMERS_RAW

T0 = datetime(2024, 1, 1, 23, 30)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    records = [
        ("c1", "Ann", "ann@x.test", "active", T0, "crm", T0),
        ("c1", "Ann", "ann@x.test", "active", T0, "crm", T0),
        ("c2", None, None, "active", None, "crm", T0 + HOUR),
        ("c3", "Cy", "", "Active", T0, "billing", T0 + HOUR),
        (None, "Di", "di@x.test", None, T0, "billing", T0 + 2 * HOUR),
    ]
    events = [
        ("e1", "ann", "page_view", "/Pricing/", T0),
        ("e1", "ann", "page_view", "/Pricing/", T0),
        ("e2", "ann", "purchase", "https://h.test/a?b=1", T0 + HOUR),
        ("e3", "bo", " Purchase", "/é", T0 + HOUR),
        ("e4", "bo", None, None, None),
        ("e5", None, "click", "/" + "x" * 250, T0),
    ]
    landed = [(*e, T0 + 2 * HOUR, 0, i) for i, e in enumerate(events)]
    spark.createDataFrame(records, CUSTOMERS_RAW).write.parquet(f"{folder}/customers_raw.parquet")
    spark.createDataFrame(landed, CLICKSTREAM_RAW).write.parquet(f"{folder}/clickstream_raw.parquet")
    return str(folder)


def rows(df):
    return {tuple(r) for r in df.collect()}


DAY1, DAY2 = date(2024, 1, 1), date(2024, 1, 2)


def test_source_freshness(spark, root):
    assert rows(customers.source_freshness(spark, root, as_of="2024-01-02 01:30:00")) == {
        ("crm", 2, 3, T0, T0 + HOUR, 1.0), ("billing", 2, 2, T0 + HOUR, T0 + 2 * HOUR, 0.0),
    }


def test_null_rates_by_column_hourly(spark, root):
    found = {r[:2]: r[2:] for r in rows(customers.null_rates_by_column_hourly(spark, root))}
    hours = [datetime(2024, 1, 1, 23), datetime(2024, 1, 2), datetime(2024, 1, 2, 1)]
    assert len(found) == 3 * 7
    assert found[hours[0], "email"] == (2, 0, 0.0)
    assert found[hours[1], "email"] == found[hours[1], "name"] == found[hours[1], "created_at"] == (2, 1, 0.5)
    assert found[hours[2], "customer_id"] == found[hours[2], "status"] == (1, 1, 1.0)


def test_customer_contact_flags(spark, root):
    found = sorted(map(tuple, customers.customer_contact_flags(spark, root).collect()), key=repr)
    assert found == sorted([
        ("c1", True, False, "ann@x.test"), ("c1", True, False, "ann@x.test"), ("c2", True, True, None),
        ("c3", False, False, None), (None, False, False, None),
    ], key=repr)


def test_daily_event_counts(spark, root):
    assert rows(clicks.daily_event_counts(spark, root)) == {
        (DAY1, "page_view", 2, 1), (DAY1, "click", 1, 0), (DAY2, "purchase", 1, 1), (DAY2, " Purchase", 1, 1), (None, None, 1, 1),
    }


def test_daily_active_users(spark, root):
    assert rows(clicks.daily_active_users(spark, root)) == {(DAY1, 1, 3, 0), (DAY2, 2, 2, 1)}


def test_top_users_by_events(spark, root):
    assert [tuple(r) for r in clicks.top_users_by_events(spark, root, k=1).collect()] == [(1, "ann", 3, 0.5)]
    assert rows(clicks.top_users_by_events(spark, root)) == {(1, "ann", 3, 0.5), (2, "bo", 2, 2 / 6)}


def test_event_type_value_audit(spark, root):
    assert rows(clicks.event_type_value_audit(spark, root)) == {
        ("page_view", 2, 1, "page_view", "page_views", True), ("purchase", 1, 1, "purchase", "purchases", True),
        (" Purchase", 1, 1, "purchase", None, True), ("click", 1, 0, "click", "clicks", True), (None, 1, 1, None, None, False),
    }


def test_page_url_quality_daily(spark, root):
    # rows, NULL, absolute, query, trailing slash, upper case, long, not ASCII
    assert rows(clicks.page_url_quality_daily(spark, root)) == {(DAY2, 6, 1, 1, 1, 2, 2, 1, 1)}


def test_feature_drift_report(spark, root):
    # Before midnight: ann with 2 events and the NULL user with 1.  Later ann has 3, and bo comes with 1.
    found = {r[0]: r[1:] for r in rows(features.feature_drift_report(spark, root, "2024-01-02", "2024-01-03"))}
    assert found["total_events"] == (2, 3, 1.5, 5 / 3, 1, 1, pytest.approx(1 / 9))
    assert found["purchases"] == (2, 3, 0.0, 1 / 3, 0, 0, None)
    assert found["unique_pages"] == (2, 3, 1.0, 4 / 3, 1, 1, pytest.approx(1 / 3))

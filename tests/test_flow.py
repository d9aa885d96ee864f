"""Page flow and serving skew on made-up clicks with answers worked out by hand."""

from datetime import date, datetime, timedelta

from gatehouse.operators.flow import page_flow
from gatehouse.operators.serving import serving_skew
from gatehouse.sources.schemas import CLICKSTREAM_RAW

T0 = datetime(2024, 1, 1, 10, 50)


def click(spark_id, user, kind, url, minutes, late=timedelta(0)):
    at = T0 + timedelta(minutes=minutes)
    return (f"e{spark_id}", user, kind, url, at, at + late, 0, spark_id)


def test_moves_across_hours_and_sessions(spark):
    rows = [
        click(1, "ann", "page_view", "/", 0),
        click(2, "ann", "page_view", "https://h.test/Pricing/?x=1", 5),
        click(3, "ann", "click", "/ignored", 6),
        click(4, "ann", "page_view", "/pricing", 20),  # the next hour of the same session
        click(5, "ann", "page_view", "/", 51),  # 31 minutes later: a new session
        click(6, "bo", "page_view", "/", 0),
        click(7, "bo", "page_view", None, 1),
        click(8, "cy", "click", "/", 0),  # a session without views makes no move
    ]
    rows.append((*rows[1][:5], rows[1][5] + timedelta(minutes=9), 0, 99))  # delivered twice
    found = page_flow(spark.createDataFrame(rows, CLICKSTREAM_RAW).repartition(3))
    assert {tuple(r) for r in found.collect()} == {
        (None, "/", 3, 2), ("/", "/pricing", 1, 1), ("/pricing", "/pricing", 1, 1), ("/pricing", None, 1, 1), ("/", None, 2, 2),
    }


def test_late_clicks_change_features_until_they_arrive(spark):
    day = timedelta(days=1)
    rows = [
        click(1, "ann", "page_view", "/a", 0),
        click(2, "ann", "click", "/a", 5, late=2 * day),  # missing from the runs of the 2nd and 3rd
        click(3, "bo", "click", "/b", 0, late=day),  # unknown to the run of the 2nd
    ]
    found = serving_skew(spark.createDataFrame(rows, CLICKSTREAM_RAW), date(2024, 1, 1), date(2024, 1, 4)).collect()
    got = {(r.run_date.day, r.feature): tuple(r)[2:] for r in found}
    assert len(got) == 4 * 8
    assert got[1, "clicks"] == (0, 0, 0, None)
    assert got[2, "total_events"] == got[2, "clicks"] == got[2, "last_seen"] == (1, 1, 1, 1.0)
    assert got[2, "page_views"] == got[2, "unique_pages"] == got[2, "first_seen"] == (1, 1, 0, 0.0)
    assert got[3, "clicks"] == (2, 0, 1, 0.5)
    assert got[4, "clicks"] == (2, 0, 0, 0.0)

"""Per-user features: edge cases, laws, and the multi-cutoff and incremental forms."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from gatehouse.operators import features as feat
from gatehouse.operators.incremental import features_from_pages, merge_page_counts, page_counts
from gatehouse.plans.features import build_feature_table
from gatehouse.sources.schemas import CLICKSTREAM_RAW
from gatehouse.sources.tables import Warehouse, read_raw

T0 = datetime(2024, 3, 1, 12, 0)


def clicks(spark, rows):
    """Click rows made up for the test from (user, type, page, time)."""
    full = []
    for i, (user, etype, page, ts) in enumerate(rows):
        full.append((f"evt_{i}", user, etype, page, ts, ts or T0, i % 3, i))
    return spark.createDataFrame(full, CLICKSTREAM_RAW)


def test_odd_values_count_only_in_total(spark):
    df = clicks(
        spark,
        [
            ("u1", "page_view", "/a", T0),
            ("u1", "Click", "/a", T0),
            ("u1", " purchase", None, T0),
            ("u1", None, "/b", None),
            ("u1", "error", "/A", T0 + timedelta(hours=1)),
            (None, "click", None, None),
            (None, "click", None, None),
        ],
    )
    rows = {r.user_id: r for r in feat.user_features(df).collect()}
    u1 = rows["u1"]
    assert (u1.total_events, u1.page_views, u1.clicks, u1.signups, u1.purchases) == (5, 1, 0, 0, 0)
    assert u1.unique_pages == 3
    assert u1.first_seen == T0 and u1.last_seen == T0 + timedelta(hours=1)
    null_user = rows[None]
    assert (null_user.total_events, null_user.clicks, null_user.unique_pages) == (2, 2, 0)
    assert null_user.first_seen is None and null_user.last_seen is None


def test_no_events_gives_empty_table_with_nine_columns(spark):
    out = feat.user_features(spark.createDataFrame([], CLICKSTREAM_RAW))
    assert out.count() == 0 and len(out.columns) == 9


def test_laws_on_sample(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    out = feat.user_features(df)
    assert out.agg(F.sum("total_events")).first()[0] == df.count()
    assert out.filter(F.col("first_seen") > F.col("last_seen")).count() == 0
    reshuffled = feat.user_features(df.repartition(13, "event_id"))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, reshuffled.collect()), key=repr)


def test_rows_at_or_after_cutoff_never_change_features(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    cutoff = "2024-03-18 00:00:00"
    base = feat.features_as_of(df, cutoff)
    later = df.filter(F.col("event_timestamp") >= F.lit(datetime(2024, 3, 18))).withColumn(
        "user_id", F.lit("user_new")
    )
    grown = feat.features_as_of(df.unionByName(later), cutoff)
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, grown.collect()), key=repr)


def test_features_at_dates_equal_one_cutoff_at_a_time(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.001"), "clickstream_raw")
    dates = feat.date_range("2024-02-01", "2024-02-06")
    together = feat.features_at_dates(df, dates)
    for d in (dates[0], dates[3], dates[-1]):
        one = feat.features_as_of(df, d).select(F.lit(d).alias("as_of_date"), "*")
        got = together.filter(F.col("as_of_date") == F.lit(d))
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, one.collect()), key=repr)


def test_merging_parts_equals_rebuild(spark, data_dir):
    df = read_raw(spark, str(data_dir / "odd"), "clickstream_raw")
    parts = [page_counts(part) for part in df.randomSplit([0.3, 0.3, 0.4], seed=7)]
    merged = features_from_pages(merge_page_counts(merge_page_counts(*parts[:2]), parts[2]))
    rebuilt = feat.user_features(df)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, rebuilt.collect()), key=repr)


def test_rows_that_a_build_loses_show_in_its_report(spark, data_dir, workdir):
    df = read_raw(spark, str(data_dir / "sf0.001"), "clickstream_raw")
    wh = Warehouse(spark, workdir)
    table, report = build_feature_table(df, wh)
    assert report.input_rows == df.count() == table.agg(F.sum("total_events")).first()[0]
    # A build that forgets the clicks without a user.
    table, report = build_feature_table(df, wh, build=lambda clicks: feat.user_features(clicks.filter("user_id IS NOT NULL")))
    assert report.input_rows == df.count() > table.agg(F.sum("total_events")).first()[0]


def test_completeness_of_full_rebuild_is_ready(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    row = feat.feature_completeness(df, feat.user_features(df)).first()
    assert (row.missing_users, row.extra_users, row.stale_users, row.ready) == (0, 0, 0, True)


def test_one_pass_completeness_equals_the_general_check(spark, data_dir):
    for sample in ("sf0.01", "odd"):
        df = read_raw(spark, str(data_dir / sample), "clickstream_raw")
        for cutoff in ("2024-02-01", "2024-03-18", "2030-01-01"):
            general = feat.feature_completeness(df, feat.features_as_of(df, cutoff)).first()
            one_pass = feat.completeness_at_cutoff(df, cutoff).first()
            assert tuple(general) == tuple(one_pass)


def test_url_variants_share_one_path(spark):
    from gatehouse.operators.clicks import page_popularity

    # made-up page views of one page written four ways, plus the site root
    df = clicks(
        spark,
        [
            ("u1", "page_view", "/Pricing/", T0),
            ("u2", "page_view", "/pricing?x=1", T0),
            ("u3", "click", "https://h.test/pricing", T0),
            ("u1", "page_view", "http://h.test/pricing/?utm=a", T0),
            ("u1", "page_view", "/", T0),
            ("u1", "page_view", None, T0),
        ],
    )
    rows = {r.path: (r.views, r.events, r.users) for r in page_popularity(df).collect()}
    assert rows == {"/pricing": (3, 4, 3), "/": (1, 1, 1)}

"""Estimates stay within their stated error bounds against exact answers."""

from pyspark.sql import functions as F

from gatehouse.operators import approx
from gatehouse.sources.tables import read_raw


def test_top_pages_take_one_scan_and_no_python(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.001"), "clickstream_raw")
    plan = approx.frequent_values(df, "page_url")._jdf.queryExecution().toString().split("Physical Plan")[1]
    assert plan.count("FileScan") == 1 and "Python" not in plan and "Pandas" not in plan


def test_distinct_estimates_within_five_percent(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    est = approx.approx_pages_per_user(df).alias("e")
    exact = df.groupBy("user_id").agg(F.count_distinct("page_url").alias("x")).alias("x")
    joined = est.join(exact, est["user_id"].eqNullSafe(exact["user_id"]))
    bad = joined.filter(F.abs(F.col("approx_pages") - F.col("x")) > 0.05 * F.col("x")).count()
    assert bad == 0


def test_frequent_values_bounds(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw").repartition(7)
    n = df.filter(F.col("page_url").isNotNull()).count()
    exact = {r.page_url: r.c for r in df.groupBy("page_url").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = approx.frequent_values(df, "page_url", k=10).collect()
    assert len(top) <= 10
    names = {r.page_url for r in top}
    for url, c in exact.items():
        if url is not None and c >= 0.05 * n:
            assert url in names
    for r in top:
        assert exact[r.page_url] >= 0.005 * n
        assert abs(r.approx_count - exact[r.page_url]) <= 0.005 * n
    counts = [r.approx_count for r in top]
    assert counts == sorted(counts, reverse=True)


def test_quantiles_rank_error(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    per_user = [r.c for r in df.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()]
    u = len(per_user)
    for r in approx.events_per_user_quantiles(df).collect():
        assert r.users == u
        # Counts tie heavily, so the estimate's rank is a range: the users
        # strictly below it and the users at or below it must bracket p*U
        # within the allowed rank error.
        below = sum(1 for c in per_user if c < r.value)
        at_most = sum(1 for c in per_user if c <= r.value)
        assert below - 0.01 * u <= r.p * u <= at_most + 0.01 * u


def test_daily_user_estimates_within_five_percent(spark, data_dir):
    for sample in ("sf0.01", "sf0.1"):
        df = read_raw(spark, str(data_dir / sample), "clickstream_raw")
        est = approx.approx_daily_users(df).alias("e")
        exact = (
            df.filter(F.col("event_timestamp").isNotNull())
            .groupBy(F.to_date(F.col("event_timestamp")).alias("event_date"))
            .agg(F.count_distinct("user_id").alias("x"), F.count(F.lit(1)).alias("n"))
        )
        joined = est.join(exact, "event_date")
        assert joined.count() == exact.count()
        assert joined.filter(F.col("events") != F.col("n")).count() == 0
        assert joined.filter(F.abs(F.col("approx_users") - F.col("x")) > 0.05 * F.col("x")).count() == 0

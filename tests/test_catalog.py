"""SQL access: raw tables as views and versioned tables behind a re-pointed view."""

from pyspark.sql import functions as F

from gatehouse.sources.catalog import publish_view, run_sql
from gatehouse.sources.tables import Warehouse, read_raw


def test_raw_tables_answer_sql(spark, data_dir):
    root = str(data_dir / "sf0.01")
    n = run_sql(spark, root, "SELECT count(*) AS n FROM customers_raw WHERE email IS NULL").first().n
    assert n == read_raw(spark, root, "customers_raw").filter(F.col("email").isNull()).count()


def test_view_follows_the_published_version(spark, data_dir, workdir):
    root = str(data_dir / "sf0.01")
    table = Warehouse(spark, workdir).table("customers")
    raw = read_raw(spark, root, "customers_raw")
    table.commit(raw)
    name = publish_view(spark, table, "customers_published", database="gatehouse_test")
    assert spark.table(name).count() == raw.count()
    table.commit(raw.filter(F.col("status") == "active"))
    publish_view(spark, table, "customers_published", database="gatehouse_test")
    assert spark.table(name).count() == raw.filter(F.col("status") == "active").count()


def test_recommended_settings_scale_with_input():
    from gatehouse.session import recommended_settings

    small = recommended_settings(10 * 1024**2, total_cores=8)
    large = recommended_settings(100 * 1024**4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_applied_settings_keep_results(spark, data_dir):
    from gatehouse.operators import features as feat
    from gatehouse.session import apply_settings, recommended_settings

    df = read_raw(spark, str(data_dir / "sf0.001"), "clickstream_raw")
    before = sorted(map(tuple, feat.user_features(df).collect()), key=repr)
    previous = {k: spark.conf.get(k, None) for k in recommended_settings(1, 4)}
    try:
        apply_settings(spark, recommended_settings(10 * 1024**3, total_cores=4))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        after = sorted(map(tuple, feat.user_features(df).collect()), key=repr)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert before == after


def test_features_are_built_and_saved_by_name(spark, data_dir):
    from gatehouse.plans.features import catalog_feature_run

    root = str(data_dir / "sf0.01")
    clicks = read_raw(spark, root, "clickstream_raw")
    want = {
        ("customers_raw", read_raw(spark, root, "customers_raw").count(), 7),
        ("clickstream_raw", clicks.count(), 8),
        ("clickstream_features", clicks.select("user_id").distinct().count(), 9),
    }
    for _ in range(2):
        assert {tuple(r) for r in catalog_feature_run(spark, root, namespace="named_features").collect()} == want
    total = spark.sql("SELECT sum(total_events) AS n FROM named_features.clickstream_features").first().n
    assert total == clicks.count()

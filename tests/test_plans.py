"""Physical plans: pruned scans, pushed filters, JVM-only expressions, skew-safe shapes."""

from gatehouse.operators import clicks, features, records, sessions
from gatehouse.sources.tables import read_raw


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_prune_columns_and_stay_in_jvm(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    plan = plan_of(features.user_features(df))
    assert "event_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan and "BatchEval" not in plan


def test_cutoff_is_pushed_into_the_scan(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    plan = plan_of(features.features_as_of(df, "2024-03-18"))
    assert "PushedFilters: [IsNotNull(event_timestamp), LessThan(event_timestamp" in plan


def test_latest_record_and_first_delivery_aggregate_map_side(spark, data_dir):
    cust = read_raw(spark, str(data_dir / "sf0.01"), "customers_raw")
    clk = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    for df in (records.current_state(cust), clicks.first_deliveries(clk)):
        plan = plan_of(df)
        assert "partial_max" in plan or "partial_min" in plan
        assert "Window" not in plan


def test_sessions_never_window_a_whole_user(spark, data_dir):
    clk = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    plan = sessions.user_sessions(clk)._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line and "lag(" in line:
            assert "_bucket" in line


def test_per_column_summaries_are_one_scan(spark, data_dir):
    from gatehouse.operators import profile, quality

    cust = read_raw(spark, str(data_dir / "sf0.01"), "customers_raw")
    checks = [quality.min_rows(), quality.max_null_rate("email")]
    for df in (profile.table_summary(cust), profile.null_rates_by_window(cust), quality.check_results(cust, checks)):
        plan = plan_of(df)
        assert plan.count("FileScan") == 1
        assert "Python" not in plan


def test_churn_set_reads_only_rows_before_the_horizon(spark, data_dir):
    from gatehouse.operators import churn

    clk = read_raw(spark, str(data_dir / "sf0.01"), "clickstream_raw")
    plan = plan_of(churn.churn_training_set(clk, "2024-03-18"))
    assert plan.count("FileScan") == 1
    assert "LessThan(event_timestamp" in plan

"""Churn: labels, a deterministic split, and a model that learns a planted signal."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import churn
from gatehouse.operators.features import features_as_of
from gatehouse.plans import churn as jobs
from gatehouse.plans.clicks import unified_click_events
from gatehouse.sources.schemas import CLICKSTREAM_RAW
from gatehouse.sources.tables import read_raw

CUTOFF = datetime(2024, 3, 18)


def test_label_and_recency(spark):
    # made-up clicks around the cutoff
    rows = [
        ("e1", "buyer", "click", "/a", CUTOFF - timedelta(days=2, hours=1), CUTOFF, 0, 1),
        ("e2", "buyer", "purchase", "/c", CUTOFF + timedelta(days=1), CUTOFF, 0, 2),
        ("e3", "idle", "click", "/a", CUTOFF - timedelta(minutes=1), CUTOFF, 0, 3),
        ("e4", "idle", "purchase", "/c", CUTOFF + timedelta(days=3), CUTOFF, 0, 4),  # outside horizon
        ("e5", None, "purchase", "/c", CUTOFF - timedelta(hours=1), CUTOFF, 0, 5),
        ("e6", None, "purchase", "/c", CUTOFF + timedelta(hours=1), CUTOFF, 0, 6),
        ("e7", "late", "purchase", "/c", CUTOFF + timedelta(hours=1), CUTOFF, 0, 7),  # no row before cutoff
    ]
    out = {r.user_id: r for r in churn.churn_training_set(spark.createDataFrame(rows, CLICKSTREAM_RAW), CUTOFF).collect()}
    assert set(out) == {"buyer", "idle", None}
    assert out["buyer"].churned == 0 and out["buyer"].recency_days == 3
    assert out["idle"].churned == 1 and out["idle"].recency_days == 1
    assert out[None].churned == 1 and out[None].purchases == 1


def test_split_is_fixed_and_about_a_fifth(spark, data_dir):
    df = read_raw(spark, str(data_dir / "sf0.1"), "clickstream_raw").select("user_id").distinct()
    flags = df.withColumn("t", churn.holdout_flag())
    share = flags.filter("t").count() / flags.count()
    assert 0.12 < share < 0.28
    assert flags.filter(F.col("user_id").isNull() & F.col("t")).count() == 0
    again = df.withColumn("t", churn.holdout_flag())
    assert sorted(map(tuple, flags.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_model_learns_planted_signal(spark):
    # made-up training rows: churners are inactive for a long time and buy little
    rows = []
    for i in range(600):
        churned = i % 2
        recency = 20 + i % 15 if churned else i % 3
        rows.append(
            (f"user_{i:05d}", 5 + i % 7, 3, 1, 0, 0 if churned else 2, 4, None, None, recency, churned)
        )
    schema = (
        "user_id string, total_events bigint, page_views bigint, clicks bigint, signups bigint, "
        "purchases bigint, unique_pages bigint, first_seen timestamp, last_seen timestamp, "
        "recency_days int, churned int"
    )
    model, metrics = churn.train_churn_model(spark.createDataFrame(rows, schema))
    assert metrics["train_rows"] + metrics["test_rows"] == 600
    assert metrics["positives"] == 300
    assert metrics["auc"] > 0.9


def test_scores_rank_inactive_users_higher(spark, data_dir, workdir):
    from gatehouse.plans import churn as jobs
    from gatehouse.operators import features as feat

    root = str(data_dir / "sf0.1")
    scores = jobs.score_churn_users(spark, root, warehouse=workdir)
    clicks = read_raw(spark, root, "clickstream_raw")
    seen = feat.features_as_of(clicks, "2024-03-25").select("user_id", "last_seen")
    joined = scores.join(seen, scores["user_id"].eqNullSafe(seen["user_id"])).drop(seen["user_id"])
    as_of = F.lit(datetime(2024, 3, 25))
    stale = joined.filter(F.col("last_seen") < as_of - F.expr("INTERVAL 14 DAYS")).agg(F.avg("churn_probability")).first()[0]
    fresh = joined.filter(F.col("last_seen") >= as_of - F.expr("INTERVAL 1 DAY")).agg(F.avg("churn_probability")).first()[0]
    assert stale > fresh
    assert scores.count() == seen.count()
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_labelling_a_stored_table_equals_the_one_pass_training_set(spark, data_dir):
    from gatehouse.operators import features as feat

    for sample in ("sf0.01", "odd"):
        clicks = read_raw(spark, str(data_dir / sample), "clickstream_raw")
        one_pass = churn.churn_training_set(clicks, CUTOFF)
        labelled = churn.label_features(feat.features_as_of(clicks, CUTOFF), clicks, CUTOFF)
        assert sorted(map(tuple, one_pass.collect()), key=repr) == sorted(map(tuple, labelled.collect()), key=repr)


def test_calibration_covers_the_training_history(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = jobs.churn_score_calibration(spark, root).collect()
    balance = {r.cutoff: r for r in jobs.churn_label_balance(spark, root).collect()}
    for cutoff, expected in balance.items():
        of_cutoff = [r for r in rows if r.cutoff == cutoff]
        assert sum(r.users for r in of_cutoff) == expected.users
        assert sum(r.churned for r in of_cutoff) == expected.churned_users
    for r in rows:
        assert r.bucket / 10 <= r.mean_probability <= (r.bucket + 1) / 10
        assert r.churn_rate == r.churned / r.users


def test_stored_model_ranks_held_out_users(spark, data_dir):
    metrics = jobs.train_churn_model(spark, str(data_dir / "sf0.1")).first()
    assert metrics.auc > 0.6 and metrics.test_rows > 0


def test_daily_run_trains_only_on_complete_features(spark, data_dir, monkeypatch):
    root = str(data_dir / "sf0.01")
    assert jobs.daily_churn_training_run(spark, root).first().train_rows > 0
    whole = jobs.feat.features_as_of
    monkeypatch.setattr(jobs.feat, "features_as_of", lambda clicks, cutoff: whole(clicks, cutoff).filter("purchases = 0"))
    with pytest.raises(jobs.FeaturesNotReady):
        jobs.daily_churn_training_run(spark, root)


def test_tuning_marks_the_best_setting(spark, data_dir):
    grid = jobs.churn_model_tuning(spark, str(data_dir / "sf0.01")).collect()
    assert [r.mean_auc for r in grid if r.best] == [max(r.mean_auc for r in grid)]


def test_backtest_trains_on_the_past_only(spark):
    # made-up training sets: users idle for long have churned, at every cutoff but the last
    first = datetime(2024, 1, 1, tzinfo=timezone.utc)
    cutoffs = [first + timedelta(days=7 * i) for i in range(4)]
    rows = [(c, f"u{i}", i, int(i > 20)) for c in cutoffs[:3] for i in range(40)] + [(cutoffs[3], "u1", 1, 0)]
    history = spark.createDataFrame(rows, "cutoff timestamp, user_id string, recency_days int, churned int")
    for c in churn.COUNT_FEATURES:
        history = history.withColumn(c, F.lit(1).cast("long"))
    got = churn.backtest(history, cutoffs)
    assert [r[:4] for r in got] == [(cutoffs[1], 40, 40, 19), (cutoffs[2], 80, 40, 19), (cutoffs[3], 120, 1, 0)]
    assert got[0][4] == got[1][4] == 1.0 and got[2][4] is None
    assert churn.backtest(history.limit(0), cutoffs)[0] == (cutoffs[1], 0, 0, 0, None)


def test_backtest_of_the_sample_clicks(spark, data_dir):
    rows = jobs.churn_model_backtest(spark, str(data_dir / "sf0.1")).collect()
    assert len(rows) == 9 and all(r.auc > 0.6 for r in rows)
    assert all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(rows, rows[1:]))


def test_daily_scores_cover_history_and_tail(spark, data_dir, workdir):
    root = str(data_dir / "sf0.1")
    scores = jobs.daily_churn_scoring_run(spark, root, warehouse=workdir)
    want = features_as_of(unified_click_events(spark, root), "2024-04-01")
    assert scores.columns == [*want.columns, "recency_days", "churn_probability"]
    assert scores.select(want.columns).exceptAll(want).count() == want.exceptAll(scores.select(want.columns)).count() == 0
    mean = F.avg("churn_probability")
    assert scores.filter("recency_days > 15").agg(mean).first()[0] > scores.filter("recency_days <= 1").agg(mean).first()[0]

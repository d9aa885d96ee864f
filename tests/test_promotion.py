"""Promoting churn models on made-up training sets and on the sample clicks."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gatehouse.operators import churn
from gatehouse.plans import promotion
from gatehouse.sources.tables import Warehouse

FIRST = datetime(2024, 1, 1, tzinfo=timezone.utc)
CUTOFFS = [FIRST + timedelta(days=7 * i) for i in range(5)]


def history(spark, churned):
    """Forty users at each cutoff; ``churned(cutoff number, user)`` is their label."""
    rows = [(c, f"u{i}", i, int(churned(n, i))) for n, c in enumerate(CUTOFFS) for i in range(40)]
    made = spark.createDataFrame(rows, "cutoff timestamp, user_id string, recency_days int, churned int")
    for c in churn.COUNT_FEATURES:
        made = made.withColumn(c, F.lit(1).cast("long"))
    return made


def decisions(wh):
    return [(r.candidate_version, r.candidate_auc, r.used_auc, r.promoted, r.version_in_use) for r in promotion._decisions(wh)]


def test_only_a_better_model_comes_into_use(spark, workdir):
    # At first nobody has churned; then idle users have; the last week turns it round.
    made = history(spark, lambda n, i: n > 0 and (i > 20) == (n < 4)).persist()
    wh = Warehouse(spark, workdir)
    for cutoff in CUTOFFS[1:]:
        assert promotion.judge_candidate(wh, made, cutoff)
    got = decisions(wh)
    assert got[0] == (1, None, None, False, None)  # no churned user to learn from
    assert got[1] == (2, 1.0, None, True, 2)
    assert got[2] == (3, 1.0, 1.0, False, 2)  # as good is not better
    assert got[3] == (4, 0.0, 0.0, False, 2)
    # A second run changes nothing, and the model in use can score.
    assert not any(promotion.judge_candidate(wh, made, c) for c in CUTOFFS[1:])
    assert decisions(wh) == got
    assert churn.score_users(promotion.model_in_use(wh), made).count() == 200


def test_a_run_that_stops_leaves_the_model_in_use(spark, workdir, monkeypatch):
    made, wh = history(spark, lambda n, i: i > 20), Warehouse(spark, workdir)
    promotion.judge_candidate(wh, made, CUTOFFS[1])
    before = decisions(wh)
    monkeypatch.setattr(Warehouse, "append", lambda *a: pytest.fail("stopped"))
    with pytest.raises(BaseException, match="stopped"):
        promotion.judge_candidate(wh, made, CUTOFFS[2])
    monkeypatch.undo()
    assert decisions(wh) == before and promotion.model_in_use(wh) is not None
    assert promotion.judge_candidate(wh, made, CUTOFFS[2])


def test_weekly_models_of_the_sample_clicks(spark, data_dir):
    rows = promotion.churn_model_promotion_run(spark, str(data_dir / "sf0.1")).orderBy("cutoff").collect()
    assert [r.candidate_version for r in rows] == list(range(1, 10))
    assert all(r.candidate_auc > 0.6 for r in rows) and rows[0].promoted
    for before, after in zip(rows, rows[1:]):
        assert after.promoted == (after.candidate_auc > after.used_auc)
        assert after.version_in_use == (after.candidate_version if after.promoted else before.version_in_use)

"""Putting a new churn model into use only if it predicts better than the one in use.

Every cutoff brings a candidate, which is kept with its numbers whether it is used or
not.  A cutoff is decided by one row appended to ``churn_promotions`` after its candidate
is saved.  So a run that stops in between leaves the model in use as it was, and a
decided cutoff is never trained or judged again.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions import lit_instant
from gatehouse.operators import churn
from gatehouse.plans.churn import churn_training_history, regular_cutoffs
from gatehouse.sources.tables import Warehouse, new_workspace

DECISIONS = "churn_promotions"
_SCHEMA = (
    "cutoff timestamp, candidate_version int, candidate_auc double, used_auc double, promoted boolean, "
    "version_in_use int, candidate_path string"
)


def _decisions(wh: Warehouse) -> list:
    """Decisions so far in time order: one small row for each cutoff."""
    stored = wh.read_appended(DECISIONS, _SCHEMA)
    return [] if stored is None else stored.orderBy("cutoff").collect()


def model_in_use(wh: Warehouse) -> PipelineModel | None:
    """The churn model to score with, or None before the first promotion."""
    decided = _decisions(wh)
    version = decided[-1].version_in_use if decided else None
    return next((PipelineModel.load(d.candidate_path) for d in decided if d.candidate_version == version), None)


def judge_candidate(wh: Warehouse, history: DataFrame, cutoff) -> bool:
    """Train on the cutoffs before ``cutoff`` and promote the model if it does better on this one.

    ``history`` holds training sets of several cutoffs and is read several times.  Returns
    whether there was something to decide.
    """
    decided, now = _decisions(wh), lit_instant(cutoff)
    if decided and not wh.read_appended(DECISIONS, _SCHEMA).filter(F.col("cutoff") >= now).isEmpty():
        return False
    data = churn.scoring_pipeline_input(history)
    past = data.filter(F.col("cutoff") < now)
    counts = past.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("churned") == 1).alias("churned")).first()
    measured, used = data.filter(F.col("cutoff") == now), model_in_use(wh)
    used_auc = churn.area_under_roc(used, measured) if used else None
    candidate_auc, path = None, None
    if 0 < counts.churned < counts.rows:
        candidate = churn.churn_pipeline().fit(churn.sized_for_fitting(past, counts.rows))
        candidate_auc = churn.area_under_roc(candidate, measured)
        path = f"{wh.path('churn_candidates')}/{uuid.uuid4().hex}"
        candidate.save(path)
    promoted = candidate_auc is not None and (used is None or candidate_auc > used_auc)
    version = len(decided) + 1
    in_use = version if promoted else decided[-1].version_in_use if decided else None
    row = wh.spark.createDataFrame([(None, version, candidate_auc, used_auc, promoted, in_use, path)], _SCHEMA)
    wh.append(DECISIONS, row.withColumn("cutoff", now))
    return True


def churn_model_promotion_run(
    spark: SparkSession, root: str, first_cutoff="2024-01-15", last_cutoff="2024-03-18", warehouse: str | None = None
) -> DataFrame:
    """Weekly job: train a new churn model and put it into use only if it predicts later outcomes better.

    Decides every weekly cutoff up to ``last_cutoff`` that is still open, in time order, and
    returns all decisions.
    """
    wh = Warehouse(spark, warehouse or new_workspace(spark, "churn_model_promotion_run"))
    history = wh.overwrite("churn_history", churn_training_history(spark, root, first_cutoff, last_cutoff))
    for cutoff in regular_cutoffs(first_cutoff, last_cutoff)[1:]:
        judge_candidate(wh, history, cutoff)
    stored = wh.read_appended(DECISIONS, _SCHEMA)
    return (spark.createDataFrame([], _SCHEMA) if stored is None else stored).drop("candidate_path")

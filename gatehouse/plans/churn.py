"""Churn jobs: training sets, model training, tuning, scoring and the daily run.

Fitted models are stored as versions of a model table: the ``pyspark.ml``
pipeline is saved under the version folder and its metrics are a one-row
part next to it, so a model and the numbers it was measured by always travel
together and scoring reads whichever version was published last.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions import instant, lit_instant
from gatehouse.operators import churn
from gatehouse.operators import features as feat
from gatehouse.plans.clicks import unified_click_events
from gatehouse.sources.tables import VersionedTable, Warehouse, new_workspace, read_raw

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2024-03-18 00:00:00"
DEFAULT_SCORE_AS_OF = "2024-03-25 00:00:00"
MODEL_TABLE = "churn_model"

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("positives", T.LongType()),
        T.StructField("auc", T.DoubleType()),
    ]
)
BACKTEST_SCHEMA = T.StructType([T.StructField("cutoff", T.TimestampType()), *METRICS_SCHEMA.fields])
TUNING_SCHEMA = T.StructType(
    [
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("elastic_net", T.DoubleType()),
        T.StructField("mean_auc", T.DoubleType()),
        T.StructField("best", T.BooleanType()),
    ]
)


class FeaturesNotReady(RuntimeError):
    """The feature table is incomplete or stale; training must not start."""


def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "clickstream_raw")


def _warehouse(spark: SparkSession, warehouse: str | None, job: str) -> Warehouse:
    return Warehouse(spark, warehouse or new_workspace(spark, job))


def store_model(table: VersionedTable, model: PipelineModel, metrics: DataFrame) -> int:
    """Save ``model`` and its metrics as the next version of ``table``."""
    location = table.new_location()
    model.write().save(f"{table.location_path(location)}/model")
    table.stage({"metrics": metrics}, location)
    return table.publish(location, note="churn model")


def load_model(table: VersionedTable) -> PipelineModel | None:
    head = table.head()
    if head is None:
        return None
    return PipelineModel.load(f"{table.location_path(head.location)}/model")


def churn_training_set(
    spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, horizon_days: float = 3
) -> DataFrame:
    """Features before ``cutoff`` with recency and a no-purchase churn label."""
    return churn.churn_training_set(_clicks(spark, root), cutoff, timedelta(days=horizon_days))


def regular_cutoffs(first, last, every_days: int = 7) -> list:
    """Instants from ``first`` to ``last`` at equal steps."""
    start, steps = instant(first), (instant(last) - instant(first)) // timedelta(days=every_days)
    return [start + timedelta(days=every_days * i) for i in range(steps + 1)]


def churn_training_history(
    spark: SparkSession,
    root: str,
    first_cutoff="2024-01-15",
    last_cutoff="2024-03-18",
    every_days: int = 7,
    horizon_days: float = 3,
) -> DataFrame:
    """Training sets at weekly cutoffs, for time-based validation."""
    cutoffs = regular_cutoffs(first_cutoff, last_cutoff, every_days)
    return churn.churn_training_history(_clicks(spark, root), cutoffs, timedelta(days=horizon_days))


def churn_model_backtest(
    spark: SparkSession, root: str, first_cutoff="2024-01-15", last_cutoff="2024-03-18", warehouse: str | None = None
) -> DataFrame:
    """The churn model as it would have run: trained on past weekly cutoffs, measured on the next one."""
    wh = _warehouse(spark, warehouse, "churn_model_backtest")
    history = wh.overwrite("churn_history", churn_training_history(spark, root, first_cutoff, last_cutoff))
    results = churn.backtest(history, regular_cutoffs(first_cutoff, last_cutoff))
    return spark.createDataFrame(results, BACKTEST_SCHEMA)


def churn_label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Users, churned users, churn rate and mean recency per weekly training cutoff."""
    return churn.label_balance(churn_training_history(spark, root))


def fit_and_store(spark: SparkSession, training_set: DataFrame, table: VersionedTable) -> DataFrame:
    """Fit the churn model on ``training_set``, store it, return its metrics row."""
    training_set = training_set.persist()
    try:
        model, metrics = churn.train_churn_model(training_set)
    finally:
        training_set.unpersist()
    row = spark.createDataFrame(
        [(metrics["train_rows"], metrics["test_rows"], metrics["positives"], metrics["auc"])], METRICS_SCHEMA
    )
    store_model(table, model, row)
    log.info("churn model stored: %s", metrics)
    return table.read("metrics")


def train_churn_model(
    spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, horizon_days: float = 3, warehouse: str | None = None
) -> DataFrame:
    """Fit and keep the churn classifier; report rows, positives and held-out AUC."""
    wh = _warehouse(spark, warehouse, "train_churn_model")
    training = churn.churn_training_set(_clicks(spark, root), cutoff, timedelta(days=horizon_days))
    return fit_and_store(spark, training, wh.table(MODEL_TABLE))


def checked_features(clicks: DataFrame, cutoff, wh: Warehouse) -> DataFrame:
    """Replace the feature table as of ``cutoff``; raise unless it covers every user."""
    stored = wh.overwrite("clickstream_features", feat.features_as_of(clicks, cutoff), note=f"as of {cutoff}")
    before = clicks.filter(F.col("event_timestamp") < lit_instant(cutoff))
    check = feat.feature_completeness(before, stored).first()
    if not check.ready:
        raise FeaturesNotReady(
            f"features not ready: {check.missing_users} missing, {check.extra_users} extra, "
            f"{check.stale_users} stale users"
        )
    return stored


def daily_churn_scoring_run(
    spark: SparkSession, root: str, as_of="2024-04-01 00:00:00", horizon_days: float = 3, warehouse: str | None = None
) -> DataFrame:
    """Daily job: score every user on history and stream tail together.

    Lands the tail beside the history (unreadable messages go to a quarantine
    table), replaces the feature table and checks it, trains on the newest labels
    that are complete at ``as_of``, keeps the model and writes the scores beside
    the features.
    """
    wh = _warehouse(spark, warehouse, "daily_churn_scoring_run")
    events = wh.overwrite("click_events", unified_click_events(spark, root, warehouse=wh.root))
    features = checked_features(events, as_of, wh)
    horizon = timedelta(days=horizon_days)
    fit_and_store(spark, churn.churn_training_set(events, instant(as_of) - horizon, horizon), wh.table(MODEL_TABLE))
    rows = features.withColumn("recency_days", churn.recency_days(as_of))
    scores = churn.score_users(load_model(wh.table(MODEL_TABLE)), rows, columns=tuple(rows.columns))
    return wh.overwrite("churn_scores", scores)


def daily_churn_training_run(
    spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, horizon_days: float = 3, warehouse: str | None = None
) -> DataFrame:
    """Daily job: rebuild features at ``cutoff``, check them, then train.

    The feature table is replaced with ``features_as_of(cutoff)`` and checked
    against the raw clicks before the cutoff; training starts only when it is
    complete and fresh, otherwise ``FeaturesNotReady`` is raised.  The model
    trains on the checked table itself, labelled from the horizon's purchases.
    """
    wh = _warehouse(spark, warehouse, "daily_churn_training_run")
    clicks = _clicks(spark, root)
    stored = checked_features(clicks, cutoff, wh)
    training = churn.label_features(stored, clicks, cutoff, timedelta(days=horizon_days))
    return fit_and_store(spark, training, wh.table(MODEL_TABLE))


def score_churn_users(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_SCORE_AS_OF,
    warehouse: str | None = None,
    model_warehouse: str | None = None,
) -> DataFrame:
    """Churn probability for every user, from the stored model.

    The model is read from ``model_warehouse`` (by default the output
    warehouse); when none has been stored yet it is trained first.  Scores
    are written to the ``churn_scores`` table and returned from it.
    """
    wh = _warehouse(spark, warehouse, "score_churn_users")
    model_table = Warehouse(spark, model_warehouse).table(MODEL_TABLE) if model_warehouse else wh.table(MODEL_TABLE)
    clicks = _clicks(spark, root)
    model = load_model(model_table)
    if model is None:
        fit_and_store(spark, churn.churn_training_set(clicks, DEFAULT_CUTOFF), model_table)
        model = load_model(model_table)
    rows = feat.features_as_of(clicks, as_of).withColumn("recency_days", churn.recency_days(as_of))
    return wh.overwrite("churn_scores", churn.score_users(model, rows))


def churn_score_calibration(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Whether predicted churn can be trusted: per weekly cutoff, probabilities beside what followed.

    Uses the model stored in ``warehouse`` and trains it first if there is none.
    """
    table = _warehouse(spark, warehouse, "churn_score_calibration").table(MODEL_TABLE)
    model = load_model(table)
    if model is None:
        fit_and_store(spark, churn.churn_training_set(_clicks(spark, root), DEFAULT_CUTOFF), table)
        model = load_model(table)
    return churn.calibration(model, churn_training_history(spark, root))


def churn_model_tuning(
    spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, horizon_days: float = 3, warehouse: str | None = None
) -> DataFrame:
    """Cross-validated AUC over a small grid; the best setting is refitted and kept."""
    wh = _warehouse(spark, warehouse, "churn_model_tuning")
    training = churn.churn_training_set(_clicks(spark, root), cutoff, timedelta(days=horizon_days)).persist()
    try:
        best_model, rows = churn.tune_churn_model(training)
    finally:
        training.unpersist()
    grid = spark.createDataFrame(rows, TUNING_SCHEMA)
    table = wh.table("churn_model_tuned")
    location = table.new_location()
    best_model.write().save(f"{table.location_path(location)}/model")
    table.stage({"grid": grid}, location)
    table.publish(location, note="cross-validated")
    return table.read("grid")


# ---------------------------------------------------------------- SQL statements
# DuckDB SQL stating what the training-set jobs return, over the raw tables
# registered as views under their own names.  Model metrics have no SQL form.

_FEATURE_AGGREGATES = """count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'signup') AS signups,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT page_url) AS unique_pages,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen"""

CHURN_TRAINING_SET_SQL = f"""
WITH f AS (SELECT user_id, {_FEATURE_AGGREGATES} FROM clickstream_raw
           WHERE event_timestamp < TIMESTAMPTZ '2024-03-18 00:00:00+00' GROUP BY user_id),
p AS (SELECT DISTINCT user_id FROM clickstream_raw
      WHERE event_type = 'purchase' AND user_id IS NOT NULL
        AND event_timestamp >= TIMESTAMPTZ '2024-03-18 00:00:00+00'
        AND event_timestamp < TIMESTAMPTZ '2024-03-21 00:00:00+00')
SELECT f.*,
       CAST(date_diff('day', CAST(timezone('UTC', f.last_seen) AS DATE), DATE '2024-03-18') AS INTEGER)
         AS recency_days,
       CASE WHEN p.user_id IS NULL THEN 1 ELSE 0 END AS churned
FROM f LEFT JOIN p ON f.user_id = p.user_id
"""

CHURN_TRAINING_HISTORY_SQL = f"""
WITH c AS (SELECT timezone('UTC', range) AS cutoff
           FROM range(TIMESTAMP '2024-01-15', TIMESTAMP '2024-03-19', INTERVAL 7 DAY)),
f AS (SELECT c.cutoff, e.user_id, {_FEATURE_AGGREGATES.replace("event_", "e.event_").replace("page_url", "e.page_url")}
      FROM c JOIN clickstream_raw AS e ON e.event_timestamp < c.cutoff GROUP BY c.cutoff, e.user_id),
p AS (SELECT DISTINCT c.cutoff, e.user_id FROM c JOIN clickstream_raw AS e
        ON e.event_type = 'purchase' AND e.event_timestamp >= c.cutoff
       AND e.event_timestamp < c.cutoff + INTERVAL 3 DAY
      WHERE e.user_id IS NOT NULL)
SELECT f.*,
       CAST(date_diff('day', CAST(timezone('UTC', f.last_seen) AS DATE), CAST(timezone('UTC', f.cutoff) AS DATE))
            AS INTEGER) AS recency_days,
       CASE WHEN p.user_id IS NULL THEN 1 ELSE 0 END AS churned
FROM f LEFT JOIN p ON f.cutoff = p.cutoff AND f.user_id = p.user_id
"""

CHURN_LABEL_BALANCE_SQL = f"""
WITH h AS ({CHURN_TRAINING_HISTORY_SQL})
SELECT cutoff, count(*) AS users, count(*) FILTER (WHERE churned = 1) AS churned_users,
       CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE) / count(*) AS churn_rate,
       avg(CAST(recency_days AS DOUBLE)) AS mean_recency_days
FROM h GROUP BY cutoff
"""

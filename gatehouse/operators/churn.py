"""Churn labels, training sets and the churn classifier.

A user seen before a cutoff C has churned when they make no purchase in
[C, C + horizon).  Features use only rows before C, so the label cannot leak
into them.  Training and scoring use ``pyspark.ml``: a vector assembler and
a logistic regression, fitted as one pipeline so the stored model carries its
own feature preparation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions import MICROS_PER_DAY, instant, lit_instant, utc_date
from gatehouse.operators.features import (
    COUNT_FEATURES,
    FEATURE_COLUMNS,
    feature_aggregates,
    features_at_dates,
)

MODEL_INPUTS = (*COUNT_FEATURES, "recency_days")
# Rows per partition for model fitting.  Each L-BFGS iteration is one Spark
# job over the training rows; partitions far smaller than this only add
# per-task overhead to every iteration.
ROWS_PER_FIT_PARTITION = 500_000
HOLDOUT_SHARE = 0.2
_HASH_SPACE = 10_000
_EPOCH = instant("1970-01-01")


def recency_days(cutoff) -> Column:
    """UTC calendar days from the date of ``last_seen`` to the date of ``cutoff``."""
    return F.datediff(utc_date(lit_instant(cutoff)), utc_date("last_seen")).cast("int")


def churn_training_set(clicks: DataFrame, cutoff, horizon: timedelta = timedelta(days=3)) -> DataFrame:
    """``features_as_of(cutoff)`` plus ``recency_days`` and the ``churned`` label.

    One scan of rows before ``cutoff + horizon`` and one aggregation: the
    features count only rows before the cutoff, and a purchase flag looks at
    the horizon.  Users with no row before the cutoff are dropped.  The NULL
    user row is kept and always labelled churned.
    """
    c = lit_instant(cutoff)
    end = lit_instant(instant(cutoff) + horizon)
    ts = F.col("event_timestamp")
    rows = clicks.filter(ts < end)
    before = ts < c
    bought = F.max((F.col("event_type") == F.lit("purchase")) & (ts >= c)).alias("_bought")
    per_user = rows.groupBy("user_id").agg(*feature_aggregates(before), bought)
    labelled = per_user.filter(F.col("total_events") > 0).select(
        "user_id",
        *FEATURE_COLUMNS,
        recency_days(cutoff).alias("recency_days"),
        F.when(F.col("user_id").isNotNull() & F.coalesce(F.col("_bought"), F.lit(False)), F.lit(0))
        .otherwise(F.lit(1))
        .alias("churned"),
    )
    return labelled


def label_features(
    features: DataFrame, clicks: DataFrame, cutoff, horizon: timedelta = timedelta(days=3)
) -> DataFrame:
    """Add ``recency_days`` and ``churned`` to a stored ``features_as_of(cutoff)`` table.

    Equal to ``churn_training_set`` when ``features`` was built at ``cutoff``
    from ``clicks``; used when the feature table has been checked and the
    model must train on exactly that table.  Only purchases inside the horizon
    are read (the time range reaches the scan), reduced to distinct users and
    joined on ``user_id``; the NULL user never matches, so it stays churned.
    """
    c = lit_instant(cutoff)
    end = lit_instant(instant(cutoff) + horizon)
    ts = F.col("event_timestamp")
    buyers = (
        clicks.filter((F.col("event_type") == F.lit("purchase")) & (ts >= c) & (ts < end))
        .filter(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("_buyer"))
        .distinct()
    )
    joined = features.join(buyers, F.col("user_id") == F.col("_buyer"), "left")
    return joined.select(
        "user_id",
        *FEATURE_COLUMNS,
        recency_days(cutoff).alias("recency_days"),
        F.when(F.col("_buyer").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("churned"),
    )


def churn_training_history(clicks: DataFrame, cutoffs: list, horizon: timedelta = timedelta(days=3)) -> DataFrame:
    """Training sets at several UTC-midnight cutoffs, tagged with ``cutoff``.

    Features for all cutoffs come from one pass (``features_at_dates``).
    Labels come from purchases only: each purchase is mapped to the cutoffs
    whose horizon holds it - a handful per purchase - and the distinct
    (user, cutoff) pairs are joined to the features.
    """
    instants = sorted(instant(c) for c in cutoffs)
    feats = features_at_dates(clicks, [i.date() for i in instants])
    feats = feats.withColumn(
        "cutoff", F.timestamp_micros(F.unix_date("as_of_date").cast("bigint") * F.lit(MICROS_PER_DAY))
    )
    cut_array = F.array(*[F.lit(i) for i in instants])
    ts = F.col("event_timestamp")
    horizon_us = int(horizon.total_seconds() * 1_000_000)
    purchases = clicks.filter(
        (F.col("event_type") == F.lit("purchase"))
        & F.col("user_id").isNotNull()
        & (ts >= F.lit(instants[0]))
        & (ts < F.lit(instants[-1] + horizon))
    )
    within = F.filter(
        cut_array,
        lambda c: (ts >= c) & (F.unix_micros(ts) < F.unix_micros(c) + F.lit(horizon_us)),
    )
    buyers = (
        purchases.select(F.col("user_id").alias("_buyer"), F.explode(within).alias("_cut"))
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    joined = feats.join(
        buyers,
        (F.col("user_id") == F.col("_buyer")) & (F.col("cutoff") == F.col("_cut")),
        "left",
    )
    return joined.select(
        "cutoff",
        "user_id",
        *COUNT_FEATURES,
        "first_seen",
        "last_seen",
        F.datediff(F.col("as_of_date"), utc_date("last_seen")).cast("int").alias("recency_days"),
        F.when(F.col("_bought").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("churned"),
    )


def label_balance(history: DataFrame) -> DataFrame:
    """Per cutoff of a training-set history: users, churned users, churn rate, mean recency.

    A shifting label balance across cutoffs is the first thing to rule out
    when a model's held-out AUC moves between runs.
    """
    per_cutoff = history.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("churned") == 1).alias("churned_users"),
        F.avg(F.col("recency_days").cast("double")).alias("mean_recency_days"),
    )
    return per_cutoff.select(
        "cutoff",
        "users",
        "churned_users",
        (F.col("churned_users").cast("double") / F.col("users")).alias("churn_rate"),
        "mean_recency_days",
    )


def holdout_flag(share: float = HOLDOUT_SHARE) -> Column:
    """True for users in the test share of a fixed hash of ``user_id``.

    The hash is xxHash64 with Spark's fixed seed, so the split is the same on
    every run and cluster; the NULL user always trains.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(_HASH_SPACE))
    return F.col("user_id").isNotNull() & (bucket < F.lit(int(share * _HASH_SPACE)))


def fold_column(folds: int) -> Column:
    """Fold number 0..folds-1 from the same fixed hash of ``user_id``."""
    return F.when(F.col("user_id").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("user_id"), F.lit(folds))
    ).cast("int")


def churn_pipeline(reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    """Log-scaled counts and recency, assembled and fed to a logistic regression."""
    logged = ", ".join(f"ln(1 + greatest(cast({c} AS double), 0)) AS _log_{c}" for c in MODEL_INPUTS)
    prepare = SQLTransformer(statement=f"SELECT *, {logged}, cast(churned AS double) AS label FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"_log_{c}" for c in MODEL_INPUTS], outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=elastic_net, maxIter=100
    )
    return Pipeline(stages=[prepare, assemble, model])


def scoring_pipeline_input(training_set: DataFrame) -> DataFrame:
    """Training rows with NULL-safe numeric inputs and a label column."""
    return training_set.fillna(0, list(MODEL_INPUTS))


def sized_for_fitting(df: DataFrame, rows: int) -> DataFrame:
    """Merge partitions (without a shuffle) to about ``ROWS_PER_FIT_PARTITION`` rows each.

    ``coalesce`` never adds partitions, so already larger partitions stay as they are.
    """
    return df.coalesce(max(1, -(-rows // ROWS_PER_FIT_PARTITION)))


def area_under_roc(model: PipelineModel, rows: DataFrame) -> float | None:
    """AUC of ``model`` on ``rows``; None when they lack either class."""
    classes = rows.agg(
        F.count_if(F.col("churned") == 1).alias("pos"), F.count_if(F.col("churned") == 0).alias("neg")
    ).first()
    if classes.pos == 0 or classes.neg == 0:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    return float(evaluator.evaluate(model.transform(rows)))


def train_churn_model(training_set: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0):
    """Fit on the train share, evaluate on the held-out users.

    Returns ``(model, metrics)`` where metrics holds ``train_rows``,
    ``test_rows``, ``positives`` and ``auc``.
    """
    data = scoring_pipeline_input(training_set).withColumn("_test", holdout_flag())
    counts = data.agg(
        F.count_if(~F.col("_test")).alias("train_rows"),
        F.count_if(F.col("_test")).alias("test_rows"),
        F.count_if(F.col("churned") == 1).alias("positives"),
    ).first()
    data = sized_for_fitting(data, counts.train_rows + counts.test_rows)
    train = data.filter(~F.col("_test"))
    test = data.filter(F.col("_test"))
    model = churn_pipeline(reg_param, elastic_net).fit(train)
    auc = area_under_roc(model, test)
    metrics = {
        "train_rows": counts.train_rows,
        "test_rows": counts.test_rows,
        "positives": counts.positives,
        "auc": auc,
    }
    return model, metrics


def tune_churn_model(
    training_set: DataFrame,
    reg_params=(0.0, 0.01, 0.1),
    elastic_nets=(0.0, 0.5),
    folds: int = 3,
    parallelism: int = 2,
):
    """Cross-validate a small grid with folds from a hash of ``user_id``.

    Returns ``(best_model, rows)``; ``rows`` are ``(reg_param, elastic_net,
    mean_auc, best)`` tuples.  The best setting is refitted on all rows.
    """
    data = scoring_pipeline_input(training_set).withColumn("_fold", fold_column(folds))
    data = sized_for_fitting(data, data.count())
    pipeline = churn_pipeline()
    lr = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(
        lr.elasticNetParam, list(elastic_nets)
    ).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        foldCol="_fold",
        parallelism=parallelism,
    )
    fitted = cv.fit(data)
    means = list(fitted.avgMetrics)
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    rows = [
        (float(p[lr.regParam]), float(p[lr.elasticNetParam]), float(means[i]), i == best)
        for i, p in enumerate(grid)
    ]
    return fitted.bestModel, rows


def score_users(model: PipelineModel, rows: DataFrame, columns: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """``columns`` and ``churn_probability`` for every row of a features-with-recency table."""
    scored = model.transform(scoring_pipeline_input(rows.withColumn("churned", F.lit(0))))
    return scored.select(*columns, vector_to_array("probability")[1].alias("churn_probability"))


def backtest(history: DataFrame, cutoffs: list) -> list[tuple]:
    """Measure the model on each cutoff after training it on all earlier ones.

    ``history`` holds training sets of several cutoffs and is read several times
    for each of them, so pass a stored table.  One tuple per cutoff but the first:
    ``(cutoff, train_rows, test_rows, positives, auc)``; ``auc`` is None where the
    training or the test rows lack a class.
    """
    data = scoring_pipeline_input(history)
    at = F.unix_micros("cutoff")
    counts = {
        r["at"]: r
        for r in data.groupBy(at.alias("at"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("churned") == 1).alias("churned")).collect()
    }
    results = []
    for cutoff in cutoffs[1:]:
        here = (cutoff - _EPOCH) // timedelta(microseconds=1)
        rows = sum(r["rows"] for t, r in counts.items() if t < here)
        churned = sum(r["churned"] for t, r in counts.items() if t < here)
        tested = counts.get(here)
        auc = None
        if tested and 0 < churned < rows:
            model = churn_pipeline().fit(sized_for_fitting(data.filter(F.col("cutoff") < lit_instant(cutoff)), rows))
            auc = area_under_roc(model, data.filter(F.col("cutoff") == lit_instant(cutoff)))
        results.append((cutoff, rows, tested["rows"] if tested else 0, tested["churned"] if tested else 0, auc))
    return results


def calibration(model: PipelineModel, history: DataFrame, buckets: int = 10) -> DataFrame:
    """Predicted against actual churn, per cutoff and bucket of equal probability width.

    The last bucket also holds a probability of 1.  Buckets without rows are absent.
    """
    probability = vector_to_array("probability")[1]
    scored = model.transform(scoring_pipeline_input(history)).select("cutoff", "churned", probability.alias("p"))
    bucket = F.least(F.floor(F.col("p") * buckets), F.lit(buckets - 1)).cast("int")
    return scored.groupBy("cutoff", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("p").alias("mean_probability"),
        F.count_if(F.col("churned") == 1).alias("churned"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    )

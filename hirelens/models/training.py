"""Fit, save and evaluate linear models with Spark ML.

Examples with identical features are aggregated into one weighted row before fitting. This yields the
same model while iterating over distinct feature combinations instead of every fact row.
Categorical features are hashed, so no vocabulary is needed and unseen values need no special handling.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
)

from hirelens.functions.numbers import safe_divide
from hirelens.functions.rules import RISK_THRESHOLD_DAYS
from hirelens.operators.frames import create_literal_df, union_by_name
from hirelens.runtime import materialize
from hirelens.warehouse.store import Warehouse

HASH_BUCKETS = 2**13

_ESTIMATOR_PARAMS = {
    "weightCol": "weight",
    "regParam": 1e-4,
    "standardization": False,
    "tol": 1e-5,
}


def fit_probability_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on the boolean `label_col`, ignoring rows with a null label.

    One example per class with null features acts as a prior, so an empty training set still
    produces a model, which predicts a probability of 0.5.
    """
    label = col(label_col).cast("double").alias("label")
    weighted = (
        train_df.dropna(subset=label_col)
        .groupBy(*feature_cols, label)
        .agg(count("*").alias("weight"))
    )
    prior = [{"label": 0.0, "weight": 1}, {"label": 1.0, "weight": 1}]
    return _fit_pipeline(
        LogisticRegression(**_ESTIMATOR_PARAMS), weighted, prior, feature_cols
    )


def fit_duration_model(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a linear regression on the log-transformed `label_col` to estimate the median duration in days.

    One example with null features and a duration equal to the risk threshold acts as a prior.
    """
    weighted = train_df.groupBy(*feature_cols).agg(
        avg(log1p(label_col)).alias("label"), count("*").alias("weight")
    )
    prior = [{"label": math.log1p(RISK_THRESHOLD_DAYS), "weight": 1}]
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs", **_ESTIMATOR_PARAMS),
        weighted,
        prior,
        feature_cols,
    )


def _fit_pipeline(
    estimator: Estimator,
    weighted: DataFrame,
    prior: list[dict],
    feature_cols: Sequence[str],
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASH_BUCKETS
    )
    train_df = union_by_name(
        weighted, create_literal_df(weighted.sparkSession, prior)
    ).hint("rebalance")
    return Pipeline(stages=[hasher, estimator]).fit(materialize(train_df))


def predicted_probability() -> Column:
    """Return the positive-class probability for rows scored by a model from `fit_probability_model`."""
    return vector_to_array(col("probability"))[1]


def predicted_duration() -> Column:
    """Return the predicted days, clipped at zero, for rows scored by a model from `fit_duration_model`."""
    return greatest(expm1("prediction"), lit(0.0))


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> str:
    """Save `model` to a new warehouse directory and return its path."""
    path = (warehouse.location / "models" / name / uuid.uuid4().hex).uri
    model.save(path)
    return path


def evaluate_probability_scores(
    scores: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute ROC AUC and calibration (mean probability vs. observed rate) over labelled rows.

    For ROC AUC, scores are binned by truncating to four decimal places, which bounds the window size.
    """
    labelled = scores.filter(col(label_col).isNotNull())
    score_bins = labelled.groupBy(
        floor(col(probability_col) * 10_000).alias("band")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("band")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return score_bins.withColumn("outranked", negatives_below).agg(
        coalesce(positives + negatives, lit(0)).alias("labelled_rows"),
        safe_divide(
            safe_divide(F.sum(col("positives") * col("outranked")), positives),
            negatives,
        ).alias("area_under_roc"),
        safe_divide(F.sum("expected"), positives + negatives).alias("mean_probability"),
        safe_divide(positives, positives + negatives).alias("observed_share"),
    )


def evaluate_duration_scores(
    scores: DataFrame, label_col: str, prediction_col: str, baseline: Column
) -> DataFrame:
    """Compute the mean absolute error of the model and of `baseline` over rows with a known duration."""
    errors = scores.filter(col(label_col).isNotNull()).select(
        F.abs(col(label_col) - col(prediction_col)).alias("model"),
        F.abs(col(label_col) - baseline).alias("baseline"),
    )
    return errors.agg(
        count("*").alias("closed_rows"),
        avg("model").alias("mean_absolute_error"),
        avg("baseline").alias("baseline_absolute_error"),
    )

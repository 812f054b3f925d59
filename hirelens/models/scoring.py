"""Train on rows before a cutoff, score later rows with the saved model, and report evaluation metrics.

Each job saves its model under `models/<name>` and writes a `<name>_scores` table and a
`<name>_quality` report. The table's log records which model produced the scores.
"""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hirelens.functions.rules import (
    SNAPSHOT_DATE,
    days_to_fill,
    is_decided,
    is_declined,
)
from hirelens.models import training
from hirelens.models.features import (
    APPLICATION_FEATURES,
    POSITION_FEATURES,
    scaled_elapsed_time,
    with_application_features,
    with_position_features,
)
from hirelens.operators.quantiles import exact_quantiles, build_histogram
from hirelens.runtime import materialize
from hirelens.sources.tables import Tables
from hirelens.warehouse.store import Warehouse

TRAINING_CUTOFF = date(2025, 7, 1)
ATTRITION_PERIOD = timedelta(days=90)


def score_early_attrition(
    tables: Tables,
    warehouse: Warehouse,
    cutoff: date = TRAINING_CUTOFF,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Predict the 90-day attrition probability for each hire who started on or after `cutoff`."""
    label_col = "early_attrition_90d_flag"
    output_cols = ("hire_id", "start_date", label_col)
    hires = materialize(
        with_application_features(tables["fact_hire_hris"], tables).select(
            *output_cols, *APPLICATION_FEATURES
        )
    )
    is_recent = col("start_date") >= cutoff

    model = training.fit_probability_model(
        hires.filter(~is_recent), APPLICATION_FEATURES, label_col
    )
    probability = training.predicted_probability().alias("attrition_probability")
    scores = _save_model_and_score(
        warehouse,
        "early_attrition",
        model,
        hires.filter(is_recent),
        *output_cols,
        probability,
    )

    # Evaluate only hires past the 90-day window. Until then only leavers are labelled, which biases the metrics.
    matured_scores = scores.filter(col("start_date") <= as_of - ATTRITION_PERIOD)
    warehouse.report("early_attrition_quality").replace(
        training.evaluate_probability_scores(
            matured_scores, label_col, "attrition_probability"
        )
    )
    return scores


def score_offer_declines(
    tables: Tables, warehouse: Warehouse, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the decline probability for each offer made on or after `cutoff`, including pending offers."""
    label_col = "was_declined"
    output_cols = ("offer_id", "offer_date", label_col)
    time_features = {
        "candidate_wait": scaled_elapsed_time(
            "apply_date", "offer_date", step_days=3, most_days=60
        ),
        "vacancy_age": scaled_elapsed_time(
            "open_date", "offer_date", step_days=15, most_days=150
        ),
    }
    feature_cols = (*APPLICATION_FEATURES, *time_features)
    labelled = tables["fact_offer"].withColumn(
        label_col, when(is_decided(), is_declined())
    )
    offers = materialize(
        with_application_features(labelled, tables)
        .withColumns(time_features)
        .select(*output_cols, *feature_cols)
    )
    is_recent = col("offer_date") >= cutoff

    model = training.fit_probability_model(
        offers.filter(~is_recent), feature_cols, label_col
    )
    probability = training.predicted_probability().alias("decline_probability")
    scores = _save_model_and_score(
        warehouse,
        "offer_decline",
        model,
        offers.filter(is_recent),
        *output_cols,
        probability,
    )

    warehouse.report("offer_decline_quality").replace(
        training.evaluate_probability_scores(scores, label_col, "decline_probability")
    )
    return scores


def score_time_to_fill(
    tables: Tables, warehouse: Warehouse, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict days to fill for each requisition opened on or after `cutoff`."""
    label_col = "actual_days"
    output_cols = ("req_id", "open_date", label_col)
    labelled = tables["fact_requisition"].withColumn(
        label_col, when(days_to_fill() >= 0, days_to_fill())
    )
    requisitions = materialize(
        with_position_features(labelled, tables).select(
            *output_cols, "close_date", *POSITION_FEATURES
        )
    )
    train_df = requisitions.filter(
        col(label_col).isNotNull() & (col("close_date") < cutoff)
    )
    holdout_df = requisitions.filter(col("open_date") >= cutoff)

    model = training.fit_duration_model(train_df, POSITION_FEATURES, label_col)
    predicted_days = training.predicted_duration().alias("predicted_days")
    scores = _save_model_and_score(
        warehouse, "time_to_fill", model, holdout_df, *output_cols, predicted_days
    )

    median = exact_quantiles(
        build_histogram(train_df, [], label_col), [], label_col, {"median": 0.5}
    )
    warehouse.report("time_to_fill_quality").replace(
        training.evaluate_duration_scores(
            scores, label_col, "predicted_days", baseline=median.scalar()
        )
    )
    return scores


def _save_model_and_score(
    warehouse: Warehouse,
    name: str,
    model: PipelineModel,
    holdout_df: DataFrame,
    *columns: Column | str,
) -> DataFrame:
    path = training.save_model(model, warehouse, name)
    scores = PipelineModel.load(path).transform(holdout_df).select(*columns)
    return warehouse.table(f"{name}_scores").replace(scores, model=path)

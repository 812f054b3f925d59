"""Tests for the models on holdout data."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from hirelens.models.scoring import (
    TRAINING_CUTOFF,
    score_early_attrition,
    score_offer_declines,
    score_time_to_fill,
)
from hirelens.sources.tables import SourceTables
from hirelens.warehouse.store import Warehouse
from tests.ahead import precompute_results
from tests.comparison import connect, rows_of

# Job name -> (scoring function, table to score, date column compared with the training cutoff).
SCORING_JOBS = {
    "attrition": (score_early_attrition, "fact_hire_hris", "start_date"),
    "declines": (score_offer_declines, "fact_offer", "offer_date"),
    "time to fill": (score_time_to_fill, "fact_requisition", "open_date"),
}


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return SourceTables(spark, str(data_dir / "sf0.1"))


def roc_auc(labels, scores):
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_attrition_model_meets_holdout_auc_and_calibration_thresholds(
    tables, warehouse
):
    scored_df = score_early_attrition(tables, warehouse).where(
        col("start_date") <= date(2025, 12, 31)
    )
    labelled_pdf = scored_df.dropna(subset="early_attrition_90d_flag").toPandas()
    labels = labelled_pdf.early_attrition_90d_flag
    probabilities = labelled_pdf.attrition_probability
    assert len(labelled_pdf) >= 2000
    assert roc_auc(labels, probabilities) >= 0.62
    assert abs(probabilities.mean() - labels.mean()) <= 0.04
    assert warehouse.report(
        "early_attrition_quality"
    ).read().first().labelled_rows == len(labelled_pdf)


def test_decline_model_holdout_metrics_meet_thresholds_and_match_report(
    tables, warehouse
):
    labelled_pdf = (
        score_offer_declines(tables, warehouse).dropna(subset="was_declined").toPandas()
    )
    labels = labelled_pdf.was_declined
    probabilities = labelled_pdf.decline_probability
    auc = roc_auc(labels, probabilities)
    assert auc >= 0.62
    assert abs(probabilities.mean() - labels.mean()) <= 0.06
    reported = warehouse.report("offer_decline_quality").read().first()
    assert tuple(reported) == pytest.approx(
        (len(labelled_pdf), auc, probabilities.mean(), labels.mean()), abs=1e-3
    )


def test_time_to_fill_model_beats_training_median_baseline(tables, warehouse):
    closed_pdf = (
        score_time_to_fill(tables, warehouse).dropna(subset="actual_days").toPandas()
    )
    training_sql = f"FROM fact_requisition WHERE close_date >= open_date AND close_date < '{TRAINING_CUTOFF}'"
    (median,) = (
        connect(tables.folder.uri)
        .execute(f"SELECT median(close_date - open_date) {training_sql}")
        .fetchone()
    )
    mae, baseline_mae = (
        (closed_pdf.actual_days - pred).abs().mean()
        for pred in (closed_pdf.predicted_days, median)
    )
    assert mae <= 0.92 * baseline_mae
    reported = warehouse.report("time_to_fill_quality").read().first()
    assert tuple(reported) == pytest.approx((len(closed_pdf), mae, baseline_mae))
    assert PipelineModel.load(
        warehouse.table("time_to_fill_scores").current().notes["model"]
    ).stages


@pytest.fixture(scope="module")
def awkward_sources(spark, messy_dir, empty_dir):
    return {
        "messy": SourceTables(spark, messy_dir),
        "empty": SourceTables(spark, empty_dir),
    }


@pytest.fixture(scope="module")
def awkward_scores(request, spark, awkward_sources):
    def run_scoring_job(name, sources, cutoff):
        job, _, _ = SCORING_JOBS[name]
        return job(awkward_sources[sources], Warehouse(spark), cutoff)

    yield from precompute_results(request, run_scoring_job, "name", "sources", "cutoff")


@pytest.mark.parametrize("name", SCORING_JOBS)
@pytest.mark.parametrize(
    ("sources", "cutoff"),
    [
        ("messy", TRAINING_CUTOFF),
        ("messy", date(2000, 1, 1)),
        ("empty", TRAINING_CUTOFF),
    ],
    ids=["messy", "nothing to learn from", "empty"],
)
def test_every_holdout_row_is_scored_exactly_once(
    awkward_sources, awkward_scores, name, sources, cutoff
):
    _, table, date_column = SCORING_JOBS[name]
    scored_df = awkward_scores[name, sources, cutoff].result()
    holdout_df = awkward_sources[sources][table].where(col(date_column) >= cutoff)
    input_columns = scored_df.columns[:2]
    assert rows_of(scored_df.select(input_columns)) == rows_of(
        holdout_df.select(input_columns)
    )
    assert all(
        0 <= row[-1] <= (10_000 if name == "time to fill" else 1)
        for row in scored_df.collect()
    )


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, warehouse):
    sample = SourceTables(spark, sample_dir)
    label_column = "early_attrition_90d_flag"
    flipped_label = when(
        col("start_date") >= TRAINING_CUTOFF, ~col(label_column)
    ).otherwise(col(label_column))
    altered_df = sample.hires.withColumn(label_column, flipped_label).drop(
        "termination_date", "performance_rating_6mo"
    )
    before, after = (
        [
            row[-1]
            for row in rows_of(
                score_early_attrition(tables, warehouse).drop(label_column)
            )
        ]
        for tables in (sample, {**sample, "fact_hire_hris": altered_df})
    )
    assert after == pytest.approx(before, abs=1e-4)

"""Scoring jobs, each run on a directory of raw tables. Rows on or after `cutoff` are held out and scored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.rules import SNAPSHOT_DATE
from hirelens.models.scoring import (
    TRAINING_CUTOFF,
    score_early_attrition,
    score_offer_declines,
    score_time_to_fill,
)
from hirelens.sources.tables import SourceTables
from hirelens.warehouse.store import Warehouse


def early_attrition_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Score recent hires by their risk of leaving within 90 days."""
    return score_early_attrition(
        SourceTables(spark, source_dir), Warehouse(spark, warehouse_dir), cutoff, as_of
    )


def offer_decline_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score recent offers, including pending ones, by their risk of being declined."""
    return score_offer_declines(
        SourceTables(spark, source_dir), Warehouse(spark, warehouse_dir), cutoff
    )


def time_to_fill_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict days to fill for recent requisitions, using features available on their open date."""
    return score_time_to_fill(
        SourceTables(spark, source_dir), Warehouse(spark, warehouse_dir), cutoff
    )

"""Attribution of offers and hires to the source and campaign recorded on their application.

Attribution has inner join semantics: orphaned outcomes are dropped, and duplicate application
rows cause fan-out. Outcomes are first converted to metric rows with an application_id, a month
and additive measures, so any combination of them can be attributed in a single join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.rules import is_declined
from hirelens.functions.text import id_or_unknown
from hirelens.operators.joins import sum_over_join


def build_offer_metrics(offers: DataFrame) -> DataFrame:
    """Return one metric row per offer with an offer date, in its offer month and regardless of status."""
    return offers.filter(col("offer_date").isNotNull()).select(
        "application_id",
        month_of("offer_date"),
        lit(1).alias("offers"),
        when(is_declined(), 1).otherwise(0).alias("declined_offers"),
    )


def build_hire_metrics(hires: DataFrame) -> DataFrame:
    """Return one metric row per hire with a start date, in its start month. Null attrition flags count as retained."""
    return hires.filter(col("start_date").isNotNull()).select(
        "application_id",
        month_of("start_date"),
        lit(1).alias("hires"),
        when(col("early_attrition_90d_flag"), 1)
        .otherwise(0)
        .alias("early_attrition_hires_90d"),
        col("performance_rating_6mo").isNotNull().cast("int").alias("rated_hires"),
        col("performance_rating_6mo").alias("rating_points"),
    )


def attribute_metrics(
    metrics: DataFrame,
    applications: DataFrame,
    id_columns: Sequence[str],
    by: Sequence[str] = (MONTH,),
) -> DataFrame:
    """Sum `metrics`, grouped by their `by` columns and the `id_columns` of the matching application.

    Null ids become UNKNOWN. Omit the month from `by` to get all-time totals.
    """
    attribution_keys = applications.select(
        "application_id", *map(id_or_unknown, id_columns)
    )
    return sum_over_join(
        metrics if MONTH in by else metrics.drop(MONTH),
        attribution_keys,
        "application_id",
        by,
    )

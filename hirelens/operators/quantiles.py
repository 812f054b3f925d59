"""Exact quantiles of low-cardinality integer columns, such as durations in days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

FREQUENCY = "frequency"


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its `FREQUENCY` and any extra aggregates."""
    return df.groupBy(*group_cols, value_col).agg(
        count("*").alias(FREQUENCY), *extra_aggs
    )


def exact_quantiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Aggregate `build_histogram` output to one row per group with the named quantiles and any extra aggregates.

    Quantile q is linearly interpolated at zero-based position q * (n - 1) in the sorted values.
    Only distinct values are sorted, so the cost does not depend on a group's row count.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "_through": F.sum(FREQUENCY).over(group_window.orderBy(value_col)),
            "_size": F.sum(FREQUENCY).over(group_window),
        }
    )

    def interpolate(quantile: float) -> Column:
        position = (col("_size") - 1) * quantile
        lower = F.min(when(col("_through") > floor(position), col(value_col))).cast(
            "double"
        )
        upper = F.min(when(col("_through") > ceil(position), col(value_col))).cast(
            "double"
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_aggs = [
        interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return cumulative.groupBy(*group_cols).agg(*extra_aggs, *quantile_aggs)

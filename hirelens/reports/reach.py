"""Approximate distinct candidate counts per source.

Distinct counts are not additive across months, but HyperLogLog (HLL) sketches can be merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    trunc,
)

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import HLL_PRECISION_BITS
from hirelens.functions.text import id_or_unknown, is_missing
from hirelens.operators.frames import struct_array


def monthly_sketches(applications: DataFrame) -> DataFrame:
    """Return the application count and an HLL sketch of candidate IDs per month and source."""
    valid_applications = applications.filter(
        col("apply_date").isNotNull() & ~is_missing("candidate_id")
    )
    return valid_applications.groupBy(
        month_of("apply_date"), id_or_unknown("source_id")
    ).agg(
        count("*").alias("applications"),
        hll_sketch_agg("candidate_id", HLL_PRECISION_BITS).alias("candidates"),
    )


def candidate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct candidates per source by month, quarter and year, using only `monthly_sketches` output."""
    periods = struct_array(
        {"period_type": unit, "period_start": trunc(MONTH, unit)}
        for unit in ("month", "quarter", "year")
    )
    estimate = hll_sketch_estimate(hll_union_agg("candidates"))
    grouped = sketches.select("*", inline(periods)).groupBy(
        "period_type", "period_start", "source_id"
    )
    return grouped.agg(
        F.sum("applications").alias("applications"),
        least(estimate, F.sum("applications")).alias("approx_candidates"),
    )

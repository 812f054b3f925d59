"""Reports on hire retention, early attrition and offer declines."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    inline,
    stddev_pop,
    upper,
    when,
)

from hirelens.functions.conditions import is_valid_period
from hirelens.functions.dates import quarter_of
from hirelens.functions.numbers import safe_divide, total
from hirelens.functions.rules import SNAPSHOT_DATE
from hirelens.functions.text import label, label_or_unknown
from hirelens.marts.attribution import attribute_metrics, build_hire_metrics
from hirelens.operators.frames import struct_array, sum_by
from hirelens.operators.joins import lookup_join
from hirelens.operators.ranking import rank_by_count
from hirelens.runtime import materialize
from hirelens.sources.entities import (
    follow,
    deduplicate_by_key,
    with_facility,
    with_role,
    with_source_class,
)
from hirelens.sources.tables import Tables

RETENTION_HORIZONS = (90, 180, 365)

# Label for a rolled-up dimension in the cube, i.e. a slicer with no filter applied.
ALL = "All"

# Termination within this many days is early attrition, so more recent hires cannot be evaluated yet.
EARLY_ATTRITION_DAYS = 90

_OUTCOME_COUNTS = ("hires", "early_attrition_hires_90d", "offers", "declined_offers")


def stability_by_segment(outcomes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute early attrition and offer declines by source, agency status and paid status.

    `outcomes` holds the quality mart's counts per source, either monthly or all-time. Rates are
    computed from the summed counts, never by averaging monthly rates.
    """
    totals = sum_by(outcomes.select("source_id", *_OUTCOME_COUNTS), "source_id")
    return segment_rates(with_source_class(totals, sources))


def segment_rates(classified_outcomes: DataFrame) -> DataFrame:
    """Compute `stability_by_segment` from counts that already include `is_agency` and `paid_status`."""
    segments = {
        "source": col("source_id"),
        "agency": when(col("is_agency"), "agency").otherwise("non_agency"),
        "paid": col("paid_status"),
    }
    segment_structs = struct_array(
        {"segment_type": kind, "segment": value} for kind, value in segments.items()
    )
    return sum_by(
        classified_outcomes.select(inline(segment_structs), *_OUTCOME_COUNTS),
        "segment_type",
        "segment",
    ).select(
        "segment_type",
        "segment",
        "hires",
        "early_attrition_hires_90d",
        safe_divide("early_attrition_hires_90d", "hires").alias(
            "early_attrition_rate_90d"
        ),
        "offers",
        "declined_offers",
        safe_divide("declined_offers", "offers").alias("offer_decline_rate"),
    )


def volume_tradeoff(
    hires: DataFrame, applications: DataFrame, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare early attrition in high- and low-volume hiring months, per source and overall.

    Each (source, start month) pair is one observation, which is high-volume if its hire count exceeds the slice
    mean. `correlation` is the Pearson correlation of hire count and attrition rate; null if either is constant.
    """
    eligible_hires = hires.filter(
        col("start_date") <= as_of - timedelta(days=EARLY_ATTRITION_DAYS)
    )
    slice_ids = {"source": col("source_id"), "all": "ALL"}
    slices = inline(
        struct_array(
            {"slice_type": kind, "slice_id": value} for kind, value in slice_ids.items()
        )
    )
    attributed_metrics = attribute_metrics(
        build_hire_metrics(eligible_hires), applications, ["source_id"]
    )
    observations = materialize(
        attributed_metrics.select(
            slices, "hires", col("early_attrition_hires_90d").alias("leavers")
        )
    )
    slice_keys = ["slice_type", "slice_id"]
    mean_volumes = observations.groupBy(*slice_keys).agg(
        avg("hires").alias("mean_volume")
    )

    def attrition_rate_where(condition: Column) -> Column:
        return safe_divide(total("leavers", condition), total("hires", condition))

    is_high_volume = col("hires") > col("mean_volume")
    rate = safe_divide("leavers", "hires")
    has_variance = (F.min("hires") < F.max("hires")) & (F.min(rate) < F.max(rate))
    correlation = safe_divide(
        covar_pop("hires", rate), stddev_pop("hires") * stddev_pop(rate)
    )
    return (
        lookup_join(observations, mean_volumes, slice_keys)
        .groupBy(*slice_keys)
        .agg(
            count("*").alias("source_months"),
            F.sum("hires").alias("hires"),
            attrition_rate_where(is_high_volume).alias("high_volume_attrition_rate"),
            attrition_rate_where(~is_high_volume).alias("low_volume_attrition_rate"),
            when(has_variance, F.round(correlation, 6)).alias("correlation"),
        )
    )


def decline_reason_ranking(reasons: DataFrame) -> DataFrame:
    """Compute each reason's all-time share and rank per source from the decline reason mart."""
    normalized = reasons.select(
        "source_id", upper("decline_reason").alias("decline_reason"), "declined_offers"
    )
    ranked = rank_by_count(
        sum_by(normalized, "source_id", "decline_reason"),
        ["source_id"],
        "declined_offers",
    )
    return ranked.select(
        *normalized.columns,
        col("share").alias("reason_share"),
        col("rank").alias("reason_rank"),
    )


def slicer_cube(tables: Tables) -> DataFrame:
    """Aggregate hires, early attrition and ratings for every combination of region, specialty and source type.

    Every hire row is counted exactly once. Hires are pre-aggregated to the finest grain before cubing.
    """
    measure_cols = (
        "hires",
        "early_attrition_hires_90d",
        "rated_hires",
        "rating_points",
    )
    hires_by_application = tables["fact_hire_hris"].groupBy("application_id")
    hires = hires_by_application.agg(
        count("*").alias("hires"),
        count_if("early_attrition_90d_flag").alias("early_attrition_hires_90d"),
        count("performance_rating_6mo").alias("rated_hires"),
        F.sum("performance_rating_6mo").alias("rating_points"),
    )
    application_keys = deduplicate_by_key(
        "application_id",
        tables["fact_application"].select("application_id", "req_id", "source_id"),
    )
    hires = hires.join(application_keys, "application_id", "left")
    hires = follow(
        hires, "req_id", tables["fact_requisition"], "facility_id", "role_id"
    )
    hires = with_role(with_facility(hires, tables["dim_facility"]), tables["dim_role"])
    source_types = tables["dim_source"].withColumn("source_type", label("source_type"))
    hires = follow(hires, "source_id", source_types, "source_type")

    dimensions = ("region", "specialty", "source_type")
    base_aggregates = sum_by(
        hires.select(*map(label_or_unknown, dimensions), *measure_cols), *dimensions
    )
    cube = base_aggregates.cube(*dimensions).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    return cube.fillna(ALL, list(dimensions)).select(
        *dimensions,
        "hires",
        "early_attrition_hires_90d",
        safe_divide("early_attrition_hires_90d", "hires").alias(
            "early_attrition_rate_90d"
        ),
        safe_divide("rating_points", "rated_hires").alias("avg_performance_rating_6mo"),
    )


def retention_cohorts(
    hires: DataFrame,
    applications: DataFrame,
    as_of: date = SNAPSHOT_DATE,
    horizons: Sequence[int] = RETENTION_HORIZONS,
) -> DataFrame:
    """Compute retention by start quarter, source and horizon in days, among hires observed for the full horizon.

    Retention is derived from the start and termination dates; the attrition flag is ignored.
    """
    flag_conditions = {}
    for days in horizons:
        horizon_date = date_add("start_date", days)
        is_retained = col("termination_date").isNull() | (
            col("termination_date") > horizon_date
        )
        flag_conditions[f"observed_{days}"] = horizon_date <= as_of
        flag_conditions[f"retained_{days}"] = (horizon_date <= as_of) & is_retained
    hire_flags = hires.filter(is_valid_period("start_date", "termination_date")).select(
        "application_id",
        quarter_of("start_date").alias("cohort_quarter"),
        *(
            condition.cast("int").alias(name)
            for name, condition in flag_conditions.items()
        ),
    )

    # Keep the horizons as columns during the join and unpivot them to rows afterwards.
    horizon_structs = struct_array(
        {
            "horizon_days": days,
            "observed_hires": col(f"observed_{days}"),
            "retained_hires": col(f"retained_{days}"),
        }
        for days in horizons
    )
    attributed_metrics = attribute_metrics(
        hire_flags, applications, ["source_id"], by=["cohort_quarter"]
    )
    cohorts = attributed_metrics.select(
        "cohort_quarter", "source_id", inline(horizon_structs)
    ).filter(col("observed_hires") > 0)
    return cohorts.withColumn(
        "retention_rate", safe_divide("retained_hires", "observed_hires")
    )

"""Reports on hiring outcomes and cost by source and campaign."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
)

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import MONEY, cast_money, or_zero, safe_divide, total
from hirelens.functions.rules import SNAPSHOT_DATE, is_accepted
from hirelens.functions.text import id_or_unknown
from hirelens.marts.attribution import attribute_metrics, build_hire_metrics
from hirelens.marts.quality import source_outcomes
from hirelens.marts.spend import (
    GRAIN,
    ATTRIBUTION_KEYS,
    applications_monthly,
    attributed_hires,
    attributed_outcomes,
    cost_per,
    has_attribution_keys,
    spend_monthly,
)
from hirelens.operators.frames import struct_array, union_by_name, sum_by
from hirelens.operators.ranking import rank_by_count
from hirelens.operators.trends import lag_months, rolling_mean
from hirelens.sources.entities import deduplicate_by_key, with_source_class

SLICE_KEYS = ("slice_type", "slice_id")


def _explode_slices(df: DataFrame, *columns: str, overall: bool = False) -> DataFrame:
    """Explode each row into a source slice and a campaign slice, plus a grand total slice if `overall` is set."""
    slice_ids = {"source": col("source_id"), "campaign": col("campaign_id")} | (
        {"all": "ALL"} if overall else {}
    )
    slices = struct_array(
        {"slice_type": kind, "slice_id": value} for kind, value in slice_ids.items()
    )
    return df.select(inline(slices), *columns)


def latest_cost_per_hire(
    job_board: DataFrame,
    applications: DataFrame,
    hires: DataFrame,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Compute cost per hire for the latest month with spend and hires, overall and per source and campaign.

    As in the spend mart, a hire counts only if its source and campaign were advertised in the same month.
    """
    spend = spend_monthly(job_board.filter(col("date") <= as_of))
    aggregates = spend.join(
        attributed_hires(hires, applications.filter(has_attribution_keys())),
        list(GRAIN),
        "left",
    )
    return latest_cost_per_hire_from_aggregates(
        aggregates.withColumnRenamed("hire_count", "total_hires")
    )


def latest_cost_per_hire_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute `latest_cost_per_hire` from spend and hires at the spend mart's grain (month, source, campaign)."""
    monthly_totals = sum_by(
        _explode_slices(
            aggregates, MONTH, "total_spend_usd", "total_hires", overall=True
        ),
        *SLICE_KEYS,
        MONTH,
    )
    totals_struct = struct(MONTH, cast_money("total_spend_usd"), "total_hires")
    latest = (
        monthly_totals.dropna()
        .filter(col("total_hires") > 0)
        .groupBy(*SLICE_KEYS)
        .agg(F.max(totals_struct).alias("latest"))
    )
    return latest.select(*SLICE_KEYS, "latest.*").withColumn(
        "cost_per_hire", cost_per("total_hires")
    )


def agency_reliance(
    hires: DataFrame, applications: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute the percentage of hires sourced through agencies, by start month."""
    return agency_reliance_from_aggregates(
        with_source_class(
            attribute_metrics(build_hire_metrics(hires), applications, ["source_id"]),
            sources,
        )
    )


def agency_reliance_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Compute `agency_reliance` from any DataFrame with month, `hires` and `is_agency` columns."""
    total_hires = total("hires")
    agency_hires = total("hires", col("is_agency"))
    return aggregates.groupBy(MONTH).agg(
        total_hires.alias("hires"),
        agency_hires.alias("agency_hires"),
        safe_divide(agency_hires * 100, total_hires).alias("agency_reliance_percent"),
    )


def paid_channel_comparison(
    job_board: DataFrame,
    applications: DataFrame,
    offers: DataFrame,
    hires: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Compute all-time spend, offers, hires and cost per hire for paid, non-paid and unclassified channels."""
    outcomes = source_outcomes(hires, offers, applications, monthly=False).select(
        "source_id", "offers", "hires"
    )
    daily_spend = job_board.filter(col("date").isNotNull())
    spend = daily_spend.select(
        id_or_unknown("source_id"), col("spend_usd").alias("total_spend_usd")
    )
    by_paid_status = with_source_class(
        sum_by(union_by_name(spend, outcomes), "source_id"), sources
    ).groupBy("paid_status")
    totals = by_paid_status.agg(
        F.sum("total_spend_usd").cast(MONEY).alias("total_spend_usd"),
        total("offers").alias("offers"),
        total("hires").alias("hires"),
    )
    # An unpartitioned window is safe here because there are at most three rows.
    total_hires = expr("sum(hires) OVER ()")
    return totals.withColumns(
        {
            "hire_share": safe_divide("hires", total_hires),
            "cost_per_hire": cost_per("hires"),
        }
    )


def source_campaign_ranking(
    job_board: DataFrame, applications: DataFrame, hires: DataFrame
) -> DataFrame:
    """Rank sources and campaigns by all-time hires, with all-time spend, without matching the two by month."""
    spend_and_hires = union_by_name(
        spend_monthly(job_board),
        attribute_metrics(
            build_hire_metrics(hires), applications, ATTRIBUTION_KEYS, by=[]
        ),
    )
    totals = sum_by(
        _explode_slices(spend_and_hires, "total_spend_usd", "hires"), *SLICE_KEYS
    )
    slice_totals = totals.select(
        *SLICE_KEYS, cast_money("total_spend_usd"), or_zero("hires")
    )
    return rank_by_count(slice_totals, ["slice_type"], "hires").select(
        *slice_totals.columns,
        cost_per("hires").alias("cost_per_hire"),
        col("rank").alias("hire_rank"),
    )


def spend_trends(spend: DataFrame, rolling_months: int = 3) -> DataFrame:
    """Compute the rolling average and year-over-year change of monthly spend per source and campaign."""
    monthly_totals = sum_by(
        _explode_slices(spend, MONTH, "total_spend_usd"), *SLICE_KEYS, MONTH
    )
    prior_year_spend = lag_months("total_spend_usd", 12, SLICE_KEYS)
    yoy_change = col("total_spend_usd") - prior_year_spend
    return monthly_totals.withColumn(
        "total_spend_usd", cast_money("total_spend_usd")
    ).withColumns(
        {
            "rolling_avg_spend_usd": rolling_mean(
                "total_spend_usd", rolling_months, SLICE_KEYS
            ),
            "prior_year_spend_usd": prior_year_spend,
            "yoy_change_usd": yoy_change.cast(MONEY),
            "yoy_rate": safe_divide(yoy_change, prior_year_spend),
        }
    )


def monthly_funnel(
    job_board: DataFrame, applications: DataFrame, offers: DataFrame, hires: DataFrame
) -> DataFrame:
    """Sum spend, applications, offers and hires by month, source and campaign, keeping rows with missing metrics."""
    spend = spend_monthly(job_board).select(
        *GRAIN, "total_spend_usd", col("total_applications").alias("board_applications")
    )
    funnel_metrics = union_by_name(
        spend,
        applications_monthly(applications),
        attributed_outcomes(offers, hires, applications),
    )
    count_cols = map(or_zero, ("application_count", "offer_count", "hire_count"))
    return sum_by(funnel_metrics, *GRAIN).select(
        *GRAIN, cast_money("total_spend_usd"), "board_applications", *count_cols
    )


def cohort_funnel(
    applications: DataFrame, events: DataFrame, offers: DataFrame, hires: DataFrame
) -> DataFrame:
    """Count the distinct applications reaching each funnel step, by application month and source."""
    stage = col("to_stage")
    step_flags = union_by_name(
        events.filter(stage.isin("Screen", "Interview")).select(
            "application_id",
            (stage == "Screen").alias("screened"),
            (stage == "Interview").alias("interviewed"),
        ),
        offers.select(
            "application_id",
            lit(True).alias("offered"),
            is_accepted().alias("accepted"),
        ),
        hires.select("application_id", lit(True).alias("hired"), "start_date"),
    )
    steps = ("screened", "interviewed", "offered", "accepted", "hired")
    flags_by_application = step_flags.groupBy("application_id").agg(
        *(bool_or(step).alias(step) for step in steps),
        F.min("start_date").alias("start_date"),
    )
    unique_applications = deduplicate_by_key(
        "application_id",
        applications.select("application_id", "apply_date", "source_id"),
    )
    applications_with_flags = unique_applications.filter(
        col("apply_date").isNotNull()
    ).join(flags_by_application, "application_id", "left")
    return applications_with_flags.groupBy(
        month_of("apply_date").alias("cohort_month"), id_or_unknown("source_id")
    ).agg(
        count("*").alias("applications"),
        *(count_if(step).alias(step) for step in steps),
        safe_divide(count_if("hired"), count("*")).alias("hire_rate"),
        avg(datediff("start_date", "apply_date")).alias("avg_days_to_start"),
    )

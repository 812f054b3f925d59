"""Entry points that run each report against a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.rules import RISK_THRESHOLD_DAYS, SNAPSHOT_DATE
from hirelens.marts import capacity, quality, spend
from hirelens.marts.backlog import requisition_calendar
from hirelens.reports import (
    backlog,
    executive,
    reach,
    retention,
    sourcing,
    stages,
    time_to_fill,
    workload,
)
from hirelens.sources.tables import SourceTables
from hirelens.warehouse.store import Warehouse


def _build_capacity_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = SourceTables(spark, source_dir)
    return capacity.recruiter_capacity(raw.requisitions, raw.recruiters)


def executive_scorecard(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return one row with the six executive KPIs for the reporting month."""
    return executive.build_scorecard(SourceTables(spark, source_dir), as_of)


def quarterly_business_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute time to fill, offer acceptance and SLA compliance by quarter and region."""
    return executive.quarterly_review(SourceTables(spark, source_dir))


def backlog_heatmap(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cross-tabulate the requisitions open on the reporting date by specialty and region."""
    raw = SourceTables(spark, source_dir)
    return backlog.build_heatmap(raw.requisitions, raw.facilities, raw.roles, as_of)


def rural_backlog_comparison(
    spark: SparkSession, source_dir: str, threshold_days: int = RISK_THRESHOLD_DAYS
) -> DataFrame:
    """Compare backlog aging at rural and non-rural facilities."""
    raw = SourceTables(spark, source_dir)
    return backlog.rural_comparison(raw.requisitions, raw.facilities, threshold_days)


def hard_to_fill_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the distribution of each month's hard-to-fill backlog across specialties."""
    raw = SourceTables(spark, source_dir)
    return backlog.hard_to_fill_concentration(raw.requisitions, raw.roles)


def backlog_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the backlog year over year by region and specialty."""
    raw = SourceTables(spark, source_dir)
    return backlog.year_over_year(raw.requisitions, raw.facilities, raw.roles)


def backlog_flow_and_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each specialty's backlog with opened and closed requisitions, and bucket it by age."""
    raw = SourceTables(spark, source_dir)
    return backlog.flow_and_aging(raw.requisitions, raw.roles)


def daily_backlog_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    threshold_days: int = RISK_THRESHOLD_DAYS,
) -> DataFrame:
    """Rebuild the daily snapshot of open and at-risk requisitions and write it to the warehouse."""
    raw = SourceTables(spark, source_dir)
    snapshot = backlog.daily_snapshot(
        raw.requisitions, raw.facilities, raw.roles, threshold_days
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("daily_backlog_snapshot")
        .replace(snapshot)
    )


def facility_vacancy_spells(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """List the contiguous date ranges in which each facility had at least one open requisition."""
    return backlog.vacancy_spells(SourceTables(spark, source_dir).requisitions, as_of)


def over_capacity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly count and share of recruiters over their capacity target."""
    return workload.over_capacity_summary(_build_capacity_mart(spark, source_dir))


def workload_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each month's backlog assigned to the busiest recruiters."""
    return workload.backlog_concentration(_build_capacity_mart(spark, source_dir))


def workload_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each recruiter's change in workload since the previous month end."""
    return workload.month_over_month(_build_capacity_mart(spark, source_dir))


def over_capacity_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each recruiter's streaks of months over capacity, to distinguish chronic overload from spikes."""
    return workload.over_capacity_streaks(_build_capacity_mart(spark, source_dir))


def top_recruiter_workloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the 25 busiest recruiters of the latest month."""
    raw = SourceTables(spark, source_dir)
    latest_month = requisition_calendar(raw.requisitions).last_period()
    return capacity.top_workloads(
        capacity.recruiter_capacity(raw.requisitions, raw.recruiters, latest_month)
    )


def recruiter_sla_under_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare recruiters' SLA compliance on days over capacity with days within capacity."""
    raw = SourceTables(spark, source_dir)
    return workload.sla_under_load(raw.events, raw.requisitions, raw.recruiters)


def latest_cost_per_hire(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the latest available monthly cost per hire, overall and per source and campaign."""
    raw = SourceTables(spark, source_dir)
    return sourcing.latest_cost_per_hire(
        raw.job_board, raw.applications, raw.hires, as_of
    )


def agency_reliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the percentage of each month's hires sourced through agencies."""
    raw = SourceTables(spark, source_dir)
    return sourcing.agency_reliance(raw.hires, raw.applications, raw.sources)


def paid_channel_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare spend and hiring outcomes for paid and non-paid channels."""
    raw = SourceTables(spark, source_dir)
    return sourcing.paid_channel_comparison(
        raw.job_board, raw.applications, raw.offers, raw.hires, raw.sources
    )


def source_campaign_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sources and campaigns by hire count, including spend and cost per hire."""
    raw = SourceTables(spark, source_dir)
    return sourcing.source_campaign_ranking(raw.job_board, raw.applications, raw.hires)


def spend_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the rolling average and year-over-year change of monthly spend per source and campaign."""
    return sourcing.spend_trends(
        spend.spend_monthly(SourceTables(spark, source_dir).job_board)
    )


def sourcing_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly spend, applications, offers and hires, including outcomes with no spend."""
    raw = SourceTables(spark, source_dir)
    return sourcing.monthly_funnel(
        raw.job_board, raw.applications, raw.offers, raw.hires
    )


def application_cohort_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the applications reaching each funnel step, by application month and source."""
    raw = SourceTables(spark, source_dir)
    return sourcing.cohort_funnel(raw.applications, raw.events, raw.offers, raw.hires)


def approx_candidate_reach(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches per source and merge them to estimate distinct candidates per period."""
    sketches = reach.monthly_sketches(SourceTables(spark, source_dir).applications)
    return reach.candidate_reach(
        Warehouse(spark, warehouse_dir).table("candidate_sketches").replace(sketches)
    )


def stability_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute early attrition and offer declines by source, agency status and paid status."""
    raw = SourceTables(spark, source_dir)
    outcomes = quality.source_outcomes(
        raw.hires, raw.offers, raw.applications, monthly=False
    )
    return retention.stability_by_segment(outcomes, raw.sources)


def volume_stability_tradeoff(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare early attrition in high- and low-volume hiring months, per source and overall."""
    raw = SourceTables(spark, source_dir)
    return retention.volume_tradeoff(raw.hires, raw.applications, as_of)


def decline_reason_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank offer decline reasons by frequency within each source."""
    raw = SourceTables(spark, source_dir)
    return retention.decline_reason_ranking(
        quality.offer_decline_reasons(raw.offers, raw.applications)
    )


def hire_slicer_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate hires, early attrition and ratings for every combination of three dashboard slicers."""
    return retention.slicer_cube(SourceTables(spark, source_dir))


def hire_retention_cohorts(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute 90-, 180- and 365-day retention rates by start quarter and source."""
    raw = SourceTables(spark, source_dir)
    return retention.retention_cohorts(raw.hires, raw.applications, as_of)


def median_time_to_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each month's exact median days to fill, which is robust to outliers."""
    return time_to_fill.monthly_median(SourceTables(spark, source_dir).requisitions)


def time_to_fill_survival(
    spark: SparkSession, source_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate each role's time-to-fill survival curve, including open and cancelled requisitions."""
    return time_to_fill.estimate_survival(
        SourceTables(spark, source_dir).requisitions, as_of
    )


def requisition_repost_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link reposted requisitions to their original posting to measure total vacancy age."""
    return time_to_fill.trace_repost_chains(
        SourceTables(spark, source_dir).requisitions
    )


def stage_bottlenecks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile duration of each stage, by specialty."""
    raw = SourceTables(spark, source_dir)
    return stages.bottlenecks(raw.events, raw.applications, raw.requisitions, raw.roles)


def approx_stage_wait_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile duration for each month and stage."""
    return stages.stage_duration_quantiles(SourceTables(spark, source_dir).events)


def stage_inventory_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the applications waiting in each active stage at every month end."""
    return stages.month_end_inventory(SourceTables(spark, source_dir).events)


def stage_hire_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the probability that an application in each stage ends as hired, rejected or withdrawn."""
    return stages.outcome_probabilities(SourceTables(spark, source_dir).events)

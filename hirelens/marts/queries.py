"""Read-only queries for mart components and previews, each run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import last_day

from hirelens.functions.dates import MONTH
from hirelens.marts import defects, health, quality, reconciliation, spend
from hirelens.sources.tables import SourceTables


def month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every month from the first to the last activity, with its start and end dates."""
    raw = SourceTables(spark, source_dir)
    months = health.activity_calendar(raw.requisitions, raw.offers, raw.events).periods(
        spark
    )
    return months.withColumn("month_end_date", last_day(MONTH))


def open_at_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open requisitions at each month end, over the full range of open and close dates."""
    return health.open_at_month_end(SourceTables(spark, source_dir).requisitions)


def time_to_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly count of closed requisitions and their average days to fill."""
    return health.time_to_fill(SourceTables(spark, source_dir).requisitions)


def offer_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly acceptance rate of decided offers."""
    return health.offer_acceptance(SourceTables(spark, source_dir).offers)


def sla_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly share of stage events that met their SLA."""
    return health.sla_compliance(SourceTables(spark, source_dir).events)


def enterprise_health_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the health KPIs for the latest 20 months."""
    raw = SourceTables(spark, source_dir)
    return health.latest_months(
        health.enterprise_health(raw.requisitions, raw.offers, raw.events)
    )


def spend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate daily job-board metrics by month, source and campaign."""
    return spend.spend_monthly(SourceTables(spark, source_dir).job_board)


def applications_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count tracked applications by month, source and campaign."""
    return spend.applications_monthly(SourceTables(spark, source_dir).applications)


def attributed_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count offers by month and by their application's source and campaign."""
    raw = SourceTables(spark, source_dir)
    return spend.attributed_offers(raw.offers, raw.applications)


def attributed_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hires by start month and by their application's source and campaign."""
    raw = SourceTables(spark, source_dir)
    return spend.attributed_hires(raw.hires, raw.applications)


def spend_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 25 rows of the spend mart, by latest month and then highest spend."""
    raw = SourceTables(spark, source_dir)
    return spend.get_top_spend(
        spend.spend_effectiveness(
            raw.job_board, raw.applications, raw.offers, raw.hires
        )
    )


def hire_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hire counts, early attrition and average ratings by start month and source."""
    raw = SourceTables(spark, source_dir)
    return quality.hire_stability(raw.hires, raw.applications)


def offer_declines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and declined offers by month and source."""
    raw = SourceTables(spark, source_dir)
    return quality.offer_declines(raw.offers, raw.applications)


def month_source_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the months in which each source had an offer or a hire."""
    raw = SourceTables(spark, source_dir)
    return quality.source_outcomes(raw.hires, raw.offers, raw.applications).select(
        *quality.GRAIN
    )


def quality_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 25 rows of the quality mart, by latest month and then highest volume."""
    raw = SourceTables(spark, source_dir)
    return quality.top_quality_rows(
        quality.quality_stability(raw.hires, raw.offers, raw.applications, raw.sources)
    )


def decline_reasons_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 25 rows of the decline reason mart, by latest month and then highest count."""
    raw = SourceTables(spark, source_dir)
    return quality.top_decline_reasons(
        quality.offer_decline_reasons(raw.offers, raw.applications)
    )


def hire_attribution_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the hires dropped or duplicated between the source and the quality and spend marts."""
    raw = SourceTables(spark, source_dir)
    return reconciliation.trace_attribution_loss(
        raw.hires, raw.applications, raw.job_board
    )


def kpi_defect_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the impact of duplicates, orphan records and rule violations on each monthly health KPI."""
    raw = SourceTables(spark, source_dir)
    return defects.defect_impact(
        raw.requisitions, raw.offers, raw.events, raw.applications
    )

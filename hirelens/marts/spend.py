"""Spend effectiveness mart: advertising costs and outcomes by month, source and campaign.

Months are activity months, not cohorts: spend, offers and hires are each grouped by their own date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import MONEY, or_zero, rounded_ratio
from hirelens.functions.text import UNKNOWN_ID, id_or_unknown
from hirelens.marts.attribution import (
    attribute_metrics,
    build_hire_metrics,
    build_offer_metrics,
)
from hirelens.operators.frames import union_by_name

ATTRIBUTION_KEYS = ("source_id", "campaign_id")
GRAIN = (MONTH, *ATTRIBUTION_KEYS)


def has_attribution_keys() -> Column:
    """Return true where both source and campaign are known, so outcomes can be joined to spend."""
    return (col("source_id") != UNKNOWN_ID) & (col("campaign_id") != UNKNOWN_ID)


def cost_per(count_col: str) -> Column:
    """Divide spend by `count_col`, rounded to cents; null if spend is null or the count is not positive."""
    return rounded_ratio("total_spend_usd", count_col, MONEY)


def spend_monthly(job_board: DataFrame) -> DataFrame:
    """Aggregate dated job-board rows by month, including credits and duplicates. All-null sums stay null."""
    dated = job_board.filter(col("date").isNotNull())
    return dated.groupBy(month_of("date"), *map(id_or_unknown, ATTRIBUTION_KEYS)).agg(
        count("*").alias("daily_rows"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("apply_starts").alias("total_apply_starts"),
        F.sum("applications_completed").alias("total_applications"),
        F.sum("spend_usd").cast(MONEY).alias("total_spend_usd"),
    )


def undated_spend(job_board: DataFrame) -> DataFrame:
    """Aggregate job-board rows with a null date by source and campaign. The marts exclude these rows."""
    undated = job_board.filter(col("date").isNull())
    return undated.groupBy(*map(id_or_unknown, ATTRIBUTION_KEYS)).agg(
        count("*").alias("daily_rows"),
        F.sum("spend_usd").cast(MONEY).alias("total_spend_usd"),
    )


def applications_monthly(applications: DataFrame) -> DataFrame:
    """Count dated ATS applications by month, source and campaign. Job-board counts may differ."""
    dated = applications.filter(col("apply_date").isNotNull())
    grouped = dated.groupBy(
        month_of("apply_date"), *map(id_or_unknown, ATTRIBUTION_KEYS)
    )
    return grouped.agg(count("*").alias("application_count"))


def attributed_offers(offers: DataFrame, applications: DataFrame) -> DataFrame:
    """Count offers of any status by month, source and campaign, regardless of spend."""
    attributed = attribute_metrics(
        build_offer_metrics(offers), applications, ATTRIBUTION_KEYS
    )
    return attributed.select(*GRAIN, col("offers").alias("offer_count"))


def attributed_hires(hires: DataFrame, applications: DataFrame) -> DataFrame:
    """Count hires by start month, source and campaign, regardless of spend."""
    attributed = attribute_metrics(
        build_hire_metrics(hires), applications, ATTRIBUTION_KEYS
    )
    return attributed.select(*GRAIN, col("hires").alias("hire_count"))


def attributed_outcomes(
    offers: DataFrame, hires: DataFrame, applications: DataFrame
) -> DataFrame:
    """Count offers and hires by month, source and campaign in a single join. Missing counts are null."""
    attributed = attribute_metrics(
        union_by_name(build_offer_metrics(offers), build_hire_metrics(hires)),
        applications,
        ATTRIBUTION_KEYS,
    )
    return attributed.select(
        *GRAIN, col("offers").alias("offer_count"), col("hires").alias("hire_count")
    )


def spend_effectiveness(
    job_board: DataFrame, applications: DataFrame, offers: DataFrame, hires: DataFrame
) -> DataFrame:
    """Return outcomes and unit costs for each month, source and campaign in the job-board feed.

    Outcomes are left-joined to spend, so those with no job-board row in the same month, or with
    an unknown source or campaign, are excluded. The sourcing funnel includes them.
    """
    outcomes = attributed_outcomes(
        offers, hires, applications.filter(has_attribution_keys())
    )
    joined = (
        spend_monthly(job_board).drop("daily_rows").join(outcomes, list(GRAIN), "left")
    )
    with_totals = joined.withColumns(
        {"total_hires": or_zero("hire_count"), "total_offers": or_zero("offer_count")}
    )
    return with_totals.drop("hire_count", "offer_count").withColumns(
        {
            "cost_per_application": cost_per("total_applications"),
            "cost_per_hire": cost_per("total_hires"),
        }
    )


def get_top_spend(spend: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top `limit` rows of the spend mart, by latest month and then highest spend."""
    return spend.orderBy(desc(MONTH), desc("total_spend_usd"), *ATTRIBUTION_KEYS).limit(
        limit
    )

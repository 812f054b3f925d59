"""Quality and stability: hire retention, offer declines and decline reasons by source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, upper
from pyspark.sql.types import DecimalType

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import or_zero, rounded_ratio
from hirelens.functions.rules import is_declined
from hirelens.functions.text import UNKNOWN_ID, trim_to_null
from hirelens.marts.attribution import (
    attribute_metrics,
    build_hire_metrics,
    build_offer_metrics,
)
from hirelens.operators.frames import union_by_name
from hirelens.operators.joins import lookup_join
from hirelens.sources.entities import source_profiles

GRAIN = (MONTH, "source_id")

_RATIO_TYPE = DecimalType(9, 4)


def _avg_rating() -> Column:
    return rounded_ratio("rating_points", "rated_hires", _RATIO_TYPE).alias(
        "avg_performance_rating_6mo"
    )


def hire_stability(hires: DataFrame, applications: DataFrame) -> DataFrame:
    """Return hire counts, early attrition counts and average performance rating by start month and source."""
    attributed = attribute_metrics(
        build_hire_metrics(hires), applications, ["source_id"]
    )
    return attributed.select(
        *GRAIN, "hires", "early_attrition_hires_90d", _avg_rating()
    )


def offer_declines(offers: DataFrame, applications: DataFrame) -> DataFrame:
    """Count offers of any status and declined offers by month and source."""
    return attribute_metrics(build_offer_metrics(offers), applications, ["source_id"])


def source_outcomes(
    hires: DataFrame, offers: DataFrame, applications: DataFrame, monthly: bool = True
) -> DataFrame:
    """Return monthly or all-time hire and offer metrics for each source with a hire or an offer."""
    metrics = union_by_name(build_hire_metrics(hires), build_offer_metrics(offers))
    attributed = attribute_metrics(
        metrics, applications, ["source_id"], by=[MONTH] if monthly else []
    )
    count_columns = ("hires", "early_attrition_hires_90d", "offers", "declined_offers")
    return attributed.withColumns({name: or_zero(name) for name in count_columns})


def quality_stability(
    hires: DataFrame, offers: DataFrame, applications: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build the quality mart, with one row per month and source that has a hire or an offer.

    The decline rate's denominator includes offers of every status, so it is not the complement of
    the health mart's acceptance rate, which counts only decided offers.
    """
    return lookup_join(
        source_outcomes(hires, offers, applications),
        source_profiles(sources),
        "source_id",
    ).select(
        *GRAIN,
        "source_type",
        "channel",
        "is_paid",
        "hires",
        "early_attrition_hires_90d",
        rounded_ratio("early_attrition_hires_90d", "hires", _RATIO_TYPE).alias(
            "early_attrition_rate_90d"
        ),
        "offers",
        "declined_offers",
        rounded_ratio("declined_offers", "offers", _RATIO_TYPE).alias(
            "offer_decline_rate"
        ),
        _avg_rating(),
    )


def offer_decline_reasons(offers: DataFrame, applications: DataFrame) -> DataFrame:
    """Count declined offers by month, source and reason.

    Reasons are trimmed and grouped case-insensitively. Each group uses the spelling that sorts first.
    """
    declines = offers.filter(col("offer_date").isNotNull() & is_declined()).select(
        "application_id",
        month_of("offer_date"),
        coalesce(trim_to_null("decline_reason"), lit(UNKNOWN_ID)).alias("spelling"),
        lit(1).alias("declined_offers"),
    )
    counts_by_spelling = attribute_metrics(
        declines, applications, ["source_id"], by=[MONTH, "spelling"]
    )
    counts_by_reason = counts_by_spelling.groupBy(*GRAIN, upper("spelling")).agg(
        F.min("spelling").alias("decline_reason"),
        F.sum("declined_offers").alias("declined_offers"),
    )
    return counts_by_reason.select(*GRAIN, "decline_reason", "declined_offers")


def top_quality_rows(quality: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top rows of the quality mart in descending order of month, hires and offers."""
    return quality.orderBy(
        desc(MONTH), desc("hires"), desc("offers"), "source_id"
    ).limit(limit)


def top_decline_reasons(reasons: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top rows of the decline reason mart in descending order of month and declined offers."""
    return reasons.orderBy(
        desc(MONTH), desc("declined_offers"), "source_id", "decline_reason"
    ).limit(limit)

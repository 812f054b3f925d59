"""Impact of audited data quality defects on the health KPIs, which are reported from uncleaned data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    inline,
    last,
    lit,
    struct,
)

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.rules import (
    BUSINESS_EVENT_KEY,
    closed_before_open,
    closed_without_date,
    is_late,
    is_sla_measured,
)
from hirelens.marts.health import KPIS, enterprise_health, health_with_sla_counts
from hirelens.operators.frames import struct_array
from hirelens.operators.joins import flag_key_exists

_KPI_VALUE_TYPE = "decimal(18,4)"


def defect_impact(
    requisitions: DataFrame,
    offers: DataFrame,
    events: DataFrame,
    applications: DataFrame,
) -> DataFrame:
    """Return the reported value, cleaned value and difference for each month and health KPI.

    Cleaning deduplicates rows and retried events, drops orphans and rows that violate a lifecycle
    rule, and recomputes SLA compliance from elapsed days instead of using the source flag.
    """
    is_invalid = coalesce(closed_before_open() | closed_without_date(), lit(False))
    valid_offers = offers.filter(coalesce("time_to_accept_days", lit(0)) >= 0)
    cleaned_health = health_with_sla_counts(
        requisitions.filter(~is_invalid).distinct(),
        _drop_orphans(valid_offers.distinct(), applications),
        _drop_orphans(_recompute_sla_counts(events), applications).drop(
            "application_id"
        ),
    )
    joined = enterprise_health(requisitions, offers, events).join(
        cleaned_health.select(MONTH, struct(*KPIS).alias("repaired")), MONTH, "left"
    )

    # The cleaned data may span fewer months. Its backlog is 0 before that range and forward-filled after it.
    cleaned = {kpi: col("repaired")[kpi] for kpi in KPIS}
    latest_backlog = last(cleaned["open_reqs_month_end"], ignorenulls=True).over(
        Window.orderBy(MONTH)
    )
    cleaned["open_reqs_month_end"] = coalesce(latest_backlog, lit(0))
    kpi_values = struct_array(
        {
            "kpi": kpi,
            "reported_value": col(kpi).cast(_KPI_VALUE_TYPE),
            "cleaned_value": cleaned[kpi].cast(_KPI_VALUE_TYPE),
        }
        for kpi in KPIS
    )
    unpivoted = joined.select(MONTH, kpi_values.alias("values")).select(
        MONTH, inline("values")
    )
    return unpivoted.withColumn(
        "difference",
        (col("cleaned_value") - col("reported_value")).cast(_KPI_VALUE_TYPE),
    )


def _recompute_sla_counts(events: DataFrame) -> DataFrame:
    """Compute deduplicated SLA counts per application and month. An event meets its SLA if none of its rows is late."""
    deduplicated = (
        events.filter(is_sla_measured())
        .groupBy(*BUSINESS_EVENT_KEY)
        .agg(bool_and(~is_late()).alias("met"))
    )
    return deduplicated.groupBy("application_id", month_of("event_ts")).agg(
        count("*").alias("sla_events_in_month"),
        count_if("met").alias("sla_met_in_month"),
    )


def _drop_orphans(df: DataFrame, applications: DataFrame) -> DataFrame:
    flagged = flag_key_exists(df, applications, "application_id", "is_linked")
    return flagged.filter(col("is_linked") | col("application_id").isNull()).drop(
        "is_linked"
    )

"""Enterprise health: backlog, time to fill, offer acceptance and SLA compliance by month.

No data cleaning is applied. Duplicates, orphans and inverted dates are all included so the
figures reconcile with the source tables. The audits report the extent of each defect.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, inline
from pyspark.sql.types import DecimalType

from hirelens.functions.conditions import is_valid_period
from hirelens.functions.dates import MONTH, month_number, month_of
from hirelens.functions.numbers import RATE, or_zero, rounded_ratio
from hirelens.functions.rules import (
    days_to_fill,
    is_accepted,
    is_decided,
    is_sla_measured,
)
from hirelens.marts.backlog import backlog, requisition_calendar
from hirelens.operators.frames import struct_array, union_by_name, sum_by
from hirelens.operators.intervals import MONTHS, PERIOD, Calendar, fill_gaps

KPIS = (
    "open_reqs_month_end",
    "avg_time_to_fill_days",
    "offer_accept_rate",
    "sla_compliance_rate",
)
SLA_COUNTS = ("sla_events_in_month", "sla_met_in_month")
OFFER_COUNTS = ("offers_decided_in_month", "offers_accepted_in_month")
_CLOSING_COUNTS = ("reqs_closed_in_month", "total_days_to_fill")


def sla_counts() -> list[Column]:
    """Return aggregates counting SLA-measured stage events and those that met it, using the source flag as is."""
    is_measured = is_sla_measured()
    return [
        count_if(is_measured).alias("sla_events_in_month"),
        count_if(is_measured & col("sla_met_flag")).alias("sla_met_in_month"),
    ]


def sla_compliance_rate() -> Column:
    """Compute the share of measured events that met their SLA from the `sla_counts` columns."""
    return rounded_ratio("sla_met_in_month", "sla_events_in_month", RATE).alias(
        "sla_compliance_rate"
    )


def _offer_accept_rate() -> Column:
    rate = rounded_ratio("offers_accepted_in_month", "offers_decided_in_month", RATE)
    return rate.alias("offer_accept_rate")


def _avg_time_to_fill() -> Column:
    avg_days = rounded_ratio(
        "total_days_to_fill", "reqs_closed_in_month", DecimalType(10, 2)
    )
    return avg_days.alias("avg_time_to_fill_days")


def _requisition_activity(requisitions: DataFrame) -> DataFrame:
    """Aggregate net backlog change, closed requisitions and total days to fill by open or close month."""
    in_backlog = is_valid_period("open_date", "close_date").cast("int")
    open_event = {
        MONTH: month_of("open_date"),
        "backlog_change": in_backlog,
    } | dict.fromkeys(_CLOSING_COUNTS, 0)
    close_event = {
        MONTH: month_of("close_date"),
        "backlog_change": -in_backlog,
        "reqs_closed_in_month": days_to_fill().isNotNull().cast("int"),
        "total_days_to_fill": days_to_fill(),
    }
    return sum_by(
        requisitions.select(inline(struct_array([open_event, close_event]))), MONTH
    )


def _offer_activity(offers: DataFrame) -> DataFrame:
    return offers.groupBy(month_of("offer_date")).agg(
        count_if(is_decided()).alias("offers_decided_in_month"),
        count_if(is_accepted()).alias("offers_accepted_in_month"),
    )


def _event_activity(events: DataFrame) -> DataFrame:
    return events.groupBy(month_of("event_ts")).agg(*sla_counts())


def activity_calendar(
    requisitions: DataFrame, offers: DataFrame, events: DataFrame
) -> Calendar:
    """Return a monthly calendar spanning all open, close, offer and stage event dates."""
    dates = union_by_name(
        requisitions.select("open_date", "close_date"),
        offers.select("offer_date"),
        events.select("event_ts"),
    )
    return Calendar.spanning(dates, *dates.columns)


def open_at_month_end(requisitions: DataFrame) -> DataFrame:
    """Count the requisitions open on the last day of each month, excluding those that close on that day."""
    monthly_backlog = backlog(
        requisitions, requisition_calendar(requisitions), by=(), dense=True
    )
    return monthly_backlog.select(MONTH, col("open_reqs").alias("open_reqs_month_end"))


def time_to_fill(requisitions: DataFrame) -> DataFrame:
    """Return the count and average days from open to close of requisitions with both dates, by close month."""
    monthly_closings = _requisition_activity(requisitions).filter(
        col("reqs_closed_in_month") > 0
    )
    return monthly_closings.select(MONTH, "reqs_closed_in_month", _avg_time_to_fill())


def offer_acceptance(offers: DataFrame) -> DataFrame:
    """Return decided and accepted offer counts and the acceptance rate by offer month."""
    decided_offers = offers.filter(col("offer_date").isNotNull() & is_decided())
    return _offer_activity(decided_offers).select("*", _offer_accept_rate())


def sla_compliance(events: DataFrame) -> DataFrame:
    """Return SLA-measured and compliant event counts and the compliance rate by event month."""
    return _event_activity(events.filter(is_sla_measured())).select(
        "*", sla_compliance_rate()
    )


def enterprise_health(
    requisitions: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the health mart, with all four KPIs for every month from the first to the last activity.

    Each table is scanned once and aggregated by month, and the calendar and backlog are derived from
    that small result. Missing counts are 0, and rates with a zero denominator are null.
    """
    return health_with_sla_counts(requisitions, offers, _event_activity(events))


def health_with_sla_counts(
    requisitions: DataFrame, offers: DataFrame, event_counts: DataFrame
) -> DataFrame:
    """Build the health mart from pre-aggregated `SLA_COUNTS`, which may have multiple rows per month."""
    additive_columns = [*_CLOSING_COUNTS, *OFFER_COUNTS, *SLA_COUNTS]
    activity = union_by_name(
        _requisition_activity(requisitions), _offer_activity(offers), event_counts
    )
    monthly = sum_by(activity.filter(col(MONTH).isNotNull()), MONTH).select(
        month_number(MONTH).alias(PERIOD),
        F.sum(or_zero("backlog_change"))
        .over(Window.orderBy(MONTH))
        .alias("open_reqs_month_end"),
        *map(or_zero, additive_columns),
    )
    return fill_gaps(monthly, (), additive_columns).select(
        MONTHS.date_column(),
        "open_reqs_month_end",
        "reqs_closed_in_month",
        _avg_time_to_fill(),
        *OFFER_COUNTS,
        _offer_accept_rate(),
        *SLA_COUNTS,
        sla_compliance_rate(),
    )


def latest_months(health: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent months of the health mart, newest first."""
    return health.orderBy(desc(MONTH)).limit(limit)

"""Shared business rules for the KPIs, defined as expressions over source columns."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, struct

from hirelens.functions.conditions import all_not_null
from hirelens.functions.text import has_status

# Last day of the reporting snapshot, and the age in days above which a pending item is at risk.
SNAPSHOT_DATE = date(2026, 3, 31)
RISK_THRESHOLD_DAYS = 60

# Terminal stages of an application.
FINAL_STAGES = ("Hired", "Rejected", "Withdrawn")

# Natural key of a business event. Retries repeat these values with a new stage_event_id.
BUSINESS_EVENT_KEY = (
    "application_id",
    "event_ts",
    "from_stage",
    "to_stage",
    "event_type",
    "actor_type",
    "recruiter_id",
)


def is_open_on(as_of_date: Column) -> Column:
    """Check whether `as_of_date` is in a requisition's [open_date, close_date) range, regardless of status."""
    return (col("open_date") <= as_of_date) & (
        col("close_date").isNull() | (col("close_date") > as_of_date)
    )


def closed_before_open() -> Column:
    """Check whether a requisition's close date precedes its open date."""
    return col("close_date") < col("open_date")


def closed_without_date() -> Column:
    """Check whether a Closed requisition has no close date, which leaves it in the backlog indefinitely."""
    return has_status("status", "Closed") & col("close_date").isNull()


def is_cancelled() -> Column:
    """Check whether a requisition was cancelled. Return false for a null status."""
    return coalesce(has_status("status", "Cancelled"), lit(False))


def days_to_fill() -> Column:
    """Return the days from a requisition's open date to its close date, negative if the dates are inverted."""
    return datediff("close_date", "open_date")


def is_accepted() -> Column:
    """Check whether an offer was accepted."""
    return has_status("offer_status", "Accepted")


def is_declined() -> Column:
    """Check whether an offer was declined."""
    return has_status("offer_status", "Declined")


def is_decided() -> Column:
    """Check whether an offer was accepted or declined. Excludes pending, expired and rescinded offers."""
    return has_status("offer_status", "Accepted", "Declined")


def is_sla_measured() -> Column:
    """Check whether a stage event has the fields required to count towards SLA compliance."""
    return all_not_null(
        "event_ts", "sla_days_target", "days_in_previous_stage", "sla_met_flag"
    )


def is_late() -> Column:
    """Check whether a stage event exceeded its SLA target, regardless of `sla_met_flag`."""
    return col("days_in_previous_stage") > col("sla_days_target")


def is_stage_transition() -> Column:
    """Check whether a stage event has the fields required to place it in an application's history."""
    return all_not_null("application_id", "event_ts", "to_stage")


def is_final_stage(stage_column: str) -> Column:
    """Check whether `stage_column` holds one of the `FINAL_STAGES`."""
    return col(stage_column).isin(*FINAL_STAGES)


def event_order_key(timestamp_column: str, stage_column: str) -> Column:
    """Build a sort key whose maximum identifies an application's current event.

    Events are ordered by timestamp. Ties are broken by preferring a final stage, then the
    greatest stage name, so the result is independent of arrival order.
    """
    return struct(
        timestamp_column, is_final_stage(stage_column).alias("is_final"), stage_column
    )

"""The requisition backlog over time, reconstructed from open and close dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hirelens.operators.intervals import (
    MONTHS,
    Calendar,
    Grain,
    summarize_open_intervals,
)


def requisition_calendar(requisitions: DataFrame, grain: Grain = MONTHS) -> Calendar:
    """Return a calendar spanning the earliest to the latest open or close date."""
    return Calendar.spanning(requisitions, "open_date", "close_date", grain=grain)


def backlog(
    requisitions: DataFrame, calendar: Calendar, by: Sequence[str], **options
) -> DataFrame:
    """Apply `summarize_open_intervals` to requisitions, returning the count as `open_reqs`. Status is ignored."""
    summary = summarize_open_intervals(
        requisitions, "open_date", "close_date", calendar, by, **options
    )
    return summary.withColumnRenamed("open_count", "open_reqs")

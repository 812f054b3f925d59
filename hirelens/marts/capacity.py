"""Recruiter capacity: each recruiter's month-end workload against their target."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from hirelens.functions.dates import MONTH
from hirelens.functions.text import UNKNOWN_LABEL, trim_to_null
from hirelens.marts.backlog import backlog, requisition_calendar
from hirelens.operators.frames import create_literal_df, union_by_name
from hirelens.operators.intervals import Calendar
from hirelens.operators.joins import lookup_join
from hirelens.sources.entities import recruiter_targets

CAPACITY_TARGET_COLUMN = "capacity_target_open_reqs"

# A freshly built mart is partitioned by these columns, so windows over them need no shuffle.
RECRUITER_COLUMNS = ("recruiter_id", "is_unknown", CAPACITY_TARGET_COLUMN)


def recruiter_capacity(
    requisitions: DataFrame, recruiters: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Build the capacity mart, with one row per month and recruiter, including idle recruiters.

    The calendar defaults to the date range of the requisitions. Those with a missing or unmatched
    recruiter are assigned to the Unknown member, so monthly totals reconcile with the enterprise backlog.
    """
    known = recruiter_targets(recruiters).withColumn("is_unknown", lit(False))
    unknown = create_literal_df(
        recruiters.sparkSession, [{"recruiter_id": UNKNOWN_LABEL, "is_unknown": True}]
    )
    intervals = requisitions.select(
        trim_to_null("recruiter_id").alias("recruiter_id"), "open_date", "close_date"
    )
    unmatched = col("is_unknown").isNull()
    assigned = lookup_join(intervals, known, "recruiter_id").withColumns(
        {
            "recruiter_id": when(unmatched, UNKNOWN_LABEL).otherwise(
                col("recruiter_id")
            ),
            "is_unknown": unmatched,
        }
    )

    # Union in the dimension members with null dates so idle recruiters get zero-filled months.
    calendar = calendar or requisition_calendar(requisitions)
    workloads = backlog(
        union_by_name(assigned, known, unknown), calendar, RECRUITER_COLUMNS, dense=True
    )
    gap = col("open_reqs") - col(CAPACITY_TARGET_COLUMN)
    return workloads.select(
        MONTH,
        "recruiter_id",
        "is_unknown",
        col("open_reqs").alias("open_reqs_month_end"),
        CAPACITY_TARGET_COLUMN,
        gap.alias("capacity_gap"),
        coalesce(gap > 0, lit(False)).alias("is_over_capacity"),
    )


def known_recruiter_workloads(capacity: DataFrame) -> DataFrame:
    """Filter the Unknown member out of the capacity mart and rename the workload column to `open_reqs`."""
    return capacity.filter(~col("is_unknown")).withColumnRenamed(
        "open_reqs_month_end", "open_reqs"
    )


def top_workloads(capacity: DataFrame, limit: int = 25) -> DataFrame:
    """Return the busiest recruiters in the latest month of the capacity mart, breaking ties by ascending id."""
    sort_order = (desc(MONTH), desc("open_reqs"), "recruiter_id")
    top_rows = known_recruiter_workloads(capacity).orderBy(*sort_order).limit(limit)
    # The window covers only the top rows, which include earlier months if there are fewer than `limit` recruiters.
    window = Window.orderBy(*sort_order)
    ranked = top_rows.withColumns(
        {"load_rank": row_number().over(window), "latest": F.max(MONTH).over(window)}
    )
    return ranked.filter(col(MONTH) == col("latest")).select(
        MONTH,
        "load_rank",
        "recruiter_id",
        "open_reqs",
        CAPACITY_TARGET_COLUMN,
        "capacity_gap",
    )

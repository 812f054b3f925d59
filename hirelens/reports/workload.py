"""Recruiter workload reports: backlog distribution and the effect of overload on SLA compliance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, to_date

from hirelens.functions.dates import MONTH
from hirelens.functions.numbers import safe_divide, total
from hirelens.functions.rules import is_sla_measured
from hirelens.functions.text import trim_to_null
from hirelens.marts.capacity import (
    RECRUITER_COLUMNS,
    CAPACITY_TARGET_COLUMN,
    known_recruiter_workloads,
)
from hirelens.operators.frames import union_by_name, sum_by
from hirelens.operators.intervals import to_change_events
from hirelens.operators.ranking import with_pareto_rank
from hirelens.operators.trends import lag_months, consecutive_months_id
from hirelens.sources.entities import recruiter_targets


def over_capacity_summary(capacity: DataFrame) -> DataFrame:
    """Return the monthly count and percentage of recruiters over capacity, among those with a target."""
    with_target_count = count(CAPACITY_TARGET_COLUMN)
    over_capacity_count = count_if("is_over_capacity")
    return capacity.groupBy(MONTH).agg(
        with_target_count.alias("recruiters_with_target"),
        over_capacity_count.alias("recruiters_over_capacity"),
        total("capacity_gap", col("is_over_capacity")).alias("excess_reqs"),
        safe_divide(over_capacity_count * 100, with_target_count).alias(
            "percent_over_capacity"
        ),
    )


def backlog_concentration(capacity: DataFrame) -> DataFrame:
    """Rank each month's recruiters with open requisitions by descending load, with cumulative backlog share."""
    active = (
        known_recruiter_workloads(capacity)
        .filter(col("open_reqs") > 0)
        .select(MONTH, "recruiter_id", "open_reqs")
    )
    ranked = with_pareto_rank(active, [MONTH], "open_reqs", "recruiter_id")
    return ranked.select(
        *active.columns,
        col("rank").cast("int").alias("load_rank"),
        col("share").alias("load_share"),
        "cumulative_share",
    )


def month_over_month(capacity: DataFrame) -> DataFrame:
    """Compare each recruiter's workload with the previous month."""
    previous = lag_months("open_reqs", 1, RECRUITER_COLUMNS)
    change = col("open_reqs") - previous
    return known_recruiter_workloads(capacity).select(
        MONTH,
        "recruiter_id",
        "open_reqs",
        previous.alias("previous_open_reqs"),
        change.alias("load_change"),
        safe_divide(change, previous).alias("change_rate"),
    )


def over_capacity_streaks(capacity: DataFrame) -> DataFrame:
    """Find each recruiter's streaks of consecutive months over capacity and flag the ongoing ones."""
    # Every recruiter has a row for every month, so the per-recruiter max is the mart's latest month.
    is_latest = col(MONTH) == F.max(MONTH).over(Window.partitionBy(*RECRUITER_COLUMNS))
    overloaded = capacity.withColumn("is_latest", is_latest).filter("is_over_capacity")
    streaks = overloaded.withColumn(
        "run", consecutive_months_id(RECRUITER_COLUMNS)
    ).groupBy(*RECRUITER_COLUMNS, "run")
    return streaks.agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        count("*").cast("int").alias("streak_months"),
        F.max("capacity_gap").alias("peak_gap"),
        bool_or("is_latest").alias("is_ongoing"),
    ).drop("is_unknown", CAPACITY_TARGET_COLUMN, "run")


def sla_under_load(
    events: DataFrame, requisitions: DataFrame, recruiters: DataFrame
) -> DataFrame:
    """Compare each recruiter's SLA compliance on days over capacity and days within capacity.

    Events and workload deltas are unioned and summed per recruiter and day. A running total of the
    deltas gives the daily load, which avoids joining events to requisitions.
    """
    recruiter_id = trim_to_null("recruiter_id")
    sla_events = events.filter(is_sla_measured()).select(
        recruiter_id.alias("recruiter_id"),
        to_date("event_ts").alias("day"),
        lit(1).alias("events"),
        col("sla_met_flag").cast("int").alias("met"),
    )
    cleaned_reqs = requisitions.withColumn("recruiter_id", recruiter_id)
    load_deltas = to_change_events(
        cleaned_reqs, "open_date", "close_date", ["recruiter_id"]
    )
    daily_totals = sum_by(union_by_name(sla_events, load_deltas), "recruiter_id", "day")
    load = coalesce(
        F.sum("change").over(Window.partitionBy("recruiter_id").orderBy("day")), lit(0)
    )
    targets = recruiter_targets(recruiters).filter(
        col(CAPACITY_TARGET_COLUMN).isNotNull()
    )
    active_days = (
        daily_totals.withColumn("load", load)
        .filter(col("events") > 0)
        .join(targets, "recruiter_id")
    )

    is_overloaded = col("load") > col(CAPACITY_TARGET_COLUMN)
    return active_days.groupBy("recruiter_id").agg(
        total("events", is_overloaded).alias("events_over_capacity"),
        total("events", ~is_overloaded).alias("events_within_capacity"),
        safe_divide(total("met", is_overloaded), total("events", is_overloaded)).alias(
            "sla_rate_over_capacity"
        ),
        safe_divide(
            total("met", ~is_overloaded), total("events", ~is_overloaded)
        ).alias("sla_rate_within_capacity"),
        safe_divide(
            F.sum(col("load").cast("double") * col("events")), F.sum("events")
        ).alias("avg_load"),
    )

"""Reports on hiring stage transitions, durations and bottlenecks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, percentile_approx, to_date

from hirelens.functions.conditions import all_not_null
from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import safe_divide
from hirelens.functions.rules import (
    FINAL_STAGES,
    is_final_stage,
    is_late,
    is_stage_transition,
    event_order_key,
)
from hirelens.functions.text import label_or_unknown
from hirelens.operators.intervals import Calendar, summarize_open_intervals
from hirelens.operators.joins import lookup_join
from hirelens.operators.markov import absorption_probabilities
from hirelens.operators.quantiles import FREQUENCY, exact_quantiles, build_histogram
from hirelens.sources.entities import follow, deduplicate_by_key, with_role

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def bottlenecks(
    events: DataFrame,
    applications: DataFrame,
    requisitions: DataFrame,
    roles: DataFrame,
) -> DataFrame:
    """Compute mean, median and 90th percentile days in stage, and the late rate, per specialty and stage.

    Specialties are resolved per application first, so the event log is joined only once.
    """
    application_keys = deduplicate_by_key(
        "application_id", applications.select("application_id", "req_id")
    )
    application_roles = follow(application_keys, "req_id", requisitions, "role_id")
    specialty_lookup = with_role(application_roles, roles).select(
        "application_id", "specialty"
    )
    durations = events.filter(
        col("from_stage").isNotNull() & (col("days_in_previous_stage") >= 0)
    ).select(
        "application_id",
        "from_stage",
        col("days_in_previous_stage").alias("days"),
        is_late().alias("is_late"),
    )
    durations_with_specialty = lookup_join(
        durations, specialty_lookup, "application_id"
    ).withColumn("specialty", label_or_unknown("specialty"))

    group_cols = ["specialty", "from_stage"]
    histogram = build_histogram(
        durations_with_specialty,
        group_cols,
        "days",
        count("is_late").alias("targeted"),
        count_if("is_late").alias("late"),
    )
    return exact_quantiles(
        histogram,
        group_cols,
        "days",
        {"median_days": 0.5, "p90_days": 0.9},
        F.sum(FREQUENCY).alias("moves"),
        safe_divide(F.sum(col("days") * col(FREQUENCY)), F.sum(FREQUENCY)).alias(
            "avg_days"
        ),
        safe_divide(F.sum("late"), F.sum("targeted")).alias("late_rate"),
    ).select(*group_cols, "moves", "avg_days", "median_days", "p90_days", "late_rate")


def stage_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of days spent in each stage, per month."""
    valid_events = events.filter(
        all_not_null("event_ts", "from_stage", "days_in_previous_stage")
    )
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx(
        "days_in_previous_stage", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return valid_events.groupBy(month_of("event_ts"), "from_stage").agg(
        count("*").alias("moves"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def month_end_inventory(events: DataFrame) -> DataFrame:
    """Compute the application count and wait times for each active stage at every month end.

    Only an application's last event in a month determines its month-end stage, so events are reduced to
    those first. Each one starts an interval that ends at the next.
    """
    transitions = events.filter(is_stage_transition())
    by_application_month = transitions.groupBy("application_id", month_of("event_ts"))
    latest_monthly_events = by_application_month.agg(
        F.max(event_order_key("event_ts", "to_stage")).alias("last")
    ).select(
        "application_id",
        col("last.to_stage").alias("stage"),
        to_date("last.event_ts").alias("entered"),
    )
    stage_intervals = latest_monthly_events.withColumn(
        "left",
        lead("entered").over(Window.partitionBy("application_id").orderBy("entered")),
    )
    calendar = Calendar.spanning(transitions, "event_ts")
    return summarize_open_intervals(
        stage_intervals.filter(~is_final_stage("stage")),
        "entered",
        "left",
        calendar,
        ["stage"],
    ).select(
        MONTH,
        "stage",
        col("open_count").alias("applications"),
        col("avg_age_days").alias("avg_wait_days"),
        col("max_age_days").alias("max_wait_days"),
    )


def outcome_probabilities(events: DataFrame) -> DataFrame:
    """Compute each active stage's absorption probabilities (hired, rejected, withdrawn) from observed transitions."""
    transitions = events.filter(
        all_not_null("from_stage", "to_stage") & ~is_final_stage("from_stage")
    )
    transition_counts = transitions.groupBy(
        col("from_stage").alias("state"), col("to_stage").alias("target")
    ).count()
    return absorption_probabilities(transition_counts, FINAL_STAGES).select(
        col("state").alias("stage"),
        col("count").alias("moves"),
        *(
            col("chances")[index].alias(f"p_{stage.lower()}")
            for index, stage in enumerate(FINAL_STAGES)
        ),
    )

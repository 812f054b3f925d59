"""Chronological order checks across tables and within each application's stage history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hour,
    lag,
    lead,
    lit,
    to_date,
    unix_date,
    when,
)

from hirelens.functions.numbers import total
from hirelens.functions.rules import is_final_stage, is_stage_transition
from hirelens.operators.frames import aggregate_to_rows, union_by_name
from hirelens.sources.entities import follow
from hirelens.sources.tables import Tables


def audit_timelines(tables: Tables) -> DataFrame:
    """Count checked rows and violations for each cross-table date ordering rule.

    Each date is compared with the earliest corresponding date among the related rows. Events,
    offers and hires are pre-aggregated by application and day to limit join skew from hot keys.
    """
    applications = tables["fact_application"]
    with_lead_date = follow(
        applications, "candidate_id", tables["fact_candidate"], "lead_create_date"
    )
    with_req_dates = follow(
        with_lead_date, "req_id", tables["fact_requisition"], "open_date", "close_date"
    )
    activity_df = union_by_name(
        tables["fact_stage_event"].select(
            "application_id", to_date("event_ts").alias("event_date")
        ),
        tables["fact_offer"].select("application_id", "offer_date"),
    )
    daily_activity = activity_df.groupBy(*activity_df.columns).count()
    daily_starts = (
        tables["fact_hire_hris"].groupBy("application_id", "start_date").count()
    )
    apply_date = col("apply_date")
    return union_by_name(
        _count_violations(
            with_req_dates.withColumn("count", lit(1)),
            apply_before_lead=apply_date < col("lead_create_date"),
            apply_before_open=apply_date < col("open_date"),
            apply_after_close=apply_date > col("close_date"),
        ),
        _count_violations(
            follow(daily_activity, "application_id", applications, "apply_date"),
            event_before_apply=col("event_date") < apply_date,
            offer_before_apply=col("offer_date") < apply_date,
        ),
        _count_violations(
            follow(daily_starts, "application_id", tables["fact_offer"], "offer_date"),
            start_before_offer=col("start_date") < col("offer_date"),
        ),
    )


def _count_violations(df: DataFrame, **rules: Column) -> DataFrame:
    """Count checked rows and violations per rule, weighting each row by its `count` column."""
    entries = (
        {
            "rule": name,
            "checked_rows": total("count", violated.isNotNull()),
            "bad_rows": total("count", violated),
        }
        for name, violated in rules.items()
    )
    return aggregate_to_rows(df, entries)


def find_sequence_breaks(events: DataFrame) -> DataFrame:
    """Return applications whose stage transitions are not contiguous or continue after a final stage.

    Events are bucketed by hour so that a hot key, such as a placeholder ID, is spread across many tasks.
    """
    transitions = events.filter(is_stage_transition()).select(
        "application_id", "event_ts", "from_stage", "to_stage"
    )
    metrics_df = _audit_sequences(
        transitions, unix_date(to_date("event_ts")) * 24 + hour("event_ts")
    )
    return metrics_df.filter((col("chain_breaks") > 0) | (col("moves_after_end") > 0))


def _audit_sequences(transitions: DataFrame, time_bucket: Column) -> DataFrame:
    """Check each application's transitions within each `time_bucket`, then across bucket boundaries."""
    bucket_window = Window.partitionBy("application_id", "stretch").orderBy(
        "event_ts", "from_stage", "to_stage"
    )
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    sequenced_df = (
        transitions.distinct()
        .withColumn("stretch", time_bucket)
        .withColumns(
            {
                "previous_stage": lag("to_stage").over(bucket_window),
                "is_tied": lag("event_ts").over(bucket_window) == col("event_ts"),
                "is_last": lead("to_stage").over(bucket_window).isNull(),
                "has_ended": bool_or(is_final_stage("to_stage")).over(preceding_window),
            }
        )
    )
    is_first = col("previous_stage").isNull()
    bucket_metrics = sequenced_df.groupBy("application_id", "stretch").agg(
        count("*").alias("moves"),
        count_if(
            ~is_first & ~col("from_stage").eqNullSafe(col("previous_stage"))
        ).alias("breaks"),
        count_if("has_ended").alias("after_end"),
        count_if("is_tied").alias("ties"),
        F.max(when(is_first, col("from_stage"))).alias("entered_from"),
        F.max(when(col("is_last"), col("to_stage"))).alias("left_in"),
        bool_or(is_final_stage("to_stage")).alias("ends"),
    )

    application_window = Window.partitionBy("application_id").orderBy("stretch")
    with_boundary_flags = bucket_metrics.withColumns(
        {
            "breaks_joint": ~col("entered_from").eqNullSafe(
                lag("left_in").over(application_window)
            ),
            "has_ended": bool_or("ends").over(
                application_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    return with_boundary_flags.groupBy("application_id").agg(
        F.sum("moves").alias("moves"),
        (F.sum("breaks") + count_if("breaks_joint")).alias("chain_breaks"),
        F.sum(when(col("has_ended"), col("moves")).otherwise(col("after_end"))).alias(
            "moves_after_end"
        ),
        F.sum("ties").alias("tied_moves"),
    )

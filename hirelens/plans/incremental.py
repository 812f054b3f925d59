"""Incremental updates that keep stored tables current without a full rebuild.

All jobs are idempotent: redelivering a load or retrying it after a failure has no further effect.
Event loads rely on a batch number from the caller, which the table commits atomically with its
rows. The other jobs are inherently idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit, struct

from hirelens.dimensions.labels import REGION
from hirelens.errors import InputError
from hirelens.functions.dates import MONTH
from hirelens.functions.rules import is_stage_transition, event_order_key
from hirelens.marts.health import SLA_COUNTS, sla_compliance, sla_compliance_rate
from hirelens.marts.spend import GRAIN, spend_monthly
from hirelens.sources.tables import Tables
from hirelens.warehouse.merging import merge
from hirelens.warehouse.store import StoredTable, Warehouse, month_partition_names


def merge_sla_load(warehouse: Warehouse, events: DataFrame, load: int) -> StoredTable:
    """Merge a batch of events into monthly SLA compliance; late-arriving events update their own months."""

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        monthly_totals = df.groupBy(MONTH).agg(
            *(F.sum(name).alias(name) for name in SLA_COUNTS),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        return monthly_totals.select(
            MONTH, *SLA_COUNTS, sla_compliance_rate(), "first_batch", "last_batch"
        )

    table = warehouse.table("sla_compliance_monthly")
    counts = sla_compliance(events).withColumns(
        {"first_batch": lit(load), "last_batch": lit(load)}
    )
    merge(table, counts, aggregate_by_month, load)
    return table


def upsert_application_status(
    warehouse: Warehouse, events: DataFrame, load: int
) -> StoredTable:
    """Upsert each application's current stage; an older event never overwrites a newer one.

    The table is partitioned by the month in which the stage was entered, so partitions whose
    applications no longer change are not rewritten.
    """

    def get_latest_status(df: DataFrame) -> DataFrame:
        batch_tiebreak = -col("changed_in_batch")
        sort_key = struct(
            event_order_key("stage_since", "current_stage").alias("event"),
            batch_tiebreak,
            "changed_in_batch",
        )
        latest = df.groupBy("application_id").agg(F.max(sort_key).alias("winner"))
        return latest.select(
            "application_id",
            "winner.event.current_stage",
            "winner.event.stage_since",
            "winner.changed_in_batch",
        )

    table = warehouse.table("application_status", month_of="stage_since")
    transitions = events.filter(is_stage_transition()).select(
        "application_id",
        col("to_stage").alias("current_stage"),
        col("event_ts").alias("stage_since"),
        lit(load).alias("changed_in_batch"),
    )
    merge(
        table,
        get_latest_status(transitions),
        get_latest_status,
        load,
        moving_key="application_id",
    )
    return table


def upsert_regions(warehouse: Warehouse, tables: Tables, load: int) -> StoredTable:
    """Append new regions from `tables` to the stored dimension; existing surrogate keys never change."""
    table = warehouse.table("dim_region_stable")
    new_regions = (
        REGION.build(tables)
        if table.current() is None
        else REGION.additions(tables, table.read())
    )
    if not new_regions.isEmpty():
        table.append(
            new_regions.select(
                REGION.key,
                REGION.upper_name,
                "is_unknown",
                lit(load).alias("first_load"),
            )
        )
    return table


def _get_spend_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("spend_rollup", month_of=MONTH)


def _build_spend_rollup(job_board: DataFrame, is_backfilled: bool) -> DataFrame:
    metric_cols = ("daily_rows", "total_applications", "total_spend_usd")
    return spend_monthly(job_board).select(
        *GRAIN, *metric_cols, lit(is_backfilled).alias("is_backfilled")
    )


def write_spend_rollup(warehouse: Warehouse, job_board: DataFrame) -> DataFrame:
    """Overwrite the entire monthly spend rollup and return the stored rows."""
    return _get_spend_table(warehouse).replace(
        _build_spend_rollup(job_board, is_backfilled=False)
    )


def backfill_spend(
    warehouse: Warehouse, corrected: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Backfill a range of the rollup's month partitions from `corrected` and return the full table.

    Partitions in the range with no corrected rows are emptied. The backfill reads and writes no other partition.
    """
    months = month_partition_names(first_month, last_month)
    if not months:
        raise InputError(f"the range from {first_month} to {last_month} holds no month")
    in_range = corrected.filter(
        col("date").between(first_month.replace(day=1), last_day(lit(last_month)))
    )
    return _get_spend_table(warehouse).replace_months(
        _build_spend_rollup(in_range, is_backfilled=True), months
    )

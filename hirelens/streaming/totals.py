"""Incremental aggregations over streaming feeds.

Each micro-batch is pre-aggregated before joining any static table, which avoids skew from hot keys.
The aggregates are then merged into the affected partitions of the target table, which is the only state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import cast_money, total
from hirelens.functions.rules import is_late, is_sla_measured
from hirelens.functions.text import (
    UNKNOWN_LABEL,
    id_or_unknown,
    is_missing,
    trim_to_null,
)
from hirelens.marts.health import sla_compliance_rate, sla_counts
from hirelens.marts.spend import cost_per
from hirelens.operators.frames import union_by_name, sum_by
from hirelens.operators.joins import lookup_join, flag_key_exists, prefilter_by_keys
from hirelens.streaming.feeds import build_warehouse_writer
from hirelens.warehouse.merging import merge
from hirelens.warehouse.store import Warehouse

RECRUITER_SLA_TABLE = "recruiter_sla_monthly"
LOAD_QUALITY_TABLE = "load_quality_daily"
CAMPAIGN_SPEND_TABLE = "campaign_spend_monthly"

# An event is expected to arrive in the following night's load.
EXPECTED_DELAY_DAYS = 1


def recruiter_sla(
    events: DataFrame, recruiters: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain SLA compliance per month and recruiter. IDs missing from `recruiters` map to Unknown."""
    recruiter_id = trim_to_null("recruiter_id").alias("recruiter_id")
    table = warehouse.table(RECRUITER_SLA_TABLE, month_of=MONTH)

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return sum_by(df, MONTH, "recruiter_id").select("*", sla_compliance_rate())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.filter(is_sla_measured())
            .groupBy(month_of("event_ts"), recruiter_id)
            .agg(*sla_counts())
        )
        flagged_df = flag_key_exists(
            counts_df, recruiters.select(recruiter_id), "recruiter_id", "is_listed"
        )
        conformed_id = when(col("is_listed"), col("recruiter_id")).otherwise(
            UNKNOWN_LABEL
        )
        merge(
            table,
            flagged_df.withColumn("recruiter_id", conformed_id).drop("is_listed"),
            aggregate_metrics,
            batch_id,
        )

    return build_warehouse_writer(events, warehouse, RECRUITER_SLA_TABLE, process_batch)


def load_quality(
    events: DataFrame, applications: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain counts of missing keys, orphans, inconsistent SLA flags and late rows per nightly load.

    Application IDs are scanned for each batch, but only those that may appear in the batch are shuffled.
    """
    table = warehouse.table(LOAD_QUALITY_TABLE)
    count_cols = (
        "total_rows",
        "missing_key_rows",
        "orphan_rows",
        "inconsistent_sla_rows",
        "late_rows",
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("load_date").agg(
            *(total(name).alias(name) for name in count_cols),
            F.max("max_delay_days").alias("max_delay_days")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.withColumn("load_date", to_date("loaded_ts"))
        delay_days = datediff("load_date", to_date("event_ts"))
        metrics_df = events_df.groupBy("load_date").agg(
            count("*").alias("total_rows"),
            count_if(is_missing("stage_event_id")).alias("missing_key_rows"),
            count_if(col("sla_met_flag") == is_late()).alias("inconsistent_sla_rows"),
            count_if(delay_days > EXPECTED_DELAY_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
        grouped = events_df.filter(col("application_id").isNotNull()).groupBy(
            "load_date", "application_id"
        )
        known_ids_df = prefilter_by_keys(
            applications.select("application_id"), batch_df, "application_id"
        ).distinct()
        orphans_df = grouped.agg(count("*").alias("orphan_rows")).join(
            known_ids_df, "application_id", "left_anti"
        )
        merge(
            table,
            aggregate_metrics(union_by_name(metrics_df, orphans_df)),
            aggregate_metrics,
            batch_id,
        )

    return build_warehouse_writer(events, warehouse, LOAD_QUALITY_TABLE, process_batch)


def campaign_spend(
    job_board: DataFrame, campaigns: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain monthly spend per campaign and the amount spent outside the campaign's date range."""
    table = warehouse.table(CAMPAIGN_SPEND_TABLE, month_of=MONTH)
    schedules_df = campaigns.groupBy("campaign_id").agg(
        F.min("start_date").alias("starts"), F.max("end_date").alias("ends")
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return sum_by(df, MONTH, "campaign_id").select(
            MONTH,
            "campaign_id",
            cast_money("total_spend_usd"),
            "total_applications",
            cost_per("total_applications").alias("cost_per_application"),
            cast_money("off_schedule_spend_usd"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy("date", id_or_unknown("campaign_id")).agg(
            F.sum("spend_usd").alias("total_spend_usd"),
            F.sum("applications_completed").alias("total_applications"),
        )
        is_off_schedule = (col("date") < col("starts")) | (col("date") > col("ends"))
        updates_df = lookup_join(daily_df, schedules_df, "campaign_id").select(
            month_of("date"),
            "campaign_id",
            "total_spend_usd",
            "total_applications",
            coalesce(when(is_off_schedule, col("total_spend_usd")), lit(0)).alias(
                "off_schedule_spend_usd"
            ),
        )
        merge(table, updates_df, aggregate_metrics, batch_id)

    return build_warehouse_writer(
        job_board.filter(col("date").isNotNull()),
        warehouse,
        CAMPAIGN_SPEND_TABLE,
        process_batch,
    )

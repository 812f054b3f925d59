"""Entry points that replay each streaming job over a directory of raw tables into a new warehouse.

A replay shows what a job would have produced had it been running as the data arrived.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.rules import BUSINESS_EVENT_KEY, RISK_THRESHOLD_DAYS
from hirelens.sources.tables import SourceTables
from hirelens.streaming import jobs
from hirelens.warehouse.store import Warehouse


def stream_sla_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain each recruiter's monthly SLA compliance from the event feed."""
    return jobs.RECRUITER_SLA.replay(SourceTables(spark, source_dir), Warehouse(spark))


def stream_load_quality_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain data quality metrics for each nightly load of events."""
    return jobs.LOAD_QUALITY.replay(SourceTables(spark, source_dir), Warehouse(spark))


def stream_campaign_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain monthly campaign spend and the amount spent outside the campaign's date range."""
    return jobs.CAMPAIGN_SPEND.replay(SourceTables(spark, source_dir), Warehouse(spark))


def stream_stage_event_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain a deduplicated event log, with retries removed."""
    deduplicated_df = jobs.CLEAN_EVENTS.replay(
        SourceTables(spark, source_dir), Warehouse(spark)
    )
    return deduplicated_df.select(*BUSINESS_EVENT_KEY, "stage_event_id", "loaded_ts")


def stream_stalled_applications(
    spark: SparkSession, source_dir: str, threshold_days: int = RISK_THRESHOLD_DAYS
) -> DataFrame:
    """Maintain the list of applications that have been inactive for longer than the risk threshold."""
    tables = SourceTables(spark, source_dir)
    return jobs.STALLED_APPLICATIONS.replay(
        tables, Warehouse(spark), threshold_days=threshold_days
    )


def stream_offer_start_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain accepted offers with their matching hires, if any, and start delays."""
    return jobs.OFFER_STARTS.replay(SourceTables(spark, source_dir), Warehouse(spark))

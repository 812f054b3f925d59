"""Entry points that run profiling and data quality checks on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from hirelens.errors import SourceError
from hirelens.operators.frames import union_by_name
from hirelens.profiling import (
    content,
    keys,
    outreach,
    quarantine,
    rules,
    timelines,
    volumes,
)
from hirelens.sources.schemas import JOB_BOARD_KEY
from hirelens.sources.tables import SourceTables
from hirelens.warehouse import specs
from hirelens.warehouse.constraints import count_violations
from hirelens.warehouse.store import Warehouse


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows of every raw table, largest first."""
    return volumes.row_counts(SourceTables(spark, source_dir)).orderBy(
        desc("row_count"), "table_name"
    )


def source_date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the range of each lifecycle date to show which periods the KPIs can cover."""
    return volumes.profile_date_coverage(SourceTables(spark, source_dir))


def primary_key_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, blank and duplicate primary keys in each table, worst first."""
    metrics_df = keys.check_key_quality(SourceTables(spark, source_dir))
    return metrics_df.orderBy(
        ["duplicate_pk", "null_pk", "blank_pk", "total_rows"], ascending=False
    )


def conflicting_record_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count per-column conflicts between rows with the same key, which deduplication alone cannot resolve."""
    return keys.count_key_conflicts(SourceTables(spark, source_dir))


def job_board_key_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count job-board rows with an incomplete or duplicate composite key (date, source, campaign)."""
    job_board = SourceTables(spark, source_dir).job_board
    return keys.check_composite_key_quality(
        job_board, "fact_job_board_daily", JOB_BOARD_KEY
    )


def job_board_grain_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate job-board keys and whether their metrics differ between rows."""
    return keys.find_job_board_duplicates(SourceTables(spark, source_dir).job_board)


def approx_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of each ID column in the fact tables without shuffling the IDs."""
    return keys.estimate_key_cardinality(SourceTables(spark, source_dir))


def orphan_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key relationship."""
    return keys.count_orphans(SourceTables(spark, source_dir))


def duplicate_stage_events_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the 50 stage events most often duplicated by retries."""
    return keys.find_top_duplicate_events(SourceTables(spark, source_dir).events)


def lifecycle_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with inconsistent dates, status or flags per lifecycle rule, most violations first."""
    return rules.count_lifecycle_violations(SourceTables(spark, source_dir)).orderBy(
        desc("bad_row_count"), "check_id"
    )


def sla_flag_coherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the SLA flag with elapsed days to assess the reliability of compliance metrics."""
    return rules.check_sla_consistency(SourceTables(spark, source_dir).events)


def sla_mismatch_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events by type of SLA flag mismatch."""
    return rules.sla_mismatch_types(SourceTables(spark, source_dir).events)


def kpi_readiness_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null and blank rates for the fields used by the executive KPIs."""
    return rules.readiness_rates(SourceTables(spark, source_dir))


def requisition_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with the percentages of requisitions missing a date, recruiter, role or facility."""
    return rules.readiness_snapshot(SourceTables(spark, source_dir), "fact_requisition")


def offer_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with the percentages of offers missing a date or status, and declined offers missing a reason."""
    return rules.readiness_snapshot(SourceTables(spark, source_dir), "fact_offer")


def hire_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with the percentages of hires missing a start date or attrition flag."""
    snapshot = rules.readiness_snapshot(
        SourceTables(spark, source_dir), "fact_hire_hris"
    )
    return snapshot.withColumnRenamed(
        "percentage_null_early_attrition_90d_flag",
        "percentage_null_early_attrition_flag",
    )


def sla_readiness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with the percentages of stage events missing an SLA target, SLA flag or elapsed days."""
    return rules.readiness_snapshot(SourceTables(spark, source_dir), "fact_stage_event")


def load_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the offer and job-board rows that would violate each declared constraint."""
    raw = SourceTables(spark, source_dir)
    return union_by_name(
        count_violations(raw.offers, specs.OFFER_LOAD),
        count_violations(raw.job_board, specs.JOB_BOARD_LOAD),
    )


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw column for nulls, distinct values, blanks, padding and length."""
    return content.profile_columns(SourceTables(spark, source_dir))


def table_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare tables with the same columns to detect one loaded with another table's data."""
    return content.table_copies(SourceTables(spark, source_dir))


def outreach_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row with the outreach log's row count, time range, duplicate key count and orphan counts."""
    raw = SourceTables(spark, source_dir)
    if outreach.OUTREACH_TABLE not in raw:
        raise SourceError(
            f"table {outreach.OUTREACH_TABLE} is missing from {source_dir}"
        )
    return outreach.outreach_checks(raw[outreach.OUTREACH_TABLE], raw)


def cross_table_timeline_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows whose dates are out of order relative to related rows in another table."""
    return timelines.audit_timelines(SourceTables(spark, source_dir))


def stage_sequence_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """List applications whose stage history has gaps or continues after a final stage."""
    return timelines.find_sequence_breaks(SourceTables(spark, source_dir).events)


def requisition_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write clean and quarantined requisitions to separate tables, and return each row's failed checks."""
    flagged_df = quarantine.quarantine_requisitions(
        SourceTables(spark, source_dir), Warehouse(spark, warehouse_dir)
    )
    return flagged_df.select(
        "req_id", "open_date", "close_date", "reasons", "is_quarantined"
    )

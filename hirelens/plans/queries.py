"""Entry points for the jobs that read a directory of raw tables and write to the warehouse.

If `warehouse_dir` is omitted, a job uses a new directory under the cluster's shared directory.
Build jobs return their rows even if the load was rejected.
"""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hirelens.functions.rules import RISK_THRESHOLD_DAYS, SNAPSHOT_DATE
from hirelens.marts import reconciliation
from hirelens.operators.frames import split_by_cutoffs, union_by_name
from hirelens.plans import builds, incremental, intake
from hirelens.plans.refresh import RefreshRun, new_run_id
from hirelens.profiling.volumes import row_counts
from hirelens.reports.serving import serve_report
from hirelens.sources.tables import SourceTables
from hirelens.warehouse.store import Warehouse

# Load dates on which the second and third event batches start.
BATCH_CUTOFFS = (date(2026, 1, 1), date(2026, 3, 1))

# Source tables for each region load, ordered from most curated to manually entered.
REGION_LOADS = (
    ("dim_facility",),
    ("dim_recruiter", "dim_campaign"),
    ("fact_candidate",),
)


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt when simulating a restart."""


def _rebuild(
    build: builds.Build,
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    **settings
) -> DataFrame:
    return builds.rebuild_table(
        build,
        SourceTables(spark, source_dir),
        Warehouse(spark, warehouse_dir),
        **settings
    )


def _compute_all_marts(raw: SourceTables) -> dict[str, DataFrame]:
    return {mart.name: builds.compute_table(mart, raw) for mart in builds.MARTS}


def load_source_tables(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the raw table schemas, copy the tables into the warehouse, and return their row counts."""
    return intake.load_tables(
        SourceTables(spark, source_dir).verified(), Warehouse(spark, warehouse_dir)
    )


def profile_sources(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run and save the nine source audits, and return the number of findings in each."""
    return intake.audit_tables(
        SourceTables(spark, source_dir), Warehouse(spark, warehouse_dir)
    )


def build_dim_specialty(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish dim_specialty: every specialty label in use, and an Unknown member."""
    return _rebuild(builds.DIM_SPECIALTY, spark, source_dir, warehouse_dir)


def build_dim_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish dim_region: every region label in use, and an Unknown member."""
    return _rebuild(builds.DIM_REGION, spark, source_dir, warehouse_dir)


def build_dim_recruiter(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish dim_recruiter_conformed: cleaned recruiters with region keys, and an Unknown member."""
    return _rebuild(builds.DIM_RECRUITER, spark, source_dir, warehouse_dir)


def build_enterprise_health(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish fact_enterprise_health: backlog, time to fill, acceptance and SLA compliance by month."""
    return _rebuild(builds.ENTERPRISE_HEALTH, spark, source_dir, warehouse_dir)


def build_staffing_risk(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    threshold_days: int = RISK_THRESHOLD_DAYS,
) -> DataFrame:
    """Publish fact_staffing_risk: backlog size and age by month, region and specialty."""
    return _rebuild(
        builds.STAFFING_RISK,
        spark,
        source_dir,
        warehouse_dir,
        threshold_days=threshold_days,
    )


def build_spend_effectiveness(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish fact_spend_effectiveness: advertising, outcomes and unit costs by month, source and campaign."""
    return _rebuild(builds.SPEND_EFFECTIVENESS, spark, source_dir, warehouse_dir)


def build_quality_stability(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish fact_quality_stability: early attrition, declines and ratings by month and source."""
    return _rebuild(builds.QUALITY_STABILITY, spark, source_dir, warehouse_dir)


def build_offer_decline_reasons(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish fact_offer_decline_reasons: declined offers by month, source and reason."""
    return _rebuild(builds.OFFER_DECLINE_REASONS, spark, source_dir, warehouse_dir)


def build_recruiter_capacity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish fact_recruiter_capacity: workload against target by month and recruiter."""
    return _rebuild(builds.RECRUITER_CAPACITY, spark, source_dir, warehouse_dir)


def build_application_lifecycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish fact_application_lifecycle: each application with its milestones from submission to termination."""
    return _rebuild(builds.APPLICATION_LIFECYCLE, spark, source_dir, warehouse_dir)


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    threshold_days: int = RISK_THRESHOLD_DAYS,
) -> DataFrame:
    """Audit the sources, rebuild and publish all nine tables, and return the number of rows built for each."""
    loads = RefreshRun(
        SourceTables(spark, source_dir), Warehouse(spark, warehouse_dir), threshold_days
    ).attempt()
    return row_counts({name: load.rows for name, load in loads.items()})


def resume_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a refresh failure at the risk mart, resume the run, and report which attempt built each table."""

    def fail_at_risk_mart(table_name: str) -> None:
        if table_name == builds.STAFFING_RISK.name:
            raise _SimulatedFailure

    raw = SourceTables(spark, source_dir)
    warehouse = Warehouse(spark)
    run_id = new_run_id()
    with suppress(_SimulatedFailure):
        RefreshRun(raw, warehouse, run_id=run_id).attempt(
            workers=1, before_publishing=fail_at_risk_mart
        )
    loads = RefreshRun(raw, warehouse, run_id=run_id).attempt()
    return union_by_name(
        *(
            load.rows.agg(
                lit(name).alias("table_name"),
                lit(load.version.notes["attempt"]).alias("built_in_attempt"),
                count("*").alias("row_count"),
            )
            for name, load in loads.items()
        )
    )


def serve_dashboard_from_marts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Refresh the warehouse, then return all dashboard metrics using only its marts."""
    warehouse = Warehouse(spark, warehouse_dir)
    RefreshRun(SourceTables(spark, source_dir), warehouse).attempt()
    return serve_report(warehouse, as_of=as_of)


def mart_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count of each of the six marts without publishing them."""
    return row_counts(_compute_all_marts(SourceTables(spark, source_dir)))


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the six marts and reconcile their monthly backlog, declines and spend, which must match."""
    raw = SourceTables(spark, source_dir)
    return reconciliation.reconcile_marts(_compute_all_marts(raw), raw.job_board)


def application_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the event log in batches, upserting each application's current stage into a new table."""
    warehouse = Warehouse(spark)
    batches = split_by_cutoffs(
        SourceTables(spark, source_dir).events, "loaded_ts", BATCH_CUTOFFS
    )
    for batch_id, events in enumerate(batches, 1):
        table = incremental.upsert_application_status(warehouse, events, batch_id)
    return table.read()


def dim_region_stable_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the region dimension incrementally by source, keeping existing surrogate keys stable."""
    raw = SourceTables(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for batch_id, table_names in enumerate(REGION_LOADS, 1):
        table = incremental.upsert_regions(
            warehouse, {name: raw[name] for name in table_names}, batch_id
        )
    return table.read()


def spend_month_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Write the spend rollup, then backfill a range of months from deduplicated source rows."""
    job_board = SourceTables(spark, source_dir).job_board
    warehouse = Warehouse(spark, warehouse_dir)
    incremental.write_spend_rollup(warehouse, job_board)
    return incremental.backfill_spend(
        warehouse, job_board.distinct(), first_month, last_month
    )

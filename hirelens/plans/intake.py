"""Source ingestion: copy the raw tables unmodified and run the full data quality audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from hirelens.functions.numbers import total
from hirelens.operators.frames import union_by_name
from hirelens.profiling import keys, rules, volumes
from hirelens.runtime import run_concurrently
from hirelens.sources.schemas import JOB_BOARD_KEY
from hirelens.sources.tables import Tables
from hirelens.warehouse.publishing import save_reports
from hirelens.warehouse.store import Warehouse


def load_tables(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Overwrite each stored table with its uncleaned source, and return the stored row and column counts."""

    def load_table(name: str) -> DataFrame:
        stored = warehouse.table(name).replace(tables[name])
        return stored.agg(
            lit(name).alias("table_name"),
            lit(len(stored.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )

    return union_by_name(*run_concurrently(warehouse.spark, load_table, tables))


def _build_audit_reports(tables: Tables) -> dict[str, tuple[DataFrame, Column]]:
    """Return each audit report with an expression for the number of findings per report row."""
    events = tables["fact_stage_event"]
    job_board = tables["fact_job_board_daily"]
    return {
        "row_counts": (volumes.row_counts(tables), (col("row_count") == 0).cast("int")),
        "source_date_coverage": (
            volumes.profile_date_coverage(tables),
            col("date_1_min").isNull().cast("int"),
        ),
        "primary_key_quality": (
            keys.check_key_quality(tables),
            expr("null_pk + blank_pk + duplicate_pk"),
        ),
        "job_board_key_quality": (
            keys.check_composite_key_quality(
                job_board, "fact_job_board_daily", JOB_BOARD_KEY
            ),
            expr("null_in_composite_key + duplicate_composite_key"),
        ),
        "orphan_key_counts": (keys.count_orphans(tables), col("orphan_count")),
        "lifecycle_rule_violations": (
            rules.count_lifecycle_violations(tables),
            col("bad_row_count"),
        ),
        "duplicate_stage_events_top": (
            keys.find_top_duplicate_events(events),
            col("dup_count"),
        ),
        "sla_flag_coherence": (
            rules.check_sla_consistency(events),
            col("inconsistent_sla_rows"),
        ),
        "kpi_readiness_rates": (rules.readiness_rates(tables), col("bad_rows")),
    }


def audit_tables(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Save every audit report in full and return its total findings. Findings never fail the job."""
    audits = _build_audit_reports(tables)
    saved_reports = save_reports(
        warehouse, {name: report for name, (report, _) in audits.items()}
    )
    return union_by_name(
        *(
            saved_reports[name].agg(
                lit(name).alias("report"),
                count("*").alias("report_rows"),
                total(findings).alias("findings"),
            )
            for name, (_, findings) in audits.items()
        )
    )

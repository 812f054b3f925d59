"""Requisition validation and quarantine of invalid rows for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from hirelens.functions.rules import closed_before_open, closed_without_date
from hirelens.functions.text import is_missing
from hirelens.operators.frames import find_duplicate_keys, union_by_name
from hirelens.operators.joins import lookup_join, flag_key_exists
from hirelens.profiling.volumes import row_counts
from hirelens.runtime import run_concurrently, materialize
from hirelens.sources.schemas import RELATIONSHIPS
from hirelens.sources.tables import Tables
from hirelens.warehouse.store import Warehouse

CLEAN_TABLE = "requisition_clean"
QUARANTINE_TABLE = "requisition_quarantine"


def with_quarantine_reasons(tables: Tables) -> DataFrame:
    """Return all requisitions with `reasons`, a comma-separated list of failed checks (empty for valid rows)."""
    requisitions = tables["fact_requisition"]
    flagged_df = lookup_join(
        requisitions,
        find_duplicate_keys(requisitions, "req_id", count_as="copies"),
        "req_id",
    )
    failure_conditions = {
        "missing_key": is_missing("req_id"),
        "repeated_key": ~is_missing("req_id") & col("copies").isNotNull(),
    }
    for child, parent, key in RELATIONSHIPS:
        if child == "fact_requisition":
            flagged_df = flag_key_exists(
                flagged_df, tables[parent], key, f"in_{parent}"
            )
            failure_conditions[f"orphan_{key.removesuffix('_id')}"] = col(
                key
            ).isNotNull() & ~col(f"in_{parent}")
    failure_conditions |= {
        "missing_open_date": col("open_date").isNull(),
        "closed_before_open": closed_before_open(),
        "closed_without_date": closed_without_date(),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return flagged_df.select(*requisitions.columns, reasons.alias("reasons"))


def quarantine_requisitions(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write the clean and quarantine tables, and return their union with an `is_quarantined` flag.

    Neither table is replaced unless their combined row count matches the input.
    """
    flagged_df = materialize(with_quarantine_reasons(tables))
    is_clean = col("reasons") == ""
    outputs = {
        CLEAN_TABLE: flagged_df.filter(is_clean).drop("reasons"),
        QUARANTINE_TABLE: flagged_df.filter(~is_clean),
    }
    staged = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).stage(outputs[name]),
        outputs,
    )
    versions = dict(zip(outputs, staged, strict=True))
    staged_dfs = {
        name: warehouse.table(name).rows_of(version)
        for name, version in versions.items()
    }

    counts = dict(
        row_counts(staged_dfs | {"input": tables["fact_requisition"]}).collect()
    )
    if counts[CLEAN_TABLE] + counts[QUARANTINE_TABLE] != counts["input"]:
        raise RuntimeError(
            f"clean and quarantined requisitions do not add up to the input: {counts}"
        )
    for name, version in versions.items():
        warehouse.table(name).commit(version)

    clean_df = staged_dfs[CLEAN_TABLE].withColumn("reasons", lit(""))
    return union_by_name(clean_df, staged_dfs[QUARANTINE_TABLE]).withColumn(
        "is_quarantined", ~is_clean
    )

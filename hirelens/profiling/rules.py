"""Row-level consistency rules and completeness checks for KPI fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from hirelens.functions.conditions import all_not_null
from hirelens.functions.numbers import percentage
from hirelens.functions.rules import (
    closed_before_open,
    closed_without_date,
    is_declined,
    is_late,
)
from hirelens.functions.text import is_blank, is_missing
from hirelens.operators.frames import aggregate_to_rows, union_by_name
from hirelens.sources.tables import Tables

# The fields that feed executive KPIs, followed by the subset that is also checked for blanks.
KPI_FIELDS = {
    "fact_requisition": (
        "open_date",
        "close_date",
        "recruiter_id",
        "role_id",
        "facility_id",
    ),
    "fact_offer": ("offer_date", "offer_status", "proposed_start_date"),
    "fact_hire_hris": ("start_date", "early_attrition_90d_flag"),
    "fact_stage_event": ("sla_days_target", "sla_met_flag", "days_in_previous_stage"),
}
_BLANK_CHECK_COLUMNS = ("recruiter_id", "offer_status")
_MISSING_REASON = "declined_missing_reason"

_SLA_MISMATCH_TYPES = ("flag_false_but_should_be_true", "flag_true_but_should_be_false")


def _lifecycle_rules() -> dict[str, list[tuple[str, str, Column]]]:
    """Return each table's rules as (check ID, description, violation condition) tuples."""
    termination_date = col("termination_date")
    return {
        "fact_requisition": [
            ("5A.1", "Requisition close_date before open_date", closed_before_open()),
            ("5A.2", "status = Closed but close_date is NULL", closed_without_date()),
        ],
        "fact_offer": [
            ("5A.3", "time_to_accept_days is negative", col("time_to_accept_days") < 0)
        ],
        "fact_hire_hris": [
            (
                "5A.4",
                "termination_date before start_date",
                termination_date < col("start_date"),
            ),
            (
                "5A.5",
                "early_attrition_90d_flag = 1 but termination_date is NULL",
                col("early_attrition_90d_flag") & termination_date.isNull(),
            ),
        ],
        "dim_campaign": [
            ("5A.6", "end_date before start_date", col("end_date") < col("start_date"))
        ],
    }


def count_lifecycle_violations(tables: Tables) -> DataFrame:
    """Count the rows that violate each lifecycle rule, scanning each table once."""

    def count_table_violations(
        table: str, rules: list[tuple[str, str, Column]]
    ) -> DataFrame:
        entries = (
            {
                "check_id": check_id,
                "table_name": table,
                "check_description": description,
                "bad_row_count": count_if(violated),
            }
            for check_id, description, violated in rules
        )
        return aggregate_to_rows(tables[table], entries)

    return union_by_name(
        *(
            count_table_violations(table, rules)
            for table, rules in _lifecycle_rules().items()
        )
    )


def check_sla_consistency(events: DataFrame) -> DataFrame:
    """Return a one-row summary of mismatches between the SLA flag and elapsed days, by type.

    Only events with both elapsed days and a target are included. Null flags count in the total, never as mismatches.
    """
    sla_met = col("sla_met_flag")
    false_negative_col, false_positive_col = _SLA_MISMATCH_TYPES
    counts_df = events.filter(
        all_not_null("days_in_previous_stage", "sla_days_target")
    ).agg(
        count("*").alias("total_rows"),
        count_if(sla_met).alias("flagged_met"),
        count_if(is_late()).alias("actually_late"),
        count_if(~sla_met & ~is_late()).alias(false_negative_col),
        count_if(sla_met & is_late()).alias(false_positive_col),
    )
    return counts_df.withColumns(
        {
            "inconsistent_sla_rows": col(false_negative_col) + col(false_positive_col),
            "percentage_flagged_met_sla": percentage("flagged_met", "total_rows"),
            "percentage_late_based_on_elapsed_time": percentage(
                "actually_late", "total_rows"
            ),
        }
    )


def sla_mismatch_types(events: DataFrame) -> DataFrame:
    """Return the event count for each SLA flag mismatch type that occurs."""
    mismatch_counts = check_sla_consistency(events).unpivot(
        [], list(_SLA_MISMATCH_TYPES), "mismatch_type", "row_count"
    )
    return mismatch_counts.filter(col("row_count") > 0)


def _readiness_counts(table: str) -> dict[str, tuple[Column, Column]]:
    """Return (invalid row count, applicable row count) aggregate expressions for each metric of `table`."""
    counts = {}
    for name in KPI_FIELDS[table]:
        counts[f"null_{name}"] = (count_if(col(name).isNull()), count("*"))
        if name in _BLANK_CHECK_COLUMNS:
            counts[f"blank_{name}"] = (count_if(is_blank(name)), count("*"))
    if table == "fact_offer":
        declined_without_reason = is_declined() & is_missing("decline_reason")
        counts[_MISSING_REASON] = (
            count_if(declined_without_reason),
            count_if(is_declined()),
        )
    return counts


def readiness_rates(tables: Tables) -> DataFrame:
    """Return the missing count, applicable row count and missing percentage per KPI field in the given tables."""

    def compute_metrics(table: str) -> DataFrame:
        entries = (
            {
                "table_name": table,
                "metric": metric,
                "bad_rows": invalid_count,
                "base_rows": base_count,
            }
            for metric, (invalid_count, base_count) in _readiness_counts(table).items()
        )
        return aggregate_to_rows(tables[table], entries)

    counts_df = union_by_name(
        *(compute_metrics(table) for table in KPI_FIELDS if table in tables)
    )
    return counts_df.withColumn("percentage", percentage("bad_rows", "base_rows"))


def readiness_snapshot(tables: Tables, table: str) -> DataFrame:
    """Return the `readiness_rates` percentages for one table as a single wide row."""
    agg_exprs = [lit(table).alias("table_name"), count("*").alias("total_rows")]
    for metric, (invalid_count, base_count) in _readiness_counts(table).items():
        if metric == _MISSING_REASON:
            # The denominator is not the table's row count, so the count cannot be derived from the percentage.
            agg_exprs.append(invalid_count.alias(metric))
        agg_exprs.append(
            percentage(invalid_count, base_count).alias(f"percentage_{metric}")
        )
    return tables[table].agg(*agg_exprs)

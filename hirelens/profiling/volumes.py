"""Row counts and date coverage of the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from hirelens.operators.frames import union_by_name
from hirelens.sources.tables import Tables

# The lifecycle dates that drive the KPIs, in report column order.
LIFECYCLE_DATES = {
    "fact_requisition": ("open_date", "close_date", "target_start_date"),
    "fact_offer": ("offer_date", "proposed_start_date"),
    "fact_hire_hris": ("start_date", "termination_date"),
    "fact_stage_event": ("event_ts",),
    "fact_job_board_daily": ("date",),
    "fact_application": ("apply_date",),
    "fact_candidate": ("lead_create_date",),
    "fact_outreach_event": ("outreach_ts",),
    "dim_campaign": ("start_date", "end_date"),
    "dim_recruiter": ("hire_date",),
}
_SLOT_TYPES = ("timestamp_ntz", "date", "date")


def row_counts(tables: Tables) -> DataFrame:
    """Count the rows in each table, including empty tables."""
    return union_by_name(
        *(
            df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
            for name, df in tables.items()
        )
    )


def profile_date_coverage(tables: Tables) -> DataFrame:
    """Return the min and max of up to three lifecycle dates per table. Unused date slots are null."""

    def get_date_ranges(name: str) -> DataFrame:
        dates = dict(enumerate(LIFECYCLE_DATES[name], 1))
        bounds = [
            (agg_func(dates[slot]) if slot in dates else lit(None))
            .cast(dtype)
            .alias(f"date_{slot}_{suffix}")
            for slot, dtype in enumerate(_SLOT_TYPES, 1)
            for suffix, agg_func in (("min", F.min), ("max", F.max))
        ]
        return tables[name].agg(lit(name).alias("table_name"), *bounds)

    return union_by_name(
        *(get_date_ranges(name) for name in LIFECYCLE_DATES if name in tables)
    )

"""Data quality checks for the outreach contact log, which is delivered separately and feeds no mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from hirelens.operators.frames import union_by_name
from hirelens.profiling.keys import count_orphans_per_relationship
from hirelens.sources.schemas import RELATIONSHIPS
from hirelens.sources.tables import Tables

OUTREACH_TABLE = "fact_outreach_event"

_ORPHAN_COLUMNS = {
    "fact_candidate": "orphan_candidates",
    "dim_recruiter": "orphan_recruiters",
    "fact_requisition": "orphan_requisitions",
    "dim_campaign": "orphan_campaigns",
}


def outreach_checks(outreach_events: DataFrame, tables: Tables) -> DataFrame:
    """Return one row with the log's row count, time range, duplicate key count and orphan count per parent table."""
    summary_df = outreach_events.agg(
        count("*").alias("total_rows"),
        F.min("outreach_ts").alias("first_ts"),
        F.max("outreach_ts").alias("last_ts"),
        (count("outreach_id") - count_distinct("outreach_id")).alias("duplicate_pk"),
    )
    parents = {name: tables[name] for name in _ORPHAN_COLUMNS}
    relationships = [rel for rel in RELATIONSHIPS if rel.child == OUTREACH_TABLE]
    orphan_counts = count_orphans_per_relationship(
        parents | {OUTREACH_TABLE: outreach_events}, relationships
    ).select(
        *(
            when(col("parent") == parent, col("orphan_count")).alias(name)
            for parent, name in _ORPHAN_COLUMNS.items()
        )
    )
    metrics_df = union_by_name(summary_df, orphan_counts)
    return metrics_df.agg(*(F.max(name).alias(name) for name in metrics_df.columns))

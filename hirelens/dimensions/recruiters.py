"""The conformed recruiter dimension and its referential integrity check for fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit

from hirelens.dimensions.labels import REGION, value_counts
from hirelens.functions.text import UNKNOWN_LABEL, is_missing, label, trim_to_null
from hirelens.operators.frames import create_literal_df, union_by_name
from hirelens.operators.ranking import with_row_number
from hirelens.sources.tables import Tables
from hirelens.warehouse.constraints import conform_to_spec
from hirelens.warehouse.specs import DIM_RECRUITER

# Published values for the Unknown member, which represents a missing or unmapped recruiter.
_UNKNOWN_MEMBER = {
    "is_unknown": True,
    "recruiter_id": UNKNOWN_LABEL,
    "recruiter_name": UNKNOWN_LABEL,
    "region": UNKNOWN_LABEL,
    "source_notes": "System row for NULL/unmapped recruiters",
}

_FOREIGN_KEY_FIELDS = (
    "fact_requisition.recruiter_id",
    "fact_stage_event.recruiter_id",
    "fact_outreach_event.recruiter_id",
)


def build_recruiter_members(recruiters: DataFrame) -> DataFrame:
    """Return cleaned recruiters that have an id, plus the Unknown member, without deduplicating or assigning keys."""
    cleaned = recruiters.filter(~is_missing("recruiter_id")).select(
        lit(False).alias("is_unknown"),
        trim_to_null("recruiter_id").alias("recruiter_id"),
        trim_to_null("recruiter_name").alias("recruiter_name"),
        trim_to_null("level").alias("recruiter_level"),
        trim_to_null("team_specialty_focus").alias("team_specialty_focus"),
        label("region").alias("region"),
        "hire_date",
        "capacity_target_open_reqs",
        lit("dim_recruiter").alias("source_notes"),
    )
    return union_by_name(
        cleaned, create_literal_df(recruiters.sparkSession, [_UNKNOWN_MEMBER])
    )


def build_conformed_dimension(
    recruiters: DataFrame, dim_region: DataFrame
) -> DataFrame:
    """Build the dimension, assigning surrogate keys by id and then attributes, with the Unknown member last.

    Recruiters without a region get a null region key. Only the Unknown member maps to the Unknown region.
    """
    members = build_recruiter_members(recruiters)
    with_keys = REGION.with_key(
        with_row_number(members, members.columns, "recruiter_key"), dim_region
    )
    return conform_to_spec(
        with_keys.withColumnRenamed(REGION.key, "recruiter_region_key"), DIM_RECRUITER
    )


def find_unmatched_recruiter_ids(tables: Tables, members: DataFrame) -> DataFrame:
    """Return trimmed recruiter ids in the fact tables that are missing from `members`, most frequent first."""
    id_counts = value_counts(tables, _FOREIGN_KEY_FIELDS).withColumnRenamed(
        "value", "recruiter_id"
    )
    unmatched = id_counts.join(
        members.select("recruiter_id").distinct(), "recruiter_id", "left_anti"
    )
    return unmatched.select("source_field", "recruiter_id", "row_count").orderBy(
        desc("row_count"), "recruiter_id"
    )


def summarize_recruiters(dimension: DataFrame) -> DataFrame:
    """Count all members, `is_unknown` rows, and known recruiters without a region key."""
    is_missing_region = col("recruiter_region_key").isNull() & ~col("is_unknown")
    return dimension.agg(
        count("*").alias("recruiter_count"),
        count_if("is_unknown").alias("unknown_rows"),
        count_if(is_missing_region).alias("recruiters_missing_region_key"),
    )


def list_recruiters(dimension: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first `limit` members by name and id, sorting null names first and the Unknown member last."""
    ordered = dimension.orderBy(
        "is_unknown", "recruiter_name", "recruiter_id", "recruiter_key"
    )
    return ordered.limit(limit).drop("recruiter_id_trim")

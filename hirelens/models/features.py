"""Requisition and application features that are available before the outcome is known.

To avoid target leakage, no feature uses a status, close or termination date, rating or decline reason.
Missing or duplicate parent records yield null features and never drop or duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, floor, greatest, least, lit, when

from hirelens.functions.text import UNKNOWN_LABEL, label
from hirelens.sources.entities import follow, with_facility, with_role
from hirelens.sources.tables import Tables

POSITION_FEATURES = ("specialty", "is_hard_to_fill", "region", "is_rural")
APPLICATION_FEATURES = ("source_type", "is_local", "is_hard_to_fill", "is_rural")


def with_position_features(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `POSITION_FEATURES` to a DataFrame with facility_id and role_id columns."""
    return with_role(with_facility(df, tables["dim_facility"]), tables["dim_role"])


def with_application_features(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `APPLICATION_FEATURES`, apply_date and open_date to a DataFrame with an application_id column."""
    candidates = tables["fact_candidate"].withColumn("home_region", label("region"))
    source_types = tables["dim_source"].withColumn("source_type", label("source_type"))
    foreign_keys = ("candidate_id", "source_id", "req_id")
    df = follow(
        df, "application_id", tables["fact_application"], *foreign_keys, "apply_date"
    )
    df = follow(df, "candidate_id", candidates, "home_region")
    df = follow(df, "source_id", source_types, "source_type")
    df = follow(
        df, "req_id", tables["fact_requisition"], "facility_id", "role_id", "open_date"
    )
    is_local = when(col("region") != UNKNOWN_LABEL, col("home_region") == col("region"))
    return with_position_features(df, tables).withColumn("is_local", is_local)


def scaled_elapsed_time(
    start_col: str, end_col: str, step_days: int, most_days: int
) -> Column:
    """Cap elapsed days at `most_days`, bucket by `step_days` and scale to [0, 1]; null if either date is null."""
    days = datediff(end_col, start_col)
    steps = floor(least(greatest(days, lit(0)), lit(most_days)) / step_days)
    return when(days.isNotNull(), steps * step_days / most_days)

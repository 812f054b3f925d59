"""Parent table lookups, deduplicated by id to prevent join fan-out.

Raw tables contain duplicate ids with potentially conflicting values. Each attribute resolves to
its minimum non-null value: strings by code point, false before true. Attributes that a job does
not use are pruned from the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hirelens.functions.text import label, label_or_unknown, trim_to_null
from hirelens.operators.joins import lookup_join


def deduplicate_by_key(key: str, df: DataFrame) -> DataFrame:
    """Return one row per non-null `key`, with the minimum value of every other column."""
    min_exprs = [F.min(name).alias(name) for name in df.columns if name != key]
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*min_exprs)


def facility_profiles(facilities: DataFrame) -> DataFrame:
    """Return one row per facility with its region label and rural flag."""
    cleaned = facilities.select(
        "facility_id", label("region").alias("region"), "is_rural"
    )
    return deduplicate_by_key("facility_id", cleaned)


def role_profiles(roles: DataFrame) -> DataFrame:
    """Return one row per role with its specialty label and hard-to-fill flag."""
    cleaned = roles.select(
        "role_id", label("specialty").alias("specialty"), "is_hard_to_fill"
    )
    return deduplicate_by_key("role_id", cleaned)


def source_profiles(sources: DataFrame) -> DataFrame:
    """Return one row per source with its type, channel and paid flag, without normalizing values."""
    return deduplicate_by_key(
        "source_id", sources.select("source_id", "source_type", "channel", "is_paid")
    )


def recruiter_targets(recruiters: DataFrame) -> DataFrame:
    """Return the capacity target for each trimmed, non-empty recruiter id."""
    cleaned = recruiters.select(
        trim_to_null("recruiter_id").alias("recruiter_id"), "capacity_target_open_reqs"
    )
    return deduplicate_by_key("recruiter_id", cleaned)


def follow(
    df: DataFrame, join_key: str, parent_df: DataFrame, *attributes: str
) -> DataFrame:
    """Look up `attributes` in the deduplicated `parent_df` by `join_key`; unmatched rows get nulls."""
    return lookup_join(
        df,
        deduplicate_by_key(join_key, parent_df.select(join_key, *attributes)),
        join_key,
    )


def with_facility(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add `region` (never null) and `is_rural` by joining on facility_id."""
    joined = lookup_join(df, facility_profiles(facilities), "facility_id")
    return joined.withColumn("region", label_or_unknown("region"))


def with_role(df: DataFrame, roles: DataFrame) -> DataFrame:
    """Add `specialty` (never null) and `is_hard_to_fill` by joining on role_id."""
    joined = lookup_join(df, role_profiles(roles), "role_id")
    return joined.withColumn("specialty", label_or_unknown("specialty"))


def source_class() -> dict[str, Column]:
    """Derive `is_agency` and `paid_status` (paid, non_paid or unknown) from the source type and paid flag."""
    is_paid = col("is_paid")
    return {
        "is_agency": label("source_type").eqNullSafe("AGENCY"),
        "paid_status": when(is_paid, "paid")
        .when(~is_paid, "non_paid")
        .otherwise("unknown"),
    }


def with_source_class(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the `source_class` columns by joining on source_id."""
    class_columns = (column.alias(name) for name, column in source_class().items())
    return lookup_join(df, source_profiles(sources), "source_id").select(
        *df.columns, *class_columns
    )

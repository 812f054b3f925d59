"""Helpers to union, aggregate, reshape and split DataFrames.

Unioning several DataFrames and summing by key replaces a full outer join with a single
shuffle, and map-side aggregation reduces hot keys before that shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from hirelens.functions.dates import date_literal


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving their names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def struct_array(entries: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per entry. Values may be columns or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in entry.items()))
            for entry in entries
        )
    )


def aggregate_to_rows(
    df: DataFrame, entries: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute one row per entry of literals and aggregates in a single pass, even if `df` is empty."""
    return df.agg(struct_array(entries).alias("entries")).select(inline("entries"))


def create_literal_df(
    spark: SparkSession, entries: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals in the JVM to avoid starting a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(struct_array(entries)))


def find_duplicate_keys(
    df: DataFrame, *keys: str, count_as: str = "row_count"
) -> DataFrame:
    """Return duplicate combinations of `keys` with their row counts, treating nulls as equal."""
    return df.groupBy(*keys).agg(count("*").alias(count_as)).filter(col(count_as) > 1)


def split_by_cutoffs(
    df: DataFrame, time_col: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split `df` on `time_col` into `len(cutoffs) + 1` DataFrames.

    Each cutoff date is the inclusive start of a split. Rows with a null `time_col` go in the last split.
    """
    data_type = dict(df.dtypes)[time_col]
    before_cutoffs = [
        col(time_col).isNotNull()
        & (col(time_col) < date_literal(cutoff).cast(data_type))
        for cutoff in cutoffs
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(
            [lit(False), *before_cutoffs, lit(True)]
        )
    ]

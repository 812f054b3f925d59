"""Row numbering and ranking that avoid sorting a whole table or a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from hirelens.functions.numbers import safe_divide
from hirelens.operators.joins import lookup_join
from hirelens.runtime import materialize


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with consecutive row numbers, starting at 1, in the given order.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of the preceding
    partitions. They are materialized first, so a task retry cannot change the partition boundaries.
    """
    # Including the source partition ID lets heavily duplicated rows span several range partitions.
    with_origin = df.withColumn("_origin", spark_partition_id())
    partitioned = (
        with_origin.repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .drop("_origin")
    )
    indexed = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # This collects only one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        indexed.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    offsets, running_count = {}, 0
    for pid, row_count, max_row_id in partition_stats:
        running_count += row_count
        offsets[pid] = running_count - max_row_id
    offset = lit([offsets.get(pid, 0) for pid in range(max(offsets, default=0) + 1)])[
        col("_range")
    ]
    return indexed.select((col("_serial") + offset).alias(output_col), *df.columns)


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Add each row's dense `rank` by descending `count_col` within its group, and its `share` of the group.

    Only a group's distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values, so the window stays small however many rows the group has.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*group_cols)
    distinct_counts = df.groupBy(*group_cols, count_col).agg(
        F.sum(count_col).alias("amount")
    )
    ranked = distinct_counts.select(
        *group_cols,
        count_col,
        dense_rank().over(group_window.orderBy(desc(count_col))).alias("rank"),
        safe_divide(count_col, F.sum("amount").over(group_window)).alias("share"),
    )
    return lookup_join(df, ranked, [*group_cols, count_col])


def with_pareto_rank(
    df: DataFrame, group_cols: Sequence[str], count_col: str, tiebreak_col: str
) -> DataFrame:
    """Add each row's `rank`, `share` and `cumulative_share` within its group, by descending `count_col`.

    Ranks are unique: ties are broken by `tiebreak_col`. The window covers only the group's distinct
    counts, and a row's position among tied rows comes from distributed row numbering.
    """
    numbered = with_row_number(
        df, [*group_cols, desc(count_col), tiebreak_col], "_place"
    )
    ties = numbered.groupBy(*group_cols, count_col).agg(
        count("*").alias("size"), F.max("_place").alias("_last_place")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc(count_col))
    tie_total = col(count_col) * col("size")
    cumulative_totals = ties.select(
        *group_cols,
        count_col,
        "_last_place",
        F.sum("size").over(cumulative_window).alias("_last_rank"),
        F.sum(tie_total).over(cumulative_window).alias("_through_tier"),
        F.sum(tie_total).over(group_window).alias("_whole"),
    )
    remaining_ties = col("_last_place") - col("_place")
    return lookup_join(numbered, cumulative_totals, [*group_cols, count_col]).select(
        *df.columns,
        (col("_last_rank") - remaining_ties).alias("rank"),
        safe_divide(count_col, "_whole").alias("share"),
        safe_divide(
            col("_through_tier") - remaining_ties * col(count_col), "_whole"
        ).alias("cumulative_share"),
    )

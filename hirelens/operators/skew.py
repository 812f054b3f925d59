"""Many-to-many joins and row replication that stay parallel when a single key or row dominates a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hirelens.operators.frames import union_by_name
from hirelens.operators.joins import lookup_join
from hirelens.runtime import get_shuffle_partitions

ROWS_PER_BUCKET = 10_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
    rows_per_part: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Perform a salted inner or `left_anti` join on `keys` and `condition`. The sides must share no other column.

    The distinct rows of a skewed key are hashed into salt buckets of about `rows_per_part` rows, and each
    pair of buckets is joined separately. Other keys have one bucket and are not replicated. An anti join
    needs all right-side rows for a key, so only its left side is split.
    """
    all_keys = union_by_name(
        left.select(*keys, lit(1).alias("_left")),
        right.select(*keys, lit(1).alias("_right")),
    )
    bucket_counts = all_keys.groupBy(*keys).agg(
        ceil(count("_left") / rows_per_part).alias("_left"),
        (ceil(count("_right") / rows_per_part) if how == "inner" else lit(1)).alias(
            "_right"
        ),
    )
    skewed_keys = bucket_counts.filter(greatest("_left", "_right") > 1)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        num_buckets, num_replicas = (
            greatest(name, lit(1).cast("long")) for name in (salt_col, other_salt_col)
        )
        salted = lookup_join(df, skewed_keys, keys).withColumn(
            salt_col, pmod(xxhash64(*df.columns), num_buckets)
        )
        return salted.withColumn(
            other_salt_col, explode(sequence(lit(0), num_replicas - 1))
        )

    renames = {key: f"_other_{key}" for key in (*keys, "_left", "_right")}
    key_conditions = [col(key) == col(renamed) for key, renamed in renames.items()]
    salted_right = add_salt(right, "_right", "_left").withColumnsRenamed(renames)
    joined = add_salt(left, "_left", "_right").join(
        salted_right, [*key_conditions, condition], how
    )
    return joined.drop("_left", "_right", *renames.values())


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_part: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. Counts must be at least 1.

    The copies of a row are generated across many tasks. The partition count is explicit because
    adaptive query execution would otherwise coalesce the small input into a single task.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(rows_per_part))
    chunks = df.withColumn("_first", explode(chunk_starts))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    chunk_size = least(col(count_col) - col("_first"), lit(rows_per_part))
    return repartitioned.withColumn(
        "_first", explode(sequence(lit(1), chunk_size))
    ).drop("_first", count_col)

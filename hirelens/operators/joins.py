"""Join helpers that tolerate skewed join keys.

Only `prefilter_by_keys` forces a broadcast, and its size is bounded. Otherwise Spark broadcasts
a side if it is under the session's broadcast threshold and shuffles it if not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from hirelens.operators.frames import sum_by
from hirelens.session import JOIN_SETTINGS, apply_default_settings

# Number of key hash bits used for prefiltering, which caps the broadcast at about four million integers.
PREFILTER_HASH_BITS = 22


def _hide_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap `keys` in a no-op expression so the planner cannot reuse their partitioning.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A side that was just aggregated on the join key would reuse that aggregation's
    partitioning instead, forcing all of the other side's rows for a hot key into one task.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, allowing skewed partitions to be split."""
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(_hide_key_partitioning(lookup_df, keys), keys, how)


def flag_key_exists(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's `key` exists in `parent_df`."""
    parent_keys = parent_df.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, parent_keys, key).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the keys in `keys_df` without shuffling it. Keeps all matches, plus any hash collisions."""
    bucket = shiftrightunsigned(xxhash64(key), 64 - PREFILTER_HASH_BITS)
    buckets = broadcast(keys_df.select(bucket.alias("_bucket")).distinct())
    return df.join(buckets, bucket == col("_bucket"), "left_semi")


def sum_over_join(
    facts: DataFrame, attributes: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum measures over the inner join of `facts` and `attributes`, grouped by `by` and the attribute columns.

    Every column of `facts` other than `key` and `by` is summed. Both sides may have duplicate keys.
    Each side is pre-aggregated and sums are weighted by row counts, so a key with m fact rows and
    n attribute rows never fans out to m * n rows. `attributes` is shuffled only once: it is
    semi-joined to the fact keys, then counted and joined using the same partitioning.
    """
    apply_default_settings(facts.sparkSession, JOIN_SETTINGS)
    attribute_cols = [name for name in attributes.columns if name != key]
    measure_cols = [name for name in facts.columns if name != key and name not in by]
    matched = lookup_join(attributes, facts.select(key).distinct(), key, "left_semi")
    attribute_counts = matched.groupBy(key, *attribute_cols).agg(
        count("*").alias("_copies")
    )
    joined = attribute_counts.join(
        _hide_key_partitioning(sum_by(facts, key, *by), [key]), key
    )
    weighted_sums = [
        F.sum(col(name) * col("_copies")).alias(name) for name in measure_cols
    ]
    return joined.groupBy(*by, *attribute_cols).agg(*weighted_sums)

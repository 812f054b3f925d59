"""Fuzzy matching of strings within edit distance 2, without pairwise comparison.

Two strings are at most two insertions, deletions or substitutions apart if and only if both match
a pattern with two wildcards, where a wildcard matches zero or one character. For example, MIDVALE
and MIDDVAL both match MID?VAL?. Strings are grouped by the patterns they match, so all members of
a group are guaranteed to be similar.

A string of n characters matches about 2 * n * n patterns. When that is too expensive, the wildcards
first cover coarse blocks, and only patterns shared with another string are refined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    least,
    left,
    lit,
    sequence,
    substr,
    xxhash64,
)

from hirelens.functions.numbers import total
from hirelens.operators.joins import lookup_join
from hirelens.runtime import materialize, get_shuffle_partitions

# Up to this many pattern characters in total, enumerating all patterns is cheaper than pruning.
CHARACTER_BUDGET = 10_000_000

# Approximate number of blocks per string when pruning starts, and sub-blocks per block in each pass.
_INITIAL_BLOCKS = 5
_BLOCK_SPLIT_FACTOR = 4

# A pattern is identified by its length, the block indexes of its two wildcards, and the text outside those blocks.
_PATTERN_COLUMNS = ("size", "first", "second", "rest")


def find_similar_text_edges(
    texts: DataFrame, character_budget: int = CHARACTER_BUDGET
) -> DataFrame:
    """Return edges (`a`, `b`) between similar values of the `text` column, which must be distinct.

    Each string is linked only to the minimum of each of its pattern groups. This yields the same
    connected components as linking all similar pairs.
    """
    length = F.length("text")
    max_length, total_chars, pattern_chars = texts.agg(
        F.max(length), total(length), total(length**3)
    ).first()
    width = 1
    while pattern_chars / width**2 > max(
        character_budget, total_chars * _INITIAL_BLOCKS**2
    ):
        width *= _BLOCK_SPLIT_FACTOR

    # A wildcard either replaces a character (0) or is inserted as a gap between characters (1).
    gap_flag = explode(array(lit(0), lit(1)))
    variants = texts.withColumn("first_gap", gap_flag).withColumn(
        "second_gap", gap_flag
    )
    size = length + col("first_gap") + col("second_gap")
    initial_patterns = variants.withColumns(
        {"size": size, "first": lit(0), "second": lit(0)}
    ).filter(size >= 2)

    patterns = _split_blocks(initial_patterns, (max_length or 0) + 2, width)
    while width > 1:
        width //= _BLOCK_SPLIT_FACTOR
        patterns = _split_blocks(
            materialize(_filter_shared_patterns(patterns)), _BLOCK_SPLIT_FACTOR, width
        )

    # Strings in a group differ by at most two characters, so the alphabet size bounds the group size.
    pattern_window = Window.partitionBy(xxhash64(*_PATTERN_COLUMNS), *_PATTERN_COLUMNS)
    return patterns.select(
        col("text").alias("a"), F.min("text").over(pattern_window).alias("b")
    )


def _split_blocks(patterns: DataFrame, num_splits: int, width: int) -> DataFrame:
    """Split the blocks at indexes `first` and `second` into up to `num_splits` blocks of `width` characters each."""
    text = col("text")
    first = col("first")
    second = col("second")

    def explode_sub_blocks(block: Column) -> Column:
        last_block = floor((col("size") - 1) / width)
        return explode(
            sequence(
                block * num_splits, least((block + 1) * num_splits - 1, last_block)
            )
        )

    # The explodes multiply the row count, so use more partitions than the input size would suggest.
    repartitioned = patterns.repartition(
        get_shuffle_partitions(patterns.sparkSession), "text", "first", "second"
    )
    split = repartitioned.withColumn("first", explode_sub_blocks(first)).withColumn(
        "second", explode_sub_blocks(second)
    )

    first_end = (first + 1) * width - col("first_gap")
    second_end = (second + 1) * width - col("first_gap") - col("second_gap")
    unmasked_text = concat(
        left(text, first * width),
        substr(text, first_end + 1, (second - first - 1) * width),
        substr(text, second_end + 1),
    )
    # Two wildcards can share a block, but not a single character position.
    return split.filter(first < second if width == 1 else first <= second).withColumn(
        "rest", unmasked_text
    )


def _filter_shared_patterns(patterns: DataFrame) -> DataFrame:
    """Keep rows whose pattern also matches another string. Pattern hash collisions only keep a few extra rows."""
    hashed = patterns.withColumn("pattern", xxhash64(*_PATTERN_COLUMNS)).drop("rest")
    has_multiple_texts = F.min(xxhash64("text")) != F.max(xxhash64("text"))
    shared = (
        hashed.groupBy("pattern")
        .agg(has_multiple_texts.alias("is_shared"))
        .filter("is_shared")
    )
    return lookup_join(hashed, shared, "pattern", "left_semi").drop("pattern")

"""Bloom filter cascades: exact set membership over a known universe, as a Spark SQL expression.

The first level encodes the members. The second encodes the first level's false positives in the
universe, the third the members that pass the second, and so on until a level has no false positives.
A key is a member if it passes an odd number of levels before it is first rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from hirelens.errors import InputError
from hirelens.llm.frames import long_array
from hirelens.runtime import materialize

# Gives a false positive rate of about 1%. The first level filters the whole universe, so it uses twice the bits.
BITS_PER_KEY = 10

# The cascade is sent to every executor in the query plan. This limit allows for 25 million members.
MAX_LEVEL_BYTES = 64 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, seeded so that each cascade level uses different hashes."""

    words: np.ndarray
    seed: int
    hashes: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, seed: int, bits_per_key: float
    ) -> "BloomFilter":
        """Build a filter from the `key` column, which has `num_keys` rows. Bits are computed on the executors."""
        num_words = math.ceil(num_keys * bits_per_key / 64)
        if num_words * 8 > MAX_LEVEL_BYTES:
            raise InputError(
                f"a filter of {num_keys} keys is too large to send to every task; divide the list"
            )
        level = cls(
            np.zeros(num_words, np.int64),
            seed,
            max(1, round(bits_per_key * math.log(2))),
        )
        bits = keys.select(explode(array(*level._bits(col("key")))).alias("bit"))
        word_table = (
            bits.groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        level.words[word_table[0].to_numpy()] = word_table[1].to_numpy()
        return level

    def _bits(self, key: Column) -> list[Column]:
        seeds = range(self.seed * 64, self.seed * 64 + self.hashes)
        return [
            pmod(xxhash64(lit(seed), key), lit(len(self.words) * 64)) for seed in seeds
        ]

    def passes(self, key: Column) -> Column:
        """Check whether all bits for `key` are set."""
        words = long_array(self.words)
        return forall(
            array(*self._bits(key)),
            lambda bit: getbit(
                words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int")
            )
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter with no false positives or false negatives within the universe it was built on."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, bits_per_key: float = BITS_PER_KEY
    ) -> "BloomCascade":
        """Build a cascade from the `key` column of both DataFrames, ignoring duplicate and null keys.

        The universe is scanned once, and only the keys that pass the first level are shuffled.
        """
        members = materialize(members.select("key").dropna().distinct())
        if not (num_keys := members.count()):
            return cls(())
        levels = [BloomFilter.of(members, num_keys, 0, 2 * bits_per_key)]
        candidates = (
            universe.select("key")
            .dropna()
            .filter(levels[0].passes(col("key")))
            .distinct()
        )
        false_positives = materialize(candidates.subtract(members))
        prev_keys = members
        while num_keys := false_positives.count():
            levels.append(
                BloomFilter.of(false_positives, num_keys, len(levels), bits_per_key)
            )
            false_positives, prev_keys = (
                materialize(prev_keys.filter(levels[-1].passes(col("key")))),
                false_positives,
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether `key` is a member (false for null). Only keys outside the universe can be misclassified."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth, level in reversed(list(enumerate(self.levels))):
            is_member = when(level.passes(key), is_member).otherwise(depth % 2 == 1)
        return key.isNotNull() & is_member

"""Shards of nearly equal bytes, by histogram sort.

Splitters are found on a table of keys and sizes alone. Each pass counts exactly the bytes and rows
below a set of probes, and the next pass probes more finely wherever a splitter is still too far
from its target. Only then do the documents move, in one exchange.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hirelens.errors import InputError
from hirelens.llm.frames import long_array, text_or_empty, unique_column_name
from hirelens.runtime import materialize, materialized

# A key is a hash of the text followed by a hash of the id, so equal texts are neighbours.
TEXT_BITS = 40
TIE_BITS = 22

PROBES_PER_PASS = 1 << 14

# A splitter inside a shard only divides work between tasks, so it may be off by this share of a range.
RANGE_TOLERANCE = 0.1

_KEY, _BYTES, _ROWS = range(3)


class RangeBounds(NamedTuple):
    """The first key of every range and the number of rows below it; `tied` if equal keys were in the way."""

    keys: np.ndarray
    rows_below: np.ndarray
    tied: bool


def text_size(text: Column | str) -> Column:
    """What a document weighs: the UTF-8 bytes of its text and one for a separator."""
    return octet_length(text_or_empty(text)).cast("long") + 1


def assign_shards(
    documents: DataFrame,
    shards: int,
    tolerance: float = 0.005,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each document's `shard`, from 0, and its `slot` there, from 0 and without gaps.

    Every border between shards is within `tolerance` of a shard's bytes from its ideal place, or
    within half the largest document. Equal texts stay together unless that would break both bounds,
    so even a third of the corpus in copies, or in repeats of one row, is divided.
    Null ids and texts are values like any other, and an empty table has no shards.

    A shard is sorted as several ranges, each no larger than what a task reads from a file.
    """
    if shards < 1:
        raise InputError("the number of shards must be at least 1")
    key, part, serial = (
        unique_column_name(documents, name)
        for name in ("sort_key", "sort_range", "serial")
    )

    def split(rows: DataFrame, *tie_breakers: str) -> tuple[DataFrame, RangeBounds]:
        leading = shiftleft(
            shiftrightunsigned(xxhash64(text), 64 - TEXT_BITS), TIE_BITS
        )
        keyed = rows.withColumn(
            key, leading + shiftrightunsigned(xxhash64(*tie_breakers), 64 - TIE_BITS)
        )
        with materialized(
            keyed.select(col(key).alias("key"), text_size(text).alias("size"))
        ) as sizes:
            return keyed, find_range_bounds(sizes, shards, tolerance)

    keyed, splitters = split(documents, id_column)
    if splitters.tied:
        # Rows that agree in id and text can only be told apart by a number that is stored with them.
        keyed, splitters = split(
            materialize(documents.withColumn(serial, monotonically_increasing_id())),
            serial,
        )

    ranges_per_shard = len(splitters.keys) // shards
    first_slots = splitters.rows_below - np.repeat(
        splitters.rows_below[::ranges_per_shard], ranges_per_shard
    )
    moved = keyed.withColumn(
        part, _find_range_index(col(key), splitters.keys)
    ).repartitionById(len(splitters.keys), part)
    place = row_number().over(Window.partitionBy(part).orderBy(key, id_column)) - 1
    return moved.withColumns(
        {
            "shard": floor(col(part) / ranges_per_shard).cast("int"),
            "slot": long_array(first_slots)[col(part)] + place,
        }
    ).drop(key, part, serial)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new folder, with a `shard=N` folder for each shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_range_bounds(sizes: DataFrame, shards: int, tolerance: float) -> RangeBounds:
    """Divide rows of `key` and `size` into ranges of equal bytes, equally many for each shard."""
    total, largest, rows = (
        value or 0
        for value in sizes.agg(F.sum("size"), F.max("size"), count("*")).first()
    )
    task_bytes = (
        sizes.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    ranges_per_shard = max(1, math.ceil(total / shards / task_bytes))
    ranges = shards * ranges_per_shard
    targets = np.arange(ranges) * (total / ranges)
    slack = np.full(ranges, RANGE_TOLERANCE * total / ranges)
    slack[::ranges_per_shard] = max(tolerance * total / shards, largest / 2)

    # The probes on either side of each target, 2 ** width apart, with the bytes and rows below them.
    width = TEXT_BITS + TIE_BITS
    top = [1 << width, total, rows]
    low = np.zeros((ranges, 3), np.int64)
    high = np.tile(top, (ranges, 1))
    while True:
        under = targets - low[:, _BYTES]
        over = high[:, _BYTES] - targets
        missed = (np.minimum(under, over) > slack) & (
            high[:, _ROWS] - low[:, _ROWS] > 1
        )
        if not missed.any() or width == 0:
            break
        low[missed], high[missed], width = _refine_intervals(
            sizes, targets[missed], low[missed], width
        )

    # Splitters that were settled at different widths can overtake each other. The borders of shards prevail.
    nearest = np.where((under <= over)[:, None], low, high).reshape(
        shards, ranges_per_shard, 3
    )
    borders = np.vstack([nearest[:, 0], top])[:, None]
    ordered = np.sort(nearest.clip(borders[:-1], borders[1:]), axis=1).reshape(
        ranges, 3
    )
    return RangeBounds(ordered[:, _KEY], ordered[:, _ROWS], bool(missed.any()))


def _refine_intervals(
    sizes: DataFrame, targets: np.ndarray, low: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """One pass: subdivide the intervals that start at `low`, and keep the piece that holds each target."""
    intervals = np.unique(low[:, _KEY] >> width)
    finer = max(0, width - max(2, (PROBES_PER_PASS // len(intervals)).bit_length() - 1))
    # At most one interval per range goes out, and one row per probe comes back.
    wanted = broadcast(
        sizes.sparkSession.createDataFrame(pa.table({"interval": intervals}))
    )
    histogram = (
        sizes.join(wanted, shiftright("key", width) == col("interval"), "left_semi")
        .groupBy(shiftright("key", finer))
        .agg(F.sum("size"), count("*"))
    )
    bins = np.array(sorted(histogram.collect()), np.int64)
    starts = bins[:, _KEY] << finer
    before = np.vstack([[0, 0], np.cumsum(bins[:, _BYTES:], axis=0)])
    unprobed = low[:, _BYTES:] - before[np.searchsorted(starts, low[:, _KEY])]
    hit = np.searchsorted(before[:, 0], targets - unprobed[:, 0], "right") - 1
    return (
        np.column_stack([starts[hit], unprobed + before[hit]]),
        np.column_stack([starts[hit] + (1 << finer), unprobed + before[hit + 1]]),
        finer,
    )


def _find_range_index(key: Column, first_keys: np.ndarray) -> Column:
    """The last range whose first key is at most `key`, by binary search."""
    firsts = long_array(first_keys)
    steps = lit([1 << power for power in reversed(range(len(first_keys).bit_length()))])

    def advance(at: Column, step: Column) -> Column:
        return when(get(firsts, at + step) <= key, at + step).otherwise(at)

    return aggregate(steps, lit(0), advance)

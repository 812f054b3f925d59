"""Word shingling and approximate document frequencies of shingles across a corpus."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from hirelens.llm.tasks import prepare_workers, iter_slices
from hirelens.llm.terms import sorted_distinct, split_words

# Shingles are hashed to this many bits, which leaves room in a long for the frequency class.
SHINGLE_BITS = 61

# Shingles are hashed into this many counters, so counting uses 16 MB per task regardless of corpus size.
NUM_COUNTERS = 1 << 21
NUM_STRIPES = 256

# A shingle is common if its counter exceeds the median by this many documents or standard deviations, whichever is larger.
COMMON_DOCUMENTS = 16
COMMON_DEVIATIONS = 6
UBIQUITOUS_FACTOR = 1000


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle of all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padding = width - 1
    starts = words.offsets + padding * np.arange(len(texts) + 1)
    padded_hashes = np.zeros(starts[-1] + padding, np.uint64)
    padded_hashes[np.arange(len(words.codes)) + padding * words.owners] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded_hashes[offset : offset + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
    hashes = (hashes >> 64 - SHINGLE_BITS).view(np.int64)
    shingle_counts = np.maximum(words.lengths - padding, np.minimum(words.lengths, 1))
    return [
        sorted_distinct(hashes[start : start + count])
        for start, count in zip(starts, shingle_counts)
    ]


def compute_frequency_classes(texts: DataFrame, width: int) -> np.ndarray:
    """Return the frequency class of each counter's shingles: 0 if rare, 1 if common, 2 if ubiquitous.

    Counts every row of the single-column DataFrame `texts`. Counters are merged by stripe on the executors,
    so the per-task arrays are never collected in one place. Shingle `s` maps to counter `s % NUM_COUNTERS`.
    """
    prepare_workers()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, np.int64)
        for batch in batches:
            for (text_slice,) in iter_slices(batch[0]):
                np.add.at(
                    counts,
                    np.concatenate(compute_shingle_sets(text_slice, width))
                    & (NUM_COUNTERS - 1),
                    1,
                )
        if counts.any():
            # Per-task counts are small, so each stripe is shuffled in the smallest dtype that fits.
            stripes = [
                row.astype(np.min_scalar_type(row.max())).tobytes()
                for row in counts.reshape(NUM_STRIPES, -1)
            ]
            yield pa.record_batch({"stripe": np.arange(NUM_STRIPES), "counts": stripes})

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(
            lambda: np.zeros(NUM_COUNTERS // NUM_STRIPES, np.int64)
        )
        for batch in batches:
            for stripe, counts in zip(
                batch["stripe"].to_pylist(), batch["counts"].to_pylist()
            ):
                sums[stripe] += np.frombuffer(
                    counts, f"u{len(counts) * NUM_STRIPES // NUM_COUNTERS}"
                ).astype(np.int64)
        if sums:
            yield pa.record_batch(
                {
                    "stripe": list(sums),
                    "counts": [counts.tobytes() for counts in sums.values()],
                }
            )

    schema = "stripe long, counts binary"
    counts = np.zeros((NUM_STRIPES, NUM_COUNTERS // NUM_STRIPES), np.int64)
    for stripe, merged_counts in (
        texts.mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_stripes, schema)
        .collect()
    ):
        counts[stripe] = np.frombuffer(merged_counts, np.int64)

    median, one_sigma_quantile = np.quantile(counts, [0.5, 0.84])
    margin = max(COMMON_DOCUMENTS, COMMON_DEVIATIONS * (one_sigma_quantile - median))
    return np.digitize(
        counts.ravel(), [median + margin, median + margin * UBIQUITOUS_FACTOR]
    ).astype(np.uint8)

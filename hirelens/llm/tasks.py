"""Helpers for running Arrow and NumPy code on texts inside Spark tasks, in slices of about 1 MB."""

import ctypes
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct

from hirelens.llm.terms import to_byte_buffer, lengths_to_offsets, segment_sums
from hirelens.session import apply_default_settings

# Intermediate arrays are tens of times larger than the input texts.
SLICE_BYTES = 1 << 20

# By default Arrow batches are limited by row count, and several copies of each batch's texts are held off-heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

# A task flushes its partial counts to keep the buffer within this many rows.
MAX_BUFFERED_ROWS = 1_000_000

# Aggregating counts takes several times the memory of buffering them, so terms are aggregated one bin at a time.
NUM_TERM_BINS = 31

_PACKAGE_UPLOAD_LOCK = Lock()
_WORKER_STATE_CACHE: dict[str, tuple] = {}


def prepare_workers() -> None:
    """Make this library importable in the executors' Python workers, and limit the Arrow batch size."""
    spark = SparkSession.active()
    apply_default_settings(spark, BATCH_SETTINGS)
    with _PACKAGE_UPLOAD_LOCK:
        _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    # If the package was loaded from an archive, it has already been distributed via --py-files.
    if package_dir.is_dir():
        # Spark serves the archive to each executor on startup and deletes it when the application exits.
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "x", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        context.addPyFile(archive_path.as_uri())


def iter_slices(
    texts: pa.Array, *extra_columns: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield aligned column slices containing about `SLICE_BYTES` of text each. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(texts)]):
        yield tuple(column[start:end] for column in (texts, *extra_columns))
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return freed memory still held by the Arrow and libc allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def get_worker_state(job_id: str, setup: Callable[[], object] | None = None) -> tuple:
    """Return a tuple of this worker's cached `setup` result for the job, if any, evicting other jobs' state first."""
    if job_id not in _WORKER_STATE_CACHE:
        _WORKER_STATE_CACHE.clear()
        _release_unused_memory()
        _WORKER_STATE_CACHE[job_id] = (setup(),) if setup else ()
    return _WORKER_STATE_CACHE[job_id]


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
    setup: Callable[[], object] | None = None,
) -> Column:
    """Apply `function` as an Arrow UDF to slices of `text`, which must not be null, and `extra_columns`.

    If `setup` is given, its result is passed as the first argument. Each worker caches it across tasks
    for this column, and evicts it when it starts computing another column or counting terms.
    """
    prepare_workers()
    job_id = uuid.uuid4().hex

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_state = get_worker_state(job_id, setup)
        for batch in batches:
            for columns in iter_slices(*batch.flatten()):
                yield function(*worker_state, *columns)

    return arrow_udf(apply, result_type)(struct(text, *extra_columns))


def count_terms(
    df: DataFrame, count_slice: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply `count_slice` to slices of `df`, whose first column is the text, and sum the results by `term`.

    Counts are combined map-side, so each task shuffles a common term once rather than once per occurrence.
    """
    prepare_workers()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_worker_state("counting terms")
        for table in combine_counts(
            count_slice(*columns)
            for batch in batches
            for columns in iter_slices(*batch.columns)
        ):
            yield from table.to_batches()
        _release_unused_memory()

    partial_counts = df.mapInArrow(count_partition, schema)
    return partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def combine_counts(
    tables: Iterable[pa.Table], most_held: int = MAX_BUFFERED_ROWS
) -> Iterator[pa.Table]:
    """Partially aggregate `tables` by `term`, buffering at most about `most_held` rows."""
    bins: dict[int, list[pa.Table]] = {}

    def count_buffered_rows() -> int:
        return sum(len(chunk) for chunks in bins.values() for chunk in chunks)

    def flush() -> Iterator[pa.Table]:
        while bins:
            yield _sum_by_term(bins.popitem()[1])

    for table in tables:
        bin_ids = _assign_term_bins(table["term"].combine_chunks())
        for bin_id in np.flatnonzero(np.bincount(bin_ids)):
            bins.setdefault(bin_id, []).append(
                table.take(np.flatnonzero(bin_ids == bin_id))
            )
        if count_buffered_rows() > most_held:
            for chunks in bins.values():
                chunks[:] = [_sum_by_term(chunks)]
            if count_buffered_rows() > most_held * 2 // 3:
                yield from flush()
    yield from flush()


def _assign_term_bins(terms: pa.Array) -> np.ndarray:
    """Assign each term to a bin, by its value for integers and by the sum of its bytes otherwise."""
    values = (
        terms.to_numpy()
        if pa.types.is_integer(terms.type)
        else segment_sums(*to_byte_buffer(terms))
    )
    return (values % NUM_TERM_BINS).astype(np.uint8)


def _sum_by_term(tables: list[pa.Table]) -> pa.Table:
    column_names = tables[0].column_names
    groups = pa.concat_tables(tables).group_by("term", use_threads=False)
    return groups.aggregate(
        [(name, "sum") for name in column_names[1:]]
    ).rename_columns(column_names)

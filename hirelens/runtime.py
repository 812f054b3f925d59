"""Runtime helpers for shared scratch storage and concurrent Spark actions."""

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from pathlib import Path
from typing import ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hirelens.files import Location, ScratchFolder

Arguments = ParamSpec("Arguments")
Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_JOB_SCRATCH_FOLDERS: ContextVar[list[ScratchFolder]] = ContextVar(
    "scratch folders of the running job"
)

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, folder or Path(_local_temp_dir().name).as_uri())


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    folder = tempfile.TemporaryDirectory(prefix="hirelens-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def allocate_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location in the shared folder, for use when the caller gave no output path."""
    folder = shared_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"
    log.info("no %s was named; using %s", purpose, folder.uri)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table in the shared folder and read it back.

    This truncates the lineage and tolerates executor loss. Downstream joins are planned using
    the table's actual size instead of an estimate that drifts with each loop iteration.
    """
    return _write_and_read(rows, _create_scratch_folder(rows.sparkSession))


def leaves_only_its_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to `materialize` its result and then delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        scratch_folders: list[ScratchFolder] = []
        job_context = copy_context()
        job_context.run(_JOB_SCRATCH_FOLDERS.set, scratch_folders)
        try:
            return materialize(job_context.run(job, *args, **kwargs))
        finally:
            for folder in scratch_folders:
                folder.remove()

    return wrapper


def _create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    folder = shared_folder(spark).scratch_child()
    _JOB_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so long-running jobs do not accumulate files."""
    with shared_folder(rows.sparkSession).temporary_child() as folder:
        yield _write_and_read(rows, folder)


class ScratchTables:
    """Named scratch tables for iterative jobs. Each iteration replaces the previous table to bound storage use."""

    def __init__(self) -> None:
        self._folders: dict[str, ScratchFolder] = {}

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as `name`, then delete the previous version, which `rows` may read from."""
        folder = _create_scratch_folder(rows.sparkSession)
        stored = _write_and_read(rows, folder)
        self.release(name)
        self._folders[name] = folder
        return stored

    def release(self, *names: str) -> None:
        """Delete the named tables if they exist. They must not be read afterwards."""
        for name in names:
            if name in self._folders:
                self._folders.pop(name).remove()


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    path = (folder / "rows").uri
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply `action` to each item, submitting Spark jobs concurrently, and return the results in input order.

    With one worker, items are processed sequentially and processing stops at the first failure.
    """
    if workers == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

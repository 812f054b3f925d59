"""Versioned Parquet tables with atomic commits.

Every write goes to a new directory. It becomes visible when a numbered manifest, listing the
directories that now make up the table, is added to the commit log. Files are never overwritten or
deleted, so a failed job leaves the table unchanged and a running query keeps its snapshot.

    <warehouse>/<table>/data/<id>/[stored_month=2026-03/]part-*.parquet
    <warehouse>/<table>/log/00000001.json

Each table expects a single writer. With two concurrent writers the later commit fails, provided
the file system can detect the conflict; see `Location.create_bytes`.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, collect_set, date_format, lit, to_date
from pyspark.sql.types import StructType

from hirelens.files import Location
from hirelens.functions.dates import EPOCH
from hirelens.runtime import allocate_folder

_MONTH_PARTITION_COLUMN = "stored_month"
_UNDATED_PARTITION = "undated"
_SINGLE_PARTITION = "all"

# Maps (session, listener name) to (table URI, callback invoked with each newly published version).
_COMMIT_LISTENERS: dict[
    tuple[SparkSession, str], tuple[str, Callable[["Version"], None]]
] = {}


def month_partition_name(month_number: int) -> str:
    """Return the partition name for `month_number`, such as 2026-03."""
    years, month = divmod(month_number, 12)
    return f"{EPOCH.year + years:04d}-{month + 1:02d}"


def month_partition_names(start_date: date, end_date: date) -> list[str]:
    """Return the month partition names covering `start_date` to `end_date`, inclusive."""
    start_month, end_month = (
        (day.year - EPOCH.year) * 12 + day.month - 1 for day in (start_date, end_date)
    )
    return [
        month_partition_name(month_number)
        for month_number in range(start_month, end_month + 1)
    ]


@dataclass(frozen=True)
class Version:
    """A commit log entry: data directories by month, the load ID ranges they contain, and free-form metadata."""

    number: int
    schema: dict
    folders: dict[str, list[str]]
    loads: list[list[int]] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    visible: bool = True

    def paths(self, months: Collection[str] | None = None) -> list[str]:
        """Return the data directories for `months` (all by default), relative to the table root."""
        return [
            path
            for month, paths in self.folders.items()
            if months is None or month in months
            for path in paths
        ]

    @classmethod
    def parse(cls, text: str) -> "Version":
        """Parse a JSON log entry. Also accepts the legacy format, which lists load IDs individually."""
        entry = json.loads(text)
        return cls(
            **entry
            | {
                "loads": _merge_ranges(
                    [[n, n] if isinstance(n, int) else n for n in entry["loads"]]
                )
            }
        )


def _merge_ranges(ranges: list[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent inclusive `[start, end]` ranges."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class StoredTable:
    """A warehouse table, optionally partitioned by the month of a date column."""

    def __init__(self, location: Location, month_of: str | None = None):
        self.location = location
        self.month_of = month_of
        self._known_entries = 0

    def current(self, include_refused: bool = False) -> Version | None:
        """Return the latest version, or None if there is none. Skip rejected versions unless `include_refused`."""
        return next(
            (version for version in self._log() if version.visible or include_refused),
            None,
        )

    def has_load(self, load_id: int) -> bool:
        """Return whether the current version already includes `load_id`."""
        version = self.current()
        return version is not None and any(
            start <= load_id <= end for start, end in version.loads
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given month partitions."""
        return self.rows_of(self._published(), months)

    def rows_of(
        self, version: Version, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read a specific version, whether or not it is published."""
        paths = [(self.location / path).uri for path in version.paths(months)]
        return self.location.spark.read.schema(
            StructType.fromJson(version.schema)
        ).parquet(*paths)

    def months_in(self, rows: DataFrame) -> set[str]:
        """Return the partition names for `rows`. Only distinct months are collected, so the result is small."""
        if self.month_of is None:
            return {_SINGLE_PARTITION}
        # Data written unpartitioned may contain any month, and is partitioned on its first rewrite.
        return {
            _SINGLE_PARTITION,
            *(
                month
                for (month,) in rows.select(self._month_name()).distinct().collect()
            ),
        }

    def collect_months(self) -> Column:
        """Return an aggregate that collects month partition names, for jobs that already scan the rows."""
        return collect_set(self._month_name())

    def stage(self, rows: DataFrame, in_time_order: bool = False) -> Version:
        """Write `rows` to a new directory that is invisible to readers until its version is committed.

        Set `in_time_order` to skip the shuffle when the rows are already range-partitioned by time.
        """
        version_number = self._count_entries() + 1
        data_dir = f"data/{uuid.uuid4().hex}"
        target = self.location / data_dir
        if self.month_of is None:
            rows.write.parquet(target.uri)
            return Version(
                version_number, rows.schema.jsonValue(), {_SINGLE_PARTITION: [data_dir]}
            )
        output_df = rows.withColumn(_MONTH_PARTITION_COLUMN, self._month_name())
        if not in_time_order:
            # Rebalancing coalesces small month partitions into one task and splits large ones across tasks.
            output_df = output_df.hint("rebalance", _MONTH_PARTITION_COLUMN)
        output_df.write.partitionBy(_MONTH_PARTITION_COLUMN).parquet(target.uri)
        paths = {
            name.removeprefix(f"{_MONTH_PARTITION_COLUMN}="): [f"{data_dir}/{name}"]
            for name in target.names()
        }
        return Version(version_number, rows.schema.jsonValue(), paths)

    def commit(self, version: Version) -> None:
        """Atomically append `version` to the log. Fails if another version was committed since it was staged."""
        self._entry(version.number).create_text(json.dumps(asdict(version)))
        if version.visible:
            for uri, callback in list(_COMMIT_LISTENERS.values()):
                if uri == self.location.qualified():
                    callback(version)

    def follow(self, listener_name: str, callback: Callable[[Version], None]) -> bool:
        """Register `callback` to receive each future version that this application publishes to the table.

        A listener name tracks one table per session. Return whether it was already registered for any table.
        """
        key = (self.location.spark, listener_name)
        was_registered = key in _COMMIT_LISTENERS
        _COMMIT_LISTENERS[key] = (self.location.qualified(), callback)
        return was_registered

    def replace(
        self, rows: DataFrame, load_id: int | None = None, **notes
    ) -> DataFrame:
        """Overwrite the whole table with `rows` and return the stored data."""
        return self._revise(rows, None, load_id, notes)

    def replace_months(
        self,
        rows: DataFrame,
        months: Collection[str],
        load_id: int | None = None,
        **notes,
    ) -> DataFrame:
        """Overwrite the given month partitions with `rows`, leaving the files of other partitions unchanged."""
        return self._revise(rows, months, load_id, notes)

    def append(
        self, rows: DataFrame, load_id: int | None = None, in_time_order: bool = False
    ) -> DataFrame:
        """Append `rows` to the table; see `stage` for `in_time_order`."""
        return self._revise(rows, (), load_id, {}, in_time_order)

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and rejected loads, which can be deleted once no query reads them."""
        logged_paths = {path for version in self._log() for path in version.paths()}
        return sorted(
            (self.location / path).uri
            for path in logged_paths - set(self._published().paths())
        )

    def _published(self) -> Version:
        if (version := self.current()) is None:
            raise FileNotFoundError(
                f"nothing has been published at {self.location.uri}"
            )
        return version

    def _log(self) -> Iterator[Version]:
        """Iterate over the commit log entries, latest first."""
        return (
            Version.parse(self._entry(number).read_text())
            for number in range(self._count_entries(), 0, -1)
        )

    def _entry(self, version_number: int) -> Location:
        return self.location / "log" / f"{version_number:08d}.json"

    def _count_entries(self) -> int:
        """Count log entries by exponential search. They are numbered without gaps, so no listing is needed.

        The search starts from the last known entry, so a running job usually only checks the next number.
        """
        count, step = self._known_entries, 1
        while self._entry(count + step).exists():
            count, step = count + step, step * 2
        while step := step // 2:
            if self._entry(count + step).exists():
                count += step
        self._known_entries = count
        return count

    def _revise(
        self,
        rows: DataFrame,
        drop_months: Collection[str] | None,
        load_id: int | None,
        notes: dict,
        in_time_order: bool = False,
    ) -> DataFrame:
        """Commit new rows and their load ID atomically, so neither is recorded without the other."""
        previous = self.current() or Version(0, {}, {})
        staged = self.stage(rows, in_time_order)
        retained = (
            {}
            if drop_months is None
            else {m: f for m, f in previous.folders.items() if m not in drop_months}
        )
        paths = retained | {
            month: retained.get(month, []) + added
            for month, added in staged.folders.items()
        }
        load_ranges = (
            previous.loads
            if load_id is None
            else _merge_ranges([*previous.loads, [load_id, load_id]])
        )
        version = replace(staged, folders=paths, loads=load_ranges, notes=notes)
        self.commit(version)
        return self.rows_of(version)

    def _month_name(self) -> Column:
        return coalesce(
            date_format(to_date(self.month_of), "yyyy-MM"), lit(_UNDATED_PARTITION)
        )


class Warehouse:
    """A directory of stored tables. If `root_dir` is omitted, a new one is allocated in shared cluster storage."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.location = (
            allocate_folder(spark, "warehouse")
            if root_dir is None
            else Location(spark, str(root_dir))
        )

    def table(self, name: str, month_of: str | None = None) -> StoredTable:
        """Return the table `name`. Writers of a month-partitioned table pass its date column as `month_of`."""
        return StoredTable(self.location / name, month_of)

    def report(self, name: str) -> StoredTable:
        """Return a user-facing report table, which has no downstream jobs."""
        return StoredTable(self.location / "reports" / name)

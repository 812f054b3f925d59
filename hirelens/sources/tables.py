"""Read raw tables from a folder that stores each as `<name>.parquet` (a single file or a folder of files)."""

import re
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hirelens.errors import SourceError
from hirelens.files import Location
from hirelens.runtime import run_concurrently
from hirelens.session import JOIN_SETTINGS, apply_default_settings
from hirelens.sources.footers import sample_file_per_schema
from hirelens.sources.schemas import (
    COLUMNS,
    CORE_TABLES,
    OPTIONAL_TABLES,
    get_schema_ddl,
)

# Raw tables by name. Multi-table jobs accept any such mapping, regardless of its source.
Tables = Mapping[str, DataFrame]


def _table_property(table: str) -> property:
    return property(lambda tables: tables[table], doc=f"The rows of {table}.")


class SourceTables(Tables):
    """The raw tables of one delivery, each read lazily with its declared schema.

    Optional tables are included only if present in the folder. Join keys can be heavily skewed,
    so skew join settings are applied to the session unless they are already configured.
    """

    sources = _table_property("dim_source")
    roles = _table_property("dim_role")
    facilities = _table_property("dim_facility")
    recruiters = _table_property("dim_recruiter")
    campaigns = _table_property("dim_campaign")
    candidates = _table_property("fact_candidate")
    requisitions = _table_property("fact_requisition")
    applications = _table_property("fact_application")
    offers = _table_property("fact_offer")
    hires = _table_property("fact_hire_hris")
    events = _table_property("fact_stage_event")
    job_board = _table_property("fact_job_board_daily")

    def __init__(self, spark: SparkSession, folder: str):
        apply_default_settings(spark, JOIN_SETTINGS)
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self._names = (
            *CORE_TABLES,
            *(name for name in OPTIONAL_TABLES if self._location(name).exists()),
        )
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(get_schema_ddl(name)).parquet(
                self._location(name).uri
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def verified(self) -> "SourceTables":
        """Validate every file against its declared schema, raising a `SourceError` that lists all mismatches."""
        _validate_schemas(
            self.spark, {name: self._location(name) for name in self._names}
        )
        return self

    def _location(self, name: str) -> Location:
        return self.folder / f"{name}.parquet"


def read_validated(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read any Parquet path, such as a single load, after validating it against the schema of `table`."""
    _validate_schemas(spark, {table: Location(spark, str(path))})
    return spark.read.schema(get_schema_ddl(table)).parquet(str(path))


def _validate_schemas(spark: SparkSession, locations: Mapping[str, Location]) -> None:
    """Validate each distinct file schema; merging would hide columns that some files lack and read as null."""

    def list_files(table: str) -> list[str]:
        location = locations[table]
        return (
            spark.read.schema(get_schema_ddl(table)).parquet(location.uri).inputFiles()
            if location.exists()
            else []
        )

    files_by_table = dict(
        zip(locations, run_concurrently(spark, list_files, locations), strict=True)
    )
    missing = [name for name in files_by_table if not files_by_table[name]]
    errors = [
        f"table {name} is missing: there is no file at {locations[name].uri}"
        for name in missing
    ]
    samples = sample_file_per_schema(spark, files_by_table)
    for mismatches in run_concurrently(
        spark,
        lambda sample: _find_schema_mismatches(*sample, locations[sample[0]]),
        samples,
    ):
        errors += mismatches
    if errors:
        raise SourceError("; ".join(errors))


def _find_schema_mismatches(table: str, file_uri: str, location: Location) -> list[str]:
    # Set basePath so that partition columns, such as date=2024-01-01, are included in the file's schema.
    options = {"basePath": location.uri} if location.is_folder() else {}
    path = unquote(file_uri)
    actual_types = dict(
        location.spark.read.options(**options)
        .parquet(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
        .dtypes
    )
    mismatches = []
    for column, expected_type in COLUMNS[table].items():
        if column not in actual_types:
            mismatches.append(f"column {table}.{column} is missing from {path}")
        elif actual_types[column] != expected_type:
            mismatches.append(
                f"column {table}.{column} is {actual_types[column]}, not {expected_type}, in {path}"
            )
    return mismatches

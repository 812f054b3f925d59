"""SQL views for querying the published tables without a server or knowledge of their storage paths."""

from functools import partial

from pyspark.sql import SparkSession

from hirelens.warehouse.specs import PUBLISHED
from hirelens.warehouse.store import StoredTable, Version, Warehouse


def register_views(warehouse: Warehouse, database: str | None = None) -> list[str]:
    """Register a view named after each published dimension and mart, and return the names. No data is rebuilt.

    Each load this application later publishes to the warehouse updates its view atomically; rejected
    loads do not. Call this again to pick up loads published by another application.

    By default these are session-scoped temporary views, replacing those of any warehouse registered earlier.
    If `database` is given, they are persistent views in it, visible to everyone sharing the session's catalog.
    """
    spark = warehouse.spark
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    view_names = []
    for spec in PUBLISHED:
        table = warehouse.table(spec.name)
        view = ".".join(
            _quote_identifier(part)
            for part in (database, spec.name)
            if part is not None
        )
        refresh_view = partial(
            _create_or_replace_view,
            spark,
            "VIEW" if database else "TEMPORARY VIEW",
            view,
            table,
        )
        was_registered = table.follow(view, refresh_view)
        if (version := table.current()) is not None:
            refresh_view(version)
            view_names.append(spec.name)
        elif was_registered:
            spark.sql(f"DROP VIEW IF EXISTS {view}")
    return view_names


def _create_or_replace_view(
    spark: SparkSession, kind: str, view: str, table: StoredTable, version: Version
) -> None:
    (data_dir,) = version.paths()
    path = (table.location / data_dir).qualified()
    spark.sql(
        f"CREATE OR REPLACE {kind} {view} AS SELECT * FROM parquet.{_quote_identifier(path)}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

"""Helpers for comparing a Spark result with a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every Parquet table in `source_dir`."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows([tuple(row) for row in df.collect()])


def format_rows(df: DataFrame) -> list[str]:
    """Return the sorted rows as strings of space-separated values."""
    return [" ".join(map(str, row)) for row in rows_of(df)]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} should be {wanted}"


def assert_matches_sql(df: DataFrame, query: str, source_dir: str | Path) -> None:
    """Assert that `df` matches the result of running `query` in DuckDB over the tables in `source_dir`."""
    assert_same_table(df.toArrow(), connect(source_dir).sql(query).to_arrow_table())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    return _sort_rows(
        list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    )


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted

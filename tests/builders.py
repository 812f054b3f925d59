"""Builders for hand-written raw test tables. Dates, timestamps and decimals may be passed as strings."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hirelens.sources.schemas import COLUMNS, CORE_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,4)": pa.decimal128(9, 4),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def build_arrow_table(table_name: str, columns: str = "", *rows: object) -> pa.Table:
    """Build a table with its declared schema. `rows` fill the space-separated `columns`; other columns are null."""
    column_names = columns.split()
    assert set(column_names) <= set(COLUMNS[table_name])
    records = [
        dict(zip(column_names, row if isinstance(row, tuple) else (row,), strict=True))
        for row in rows
    ]
    return pa.table(
        {
            name: pa.array([record.get(name) for record in records]).cast(
                ARROW_TYPES[data_type]
            )
            for name, data_type in COLUMNS[table_name].items()
        }
    )


def write_sources(output_dir: Path, **tables: pa.Table) -> str:
    """Write source tables as Parquet and return their directory. Core tables not in `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in (
        {name: build_arrow_table(name) for name in CORE_TABLES} | tables
    ).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)

"""Ingest CSV extracts without altering text or dropping records.

Extracts are UTF-8 with a header row and ISO dates. Quotes inside a quoted field are doubled,
and backslashes are literal. An empty field is null; a quoted empty field is an empty string.
Multiline CSV is not splittable (one task per file), so deliver large extracts as multiple files.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_filter,
    map_from_arrays,
    size,
    when,
)

from hirelens.operators.frames import union_by_name
from hirelens.runtime import run_concurrently, materialize
from hirelens.sources.schemas import COLUMNS
from hirelens.warehouse.store import Warehouse

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Key in the `unreadable` map for a corrupt record (too few or too many fields).
RAW_RECORD_COLUMN = "_record"


def _cast_column(name: str, data_type: str) -> Column:
    column = col(name)
    if data_type == "date":
        # A plain cast would also accept a year alone or a date with trailing text.
        column = when(column.rlike(r"^\d{4}-\d{2}-\d{2}$"), column)
    return column.try_cast(data_type)


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read all records of an extract with the declared schema of `table`, plus an `unreadable` map column.

    A field that fails to cast is set to null, and the map stores its raw text by column name.
    A header that does not match the declared columns is an error.
    """
    columns = COLUMNS[table]
    raw_df = spark.read.csv(
        str(path),
        schema=", ".join(f"`{name}` string" for name in [*columns, RAW_RECORD_COLUMN]),
        enforceSchema=False,
        multiLine=True,
        columnNameOfCorruptRecord=RAW_RECORD_COLUMN,
        # The default nullValue (the empty string) would also convert quoted empty fields to null.
        nullValue=uuid.uuid4().hex,
        **CSV_OPTIONS,
    )
    parse_errors = {
        name: when(_cast_column(name, dtype).isNull(), col(name))
        for name, dtype in columns.items()
    }
    parse_errors[RAW_RECORD_COLUMN] = col(RAW_RECORD_COLUMN)
    error_map = map_from_arrays(lit(list(parse_errors)), array(*parse_errors.values()))
    return raw_df.select(
        *(_cast_column(name, dtype).alias(name) for name, dtype in columns.items()),
        map_filter(error_map, lambda _, value: value.isNotNull()).alias("unreadable"),
    )


def ingest_extract(path: str, table: str, warehouse: Warehouse) -> DataFrame:
    """Write an extract's valid records to `table` and malformed records to `<table>_rejected`.

    Returns all stored records with an `is_rejected` flag.
    """
    parsed = materialize(read_extract(warehouse.spark, path, table))
    is_valid = size("unreadable") == 0
    outputs = {
        table: parsed.filter(is_valid).drop("unreadable"),
        f"{table}_rejected": parsed.filter(~is_valid),
    }
    stored = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).replace(outputs[name]),
        outputs,
    )
    return union_by_name(*stored).select(
        *COLUMNS[table], col("unreadable").isNotNull().alias("is_rejected")
    )

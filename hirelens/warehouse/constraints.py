"""Schema, primary key and length constraints. Parquet enforces none of them, so loads are validated by query."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, length, lit

from hirelens.functions.conditions import all_not_null
from hirelens.functions.numbers import total
from hirelens.operators.frames import struct_array

CREATED_TS = "created_ts"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies when a load omits the column; `computed` always derives it."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    default: object = None
    computed: Callable[[], Column] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its name, primary key and ordered columns."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]


def conform_to_spec(
    df: DataFrame, spec: TableSpec, created_ts: datetime | None = None
) -> DataFrame:
    """Order and cast columns to match `spec`, adding missing and computed columns and any load timestamp.

    Defaults never replace explicit nulls; use `count_violations` to detect those.
    """
    defaults = {
        field.name: lit(field.default)
        for field in spec.fields
        if field.name not in df.columns
    }
    columns = [
        (field.computed() if field.computed else col(field.name))
        .cast(field.data_type)
        .alias(field.name)
        for field in spec.fields
    ]
    if created_ts is not None:
        naive_ts = created_ts.replace(tzinfo=None).isoformat()
        columns.append(lit(naive_ts).cast("timestamp_ntz").alias(CREATED_TS))
    return df.withColumns(defaults).select(*columns)


def evaluate_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with `row_count` and the `checks` array used by `count_violations`, in a single pass."""
    conditions = {
        ("not_null", field.name): col(field.name).isNull()
        for field in spec.fields
        if field.required
    }
    for field in spec.fields:
        if field.max_length is not None:
            conditions["max_length", field.name] = length(field.name) > field.max_length

    key_counts_df = df.groupBy(*spec.key).agg(
        F.count("*").alias("_rows"),
        *(
            count_if(is_violation).alias(f"_{rule}_{name}")
            for (rule, name), is_violation in conditions.items()
        ),
    )
    violation_counts = {
        (rule, name): total(f"_{rule}_{name}") for rule, name in conditions
    }
    violation_counts["primary_key", ",".join(spec.key)] = total(
        col("_rows") - 1, all_not_null(*spec.key)
    )
    checks = struct_array(
        {"table_name": spec.name, "rule": rule, "column_name": name, "bad_rows": count}
        for (rule, name), count in violation_counts.items()
    )
    return key_counts_df.agg(total("_rows").alias("row_count"), checks.alias("checks"))


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per constraint with the number of rows that violate it, including zero counts.

    Each duplicate after a key's first row is a primary key violation. Rows with a null in the key
    are left to the not-null check. Lengths are measured in characters, including spaces.
    """
    return evaluate_constraints(df, spec).select(inline("checks"))

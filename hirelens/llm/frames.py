"""DataFrame and column helpers that work with arbitrary input column names."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

# 500,000 fixed-width keys produce a hash table of about 50 MB.
MAX_BROADCAST_ROWS = 500_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand the fields of `struct_column` into top-level columns, overwriting any with the same name."""
    name = unique_column_name(df, "record")
    nested = df.withColumn(name, struct_column)
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 with U+FFFD, so the text can be decoded safely."""
    return make_valid_utf8(text_or_empty(text))


def digest(value: Column | str) -> Column:
    """Return a SHA-256 hash truncated to 16 bytes, for use as a compact join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` that is sent to the JVM in one call and constant-folded into a single literal."""
    return from_json(lit(json.dumps([int(value) for value in values])), "array<long>")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if it is small. Larger ones are shuffled.

    Row count is a better guide than the session's broadcast threshold when the other join side holds full texts.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys

"""Null-safe predicates that always evaluate to true or false."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_not_null(*columns: str) -> Column:
    """Return true where none of the given columns is null."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def is_valid_period(start: str, end: str) -> Column:
    """Return true where `start` is not null and `end` is either null (open-ended) or on or after `start`."""
    return col(start).isNotNull() & (col(end).isNull() | (col(end) >= col(start)))

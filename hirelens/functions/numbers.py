"""Aggregation and ratio helpers that handle empty groups and division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(10, 4)
PERCENTAGE = DecimalType(5, 2)

# 2**14 registers cap a HyperLogLog sketch at 16 KiB, with a standard error of about 0.8%.
HLL_PRECISION_BITS = 14


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def or_zero(name: str) -> Column:
    """Replace nulls in column `name` with 0, preserving the column name."""
    return coalesce(name, lit(0)).alias(name)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 instead of null if there are no values."""
    filtered_amount = (
        _to_column(amount) if where is None else when(where, _to_column(amount))
    )
    return coalesce(F.sum(filtered_amount), lit(0))


def cast_money(name: str) -> Column:
    """Cast column `name` back to `MONEY` after aggregation, preserving the column name."""
    return col(name).cast(MONEY).alias(name)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, count: Column | str, result_type: DecimalType
) -> Column:
    """Divide and round once, half away from zero. Return null unless `count` is positive.

    Doubles miss exact ties, and decimal division already rounds before the final cast, so
    rounding uses integer division. The numerator may have up to six decimal places.
    """
    numerator = _to_column(numerator).cast(DecimalType(38, 6))
    count = _to_column(count)
    unscaled_value = call_function(
        "div", F.abs(numerator) * (2 * 10**result_type.scale) + count, count * 2
    )
    scale_factor = lit(Decimal(1).scaleb(-result_type.scale))
    return when(
        count > 0, unscaled_value * signum(numerator).cast("int") * scale_factor
    ).cast(result_type)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage with two decimal places, or null if `denominator` is 0."""
    return rounded_ratio(_to_column(numerator) * 100, denominator, PERCENTAGE)

"""Time-series window functions for tables with one row per group and month.

Window frames are measured in calendar months rather than rows, so missing months do not shift results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, row_number, try_divide

from hirelens.functions.dates import MONTH, month_number


def _monthly_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_cols).orderBy(month_number(MONTH))


def lag_months(measure: str, months: int, group_cols: Sequence[str]) -> Column:
    """Return the group's `measure` exactly `months` calendar months earlier, or null if that month is missing."""
    return F.max(measure).over(
        _monthly_window(group_cols).rangeBetween(-months, -months)
    )


def rolling_mean(measure: str, months: int, group_cols: Sequence[str]) -> Column:
    """Return the mean of the group's non-null `measure` over the trailing `months`, including the current one."""
    window = _monthly_window(group_cols).rangeBetween(1 - months, 0)
    return try_divide(
        F.sum(measure).over(window).cast("double"), count(measure).over(window)
    )


def consecutive_months_id(group_cols: Sequence[str]) -> Column:
    """Return an ID for each run of consecutive months within a group (gaps and islands)."""
    return month_number(MONTH) - row_number().over(_monthly_window(group_cols))

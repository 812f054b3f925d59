"""Calendar arithmetic that does not depend on the session time zone."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, to_date, trunc, year

MONTH = "month_start_date"

EPOCH = date(1970, 1, 1)


def date_literal(day: date | None) -> Column:
    """Return a literal for a date collected from the data. Unlike `lit`, this supports years before 1000."""
    return lit(None if day is None else day.isoformat()).cast("date")


def month_end_of(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def month_of(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month, aliased to `MONTH` as in the monthly tables."""
    return trunc(to_date(column), "month").alias(MONTH)


def quarter_of(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its calendar quarter."""
    return trunc(to_date(column), "quarter")


def month_number(day: Column | str) -> Column:
    """Return the number of months since January 1970, so that consecutive months are consecutive integers."""
    return (year(day) - EPOCH.year) * 12 + F.month(day) - 1


def month_from_number(number: Column | str) -> Column:
    """Return the first day of the month with the given `month_number`."""
    return add_months(lit(EPOCH), number)


def in_month(column: str, month: date, data_type: str = "date") -> Column:
    """Return true where `column` is in the same month as `month`, using a range filter to allow predicate pushdown."""
    start = lit(month.replace(day=1))
    return (col(column) >= start.cast(data_type)) & (
        col(column) < add_months(start, 1).cast(data_type)
    )

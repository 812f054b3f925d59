"""Normalization and matching of ids, labels and statuses.

Trimming removes spaces only. Tabs and non-breaking spaces are preserved so audits can detect them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rtrim, trim, upper, when

# Placeholders for missing ids and labels. Labels are uppercased, so none collides with UNKNOWN_LABEL.
UNKNOWN_ID = "UNKNOWN"
UNKNOWN_LABEL = "Unknown"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return when(trim(text) != "", trim(text))


def label(text: Column | str) -> Column:
    """Trim and uppercase a label for comparison, returning null if the result is empty."""
    return upper(trim_to_null(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only spaces. Return null for null input."""
    return trim(text) == ""


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null or blank."""
    return trim_to_null(text).isNull()


def has_status(text: Column | str, *statuses: str) -> Column:
    """Check whether the text is in `statuses`, ignoring case and trailing spaces. Return null for null input."""
    return upper(rtrim(text)).isin([status.upper() for status in statuses])


def id_or_unknown(name: str) -> Column:
    """Replace nulls in column `name` with `UNKNOWN_ID` for use in a key, preserving the column name."""
    return coalesce(name, lit(UNKNOWN_ID)).alias(name)


def label_or_unknown(name: str) -> Column:
    """Replace nulls in column `name` with `UNKNOWN_LABEL`, preserving the column name."""
    return coalesce(name, lit(UNKNOWN_LABEL)).alias(name)

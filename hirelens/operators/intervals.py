"""Point-in-time snapshots of open intervals, without a range join to a calendar.

Each interval is expanded into a few change events, which are aggregated by group and period
before any window function runs. A window partition therefore holds at most one row per calendar
period, regardless of how many intervals the group has.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    desc_nulls_first,
    explode,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    to_date,
    unix_date,
    when,
)

from hirelens.functions.conditions import is_valid_period
from hirelens.functions.dates import (
    MONTH,
    date_literal,
    month_from_number,
    month_number,
)
from hirelens.functions.numbers import safe_divide, total

PERIOD = "period"

# Event types emitted per interval: open, close, then one per age threshold.
_OPENS, _CLOSES, _FIRST_AGE_MARK = range(3)


@dataclass(frozen=True)
class Grain:
    """A time grain: its date column name and conversions between dates and consecutive period numbers."""

    column: str
    number_of: Callable[[Column], Column]
    first_day_of: Callable[[Column], Column]

    def date_column(self) -> Column:
        """Return the start date of each row's `PERIOD`."""
        return self.first_day_of(col(PERIOD)).alias(self.column)


MONTHS = Grain(MONTH, month_number, month_from_number)
DAYS = Grain("snapshot_date", unix_date, date_from_unix_date)


@dataclass(frozen=True)
class Calendar:
    """The range of periods covering `first_day` through `last_day`; empty if the dates are None."""

    first_day: date | None
    last_day: date | None
    grain: Grain = MONTHS

    @classmethod
    def spanning(
        cls, rows: DataFrame, *date_cols: str, grain: Grain = MONTHS
    ) -> "Calendar":
        """Build a calendar by scanning `rows` for the earliest and latest values in `date_cols`."""
        bounds = rows.agg(
            *(to_date(agg_fn(name)) for name in date_cols for agg_fn in (F.min, F.max))
        ).first()
        days = [day for day in bounds if day is not None]
        return cls(min(days, default=None), max(days, default=None), grain)

    @property
    def first(self) -> Column:
        """The number of the first period."""
        return self.grain.number_of(date_literal(self.first_day))

    @property
    def last(self) -> Column:
        """The number of the last period."""
        return self.grain.number_of(date_literal(self.last_day))

    def last_period(self) -> "Calendar":
        """Return a calendar containing only the last period."""
        return replace(self, first_day=self.last_day)

    def periods(self, spark: SparkSession) -> DataFrame:
        """Return one row per period with its start date."""
        period_numbers = spark.range(1, numPartitions=1).select(
            explode(sequence(self.first, self.last)).alias(PERIOD)
        )
        return period_numbers.select(self.grain.date_column())


def to_change_events(
    rows: DataFrame, start: str, end: str, by: Sequence[str] = ()
) -> DataFrame:
    """Emit a `change` of +1 on each valid interval's start `day` and -1 on its end `day`, if any."""
    bounds = rows.filter(is_valid_period(start, end)).select(
        *by, posexplode(array(start, end)).alias("kind", "day")
    )
    delta = when(col("kind") == _OPENS, 1).otherwise(-1)
    return bounds.filter(col("day").isNotNull()).select(
        *by, "day", delta.alias("change")
    )


def _latest_first_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(desc_nulls_first(PERIOD))


def fill_gaps(
    rows: DataFrame,
    by: Sequence[str],
    flow_cols: Sequence[str],
    calendar: Calendar | None = None,
) -> DataFrame:
    """Forward-fill missing periods in each group. `rows` must have one row per group and `PERIOD`.

    `flow_cols` hold per-period activity and are 0 in filled rows. If a calendar is given, each
    group's last row is filled through to the calendar's end, and periods outside it are dropped.
    """
    period = col(PERIOD)
    gap_end = lag(period).over(_latest_first_window(by)) - 1
    if calendar is None:
        fill_bounds = {"_from": period, "_to": coalesce(gap_end, period)}
    else:
        fill_bounds = {
            "_from": greatest(period, calendar.first),
            "_to": least(gap_end, calendar.last),
        }
    spans = rows.withColumns(fill_bounds).filter(
        period.isNotNull() & (col("_from") <= col("_to"))
    )
    filled = spans.withColumnRenamed(PERIOD, "_own").withColumn(
        PERIOD, explode(sequence("_from", "_to"))
    )
    is_original = col(PERIOD) == col("_own")
    flow_exprs = {name: when(is_original, col(name)).otherwise(0) for name in flow_cols}
    return filled.withColumns(flow_exprs).drop("_own", "_from", "_to")


def summarize_open_intervals(
    rows: DataFrame,
    start: str,
    end: str,
    calendar: Calendar,
    by: Sequence[str] = (),
    *,
    subsets: Mapping[str, Column] | None = None,
    older_than: Mapping[str, int] | None = None,
    dense: bool = False,
) -> DataFrame:
    """Summarize the intervals open on the last day of each period, by group.

    An interval is open from `start` (inclusive) to `end` (exclusive), or indefinitely if `end` is
    null. Intervals with a null start, or that end before they start, are ignored.

    The result has `open_count`, `avg_age_days`, `max_age_days` and per-period `opened` and
    `closed` counts. Each `subsets` entry adds a count of open intervals matching a condition,
    and each `older_than` entry adds a count of those older than the given days. Periods with no
    open intervals are omitted unless `dense` is set, which returns every period for every group in `rows`.
    """
    subsets = subsets or {}
    older_than = older_than or {}
    changes = _changes_per_period(
        rows, start, end, calendar, by, subsets, older_than, dense
    )

    # The open count is the number of later closes minus later opens. If any interval is open, the
    # earliest start among those that close later belongs to the oldest open interval.
    future_window = _latest_first_window(by).rowsBetween(Window.unboundedPreceding, -1)
    count_cols = ["open_count", *subsets, *older_than]
    balance_exprs = {
        name: coalesce(-F.sum(name).over(future_window), lit(0))
        for name in [*count_cols, "_start_days"]
    }
    balances = changes.withColumns(
        {**balance_exprs, "_oldest_start": F.min("_oldest_start").over(future_window)}
    )
    summary = _summarize_balances(balances, calendar, by, count_cols)
    return summary if dense else summary.filter(col("open_count") > 0)


def _changes_per_period(
    rows: DataFrame,
    start: str,
    end: str,
    calendar: Calendar,
    by: Sequence[str],
    subsets: Mapping[str, Column],
    older_than: Mapping[str, int],
    dense: bool,
) -> DataFrame:
    """Compute the net change in each balance per group and period. Open-ended intervals close in a null period."""
    # If an interval ends before an age threshold, its age event falls on the end date and the close cancels it out.
    threshold_dates = [
        least(date_add(start, days + 1), col(end)) for days in older_than.values()
    ]
    periods = [
        calendar.grain.number_of(day)
        for day in (col(start), col(end), *threshold_dates)
    ]
    event_type = col("_kind")
    event_filter = is_valid_period(start, end)
    if dense:
        # Add a no-op event so that every group has a row in the first period.
        event_filter |= event_type == len(periods)
        periods.append(calendar.first)
    events = rows.select(
        "*", posexplode(array(*periods)).alias("_kind", PERIOD)
    ).filter(event_filter)

    delta = when(event_type == _OPENS, 1).when(event_type == _CLOSES, -1)
    closed = count_if(event_type == _CLOSES)
    return events.groupBy(*by, PERIOD).agg(
        count_if(event_type == _OPENS).alias("opened"),
        closed.alias("closed"),
        total(delta).alias("open_count"),
        total(delta * unix_date(start)).alias("_start_days"),
        F.min(when(event_type == _CLOSES, unix_date(start))).alias("_oldest_start"),
        *(total(delta, condition).alias(name) for name, condition in subsets.items()),
        *(
            (count_if(event_type == age_event) - closed).alias(name)
            for age_event, name in enumerate(older_than, _FIRST_AGE_MARK)
        ),
    )


def _summarize_balances(
    balances: DataFrame,
    calendar: Calendar,
    by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    last_day = unix_date(calendar.grain.first_day_of(col(PERIOD) + 1)) - 1
    return fill_gaps(balances, by, ["opened", "closed"], calendar).select(
        calendar.grain.date_column(),
        *by,
        "opened",
        "closed",
        *count_cols,
        safe_divide(
            last_day * col("open_count") - col("_start_days"), "open_count"
        ).alias("avg_age_days"),
        when(col("open_count") > 0, last_day - col("_oldest_start")).alias(
            "max_age_days"
        ),
    )

"""Time-to-fill reports: monthly medians, survival estimates and repost chains."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    product,
    sequence,
    struct,
    unix_date,
    when,
)

from hirelens.functions.conditions import all_not_null, is_valid_period
from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.numbers import safe_divide, total
from hirelens.functions.rules import SNAPSHOT_DATE, days_to_fill, is_cancelled
from hirelens.functions.text import id_or_unknown, is_missing
from hirelens.operators.frames import struct_array
from hirelens.operators.graphs import find_roots
from hirelens.operators.joins import lookup_join
from hirelens.operators.quantiles import FREQUENCY, exact_quantiles, build_histogram

SURVIVAL_HORIZONS = (30, 60, 90, 180, 365)
REPOST_WINDOW_DAYS = 30

_POSITION_KEYS = ("facility_id", "role_id")


def monthly_median(requisitions: DataFrame) -> DataFrame:
    """Return the count and exact median days to fill by close month, for requisitions with both dates."""
    closed = requisitions.filter(all_not_null("open_date", "close_date"))
    durations = build_histogram(
        closed.select(month_of("close_date"), days_to_fill().alias("days")),
        [MONTH],
        "days",
    )
    count = F.sum(FREQUENCY).alias("reqs_closed_in_month")
    return exact_quantiles(
        durations, [MONTH], "days", {"median_time_to_fill_days": 0.5}, count
    )


def estimate_survival(
    requisitions: DataFrame,
    as_of: date = SNAPSHOT_DATE,
    horizons: Sequence[int] = SURVIVAL_HORIZONS,
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a requisition is still unfilled, per role and horizon in days.

    Cancelled and open requisitions are right-censored, which avoids the bias of averaging
    only closed requisitions.
    """
    observed = requisitions.filter(
        is_valid_period("open_date", "close_date") & (col("open_date") <= as_of)
    ).select(
        id_or_unknown("role_id"),
        datediff(least("close_date", lit(as_of)), "open_date").alias("days"),
        ((col("close_date") <= as_of) & ~is_cancelled()).alias("is_filled"),
    )
    durations = build_histogram(
        observed, ["role_id"], "days", count_if("is_filled").alias("filled")
    )
    at_risk = F.sum(FREQUENCY).over(Window.partitionBy("role_id").orderBy(desc("days")))
    survival_steps = durations.withColumn(
        "stays_unfilled", 1 - safe_divide("filled", at_risk)
    )
    estimates = struct_array(
        {
            "horizon_days": days,
            "reqs": F.sum(FREQUENCY),
            "filled_reqs": total("filled", col("days") <= days),
            "unfilled_probability": product(
                when(col("days") <= days, col("stays_unfilled")).otherwise(1.0)
            ),
        }
        for days in horizons
    )
    return (
        survival_steps.groupBy("role_id")
        .agg(estimates.alias("estimates"))
        .select("role_id", inline("estimates"))
    )


def trace_repost_chains(
    requisitions: DataFrame, window_days: int = REPOST_WINDOW_DAYS
) -> DataFrame:
    """Trace each reposted requisition back to its original posting, through a chain of any depth.

    A requisition is a repost of an earlier one for the same facility and role that was cancelled
    at most `window_days` before it opened. If several match, the most recently cancelled is used.
    """
    # Edge length is the days between open dates, so path length is the vacancy age hidden by reposting.
    chains = find_roots(
        _build_repost_edges(_deduplicate_requisitions(requisitions), window_days)
    )
    return chains.select(
        col("node").alias("req_id"),
        col("parent").alias("previous_req_id"),
        col("root").alias("first_req_id"),
        col("depth").cast("int").alias("repost_depth"),
        col("length").cast("int").alias("hidden_age_days"),
    )


def _deduplicate_requisitions(requisitions: DataFrame) -> DataFrame:
    has_ids = ~(
        is_missing("req_id") | is_missing("facility_id") | is_missing("role_id")
    )
    valid = requisitions.filter(has_ids & col("open_date").isNotNull())
    return valid.groupBy("req_id").agg(
        *(
            F.min(name).alias(name)
            for name in (*_POSITION_KEYS, "open_date", "close_date")
        ),
        bool_or(is_cancelled()).alias("is_cancelled"),
    )


def _build_repost_edges(requisitions: DataFrame, window_days: int) -> DataFrame:
    """Build edges from each repost (`node`) to its predecessor (`parent`), with the days between open dates.

    Cancellations are deduplicated by position and repost window, then bucketed by date. The window
    size bounds the number of candidates per bucket, even for a hot key. Each requisition selects
    from its bucket's candidates, which avoids a join against every cancellation.
    """

    def get_date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / (window_days + 1))

    cancelled = requisitions.filter(
        col("is_cancelled") & col("close_date").isNotNull()
    ).select(
        *_POSITION_KEYS,
        greatest("close_date", date_add("open_date", 1)).alias("first_day"),
        date_add("close_date", window_days).alias("last_day"),
        struct("req_id", "open_date").alias("posting"),
    )
    eligible = cancelled.filter(col("first_day") <= col("last_day"))
    deduplicated = eligible.groupBy(*_POSITION_KEYS, "first_day", "last_day").agg(
        F.min("posting").alias("posting")
    )
    bucketed = deduplicated.withColumn(
        "block",
        explode(sequence(get_date_bucket("first_day"), get_date_bucket("last_day"))),
    )
    candidate = struct(
        (-unix_date("last_day")).alias("latest_first"),
        "posting",
        "first_day",
        "last_day",
    )
    bucket_candidates = bucketed.groupBy(*_POSITION_KEYS, "block").agg(
        collect_list(candidate).alias("candidates")
    )

    open_date = col("open_date")
    openings = requisitions.withColumn("block", get_date_bucket("open_date"))
    joined = lookup_join(
        openings, bucket_candidates, [*_POSITION_KEYS, "block"], "inner"
    )
    parent = array_min(
        F.filter("candidates", lambda c: open_date.between(c.first_day, c.last_day))
    ).posting
    edges = joined.select(
        col("req_id").alias("node"),
        parent.req_id.alias("parent"),
        datediff(open_date, parent.open_date).alias("length"),
    )
    return edges.filter(col("parent").isNotNull())

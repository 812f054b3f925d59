"""Match accepted offers to subsequent hires, regardless of which feed arrives first."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from hirelens.functions.conditions import all_not_null
from hirelens.functions.dates import month_number
from hirelens.functions.rules import is_accepted
from hirelens.operators.frames import union_by_name
from hirelens.operators.skew import repeat_rows, salted_join
from hirelens.streaming.feeds import build_warehouse_writer
from hirelens.warehouse.store import Warehouse, month_partition_name

ARRIVALS_TABLE = "offer_start_arrivals"
MATCHES_TABLE = "offer_start_matches"

START_WINDOW_DAYS = 180

_SHORTEST_MONTH_DAYS = 28


def match_offers_to_starts(
    offers: DataFrame, hires: DataFrame, window_days: int = START_WINDOW_DAYS
) -> DataFrame:
    """Left join offers to hires for the same application who started 0 to `window_days` days later.

    The join key includes a window-sized date bucket, so rows for a hot application ID are only
    compared when they are close in time. Duplicate rows are collapsed into counts before the join
    and expanded afterwards. Applications with many distinct rows are salted.
    """

    def get_date_bucket(date_col: Column | str) -> Column:
        return floor(unix_date(date_col) / (window_days + 1))

    def count_rows_by(df: DataFrame, count_col: str, *columns: str) -> DataFrame:
        return df.groupBy("application_id", *columns).agg(count("*").alias(count_col))

    offers_df = count_rows_by(
        offers, "copies", "offer_id", "offer_date", "proposed_start_date"
    )
    keyed_df = offers_df.filter(col("application_id").isNotNull()).withColumn(
        "block", get_date_bucket("offer_date")
    )
    buckets = sequence(
        get_date_bucket(date_sub("start_date", window_days)),
        get_date_bucket("start_date"),
    )
    starts_df = count_rows_by(hires, "hire_copies", "hire_id", "start_date").withColumn(
        "block", explode(buckets)
    )

    keys = ["application_id", "block"]
    in_window = datediff("start_date", "offer_date").between(0, window_days)
    joined_df = union_by_name(
        salted_join(keyed_df, starts_df, keys, in_window).withColumn(
            "copies", col("copies") * col("hire_copies")
        ),
        salted_join(
            keyed_df,
            starts_df.select(*keys, "start_date").distinct(),
            keys,
            in_window,
            "left_anti",
        ),
        offers_df.filter(col("application_id").isNull()),
    )
    return repeat_rows(joined_df, "copies").select(
        "offer_id",
        "application_id",
        "offer_date",
        "hire_id",
        "start_date",
        datediff("start_date", "proposed_start_date").alias("start_delay_days"),
    )


def offer_starts(
    offers: DataFrame,
    hires: DataFrame,
    warehouse: Warehouse,
    window_days: int = START_WINDOW_DAYS,
) -> DataStreamWriter:
    """Maintain the table of accepted offers and their matching hires, including offers not yet matched.

    A stream-stream outer join would need a watermark and could not retract an offer already emitted
    as unmatched. Instead, both feeds are appended to a log partitioned by month, and each batch
    recomputes the affected offer months from the log partitions that cover their join window.
    """
    arrivals = warehouse.table(ARRIVALS_TABLE, month_of="day")
    matches = warehouse.table(MATCHES_TABLE, month_of="offer_date")
    month_offsets = range(math.ceil(window_days / _SHORTEST_MONTH_DAYS) + 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not arrivals.has_load(batch_id):
            arrivals.append(batch_df, batch_id)
        if not matches.has_load(batch_id):
            months = _get_affected_months(batch_df, window_days)
            offer_months = {month_partition_name(month) for month in months}
            start_months = {
                month_partition_name(month + offset)
                for month in months
                for offset in month_offsets
            }
            offers_df = arrivals.read(offer_months).filter(
                col("offer_date").isNotNull()
            )
            starts_df = arrivals.read(start_months).filter(
                col("start_date").isNotNull()
            )
            matches.replace_months(
                match_offers_to_starts(offers_df, starts_df, window_days),
                offer_months,
                batch_id,
            )

    accepted_df = offers.filter(col("offer_date").isNotNull() & is_accepted())
    combined_df = union_by_name(
        accepted_df.select(
            "application_id", "offer_id", "offer_date", "proposed_start_date"
        ),
        hires.filter(all_not_null("application_id", "start_date")).select(
            "application_id", "hire_id", "start_date"
        ),
    ).withColumn("day", coalesce("offer_date", "start_date"))
    return build_warehouse_writer(combined_df, warehouse, MATCHES_TABLE, process_batch)


def _get_affected_months(batch_df: DataFrame, window_days: int) -> list[int]:
    """Return the numbers of the months that contain a new offer or could contain an offer for a new hire."""
    earliest_offer_date = coalesce("offer_date", date_sub("start_date", window_days))
    months_df = batch_df.select(
        explode(sequence(month_number(earliest_offer_date), month_number("day")))
    )
    return [month for (month,) in months_df.distinct().collect()]

"""Streaming month-end backlog per region, computed from requisition opening and closing notices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from hirelens.functions.dates import MONTH, month_of
from hirelens.functions.text import label_or_unknown
from hirelens.streaming.feeds import build_warehouse_writer
from hirelens.warehouse.store import Warehouse

OPEN_BACKLOG_TABLE = "open_backlog_by_region"

# Each notice records a requisition opening or closing, with its region and date.
NOTICE_SCHEMA = "req_id string, region string, notice_type string, notice_date date"
OPENING, CLOSING = "opening", "closing"


def open_backlog(notices: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain openings, closings and the month-end backlog for each month and region with a notice.

    Streaming state holds two counts per month and region. The cumulative backlog is recomputed from
    them after each batch, so a late notice updates every later month and a closing may arrive
    before its opening.
    """

    def process_batch(counts_df: DataFrame, _: int) -> None:
        backlog = F.sum(col("opened") - col("closed")).over(
            Window.partitionBy("region").orderBy(MONTH)
        )
        warehouse.table(OPEN_BACKLOG_TABLE).replace(
            counts_df.withColumn("open_reqs_month_end", backlog)
        )

    dated_df = notices.filter(col("notice_date").isNotNull())
    monthly_df = dated_df.groupBy(
        month_of("notice_date"), label_or_unknown("region")
    ).agg(
        count_if(col("notice_type") == OPENING).alias("opened"),
        count_if(col("notice_type") == CLOSING).alias("closed"),
    )
    return build_warehouse_writer(
        monthly_df, warehouse, OPEN_BACKLOG_TABLE, process_batch, mode="complete"
    )

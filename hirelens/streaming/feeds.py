"""File-based streaming sources and the `foreachBatch` sink that writes to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, to_date
from pyspark.sql.streaming import DataStreamWriter

from hirelens.errors import SourceError
from hirelens.files import Location
from hirelens.operators.frames import split_by_cutoffs
from hirelens.warehouse.store import Warehouse

# By default Spark skips files over a week older than the newest one, which could drop late-arriving files.
READ_OPTIONS = {"maxFilesPerTrigger": 10_000, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Feed:
    """An append-only file source, defined by its table name, schema and date column."""

    name: str
    schema: str
    dated_by: str

    def folder_in(self, landing_dir: Location) -> Location:
        """Return this feed's directory under `landing_dir`."""
        return landing_dir / f"{self.name}.parquet"

    def read(self, landing_dir: Location) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        feed_dir = self.folder_in(landing_dir)
        if not feed_dir.is_folder():
            raise SourceError(
                f"to be streamed, {feed_dir.uri} must be a folder in which files land"
            )
        return (
            landing_dir.spark.readStream.schema(self.schema)
            .options(**READ_OPTIONS)
            .parquet(feed_dir.uri)
        )

    def deliveries(self, history_df: DataFrame, num_batches: int) -> list[DataFrame]:
        """Split historical rows into `num_batches` batches of similar size, oldest first."""
        quantiles = [i / num_batches for i in range(1, num_batches)]
        (cutoffs,) = history_df.agg(
            percentile_approx(to_date(self.dated_by), quantiles, 100)
        ).first()
        batches = split_by_cutoffs(history_df, self.dated_by, cutoffs or [])
        return batches + [history_df.limit(0)] * (num_batches - len(batches))


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    batch_fn: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `batch_fn`. The caller sets the trigger and starts it.

    The checkpoint is stored in the table's directory, because the batch IDs recorded in the table
    are only meaningful together with the checkpoint that generated them.
    """
    checkpoint = warehouse.table(table_name).location / "checkpoint"
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint.uri)
        .foreachBatch(batch_fn)
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()

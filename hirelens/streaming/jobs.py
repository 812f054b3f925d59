"""Streaming job definitions (sources and target tables), runnable incrementally or as a historical replay."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hirelens.files import Location
from hirelens.runtime import shared_folder
from hirelens.sources.schemas import get_schema_ddl
from hirelens.sources.tables import Tables
from hirelens.streaming import applications, backlog, starts, totals
from hirelens.streaming.feeds import Feed, catch_up
from hirelens.warehouse.store import Warehouse

REPLAY_DELIVERIES = 3

EVENTS = Feed(
    "fact_stage_event", get_schema_ddl("fact_stage_event"), dated_by="loaded_ts"
)
JOB_BOARD = Feed(
    "fact_job_board_daily", get_schema_ddl("fact_job_board_daily"), dated_by="date"
)
OFFERS = Feed("fact_offer", get_schema_ddl("fact_offer"), dated_by="offer_date")
HIRES = Feed("fact_hire_hris", get_schema_ddl("fact_hire_hris"), dated_by="start_date")
NOTICES = Feed("requisition_notice", backlog.NOTICE_SCHEMA, dated_by="notice_date")


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: its target table, its inputs and the function that builds its writer.

    `connect` takes one stream per feed, then the static tables, then the warehouse and any options.
    """

    table: str
    connect: Callable[..., DataStreamWriter]
    feeds: tuple[Feed, ...]
    static_tables: tuple[str, ...] = ()

    def catch_up(
        self, landing_dir: Location, tables: Tables, warehouse: Warehouse, **options
    ) -> None:
        """Process the files that have arrived since the job last ran on this warehouse, then stop."""
        inputs = [feed.read(landing_dir) for feed in self.feeds] + [
            tables[name] for name in self.static_tables
        ]
        catch_up(self.connect(*inputs, warehouse, **options))

    def replay(self, tables: Tables, warehouse: Warehouse, **options) -> DataFrame:
        """Replay the historical rows in `tables` through the job and return the target table's rows.

        The job is restarted for each batch of files to simulate nightly runs, so every batch
        after the first resumes from the checkpoint.
        """
        batches_per_feed = [
            feed.deliveries(tables[feed.name], REPLAY_DELIVERIES) for feed in self.feeds
        ]
        with shared_folder(warehouse.spark).temporary_child() as landing_dir:
            for batches in zip(*batches_per_feed, strict=True):
                for feed, batch_df in zip(self.feeds, batches, strict=True):
                    batch_df.write.mode("append").parquet(
                        feed.folder_in(landing_dir).uri
                    )
                self.catch_up(landing_dir, tables, warehouse, **options)
        return warehouse.table(self.table).read()


RECRUITER_SLA = StreamJob(
    totals.RECRUITER_SLA_TABLE, totals.recruiter_sla, (EVENTS,), ("dim_recruiter",)
)
LOAD_QUALITY = StreamJob(
    totals.LOAD_QUALITY_TABLE, totals.load_quality, (EVENTS,), ("fact_application",)
)
CAMPAIGN_SPEND = StreamJob(
    totals.CAMPAIGN_SPEND_TABLE, totals.campaign_spend, (JOB_BOARD,), ("dim_campaign",)
)
CLEAN_EVENTS = StreamJob(
    applications.CLEAN_EVENTS_TABLE, applications.clean_events, (EVENTS,)
)
STALLED_APPLICATIONS = StreamJob(
    applications.STALLED_TABLE, applications.stalled_applications, (EVENTS,)
)
OFFER_STARTS = StreamJob(starts.MATCHES_TABLE, starts.offer_starts, (OFFERS, HIRES))
OPEN_BACKLOG = StreamJob(backlog.OPEN_BACKLOG_TABLE, backlog.open_backlog, (NOTICES,))

JOBS_BY_TABLE = {
    job.table: job
    for job in (
        RECRUITER_SLA,
        LOAD_QUALITY,
        CAMPAIGN_SPEND,
        CLEAN_EVENTS,
        STALLED_APPLICATIONS,
        OFFER_STARTS,
        OPEN_BACKLOG,
    )
}

"""Tests for the streaming jobs: out-of-order data, crash recovery and event-time progression."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from hirelens.definitions import get_sql_definition
from hirelens.files import Location
from hirelens.functions.rules import BUSINESS_EVENT_KEY
from hirelens.sources.tables import SourceTables
from hirelens.streaming import jobs
from hirelens.streaming.applications import (
    ACTIVE_TABLE,
    STALLED_TABLE,
    _deduplicate_new_events,
    _build_dedup_candidates,
    clean_events,
)
from hirelens.streaming.backlog import CLOSING, OPENING
from hirelens.streaming.feeds import READ_OPTIONS
from hirelens.streaming.starts import match_offers_to_starts
from hirelens.warehouse.store import StoredTable, Warehouse
from tests.builders import build_arrow_table
from tests.comparison import assert_same_table, connect, format_rows

# Jobs whose expected output has a SQL definition, keyed by query name.
JOBS_WITH_DEFINITION = {
    "stream_sla_compliance": jobs.RECRUITER_SLA,
    "stream_load_quality_monitor": jobs.LOAD_QUALITY,
    "stream_campaign_spend": jobs.CAMPAIGN_SPEND,
    "stream_stage_event_dedupe": jobs.CLEAN_EVENTS,
    "stream_stalled_applications": jobs.STALLED_APPLICATIONS,
    "stream_offer_start_match": jobs.OFFER_STARTS,
}


class StreamingJobHarness:
    """Run a job against a landing directory and warehouse. Each run resumes from persisted state only."""

    def __init__(self, job, landing_dir, warehouse, tables=None, **settings):
        self.job = job
        self.warehouse = warehouse
        self.tables = tables or {}
        self.settings = settings
        self.landing = Location(warehouse.spark, str(landing_dir))
        for feed in job.feeds:
            os.mkdir(feed.folder_in(self.landing).uri)

    def deliver(self, feed, arrow_table):
        feed_dir = feed.folder_in(self.landing).uri
        path = f"{feed_dir}/{len(os.listdir(feed_dir))}.parquet"
        pq.write_table(arrow_table, path)
        return path

    def run(self):
        self.job.catch_up(self.landing, self.tables, self.warehouse, **self.settings)
        return self.warehouse.table(self.job.table).read()

    def crash(self, after_commit):
        """Run the job and inject a failure just before or after its next commit to any table."""
        original_commit = StoredTable.commit

        def failing_commit(table, version):
            if after_commit:
                original_commit(table, version)
            raise OSError("made to fail")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            patch.setattr(StoredTable, "commit", failing_commit)
            self.run()


@pytest.mark.parametrize("query", JOBS_WITH_DEFINITION)
def test_result_is_unaffected_by_arrival_order_and_crashes(
    spark, messy_dir, tmp_path, warehouse, query
):
    job = JOBS_WITH_DEFINITION[query]
    tables = SourceTables(spark, messy_dir)
    harness = StreamingJobHarness(job, tmp_path, warehouse, tables)

    def deliver_batch(batch_index):
        for feed in job.feeds:
            rows = pq.read_table(f"{messy_dir}/{feed.name}.parquet")
            harness.deliver(
                feed,
                rows.take(
                    random.Random(10).sample(range(len(rows)), len(rows))[
                        batch_index::3
                    ]
                ),
            )

    deliver_batch(0)
    harness.run()
    deliver_batch(1)
    harness.crash(after_commit=False)
    harness.crash(after_commit=True)
    deliver_batch(2)
    result_df = harness.run()

    expected = connect(messy_dir).sql(get_sql_definition(query)).to_arrow_table()
    if job is jobs.CLEAN_EVENTS:
        # Deduplication keeps whichever duplicate arrived first, but it must match a source row on every column.
        assert result_df.exceptAll(tables.events).isEmpty()
        expected = expected.select(BUSINESS_EVENT_KEY)
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def test_dedup_keeps_distinct_events_on_hash_collision(tmp_path, warehouse):
    harness = StreamingJobHarness(jobs.CLEAN_EVENTS, tmp_path, warehouse)
    # Spark's hash skips nulls, so these two stage transitions collide.
    for transition in [("Screen", None), (None, "Screen"), ("Screen", None)]:
        harness.deliver(
            jobs.EVENTS,
            build_arrow_table("fact_stage_event", "from_stage to_stage", transition),
        )
        logged_df = harness.run()
    assert format_rows(logged_df.select("from_stage", "to_stage")) == [
        "None Screen",
        "Screen None",
    ]


def test_dedup_shuffles_and_sorts_once_and_avoids_shuffle_joins(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    harness = StreamingJobHarness(
        jobs.CLEAN_EVENTS, tmp_path, Warehouse(session, str(tmp_path / "warehouse"))
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    harness.deliver(
        jobs.EVENTS, build_arrow_table("fact_stage_event", "application_id", *"AB")
    )
    harness.run()
    harness.deliver(
        jobs.EVENTS, build_arrow_table("fact_stage_event", "application_id", *"BC")
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert format_rows(harness.run().select("application_id")) == ["A", "B", "C"]

    plan = capsys.readouterr().out
    plan_above_union = plan[: plan.index("Union")]
    assert (
        plan_above_union.count("Exchange") == 1
        and plan_above_union.count("Sort [") == 1
    )
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_dedup_prunes_hot_key_duplicates_and_unmatched_log_rows_before_shuffle(spark):
    def create_events_df(start, end, application_expr="string(id)"):
        return spark.range(start, end, numPartitions=4).selectExpr(
            f"{application_expr} AS application_id",
            "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS event_ts",
            *(f"string(NULL) AS {name}" for name in BUSINESS_EVENT_KEY[2:]),
            "string(id) AS stage_event_id",
            "timestampadd(SECOND, -id, TIMESTAMP_NTZ '2024-02-01 00:00:00') AS loaded_ts",
        )

    logged_df = create_events_df(0, 10_000)
    batch_df = create_events_df(9_900, 10_002).union(
        create_events_df(0, 50_000, "if(id % 2 = 0, '7', 'flood')")
    )
    assert _build_dedup_candidates(batch_df, logged_df).count() < 300
    deduplicated_df = _deduplicate_new_events(batch_df, logged_df).select(
        "application_id", "stage_event_id"
    )
    assert format_rows(deduplicated_df) == ["10000 10000", "10001 10001", "flood 49999"]


def test_first_batch_is_scanned_twice_and_later_batches_three_times(
    tmp_path, warehouse
):
    harness = StreamingJobHarness(jobs.CLEAN_EVENTS, tmp_path, warehouse)

    def run_and_count_input_rows(application_ids):
        events = (
            (str(application_id), "2024-01-01") for application_id in application_ids
        )
        harness.deliver(
            jobs.EVENTS,
            build_arrow_table("fact_stage_event", "application_id event_ts", *events),
        )
        query = (
            clean_events(jobs.EVENTS.read(harness.landing), warehouse)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        # numInputRows counts each input row once per scan.
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert run_and_count_input_rows(range(1000)) == 2 * 1000
    assert run_and_count_input_rows(range(500, 1500)) == 3 * 1000
    assert warehouse.table(jobs.CLEAN_EVENTS.table).read().count() == 1500


@pytest.mark.parametrize(
    ("application", "minutes"),
    [
        ("id", "id"),
        ("id", "0"),
        ("id", "NULL"),
        ("0", "id"),
        ("least(id, 200000)", "least(id, 200000)"),
    ],
    ids=[
        "even",
        "one moment",
        "undated",
        "one application",
        "half are copies of one event",
    ],
)
def test_batch_is_evenly_partitioned(spark, application, minutes):
    batch_df = spark.range(400_000).selectExpr(
        f"string({application}) AS application_id",
        f"timestampadd(MINUTE, {minutes}, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS event_ts",
        *(f"string(NULL) AS {name}" for name in BUSINESS_EVENT_KEY[2:]),
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS loaded_ts",
    )
    counts = (
        _deduplicate_new_events(batch_df, batch_df.limit(0))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    partition_sizes = [count for _, count in counts]
    assert sum(partition_sizes) == batch_df.distinct().count()
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.15 * sum(partition_sizes) / 8
    )


def test_partition_allocation_per_day_accounts_for_logged_rows(spark):
    events_df = spark.range(160_000).selectExpr(
        "string(id) AS application_id",
        "timestampadd(DAY, id % 2, TIMESTAMP_NTZ '2024-01-01 00:00:00') AS event_ts",
        *(f"string(NULL) AS {name}" for name in BUSINESS_EVENT_KEY[2:]),
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS loaded_ts",
    )
    logged_df = events_df.filter("day(event_ts) = 1")
    counts = (
        _deduplicate_new_events(events_df, logged_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sorted(partition for partition, _ in counts) == [5, 6, 7]
        and sum(count for _, count in counts) == 80_000
    )


def test_dedup_handles_null_and_extreme_timestamps_and_empty_batches(
    tmp_path, warehouse
):
    harness = StreamingJobHarness(jobs.CLEAN_EVENTS, tmp_path, warehouse)
    timestamps = [
        None,
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]

    def run_batch(*id_prefixes):
        events = [
            (f"{prefix}{index}", event_ts)
            for prefix in id_prefixes
            for index, event_ts in enumerate(timestamps)
        ]
        harness.deliver(
            jobs.EVENTS,
            build_arrow_table("fact_stage_event", "stage_event_id event_ts", *events),
        )
        return format_rows(harness.run().select("stage_event_id"))

    assert run_batch() == []
    assert (
        run_batch("c", "b", "b")
        == run_batch()
        == run_batch("a")
        == ["b0", "b1", "b2", "b3"]
    )


def test_file_backlog_is_processed_in_multiple_batches(
    tmp_path, warehouse, monkeypatch
):
    monkeypatch.setitem(READ_OPTIONS, "maxFilesPerTrigger", 1)
    harness = StreamingJobHarness(jobs.CLEAN_EVENTS, tmp_path, warehouse)
    for application_id in "ABA":
        harness.deliver(
            jobs.EVENTS,
            build_arrow_table("fact_stage_event", "application_id", application_id),
        )
    assert format_rows(harness.run().select("application_id")) == ["A", "B"]
    assert warehouse.table(jobs.CLEAN_EVENTS.table).current().loads == [[0, 2]]


def test_late_file_is_processed_regardless_of_modification_time(tmp_path, warehouse):
    harness = StreamingJobHarness(jobs.CLEAN_EVENTS, tmp_path, warehouse)
    harness.deliver(
        jobs.EVENTS, build_arrow_table("fact_stage_event", "application_id", "punctual")
    )
    harness.run()
    late_file = harness.deliver(
        jobs.EVENTS, build_arrow_table("fact_stage_event", "application_id", "delayed")
    )
    one_year_ago = os.path.getmtime(late_file) - 365 * 86_400
    os.utime(late_file, (one_year_ago, one_year_ago))
    assert format_rows(harness.run().select("application_id")) == [
        "delayed",
        "punctual",
    ]


def test_application_stalls_as_event_time_advances_and_recovers_on_new_event(
    tmp_path, warehouse
):
    harness = StreamingJobHarness(
        jobs.STALLED_APPLICATIONS, tmp_path, warehouse, threshold_days=10
    )

    def run_batch(*events):
        harness.deliver(
            jobs.EVENTS,
            build_arrow_table(
                "fact_stage_event", "application_id event_ts to_stage", *events
            ),
        )
        return format_rows(harness.run().drop("stage_since"))

    assert run_batch(("A", "2024-01-01", "Screen"), ("B", "2024-01-11", "Screen")) == []
    assert run_batch(("B", "2024-01-12", "Hired")) == ["A Screen 11"]
    assert run_batch(("A", "2024-01-05", "Offer"), ("B", "2023-01-01", "Applied")) == []


def test_batch_does_not_rewrite_unaffected_month_partitions(tmp_path, warehouse):
    harness = StreamingJobHarness(jobs.STALLED_APPLICATIONS, tmp_path, warehouse)

    def run_batch(*events):
        harness.deliver(
            jobs.EVENTS,
            build_arrow_table(
                "fact_stage_event", "application_id event_ts to_stage", *events
            ),
        )
        harness.run()
        return [
            warehouse.table(name).current().folders
            for name in (ACTIVE_TABLE, STALLED_TABLE)
        ]

    first_dirs = run_batch(
        ("A", "2024-01-01", "Screen"),
        ("B", "2024-02-01", "Screen"),
        ("C", "2024-06-01", "Screen"),
    )
    same_day_dirs = run_batch(("B", "2024-06-01 10:00:00", "Hired"))
    for before, after in zip(first_dirs, same_day_dirs, strict=True):
        assert (
            after["2024-01"] == before["2024-01"]
            and "2024-02" in before
            and "2024-02" not in after
        )
    active_dirs, _ = run_batch(("C", "2024-06-02", "Offer"))
    assert active_dirs["2024-01"] == first_dirs[0]["2024-01"]
    assert format_rows(warehouse.table(STALLED_TABLE).read().drop("stage_since")) == [
        "A Screen 153"
    ]


def test_changed_applications_are_materialized_once_and_scanned_twice(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    harness = StreamingJobHarness(
        jobs.STALLED_APPLICATIONS,
        tmp_path,
        Warehouse(session, str(tmp_path / "warehouse")),
    )
    dataframe_cls = type(session.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect
    written_paths = []

    def explain_and_write(writer, path):
        writer._df.explain()
        written_paths.append(path)
        original_write(writer, path)

    def explain_and_collect(df):
        df.explain()
        return original_collect(df)

    columns = "application_id event_ts to_stage"
    harness.deliver(
        jobs.EVENTS,
        build_arrow_table("fact_stage_event", columns, ("A", "2024-01-01", "Screen")),
    )
    harness.run()
    harness.deliver(
        jobs.EVENTS,
        build_arrow_table("fact_stage_event", columns, ("B", "2024-06-01", "Screen")),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(dataframe_cls, "collect", explain_and_collect)
    assert format_rows(harness.run().drop("stage_since")) == ["A Screen 152"]

    scans = [
        line for line in capsys.readouterr().out.splitlines() if "FileScan" in line
    ]
    assert [
        sum("/scratch-" in entry for entry in entries)
        for entries in (written_paths, scans)
    ] == [1, 2]


def test_stalled_job_handles_empty_batches_and_incomplete_duplicate_and_late_events(
    tmp_path, warehouse
):
    harness = StreamingJobHarness(
        jobs.STALLED_APPLICATIONS, tmp_path, warehouse, threshold_days=10
    )

    def run_batch(*events):
        harness.deliver(
            jobs.EVENTS,
            build_arrow_table(
                "fact_stage_event", "application_id event_ts to_stage", *events
            ),
        )
        return format_rows(harness.run().drop("stage_since"))

    incomplete_events = [
        (None, "2025-01-01", "Screen"),
        ("A", None, "Hired"),
        ("A", "2025-01-01", None),
    ]
    valid_events = [("A", "2024-01-01", "Screen"), ("B", "2024-02-01", "Hired")]
    assert run_batch() == []
    assert (
        run_batch(*valid_events, *valid_events)
        == run_batch(*incomplete_events)
        == ["A Screen 31"]
    )
    assert run_batch(("C", "2024-01-02", "Offer")) == ["A Screen 31", "C Offer 30"]
    assert len(warehouse.table(ACTIVE_TABLE).current().folders["2024-01"]) == 1


@pytest.mark.parametrize(
    "hire_id",
    ["'H'", "string(id)"],
    ids=["copies of one hire", "hires of one application"],
)
def test_skewed_join_matches_all_hires_and_spreads_them_across_partitions(
    spark, hire_id
):
    application_expr = "'A' AS application_id"
    hires = spark.range(400_000).selectExpr(
        application_expr, f"{hire_id} AS hire_id", "DATE '2024-03-01' AS start_date"
    )
    offers = spark.range(3).selectExpr(
        application_expr,
        "'O' AS offer_id",
        "DATE '2024-02-01' AS offer_date",
        "date(NULL) AS proposed_start_date",
    )
    counts = (
        match_offers_to_starts(offers, hires)
        .groupBy(spark_partition_id())
        .agg(F.count("hire_id"))
        .collect()
    )
    matches_per_partition = [count for _, count in counts]
    assert (
        sum(matches_per_partition) == 1_200_000 and max(matches_per_partition) < 300_000
    )


def test_unmatched_offer_is_updated_when_hire_arrives(tmp_path, warehouse):
    harness = StreamingJobHarness(jobs.OFFER_STARTS, tmp_path, warehouse)

    def run_batch(feed, columns, *rows):
        harness.deliver(feed, build_arrow_table(feed.name, columns, *rows))
        return format_rows(harness.run().select("application_id", "start_date"))

    hires = (jobs.HIRES, "application_id start_date")
    offers = (jobs.OFFERS, "application_id offer_date offer_status")
    assert run_batch(*hires, ("early", "2024-07-29")) == []
    accepted_offers = [
        (application_id, "2024-01-31", "Accepted")
        for application_id in ("early", "late")
    ]
    assert run_batch(*offers, *accepted_offers) == ["early 2024-07-29", "late None"]
    hire_at_window_end = ("late", "2024-07-29")
    hire_after_window = ("late", "2024-07-30")
    assert run_batch(*hires, hire_at_window_end, hire_after_window) == [
        "early 2024-07-29",
        "late 2024-07-29",
    ]


def test_late_opening_updates_backlog_for_later_months(spark, tmp_path, warehouse):
    harness = StreamingJobHarness(jobs.OPEN_BACKLOG, tmp_path, warehouse)

    def deliver_notices(*notices):
        df = spark.createDataFrame(
            notices, "region string, notice_type string, notice_date string"
        )
        harness.deliver(
            jobs.NOTICES,
            df.withColumn("notice_date", df.notice_date.cast("date")).toArrow(),
        )

    deliver_notices(("WEST", CLOSING, "2024-03-05"), ("WEST", OPENING, None))
    assert format_rows(harness.run()) == ["2024-03-01 WEST 0 1 -1"]
    deliver_notices(
        *[("WEST", OPENING, "2024-01-31")] * 2, (None, OPENING, "2024-02-01")
    )
    harness.crash(after_commit=True)
    assert format_rows(harness.run()) == [
        "2024-01-01 WEST 2 0 2",
        "2024-02-01 Unknown 1 0 1",
        "2024-03-01 WEST 0 1 1",
    ]

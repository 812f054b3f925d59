"""Streaming jobs that deduplicate stage events and track stalled applications."""

from datetime import date
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    datediff,
    lit,
    nullif,
    pmod,
    struct,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from hirelens.functions.rules import (
    BUSINESS_EVENT_KEY,
    RISK_THRESHOLD_DAYS,
    is_final_stage,
    is_stage_transition,
    event_order_key,
)
from hirelens.operators.frames import union_by_name
from hirelens.operators.joins import PREFILTER_HASH_BITS, prefilter_by_keys
from hirelens.runtime import materialized, get_shuffle_partitions
from hirelens.session import apply_default_settings
from hirelens.streaming.feeds import build_warehouse_writer
from hirelens.warehouse.merging import merge
from hirelens.warehouse.store import StoredTable, Warehouse

CLEAN_EVENTS_TABLE = "stage_event_clean"
ACTIVE_TABLE = "active_applications"
STALLED_TABLE = "stalled_applications"

# Sorting by timestamp first clusters events by month and is far faster than comparing ids with long prefixes.
_EVENT_SORT_COLUMNS = (
    "event_ts",
    *(name for name in BUSINESS_EVENT_KEY if name != "event_ts"),
)

# Concurrent file writers let a task write a few month partitions without an extra sort.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

# Use fewer partitions for small batches to avoid writing many small files.
_MIN_PARTITION_ROWS = 20_000

# Hash buckets per partition for skew detection: enough that only duplicates can make one fill half a partition.
_GROUPS_PER_PARTITION = 16

# Epoch day for events with a null timestamp; sorts before every valid day.
_NULL_DAY_SENTINEL = -(2**31)


class _BatchStats(NamedTuple):
    """Row counts, partition count and hot key predicate for a micro-batch.

    `days` has one row per epoch `day`, with its shuffle row count (`day_rows`) and cumulative offset (`rows_before`).
    """

    days: DataFrame
    rows: int
    partitions: int
    is_frequent: Column


def clean_events(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each business event to the clean log exactly once, however late its duplicates arrive.

    Each batch is deduplicated against the log itself, reading only the month partitions that the
    batch touches. Using streaming state would require a second copy of the largest table and
    would send all duplicates of an event to one task.
    """
    table = warehouse.table(CLEAN_EVENTS_TABLE, month_of="event_ts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_load(batch_id):
            stats = _collect_batch_stats(batch_df)
            days = stats.days.select(
                date_from_unix_date(nullif("day", lit(_NULL_DAY_SENTINEL))).alias(
                    "event_ts"
                )
            )
            logged = (
                batch_df.limit(0)
                if table.current() is None
                else table.read(table.months_in(days))
            )
            apply_default_settings(batch_df.sparkSession, _WRITE_SETTINGS)
            table.append(
                _deduplicate_new_events(batch_df, logged, stats),
                batch_id,
                in_time_order=True,
            )

    return build_warehouse_writer(events, warehouse, CLEAN_EVENTS_TABLE, process_batch)


def _collect_batch_stats(events: DataFrame) -> _BatchStats:
    """Count events by day and by hash bucket in one scan, collecting only one row per day and per bucket."""
    spark = events.sparkSession
    max_partitions = get_shuffle_partitions(spark)
    bucket = pmod(
        xxhash64(*BUSINESS_EVENT_KEY), lit(max_partitions * _GROUPS_PER_PARTITION)
    )
    keys = events.select(_day_number().alias("day"), bucket.alias("group"))
    counts = keys.groupingSets([["day"], ["group"]], "day", "group").count().collect()
    day_counts = {day: count for day, _, count in counts if day is not None}
    bucket_counts = {
        bucket_id: count for _, bucket_id, count in counts if bucket_id is not None
    }

    skew_threshold = (
        max(sum(day_counts.values()) / max_partitions, _MIN_PARTITION_ROWS) / 2
    )
    is_hot_key = _is_hot_key(bucket, bucket_counts, skew_threshold)
    if any(count >= skew_threshold for count in bucket_counts.values()):
        # Hot keys are pre-aggregated, so exclude them from partition sizing. Add 1 so every day keeps a slot.
        day_counts = dict(
            events.groupBy(_day_number()).agg(count_if(~is_hot_key) + 1).collect()
        )
    return _plan_partitions(spark, day_counts, is_hot_key)


def _add_logged_row_counts(logged: DataFrame, stats: _BatchStats) -> _BatchStats:
    """Add each day's estimated logged rows to shuffle: duplicates plus `prefilter_by_keys` false positives."""
    logged_counts = dict(logged.groupBy(_day_number()).count().collect())
    day_counts = {day: count for day, count, _ in stats.days.collect()}
    shared_days = day_counts.keys() & logged_counts.keys()
    false_positive_rate = min(
        sum(day_counts[day] for day in shared_days) / 2**PREFILTER_HASH_BITS, 1
    )
    for day in shared_days:
        day_counts[day] += min(
            day_counts[day] + int(logged_counts[day] * false_positive_rate),
            logged_counts[day],
        )
    return _plan_partitions(stats.days.sparkSession, day_counts, stats.is_frequent)


def _plan_partitions(
    spark: SparkSession, day_counts: dict[int, int], is_hot_key: Column
) -> _BatchStats:
    epoch_days = sorted(day_counts)
    day_rows = [day_counts[day] for day in epoch_days]
    *rows_before, total_rows = accumulate(day_rows, initial=0)
    days = spark.createDataFrame(
        pa.table({"day": epoch_days, "day_rows": day_rows, "rows_before": rows_before}),
        "day int, day_rows bigint, rows_before bigint",
    )
    return _BatchStats(
        days,
        total_rows,
        min(total_rows // _MIN_PARTITION_ROWS + 1, get_shuffle_partitions(spark)),
        is_hot_key,
    )


def _day_number() -> Column:
    return coalesce(unix_date(to_date("event_ts")), lit(_NULL_DAY_SENTINEL))


def _is_hot_key(
    bucket: Column, bucket_counts: dict[int, int], min_rows: float
) -> Column:
    """Match events in hash buckets with at least `min_rows` rows: hot keys and the few that collide with them."""
    return bucket.isin(
        [bucket_id for bucket_id, count in bucket_counts.items() if count >= min_rows]
    )


def _deduplicate_new_events(
    incoming: DataFrame, logged: DataFrame, stats: _BatchStats | None = None
) -> DataFrame:
    """Return the earliest-loaded row for each business event in `incoming` that is not in `logged`.

    A single shuffle by day range co-locates duplicates and clusters the rows for writing. One aggregation
    then removes duplicates within the batch and against the log. It is exact and, unlike a plain join, null-safe.
    """
    stats = _add_logged_row_counts(logged, stats or _collect_batch_stats(incoming))
    candidates = _repartition_by_day_range(
        _build_dedup_candidates(incoming, logged, stats), stats
    )
    return (
        _keep_first_occurrence(candidates, "partition")
        .filter("is_new")
        .select(*incoming.columns)
    )


def _build_dedup_candidates(
    incoming: DataFrame, logged: DataFrame, stats: _BatchStats | None = None
) -> DataFrame:
    """Union incoming events with their potential logged duplicates, pre-aggregating hot keys map-side."""
    new = incoming.withColumn("is_new", lit(True))
    is_hot_key = (stats or _collect_batch_stats(incoming)).is_frequent
    existing = _prefilter_logged_events(logged, incoming).withColumn(
        "is_new", lit(False)
    )
    return union_by_name(
        new.filter(~is_hot_key),
        _keep_first_occurrence(new.filter(is_hot_key)),
        existing,
    )


def _repartition_by_day_range(df: DataFrame, stats: _BatchStats) -> DataFrame:
    """Repartition rows for the days in `stats` into equal-sized ranges, adding a `partition` id column.

    A day that spans several ranges is split by hash. `repartitionByRange` would need an extra scan for sampling.
    """
    row_offset = col("rows_before") + pmod(
        xxhash64(*BUSINESS_EVENT_KEY), col("day_rows")
    )
    partition_id = (
        (row_offset * stats.partitions / max(stats.rows, 1))
        .cast("int")
        .alias("partition")
    )
    assigned = df.join(broadcast(stats.days), _day_number() == col("day")).select(
        *df.columns, partition_id
    )
    return assigned.repartitionById(stats.partitions, "partition")


def _prefilter_logged_events(logged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return logged event keys that match `incoming`, plus some false positives, without shuffling the log.

    Only incoming events on days present in the log are used, which limits false positives for large batches.
    """
    keys = {"day": to_date("event_ts"), "event_hash": xxhash64(*BUSINESS_EVENT_KEY)}
    logged_with_keys = logged.withColumns(keys)
    overlapping = prefilter_by_keys(incoming.withColumns(keys), logged_with_keys, "day")
    return prefilter_by_keys(logged_with_keys, overlapping, "event_hash").select(
        *BUSINESS_EVENT_KEY
    )


def _keep_first_occurrence(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep one row per business event, preferring the logged row and then the earliest loaded."""
    keys = (*_EVENT_SORT_COLUMNS, *partition_cols)
    order_cols = ("is_new", "loaded_ts")
    details = struct(
        *order_cols, *(name for name in df.columns if name not in (*keys, *order_cols))
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(details).alias("details"))
        .select(*BUSINESS_EVENT_KEY, "details.*")
    )


def stalled_applications(
    events: DataFrame, warehouse: Warehouse, threshold_days: int = RISK_THRESHOLD_DAYS
) -> DataStreamWriter:
    """Maintain a table of applications that have been in an active stage for more than `threshold_days`.

    Streaming state holds each application's latest event, so an out-of-order event cannot reactivate it.
    Active applications are stored in a table partitioned by that event's month, and a batch rewrites only
    the partitions that its applications leave or enter. The stalled table is derived from the active table,
    with idle time measured against the latest event date across all applications.
    """
    active = warehouse.table(ACTIVE_TABLE, month_of="stage_since")
    stalled = warehouse.table(STALLED_TABLE, month_of="stage_since")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        latest_day = to_date(F.max("stage_since"))
        batch_df = batch_df.observe(
            observation,
            latest_day.alias("day"),
            active.collect_months().alias("months"),
        )
        # Spark commits state only when the batch is fully consumed, so materialize it even on a replay.
        with materialized(batch_df) as updates:
            as_of, months = (
                observation.get["day"] or date.min,
                observation.get["months"],
            )
            if (previous := active.current()) is not None:
                as_of = max(as_of, date.fromisoformat(previous.notes["today"]))
            merge(
                active,
                updates,
                _get_active_applications,
                batch_id,
                "application_id",
                months,
                today=as_of.isoformat(),
            )
        if not stalled.has_load(batch_id):
            _refresh_stalled_table(stalled, active, threshold_days, batch_id)

    transitions = events.filter(is_stage_transition()).withColumnsRenamed(
        {"event_ts": "stage_since", "to_stage": "current_stage"}
    )
    return build_warehouse_writer(
        _get_current_stages(transitions),
        warehouse,
        STALLED_TABLE,
        process_batch,
        mode="update",
    )


def _get_current_stages(moves: DataFrame) -> DataFrame:
    latest = moves.groupBy("application_id").agg(
        F.max(event_order_key("stage_since", "current_stage")).alias("event")
    )
    return latest.select("application_id", "event.current_stage", "event.stage_since")


def _get_active_applications(moves: DataFrame) -> DataFrame:
    return _get_current_stages(moves).filter(~is_final_stage("current_stage"))


def _refresh_stalled_table(
    stalled: StoredTable, active: StoredTable, threshold_days: int, batch_id: int
) -> None:
    """Recompute the month partitions that changed in `active`, or all of them if the date or threshold changed."""
    source = active.current()
    previous = stalled.current()
    params = {"today": source.notes["today"], "threshold_days": threshold_days}
    idle_days = datediff(lit(params["today"]), to_date("stage_since"))

    def get_stalled_rows(months: set[str] | None) -> DataFrame:
        return (
            active.rows_of(source, months)
            .withColumn("idle_days", idle_days)
            .filter(idle_days > threshold_days)
        )

    if previous is None or previous.notes.get("terms") != params:
        stalled.replace(
            get_stalled_rows(None), batch_id, terms=params, drawn_from=source.folders
        )
    else:
        prev_folders = previous.notes["drawn_from"]
        months = {
            month
            for month in prev_folders | source.folders
            if prev_folders.get(month) != source.folders.get(month)
        }
        stalled.replace_months(
            get_stalled_rows(months),
            months,
            batch_id,
            terms=params,
            drawn_from=source.folders,
        )

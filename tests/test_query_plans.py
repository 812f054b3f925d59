"""Tests for physical plan properties that determine how the jobs perform on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from hirelens.catalog import QUERIES
from hirelens.marts.health import enterprise_health
from hirelens.profiling.keys import count_key_conflicts
from hirelens.session import JOIN_SETTINGS
from hirelens.sources.entities import follow
from hirelens.sources.tables import SourceTables
from tests.ahead import precompute_results

ANALYSIS_QUERIES = [
    name
    for name, query_fn in QUERIES.items()
    if query_fn.__module__.split(".")[1] in ("profiling", "marts", "reports")
    and name != "outreach_checks"
]


@pytest.fixture(scope="module")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled, so every table is planned as if it were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="module")
def analyses(request, unbroadcast, sample_dir):
    yield from precompute_results(
        request, lambda name: QUERIES[name](unbroadcast, sample_dir), "name"
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def find_table_scans(table, plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    analyses, capsys, name
):
    plan = get_query_plan(analyses[(name,)].result(), capsys)
    assert "Physical Plan" in plan
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas|InArrow", plan)


def test_health_mart_scans_each_table_once_without_joins(
    unbroadcast, sample_dir, capsys
):
    sources = SourceTables(unbroadcast, sample_dir)
    plan = get_query_plan(
        enterprise_health(sources.requisitions, sources.offers, sources.events), capsys
    )
    assert "Join" not in plan
    for table in ("fact_requisition", "fact_offer", "fact_stage_event"):
        (scan,) = find_table_scans(table, plan)
        assert "_id" not in scan.split("ReadSchema")[1]


def test_scorecard_pushes_down_month_predicate_to_event_scan(
    unbroadcast, sample_dir, capsys
):
    (scan,) = find_table_scans(
        "fact_stage_event",
        get_query_plan(QUERIES["executive_scorecard"](unbroadcast, sample_dir), capsys),
    )
    assert (
        "GreaterThanOrEqual(event_ts,2026-03-01" in scan
        and "LessThan(event_ts,2026-04-01" in scan
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("executive_scorecard", "fact_application"),
        ("stage_sequence_breaks", "fact_stage_event"),
    ],
)
def test_largest_input_is_scanned_once(unbroadcast, sample_dir, capsys, query, table):
    assert (
        len(
            find_table_scans(
                table, get_query_plan(QUERIES[query](unbroadcast, sample_dir), capsys)
            )
        )
        == 1
    )


def test_attribution_shuffles_applications_once(unbroadcast, sample_dir, capsys):
    plan = get_query_plan(QUERIES["attributed_hires"](unbroadcast, sample_dir), capsys)
    plan_above_scan = plan[: plan.index("fact_application.parquet")]
    assert plan_above_scan.count("Exchange hashpartitioning(application_id") == 1


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
def test_conflict_check_semi_joins_duplicate_keys_and_skips_join_for_hot_key(
    spark, capsys, threshold, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    roles = session.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 3 THEN 'twice' ELSE string(id) END AS role_id",
        "string(id) AS specialty",
    )
    conflicts = count_key_conflicts({"dim_role": roles})
    plan = get_query_plan(conflicts, capsys)
    aggregate_input_plan = plan[plan.index("partial_min(specialty") :]
    assert re.search(
        rf"{join}[^\n]*LeftSemi.*NOT [^\n]*hot", aggregate_input_plan, re.DOTALL
    )
    assert ("Exchange hashpartitioning" in aggregate_input_plan) == (
        join == "SortMergeJoin"
    )
    assert conflicts.collect() == [("dim_role", "specialty", 2, 2, 20_002, 0)]


def test_skew_join_defaults_are_applied_unless_overridden(spark, sample_dir):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1g"
    )
    SourceTables(session, sample_dir)
    assert [session.conf.get(key) for key in JOIN_SETTINGS] == ["true", "1g"]


def test_lookup_join_splits_hot_key_across_tasks(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    child_df = session.range(120_000, numPartitions=10).select("id", join_key)
    parent_df = session.range(2000).select(
        (col("id") % 1000).alias("key"), col("id").alias("attribute")
    )

    joined_df = follow(child_df, "key", parent_df, "attribute").withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = (
        joined_df.toArrow()
        .group_by("task")
        .aggregate([("attribute", "count")])["attribute_count"]
        .to_pylist()
    )
    assert "skew=true" in get_query_plan(joined_df, capsys)
    assert sum(rows_per_task) == 120_000 and max(rows_per_task) < 12_000

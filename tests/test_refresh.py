"""Tests for full refreshes, resuming an interrupted refresh, and single-table builds."""

from pathlib import Path

import pytest

from hirelens.definitions import get_sql_definition
from hirelens.errors import InputError
from hirelens.plans import queries
from hirelens.plans.refresh import STATUS_REPORT, RefreshRun
from hirelens.sources.tables import SourceTables
from tests.builders import build_arrow_table, write_sources
from tests.comparison import assert_matches_sql, rows_of

# Published tables in refresh order, each mapped to the query that defines its rows.
QUERY_BY_TABLE = {
    "dim_specialty": "build_dim_specialty",
    "dim_region": "build_dim_region",
    "dim_recruiter_conformed": "build_dim_recruiter",
    "fact_enterprise_health": "build_enterprise_health",
    "fact_staffing_risk": "build_staffing_risk",
    "fact_spend_effectiveness": "build_spend_effectiveness",
    "fact_quality_stability": "build_quality_stability",
    "fact_offer_decline_reasons": "build_offer_decline_reasons",
    "fact_recruiter_capacity": "build_recruiter_capacity",
}


def get_file_mtimes(warehouse, names):
    root = Path(warehouse.location.uri)
    return {
        file: file.stat().st_mtime_ns
        for name in names
        for file in (root / name).rglob("*")
    }


def assert_tables_match_definitions(warehouse, source_dir):
    for name, query in QUERY_BY_TABLE.items():
        timestamped_df = warehouse.table(name).read().dropna(subset="created_ts")
        assert_matches_sql(
            timestamped_df.drop("created_ts"), get_sql_definition(query), source_dir
        )


def test_interrupted_refresh_resumes_without_rewriting_published_tables(
    spark, messy_dir, warehouse
):
    def interrupt_at_risk_mart(table):
        if table == "fact_staffing_risk":
            raise InterruptedError

    def create_run(**settings):
        return RefreshRun(
            SourceTables(spark, messy_dir), warehouse, run_id="nightly", **settings
        )

    with pytest.raises(InterruptedError):
        create_run().attempt(workers=1, before_publishing=interrupt_at_risk_mart)
    published_tables = [
        name for name in QUERY_BY_TABLE if warehouse.table(name).current() is not None
    ]
    assert published_tables == list(QUERY_BY_TABLE)[:4]
    assert get_file_mtimes(
        warehouse, ["fact_staffing_risk"]
    ), "the fifth table should have been begun"

    completed_outputs = [*published_tables, "reports/orphan_key_counts"]
    mtimes_before = get_file_mtimes(warehouse, completed_outputs)
    create_run().attempt()
    assert get_file_mtimes(warehouse, completed_outputs) == mtimes_before
    assert_tables_match_definitions(warehouse, messy_dir)

    mtimes_before = get_file_mtimes(warehouse, QUERY_BY_TABLE)
    loads = create_run().attempt()
    assert get_file_mtimes(warehouse, QUERY_BY_TABLE) == mtimes_before
    assert [load.version.notes["attempt"] for load in loads.values()] == [1] * 4 + [
        2
    ] * 5

    with pytest.raises(InputError, match="other settings"):
        create_run(threshold_days=30).attempt()


def test_new_run_replaces_all_tables_except_rejected_ones(
    spark, messy_dir, tmp_path, warehouse
):
    RefreshRun(SourceTables(spark, messy_dir), warehouse).attempt()
    rejected_tables = ["dim_region", "dim_recruiter_conformed", "fact_staffing_risk"]
    rows_before = [rows_of(warehouse.table(name).read()) for name in rejected_tables]

    source_dir = write_sources(
        tmp_path / "sources",
        fact_candidate=build_arrow_table("fact_candidate", "region", "x" * 101),
    )
    run = RefreshRun(SourceTables(spark, source_dir), warehouse)
    run.attempt()
    rejected_df = warehouse.report(STATUS_REPORT).read().filter("NOT is_published")
    assert rows_of(
        rejected_df.select("table_name", "row_count", "refused_because")
    ) == [
        ("dim_recruiter_conformed", 1, "dim_region was refused"),
        ("dim_region", 2, "1 rows break max_length on region_name"),
        ("fact_staffing_risk", 0, "dim_region was refused"),
    ]
    assert [
        rows_of(warehouse.table(name).read()) for name in rejected_tables
    ] == rows_before
    assert [
        warehouse.table(name).read().count()
        for name in QUERY_BY_TABLE
        if name not in rejected_tables
    ] == [1, 0, 0, 0, 0, 0]

    mtimes_before = get_file_mtimes(warehouse, QUERY_BY_TABLE)
    run.attempt()
    assert get_file_mtimes(warehouse, QUERY_BY_TABLE) == mtimes_before


def test_single_table_build_returns_rows_and_writes_reports_when_rejected(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(
        tmp_path / "sources",
        dim_facility=build_arrow_table("dim_facility", "region", "x" * 101, "Z"),
    )
    assert (
        queries.build_dim_region(spark, source_dir, warehouse.location.uri).count() == 3
    )
    assert warehouse.table("dim_region").current() is None
    assert rows_of(warehouse.report("dim_region_summary").read()) == [(3, 1)]
    listing = warehouse.report("dim_region_listing").read().collect()
    assert [row.region_name for row in listing] == ["Z", "x" * 101, "Unknown"]
    assert warehouse.report("dim_region_gaps").read().count() == 0


def test_single_table_build_preserves_referential_integrity(spark, tmp_path, warehouse):
    west_tables = {
        "dim_facility": build_arrow_table(
            "dim_facility", "facility_id region", ("F", "West")
        ),
        "dim_recruiter": build_arrow_table(
            "dim_recruiter", "recruiter_id region", ("R", "West")
        ),
        "fact_requisition": build_arrow_table(
            "fact_requisition", "facility_id open_date", ("F", "2024-01-01")
        ),
    }
    west_dir = write_sources(tmp_path / "west", **west_tables)
    candidate = build_arrow_table("fact_candidate", "region", "East")
    east_dir = write_sources(tmp_path / "east", **west_tables, fact_candidate=candidate)

    def get_backlog_regions():
        joined_df = (
            warehouse.table("fact_staffing_risk")
            .read()
            .join(warehouse.table("dim_region").read(), "region_key")
        )
        return rows_of(joined_df.select("region_key", "region_name"))

    def get_rejection_reasons(table):
        return warehouse.table(table).current(include_refused=True).notes["refusals"]

    for build in (
        queries.build_staffing_risk,
        queries.build_dim_region,
        queries.build_dim_recruiter,
    ):
        build(spark, west_dir, warehouse.location.uri)
    assert get_backlog_regions() == [(1, "West")]
    assert (
        get_rejection_reasons("dim_region")
        == get_rejection_reasons("dim_recruiter_conformed")
        == []
    )

    assert (
        queries.build_staffing_risk(spark, east_dir, warehouse.location.uri)
        .first()
        .region_key
        == 2
    )
    queries.build_dim_recruiter(spark, east_dir, warehouse.location.uri)
    queries.build_dim_region(spark, east_dir, warehouse.location.uri)
    assert get_backlog_regions() == [(1, "West")]
    assert get_rejection_reasons("fact_staffing_risk") == [
        "the stored dim_region has other keys; run a refresh"
    ]
    assert get_rejection_reasons("dim_recruiter_conformed") and get_rejection_reasons(
        "dim_region"
    )

    queries.refresh_warehouse(spark, east_dir, warehouse.location.uri)
    assert get_backlog_regions() == [(2, "West")]

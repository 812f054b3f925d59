"""Tests for incrementally loaded tables."""

from datetime import date

import pytest

from hirelens.errors import InputError
from hirelens.plans import incremental
from hirelens.warehouse.store import Warehouse
from tests.comparison import format_rows


def test_sla_merge_applies_late_events_and_is_idempotent(spark, raw, warehouse):
    def merge_load(load_id, *sla_results):
        columns = "event_ts sla_met_flag days_in_previous_stage sla_days_target"
        events_df = raw(
            "fact_stage_event",
            columns,
            *((*sla_result, 1, 1) for sla_result in sla_results)
        )
        return incremental.merge_sla_load(
            Warehouse(spark, warehouse.location.uri), events_df, load_id
        )

    merge_load(1, ("2024-01-05", True), ("2024-01-05", True))
    merge_load(3, ("2024-01-20", False), ("2024-03-01", True))
    merge_load(1, ("2024-01-05", True), ("2024-01-05", True))
    table = merge_load(2, ("2024-03-02", False))
    assert format_rows(table.read()) == [
        "2024-01-01 3 2 0.6667 1 3",
        "2024-03-01 2 1 0.5000 2 3",
    ]


def test_upsert_moves_rows_between_partitions_without_rewriting_others(raw, warehouse):
    def upsert_load(load_id, *transitions):
        events_df = raw(
            "fact_stage_event", "application_id event_ts to_stage", *transitions
        )
        return incremental.upsert_application_status(warehouse, events_df, load_id)

    unchanged_row = ("resting", "2023-06-01", "Hired")
    tied_row = ("tied", "2024-02-01", "Screen")
    table = upsert_load(
        1,
        unchanged_row,
        tied_row,
        ("moving", "2024-01-01", "Screen"),
        ("ahead", "2024-02-09", "Offer"),
    )
    june_partition = table.current().folders["2023-06"]
    upsert_load(
        2,
        ("moving", "2024-03-01", "Offer"),
        ("ahead", "2023-12-01", "Screen"),
        ("tied", "2024-02-01", "Hired"),
    )
    upsert_load(3, ("moving", "2024-03-01", "Offer"), tied_row)
    assert format_rows(table.read()) == [
        "ahead Offer 2024-02-09 00:00:00 1",
        "moving Offer 2024-03-01 00:00:00 2",
        "resting Hired 2023-06-01 00:00:00 1",
        "tied Hired 2024-02-01 00:00:00 2",
    ]
    assert table.current().folders["2023-06"] == june_partition


def test_region_upsert_preserves_existing_surrogate_keys(raw, warehouse):
    regions_by_load = {
        1: ["West", "North"],
        2: ["east", "WEST ", "Unknown"],
        3: ["East"],
        4: ["Alps"],
    }
    for load_id in (1, 2, 2, 3, 4, 1):
        facilities_df = raw("dim_facility", "region", *regions_by_load[load_id])
        table = incremental.upsert_regions(
            warehouse, {"dim_facility": facilities_df}, load_id
        )
    assert format_rows(table.read()) == [
        "1 NORTH False 1",
        "2 WEST False 1",
        "3 UNKNOWN True 1",
        "4 EAST False 2",
        "5 UNKNOWN False 2",
        "6 ALPS False 4",
    ]


def test_backfill_overwrites_only_partitions_in_range(raw, warehouse):
    def create_spend_df(spend, *days):
        return raw(
            "fact_job_board_daily", "date spend_usd", *((day, spend) for day in days)
        )

    incremental.write_spend_rollup(
        warehouse,
        create_spend_df("1.00", "2023-11-30", "2023-12-01", "2024-01-31", "2024-02-01"),
    )
    table = warehouse.table("spend_rollup")
    out_of_range_months = ["2023-11", "2024-02"]
    original_paths = table.current().paths(out_of_range_months)
    corrections_df = create_spend_df(
        "9.00", "2023-11-30", "2024-01-31", "2024-02-01", None
    )
    for _ in range(2):
        rollup_df = incremental.backfill_spend(
            warehouse, corrections_df, date(2023, 12, 15), date(2024, 1, 1)
        )
        assert format_rows(
            rollup_df.select("month_start_date", "total_spend_usd", "is_backfilled")
        ) == [
            "2023-11-01 1.00 False",
            "2024-01-01 9.00 True",
            "2024-02-01 1.00 False",
        ]
    assert table.current().paths(out_of_range_months) == original_paths
    with pytest.raises(InputError, match="holds no month"):
        incremental.backfill_spend(
            warehouse, corrections_df, date(2024, 2, 1), date(2024, 1, 1)
        )

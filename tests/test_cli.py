"""Tests for the command-line interface."""

from datetime import date

import pytest

from hirelens.cli import EXIT_BAD_INPUT, EXIT_REJECTED, main
from tests.builders import build_arrow_table, write_sources

pytestmark = pytest.mark.usefixtures("spark")


def test_run_applies_query_options_and_rejects_existing_output_dir(
    spark, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "scorecard")
    assert (
        main(
            [
                "run",
                "executive_scorecard",
                sample_dir,
                "--as-of",
                "2025-06-30",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).first().month_start_date == date(2025, 6, 1)
    assert (
        main(["run", "row_counts", sample_dir, "--output", output_dir])
        == EXIT_BAD_INPUT
    )


def test_refresh_applies_threshold_and_reports_validation_failure(
    tmp_path, warehouse, capsys
):
    source_dir = write_sources(
        tmp_path / "sources",
        dim_recruiter=build_arrow_table("dim_recruiter", "recruiter_id", "R" * 51),
        fact_requisition=build_arrow_table(
            "fact_requisition", "open_date", "2024-01-01"
        ),
    )
    assert (
        main(
            [
                "refresh",
                source_dir,
                warehouse.location.uri,
                "--threshold-days",
                "29",
                "--with-reports",
            ]
        )
        == EXIT_REJECTED
    )
    assert "max_length on recruiter_id" in capsys.readouterr().out
    assert warehouse.table("fact_staffing_risk").read().first().at_risk_reqs == 1
    assert warehouse.report("dim_recruiter_conformed_summary").read().collect() == [
        (2, 1, 1)
    ]

    assert main(["show", warehouse.location.uri, "reports/primary_key_quality"]) == 0
    assert "duplicate_pk" in capsys.readouterr().out


def test_reingesting_extract_leaves_unreferenced_directory(tmp_path, warehouse, capsys):
    (tmp_path / "roles.csv").write_text(
        "role_id,specialty,is_hard_to_fill\nR1,Urology,true\n"
    )
    for _ in range(2):
        assert (
            main(
                [
                    "ingest",
                    "dim_role",
                    str(tmp_path / "roles.csv"),
                    warehouse.location.uri,
                ]
            )
            == 0
        )
    assert warehouse.table("dim_role").read().collect() == [("R1", "Urology", True)]
    capsys.readouterr()
    assert main(["unused", warehouse.location.uri, "dim_role"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_batch_merge_and_streaming_results_match(raw, tmp_path, warehouse):
    columns = "application_id event_ts to_stage days_in_previous_stage sla_days_target sla_met_flag"
    events_path = str(tmp_path / "fact_stage_event.parquet")
    raw(
        "fact_stage_event", columns, ("A", "2024-01-05", "Screen", 1, 3, True)
    ).write.parquet(events_path)
    raw("dim_recruiter").write.parquet(str(tmp_path / "dim_recruiter.parquet"))
    for _ in range(2):
        assert main(["merge-events", "1", events_path, warehouse.location.uri]) == 0
        assert (
            main(
                [
                    "stream",
                    "recruiter_sla_monthly",
                    str(tmp_path),
                    warehouse.location.uri,
                ]
            )
            == 0
        )
    for table_name in ("sla_compliance_monthly", "recruiter_sla_monthly"):
        assert warehouse.table(table_name).read().select(
            "sla_met_in_month"
        ).collect() == [(1,)]
    assert (
        warehouse.table("application_status").read().first().current_stage == "Screen"
    )


def test_stream_rejects_single_file_source(sample_dir, warehouse, caplog):
    assert (
        main(["stream", "campaign_spend_monthly", sample_dir, warehouse.location.uri])
        == EXIT_BAD_INPUT
    )
    assert "must be a folder" in caplog.text
    assert not warehouse.location.exists()


def test_backfill_accepts_month_range_and_requires_job_board_data(
    sample_dir, warehouse
):
    corrections_path = f"{sample_dir}/fact_job_board_daily.parquet"
    assert (
        main(
            [
                "backfill-spend",
                "2024-01",
                "2025-12",
                corrections_path,
                warehouse.location.uri,
            ]
        )
        == 0
    )
    wrong_table_path = f"{sample_dir}/dim_role.parquet"
    assert (
        main(
            [
                "backfill-spend",
                "2024-01",
                "2025-12",
                wrong_table_path,
                warehouse.location.uri,
            ]
        )
        == EXIT_BAD_INPUT
    )
    assert {
        row.month_start_date.year
        for row in warehouse.table("spend_rollup").read().collect()
    } == {2024, 2025}


def test_missing_input_is_reported_without_traceback(tmp_path, caplog):
    assert main(["run", "row_counts", str(tmp_path)]) == EXIT_BAD_INPUT
    assert main(["show", str(tmp_path), "dim_region"]) == EXIT_BAD_INPUT
    assert (
        "table dim_source is missing" in caplog.text
        and "nothing has been published" in caplog.text
    )


def test_help_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "workload_pareto" in capsys.readouterr().out

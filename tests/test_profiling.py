"""Tests for the data quality checks on rows with known defects."""

import random

import pytest

from hirelens.definitions import get_sql_definition
from hirelens.errors import SourceError
from hirelens.profiling import content, keys, queries, rules, timelines
from hirelens.profiling.quarantine import (
    CLEAN_TABLE,
    QUARANTINE_TABLE,
    quarantine_requisitions,
)
from hirelens.sources.schemas import COLUMNS, JOB_BOARD_KEY
from hirelens.sources.tables import SourceTables
from tests.builders import build_arrow_table, write_sources
from tests.comparison import assert_matches_sql, rows_of, format_rows


def test_null_keys_are_not_duplicates(raw):
    roles = raw("dim_role", "role_id", "a", "a", "A", None, None, " ", "\t")
    assert format_rows(keys.check_key_quality({"dim_role": roles})) == [
        "dim_role role_id 7 2 1 1"
    ]


def test_key_conflicts_require_exact_key_match(raw):
    missing_key_rows = [
        (key, specialty) for key in (None, "", "  ") for specialty in ("ICU", "ER")
    ]
    unique_rows = [("a", "ICU"), ("A", "ER"), ("a ", None)]
    duplicate_key_rows = [("same", "ICU"), ("unset", None)] * 2 + [
        ("gap", "ICU"),
        ("gap", None),
    ]
    conflicting_rows = [("\t", "ICU"), ("\t", ""), ("\t", None)]
    roles = raw(
        "dim_role",
        "role_id specialty",
        *missing_key_rows,
        *unique_rows,
        *duplicate_key_rows,
        *conflicting_rows,
    )
    tables = {
        "dim_role": roles,
        "dim_facility": raw("dim_facility"),
        "dim_source": raw("dim_source", "source_id", "a"),
    }
    assert format_rows(
        keys.count_key_conflicts(tables).filter(
            "column_name IN ('specialty', 'region', 'channel')"
        )
    ) == [
        "dim_facility region 0 0 0 0",
        "dim_role specialty 4 1 3 1",
        "dim_source channel 0 0 0 0",
    ]


def test_composite_keys_treat_null_as_empty_and_avoid_delimiter_collisions(raw):
    ids = [("S1", None), ("S1", None), ("S1", ""), ("a|b", "c"), ("a", "b|c")]
    job_board = raw(
        "fact_job_board_daily",
        "date source_id campaign_id",
        *(("2024-01-01", *pair) for pair in ids),
    )
    assert format_rows(
        keys.check_composite_key_quality(job_board, "feed", JOB_BOARD_KEY)
    ) == ["feed 5 2 2"]


def test_orphan_count_includes_blank_and_padded_keys_but_not_nulls(raw):
    tables = {
        "fact_offer": raw(
            "fact_offer", "application_id", None, "", "X", "X", "A1 ", "A1"
        ),
        "fact_application": raw("fact_application", "application_id", "A1", "A1", None),
    }
    assert rows_of(keys.count_orphans(tables)) == [
        ("fact_offer -> fact_application (application_id)", 4)
    ]


def test_missing_reason_rate_uses_declined_offers_as_denominator(raw):
    def get_missing_reason_rate(*offers):
        rates = rules.readiness_rates(
            {"fact_offer": raw("fact_offer", "offer_status decline_reason", *offers)}
        )
        return format_rows(
            rates.filter("metric = 'declined_missing_reason'").drop(
                "table_name", "metric"
            )
        )

    assert get_missing_reason_rate(("Accepted", None)) == ["0 0 None"]
    assert get_missing_reason_rate(
        ("Accepted", None), ("declined ", " "), ("Declined", "Pay")
    ) == ["1 2 50.00"]


def test_sequence_breaks_are_detected_across_hourly_buckets(spark, tmp_path):
    rng = random.Random(13)
    stages = [None, "Screen", "Offer", "Hired"]
    timestamps = [
        f"2024-01-0{day} {hour}:{minute}:00"
        for day in (1, 2)
        for hour in (22, 23)
        for minute in ("00", "59")
    ]
    transitions = [
        (rng.choice("AAAABCDEF"), rng.choice(timestamps), *rng.choices(stages, k=2))
        for _ in range(150)
    ]
    events = build_arrow_table(
        "fact_stage_event", "application_id event_ts from_stage to_stage", *transitions
    )
    source_dir = write_sources(tmp_path, fact_stage_event=events)
    breaks = timelines.find_sequence_breaks(SourceTables(spark, source_dir).events)
    assert_matches_sql(breaks, get_sql_definition("stage_sequence_breaks"), source_dir)


def test_quarantine_writes_clean_and_invalid_rows_with_all_columns(
    raw, no_rows, warehouse
):
    requisitions = raw(
        "fact_requisition",
        "req_id role_id status open_date",
        ("R1", None, "Open", "2024-01-01"),
        (" ", "nowhere", "Closed", None),
    )
    quarantine_requisitions(no_rows | {"fact_requisition": requisitions}, warehouse)
    clean_df = warehouse.table(CLEAN_TABLE).read()
    quarantined_df = warehouse.table(QUARANTINE_TABLE).read()
    assert rows_of(clean_df) == rows_of(requisitions.filter("req_id = 'R1'"))
    assert quarantined_df.columns == [*COLUMNS["fact_requisition"], "reasons"]
    assert (
        quarantined_df.first().reasons
        == "missing_key,orphan_role,missing_open_date,closed_without_date"
    )


def test_tables_are_compared_as_multisets_ignoring_column_order(raw):
    first_df = raw("dim_facility", "facility_id", "F1", "F1", "F1", None)
    second_df = raw("dim_facility", "facility_id", "F1", None, "F2")
    tables = {
        "a": first_df,
        "b": second_df,
        "c": first_df.select(*reversed(first_df.columns)),
        "d": raw("dim_role"),
    }
    assert format_rows(content.table_copies(tables)) == [
        "a b 2 2 1 False",
        "a c 4 0 0 True",
        "b c 2 1 2 False",
    ]


def test_missing_optional_tables_fail_only_dependent_queries(spark, sample_dir):
    assert queries.table_copies(spark, sample_dir).count() == 0
    with pytest.raises(SourceError, match="fact_outreach_event"):
        queries.outreach_checks(spark, sample_dir)


def test_optional_tables_are_audited_when_present(spark, tmp_path):
    facilities = build_arrow_table(
        "dim_facility", "facility_id region", ("F1", "Midvale")
    )
    source_dir = write_sources(
        tmp_path,
        dim_facility=facilities,
        dim_date=facilities,
        fact_candidate=build_arrow_table("fact_candidate", "candidate_id", "C1", "C1"),
        fact_outreach_event=build_arrow_table(
            "fact_outreach_event",
            "outreach_id candidate_id recruiter_id outreach_ts",
            ("O1", "C1", "gone", "2024-01-01 08:00:00"),
            ("O1", "C2", "gone", None),
            ("O2", None, None, "2024-02-01 09:30:00"),
        ),
    )
    assert format_rows(queries.table_copies(spark, source_dir)) == [
        "dim_date dim_facility 1 0 0 True"
    ]
    assert format_rows(queries.outreach_checks(spark, source_dir)) == [
        "3 2024-01-01 08:00:00 2024-02-01 09:30:00 1 1 2 0 0"
    ]
    reports = (
        queries.row_counts,
        queries.source_date_coverage,
        queries.primary_key_quality,
        queries.orphan_key_counts,
    )
    assert [report(spark, source_dir).count() for report in reports] == [14, 10, 13, 17]

"""Tests for the marts on small hand-computed datasets, and for reconciliation of totals across marts."""

from datetime import date

import pytest
from pyspark.sql.functions import col, last_day

from hirelens.dimensions.labels import REGION, SPECIALTY
from hirelens.marts import capacity, health, quality, reconciliation, risk, spend
from hirelens.plans import builds
from hirelens.reports.backlog import daily_snapshot
from hirelens.sources.tables import SourceTables
from tests.comparison import rows_of, format_rows


@pytest.fixture(scope="module")
def applications(raw):
    rows = [
        ("A1", "S1", "C1"),
        ("A2", "S1", None),
        ("A3", "S2", "C1"),
        ("A4", None, None),
    ]
    return raw("fact_application", "application_id source_id campaign_id", *rows)


@pytest.fixture(scope="module")
def offers(raw):
    return raw(
        "fact_offer",
        "application_id offer_date offer_status decline_reason",
        ("A1", "2024-01-05", "Accepted", None),
        ("A2", "2024-01-06", "Declined", " Pay "),
        ("A3", "2024-01-07", "Accepted", None),
        ("A1", "2024-01-08", "Pending", None),
        ("A4", "2024-03-02", "Declined", " "),
        ("orphan", "2024-03-03", "Accepted", None),
    )


@pytest.fixture(scope="module")
def hires(raw):
    return raw(
        "fact_hire_hris",
        "application_id start_date early_attrition_90d_flag performance_rating_6mo",
        ("A1", "2024-01-25", True, "3.0"),
        ("A2", "2024-01-26", None, None),
        ("A3", "2024-02-01", False, "4.5"),
    )


def test_health_mart_handles_month_boundaries_inverted_dates_and_orphans(raw, offers):
    requisitions = raw(
        "fact_requisition",
        "open_date close_date",
        ("2024-01-10", "2024-01-31"),
        ("2024-01-31", "2024-03-01"),
        ("2024-01-15", None),
        ("2024-03-20", "2024-01-20"),
        (None, "2024-05-02"),
    )
    events = raw(
        "fact_stage_event",
        "event_ts days_in_previous_stage sla_days_target sla_met_flag",
        ("2024-01-31 23:59:59", 9, 5, True),
        ("2024-02-01 00:00:00", 2, 5, False),
        ("2024-02-10 12:00:00", 2, 5, None),
    )
    assert format_rows(health.enterprise_health(requisitions, offers, events)) == [
        "2024-01-01 2 2 -19.50 3 2 0.6667 1 1 1.0000",
        "2024-02-01 2 0 None 0 0 None 1 0 0.0000",
        "2024-03-01 1 1 30.00 2 1 0.5000 0 0 None",
        "2024-04-01 1 0 None 0 0 None 0 0 None",
        "2024-05-01 1 0 None 0 0 None 0 0 None",
    ]


def test_calendar_extends_to_sentinel_dates(raw):
    months = health.open_at_month_end(
        raw("fact_requisition", "open_date close_date", ("0001-01-01", "9999-12-31"))
    )
    assert rows_of(months.groupBy("open_reqs_month_end").count()) == [
        (0, 1),
        (1, 9999 * 12 - 1),
    ]


def test_spend_mart_excludes_outcomes_without_job_board_activity(
    raw, applications, offers, hires
):
    job_board = raw(
        "fact_job_board_daily",
        "date source_id campaign_id applications_completed spend_usd",
        ("2024-01-03", "S1", "C1", 2, "2.01"),
        ("2024-01-04", "S1", None, 0, "50.00"),
        ("2024-01-05", "S1", "UNKNOWN", 0, "-10.00"),
        (None, "S1", "C1", 1, "7.00"),
    )
    mart = spend.spend_effectiveness(job_board, applications, offers, hires)
    assert format_rows(
        mart.drop("total_impressions", "total_clicks", "total_apply_starts")
    ) == [
        "2024-01-01 S1 C1 2 2.01 1 2 1.01 2.01",
        "2024-01-01 S1 UNKNOWN 0 40.00 0 0 None None",
    ]
    assert format_rows(spend.undated_spend(job_board)) == ["S1 C1 1 7.00"]


def test_quality_mart_keeps_sources_with_only_hires_or_only_offers(
    raw, applications, offers, hires
):
    sources = raw("dim_source", "source_id is_paid", ("S1", True), ("S1", False))
    assert format_rows(
        quality.quality_stability(hires, offers, applications, sources).drop(
            "source_type", "channel"
        )
    ) == [
        "2024-01-01 S1 False 2 1 0.5000 3 1 0.3333 3.0000",
        "2024-01-01 S2 None 0 0 None 1 0 0.0000 None",
        "2024-02-01 S2 None 1 0 0.0000 0 0 None 4.5000",
        "2024-03-01 UNKNOWN None 0 0 None 1 1 1.0000 None",
    ]


def test_decline_reasons_are_trimmed_and_never_empty(applications, offers):
    reasons = quality.offer_decline_reasons(offers, applications)
    assert format_rows(reasons) == [
        "2024-01-01 S1 Pay 1",
        "2024-03-01 UNKNOWN UNKNOWN 1",
    ]


@pytest.mark.parametrize(("threshold_days", "at_risk"), [(59, 2), (60, 1), (61, 0)])
def test_at_risk_threshold_is_exclusive(raw, no_rows, threshold_days, at_risk):
    requisitions = raw(
        "fact_requisition", "open_date", "2024-01-30", "2024-01-31", "2024-03-31"
    )
    dimensions = (REGION.build(no_rows), SPECIALTY.build(no_rows))
    mart = risk.staffing_risk(
        requisitions,
        no_rows["dim_facility"],
        no_rows["dim_role"],
        *dimensions,
        threshold_days
    )
    march = mart.filter(col("month_start_date") == date(2024, 3, 1)).first()
    assert (march.region, march.region_key, march.open_reqs, march.max_age_days) == (
        "Unknown",
        1,
        3,
        61,
    )
    assert march.at_risk_reqs == at_risk


def test_capacity_mart_keeps_idle_recruiters_and_separates_unknown_member_from_literal_id(
    raw,
):
    recruiters = raw(
        "dim_recruiter",
        "recruiter_id capacity_target_open_reqs",
        (" R1", 5),
        ("R1", 1),
        ("R2", None),
        ("Unknown", 3),
    )
    owners = ["R1 ", "R1", "r1", None, "Unknown"]
    requisitions = raw(
        "fact_requisition",
        "recruiter_id open_date",
        *((owner, "2024-01-05") for owner in owners)
    )
    assert format_rows(capacity.recruiter_capacity(requisitions, recruiters)) == [
        "2024-01-01 R1 False 2 1 1 True",
        "2024-01-01 R2 False 0 None None False",
        "2024-01-01 Unknown False 1 3 -2 False",
        "2024-01-01 Unknown True 2 None None False",
    ]


@pytest.fixture(scope="module")
def messy_marts(spark, messy_dir):
    return {
        mart.name: builds.compute_table(mart, SourceTables(spark, messy_dir))
        for mart in builds.MARTS
    }


def test_reconciliation_passes_on_valid_marts_and_detects_missing_rows(
    spark, messy_dir, messy_marts
):
    def get_failed_checks(marts):
        results = reconciliation.reconcile_marts(
            marts, SourceTables(spark, messy_dir).job_board
        ).collect()
        assert {row.check_name for row in results} == set(reconciliation.CHECKS)
        return {row.check_name for row in results if row.difference != 0}

    assert get_failed_checks(messy_marts) == set()
    without_unknown_regions = messy_marts["fact_staffing_risk"].filter(
        "region != 'Unknown'"
    )
    assert get_failed_checks(
        messy_marts | {"fact_staffing_risk": without_unknown_regions}
    ) == {"risk_backlog"}


def test_daily_snapshot_matches_risk_mart_at_month_end(spark, sample_dir):
    sources = SourceTables(spark, sample_dir)
    columns = ("region", "specialty", "open_reqs", "at_risk_reqs")
    daily_df = daily_snapshot(sources.requisitions, sources.facilities, sources.roles)
    month_ends = rows_of(
        daily_df.filter(col("snapshot_date") == last_day("snapshot_date"))
    )
    monthly = rows_of(
        builds.compute_table(builds.STAFFING_RISK, sources).select(
            last_day("month_start_date"), *columns
        )
    )
    assert month_ends == [row for row in monthly if row[0] <= month_ends[-1][0]]

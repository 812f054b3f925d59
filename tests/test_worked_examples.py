"""Test queries on small synthetic datasets against hand-computed results, independent of the SQL definitions.

The datasets cover each query's edge cases: nulls, ties, duplicates and boundary dates.
"""

import pytest

from hirelens.catalog import QUERIES
from tests.ahead import precompute_results
from tests.builders import build_arrow_table, write_sources

_ = None

AUDIT_DATASET = {
    "dim_role": (
        "role_id specialty is_hard_to_fill",
        *[("A", "ÉÉ", True)] * 2,
        ("A", "éé", _),
        ("B", " x", False),
        ("B", _, False),
        (" ", "\tabc", _),
        (" ", "  ", _),
        (_, "", _),
    ),
    "dim_campaign": (
        "start_date end_date",
        ("2024-01-02", "2024-01-01"),
        ("2024-01-02", "2024-01-02"),
    ),
    "fact_candidate": (
        "candidate_id lead_create_date",
        ("C", "2024-01-10"),
        ("C", "2024-01-20"),
        ("C", _),
    ),
    "fact_requisition": (
        "req_id status open_date close_date",
        ("R", "closed  ", "2024-01-09", _),
        ("R", " Closed", "2024-02-01", _),
        *[("R", "Open", "2024-01-10", "2024-01-09")] * 2,
    ),
    "fact_application": (
        "application_id candidate_id req_id apply_date",
        ("A", "C", "R", "2024-01-09"),
        ("A", "C", "R", "2024-01-10"),
        ("B", "c", _, "2024-01-01"),
    ),
    "fact_offer": (
        "application_id offer_date time_to_accept_days",
        ("A", "2024-01-08", -1),
        ("Z", "2024-03-01", 0),
    ),
    "fact_hire_hris": (
        "application_id start_date termination_date early_attrition_90d_flag",
        *[("Z", "2024-02-29", _, True)] * 2,
        ("A", "2024-01-08", "2024-01-07", _),
    ),
    "fact_stage_event": (
        "application_id event_ts from_stage to_stage days_in_previous_stage sla_days_target sla_met_flag",
        *[("A", "2024-01-08 23:59:59", _, "Applied", 3, 3, False)] * 2,
        ("A", "2024-01-09", "Applied", "Rejected", 4, 3, True),
        ("A", "2024-01-09", "Screen", "Offer", 4, 3, _),
        ("A", "2024-03-01", "Offer", "Hired", 1, _, True),
        ("B", "2024-01-05", "Applied", "Screen", 0, 0, True),
        ("Z", "2024-01-05", _, "Applied", 9, 1, False),
        *[(_, _, _, _, _, _, _)] * 3,
    ),
    "fact_job_board_daily": (
        "date source_id campaign_id clicks spend_usd",
        *[("2024-01-01", "S", _, 1, "2.50")] * 2,
        ("2024-01-01", "S", _, 1, "-1.00"),
        ("2024-01-01", "S", "", 1, "9.00"),
        *[(_, _, _, _, _)] * 2,
    ),
}

# The first four requisitions are 91, 61, 60 and 30 days old on 31 March 2026.
# The fifth is open at the January and February month ends; the last is never open.
STAFFING_DATASET = {
    "dim_facility": (
        "facility_id region is_rural",
        ("F", " río claro", True),
        ("G", "Unknown", True),
        ("G", _, False),
    ),
    "dim_role": (
        "role_id specialty is_hard_to_fill",
        ("H", "Urology", True),
        ("E", "urology ", True),
        ("E", _, False),
    ),
    "dim_recruiter": (
        "recruiter_id capacity_target_open_reqs",
        (" P", 5),
        ("P", 1),
        ("Q", 0),
        ("I", _),
        ("", 0),
    ),
    "fact_requisition": (
        "facility_id role_id recruiter_id open_date close_date",
        ("F", "H", "P ", "2025-12-30", _),
        ("F", "E", "P", "2026-01-29", "2026-04-01"),
        ("G", "E", "p", "2026-01-30", _),
        (_, _, _, "2026-03-01", "2026-04-30"),
        ("G", "H", "Q", "2026-01-31", "2026-03-31"),
        ("F", "H", "Q", "2026-02-02", "2026-02-01"),
    ),
    "fact_stage_event": (
        "recruiter_id event_ts days_in_previous_stage sla_days_target sla_met_flag",
        ("P", "2026-01-28 23:59:59", 1, 1, True),
        (" P", "2026-01-29", 1, 1, True),
        ("P", "2026-03-31", 1, 1, False),
        ("P", "2026-04-01", 1, 1, True),
        ("P", "2026-02-01", 1, 1, _),
        ("Q", "2026-03-31", 1, 1, False),
        ("I", "2026-02-01", 1, 1, True),
    ),
}

YEAR_APART_DATASET = {
    "dim_recruiter": ("recruiter_id capacity_target_open_reqs", ("P", 0)),
    "fact_requisition": (
        "recruiter_id open_date close_date",
        *[("P", "2024-02-29", "2024-03-31")] * 2,
        *[("P", "2025-02-28", _)] * 3,
        ("P", "2025-03-31", _),
    ),
}

# Application A is duplicated, so its offers and hires are double-counted wherever they are attributed.
SOURCING_DATASET = {
    "dim_source": (
        "source_id source_type is_paid",
        ("S", " agency", True),
        ("T", "Direct", True),
        ("T", "agency", False),
    ),
    "dim_campaign": (
        "campaign_id start_date end_date",
        ("C", "2025-01-02", "2025-02-01"),
        ("C", _, "2025-03-01"),
    ),
    "dim_facility": ("facility_id region", ("F", "west")),
    "dim_role": ("role_id specialty", ("H", "Urology")),
    "fact_requisition": (
        "req_id facility_id role_id open_date close_date",
        ("R", "F", "H", "2025-03-21", "2025-03-31"),
        ("R", "X", _, "2025-04-03", "2025-04-01"),
    ),
    "fact_application": (
        "application_id req_id source_id campaign_id apply_date",
        ("A", "R", "S", "C", "2025-01-05"),
        ("A", _, "S", "C", _),
        ("B", _, "T", _, "2025-01-31"),
        ("D", _, "S", "C", "2025-01-20"),
    ),
    "fact_offer": (
        "application_id offer_date offer_status decline_reason",
        ("A", "2025-01-10", "accepted ", _),
        ("B", "2025-01-11", "Declined", " pay"),
        ("B", "2025-01-12", "DECLINED", "Pay "),
        ("B", "2025-01-13", "Declined", " "),
        ("B", "2025-01-14", "Declined", "Hours"),
        ("B", "2025-01-15", " Declined", "Ignored"),
        ("B", _, "Declined", "Undated"),
    ),
    "fact_hire_hris": (
        "application_id start_date termination_date early_attrition_90d_flag performance_rating_6mo",
        ("A", "2025-01-15", "2025-04-15", True, "2"),
        ("B", "2025-01-21", _, _, "5"),
        ("D", "2025-12-31", "2026-04-01", False, _),
        ("orphan", "2025-01-01", _, True, _),
    ),
    "fact_job_board_daily": (
        "date source_id campaign_id applications_completed spend_usd",
        ("2025-01-01", "S", "C", 1, "2.00"),
        ("2025-01-02", "S", "C", 1, "0.01"),
        ("2025-03-01", "S", "C", 0, "3.99"),
        ("2026-01-01", "S", "C", _, "4.02"),
        ("2025-01-09", _, _, _, _),
        (_, "S", "C", 7, "100.00"),
    ),
    "fact_stage_event": (
        "application_id event_ts from_stage to_stage days_in_previous_stage sla_days_target sla_met_flag",
        ("A", "2025-01-31 23:59:59", "Applied", "Screen", 0, 3, True),
        ("A", "2025-03-01", "Applied", "Screen", 10, 3, True),
        ("A", "2025-03-01", "Applied", "Hired", 20, _, True),
        ("B", "2025-01-21", "Applied", "Interview", -1, 3, False),
        ("B", "2025-01-21", "Applied", "Screen", 4, _, _),
    ),
}

DEFECTIVE_DATASET = {
    "fact_application": ("application_id", "A", "A"),
    "fact_requisition": (
        "status open_date close_date",
        *[("Open", "2024-01-01", _)] * 2,
        ("closed ", "2024-01-01", _),
        (_, "2024-01-01", "2024-01-11"),
        (_, "2024-01-08", "2024-01-03"),
    ),
    "fact_offer": (
        "application_id offer_date offer_status time_to_accept_days",
        *[("A", "2024-01-05", "Accepted", _)] * 2,
        ("A", "2024-01-05", "Accepted", -1),
        (_, "2024-01-05", "Declined", 0),
        ("orphan", "2024-02-05", "Declined", 0),
    ),
    "fact_stage_event": (
        "application_id event_ts days_in_previous_stage sla_days_target sla_met_flag",
        ("A", "2024-01-05", 3, 3, True),
        ("A", "2024-01-05", 4, 3, True),
        ("A", "2024-01-06", 3, 3, False),
        ("orphan", "2024-01-06", 3, 3, True),
    ),
}

LOAD_DATASET = {
    "fact_application": ("application_id", "A", "A", _),
    "fact_stage_event": (
        "stage_event_id application_id event_ts loaded_ts days_in_previous_stage sla_days_target sla_met_flag",
        ("E", "A", "2024-01-02", "2024-01-03 23:59:59", 3, 3, False),
        ("  ", "a", "2024-01-01 23:59:59", "2024-01-03", 4, 3, _),
        (_, _, "2024-01-05", "2024-01-03", 4, 3, False),
        *[("\t", "", _, "2024-01-04", _, 3, True)] * 2,
    ),
}

DATASETS = {
    "audited": AUDIT_DATASET,
    "staffed": STAFFING_DATASET,
    "year apart": YEAR_APART_DATASET,
    "sourced": SOURCING_DATASET,
    "defective": DEFECTIVE_DATASET,
    "loaded": LOAD_DATASET,
}

# For queries that report on every table, EXPECTED lists only the rows matching these filters.
RESULT_FILTERS = {
    "source_date_coverage": "table_name IN ('fact_requisition', 'fact_stage_event', 'dim_recruiter')",
    "source_column_profile": "table_name = 'dim_role' OR column_name = 'channel'",
    "conflicting_record_audit": "table_name = 'dim_role' OR column_name = 'channel'",
}

# One line per row, with a dash for null and doubles rounded to four significant digits.
EXPECTED = {
    ("source_date_coverage", "audited"): """
        dim_recruiter - - - - - -
        fact_requisition 2024-01-09 00:00:00 2024-02-01 00:00:00 2024-01-09 2024-01-09 - -
        fact_stage_event 2024-01-05 00:00:00 2024-03-01 00:00:00 - - - -""",
    ("lifecycle_rule_violations", "audited"): """
        5A.1 fact_requisition Requisition close_date before open_date 2
        5A.2 fact_requisition status = Closed but close_date is NULL 1
        5A.3 fact_offer time_to_accept_days is negative 1
        5A.4 fact_hire_hris termination_date before start_date 1
        5A.5 fact_hire_hris early_attrition_90d_flag = 1 but termination_date is NULL 2
        5A.6 dim_campaign end_date before start_date 1""",
    ("duplicate_stage_events_top", "audited"): """
        - - - - - - - 3
        A 2024-01-08 23:59:59 - Applied - - - 2""",
    ("sla_flag_coherence", "audited"): "6 2 3 2 1 3 33.33 50.00",
    ("job_board_grain_duplicates", "audited"): """
        2024-01-01 S - 3 2 -1.00 2.50 4.00
        - - - 2 1 - - -""",
    ("source_column_profile", "audited"): """
        dim_role role_id 8 1 3 2 0 1
        dim_role specialty 8 1 6 2 1 4
        dim_role is_hard_to_fill 8 4 2 - - -
        dim_source channel 0 0 0 0 0 -""",
    ("conflicting_record_audit", "audited"): """
        dim_role specialty 2 1 3 1
        dim_role is_hard_to_fill 2 0 0 1
        dim_source channel 0 0 0 0""",
    ("cross_table_timeline_audit", "audited"): """
        apply_before_lead 2 1
        apply_before_open 2 0
        apply_after_close 2 1
        event_before_apply 6 2
        offer_before_apply 1 1
        start_before_offer 3 2""",
    ("stage_sequence_breaks", "audited"): """
        A 4 1 2 1
        B 1 1 0 0""",
    ("backlog_heatmap", "staffed"): """
        UROLOGY 0 0 0 0 0 2 1 0 3
        Unknown 0 0 0 0 0 0 0 1 1""",
    ("rural_backlog_comparison", "staffed"): """
        2025-12-01 rural 1 0 0 1
        2026-01-01 rural 2 0 0 17
        2026-02-01 rural 2 0 0 45
        2026-03-01 rural 2 2 1 76
        2026-04-01 rural 1 1 1 121
        2026-01-01 non_rural 2 0 0 0.5
        2026-02-01 non_rural 2 0 0 28.5
        2026-03-01 non_rural 1 0 0 60
        2026-04-01 non_rural 1 1 1 90
        2026-03-01 unknown 1 0 0 30""",
    ("hard_to_fill_concentration", "staffed"): """
        2025-12-01 UROLOGY 1 1 1 1
        2026-01-01 UROLOGY 4 2 0.5 1
        2026-02-01 UROLOGY 4 2 0.5 1
        2026-03-01 UROLOGY 3 1 0.3333 1
        2026-03-01 Unknown 1 0 0 0
        2026-04-01 UROLOGY 2 1 0.5 1""",
    ("hard_to_fill_concentration", "year apart"): """
        2024-02-01 Unknown 2 0 0 -
        2025-02-01 Unknown 3 0 0 -
        2025-03-01 Unknown 4 0 0 -""",
    ("backlog_year_over_year", "year apart"): """
        2024-02-01 Unknown Unknown 2 - - -
        2025-02-01 Unknown Unknown 3 2 1 0.5
        2025-03-01 Unknown Unknown 4 - - -""",
    ("backlog_flow_and_aging", "staffed"): """
        2025-12-01 UROLOGY 0 1 0 1 1 0 0 0
        2026-01-01 UROLOGY 1 3 0 4 3 1 0 0
        2026-02-01 UROLOGY 4 0 0 4 3 1 0 0
        2026-03-01 UROLOGY 4 0 1 3 0 1 1 1
        2026-04-01 UROLOGY 3 0 1 2 0 0 1 1
        2025-12-01 Unknown 0 0 0 0 0 0 0 0
        2026-01-01 Unknown 0 0 0 0 0 0 0 0
        2026-02-01 Unknown 0 0 0 0 0 0 0 0
        2026-03-01 Unknown 0 1 0 1 1 0 0 0
        2026-04-01 Unknown 1 0 1 0 0 0 0 0""",
    ("over_capacity_summary", "staffed"): """
        2025-12-01 2 0 0 0
        2026-01-01 2 2 2 100
        2026-02-01 2 2 2 100
        2026-03-01 2 1 1 50
        2026-04-01 2 0 0 0""",
    ("over_capacity_streaks", "staffed"): """
        P 2026-01-01 2026-03-01 3 1 False
        Q 2026-01-01 2026-02-01 2 1 False""",
    ("over_capacity_streaks", "year apart"): """
        P 2024-02-01 2024-02-01 1 2 False
        P 2025-02-01 2025-03-01 2 4 True""",
    ("workload_month_over_month", "staffed"): """
        2025-12-01 P 1 - - -
        2026-01-01 P 2 1 1 1
        2026-02-01 P 2 2 0 0
        2026-03-01 P 2 2 0 0
        2026-04-01 P 1 2 -1 -0.5
        2025-12-01 Q 0 - - -
        2026-01-01 Q 1 0 1 -
        2026-02-01 Q 1 1 0 0
        2026-03-01 Q 0 1 -1 -1
        2026-04-01 Q 0 0 0 -
        2025-12-01 I 0 - - -
        2026-01-01 I 0 0 0 -
        2026-02-01 I 0 0 0 -
        2026-03-01 I 0 0 0 -
        2026-04-01 I 0 0 0 -""",
    ("top_recruiter_workloads", "staffed"): """
        2026-04-01 1 P 1 1 0
        2026-04-01 2 I 0 - -
        2026-04-01 3 Q 0 0 0""",
    ("recruiter_sla_under_load", "staffed"): """
        P 2 2 0.5 1 1.5
        Q 0 1 - 0 0""",
    ("agency_reliance", "sourced"): """
        2025-01-01 3 2 66.67
        2025-12-01 1 1 100""",
    ("paid_channel_comparison", "sourced"): """
        paid 10.02 2 3 0.75 3.34
        non_paid - 5 1 0.25 -
        unknown - 0 0 0 -""",
    ("source_campaign_ranking", "sourced"): """
        source S 10.02 3 3.34 1
        source T - 1 - 2
        source UNKNOWN - 0 - 3
        campaign C 10.02 3 3.34 1
        campaign UNKNOWN - 1 - 2""",
    ("spend_trends", "sourced"): """
        source S 2025-01-01 2.01 2.01 - - -
        source S 2025-03-01 3.99 3 - - -
        source S 2026-01-01 4.02 4.02 2.01 2.01 1
        source UNKNOWN 2025-01-01 - - - - -
        campaign C 2025-01-01 2.01 2.01 - - -
        campaign C 2025-03-01 3.99 3 - - -
        campaign C 2026-01-01 4.02 4.02 2.01 2.01 1
        campaign UNKNOWN 2025-01-01 - - - - -""",
    ("sourcing_funnel_monthly", "sourced"): """
        2025-01-01 S C 2.01 2 2 2 2
        2025-01-01 T UNKNOWN - - 1 5 1
        2025-01-01 UNKNOWN UNKNOWN - - 0 0 0
        2025-03-01 S C 3.99 0 0 0 0
        2025-12-01 S C - - 0 0 1
        2026-01-01 S C 4.02 - 0 0 0""",
    ("application_cohort_funnel", "sourced"): """
        2025-01-01 S 2 1 0 1 1 2 1 177.5
        2025-01-01 T 1 1 1 1 0 1 1 -10""",
    ("hire_attribution_loss", "sourced"): """
        2025-01-01 3 1 1 3 1 2 0
        2025-12-01 1 0 0 1 0 0 1""",
    ("stability_by_segment", "sourced"): """
        source S 3 2 0.6667 2 0 0
        agency agency 3 2 0.6667 2 0 0
        paid paid 3 2 0.6667 2 0 0
        source T 1 0 0 5 4 0.8
        agency non_agency 1 0 0 5 4 0.8
        paid non_paid 1 0 0 5 4 0.8""",
    ("volume_stability_tradeoff", "sourced"): """
        source S 2 3 1 0 1
        source T 1 1 - 0 -
        all ALL 3 4 1 0 1""",
    ("decline_reason_ranking", "sourced"): """
        T PAY 2 0.5 1
        T HOURS 1 0.25 2
        T UNKNOWN 1 0.25 2""",
    # This query uses each source's minimum upper-cased source_type, so T is also classified as an agency.
    ("hire_slicer_cube", "sourced"): """
        WEST UROLOGY AGENCY 1 1 1 2
        WEST UROLOGY All 1 1 1 2
        WEST All AGENCY 1 1 1 2
        WEST All All 1 1 1 2
        All UROLOGY AGENCY 1 1 1 2
        All UROLOGY All 1 1 1 2
        Unknown Unknown AGENCY 2 0 0 5
        Unknown Unknown Unknown 1 1 1 -
        Unknown Unknown All 3 1 0.3333 5
        Unknown All AGENCY 2 0 0 5
        Unknown All Unknown 1 1 1 -
        Unknown All All 3 1 0.3333 5
        All Unknown AGENCY 2 0 0 5
        All Unknown Unknown 1 1 1 -
        All Unknown All 3 1 0.3333 5
        All All AGENCY 3 1 0.3333 3.5
        All All Unknown 1 1 1 -
        All All All 4 2 0.5 3.5""",
    ("hire_retention_cohorts", "sourced"): """
        2025-01-01 S 90 2 0 0
        2025-01-01 S 180 2 0 0
        2025-01-01 S 365 2 0 0
        2025-01-01 T 90 1 1 1
        2025-01-01 T 180 1 1 1
        2025-01-01 T 365 1 1 1
        2025-10-01 S 90 1 1 1""",
    ("quarterly_business_review", "sourced"): """
        2025-01-01 WEST 1 10 1 1 2 1
        2025-01-01 Unknown 0 - 4 0 1 0
        2025-04-01 Unknown 1 -2 0 - 0 -""",
    ("executive_scorecard", "sourced"): "2026-03-01 0 - - - 1.01 -",
    ("stage_bottlenecks", "sourced"): """
        UROLOGY Applied 3 10 10 18 0.5
        Unknown Applied 1 4 4 4 -""",
    ("stage_inventory_month_end", "sourced"): """
        2025-01-01 Screen 2 5 10
        2025-02-01 Screen 2 33 38
        2025-03-01 Screen 1 69 69""",
    ("stream_campaign_spend", "sourced"): """
        2025-01-01 C 2.01 2 1.01 2.00
        2025-01-01 UNKNOWN - - - 0.00
        2025-03-01 C 3.99 0 - 0.00
        2026-01-01 C 4.02 - - 4.02""",
    ("build_application_lifecycle", "sourced"): """
        A - R S C WEST UROLOGY 2025-01-05 2025-01-31 - 2025-01-10 2025-01-10 2025-01-15 2025-04-15 5 10
        B - - T UNKNOWN Unknown Unknown 2025-01-31 2025-01-21 2025-01-21 2025-01-11 - 2025-01-21 - -20 -10
        D - - S C Unknown Unknown 2025-01-20 - - - - 2025-12-31 2026-04-01 - 345""",
    ("kpi_defect_impact", "defective"): """
        2024-01-01 open_reqs_month_end 3.0000 1.0000 -2.0000
        2024-01-01 avg_time_to_fill_days 2.5000 10.0000 7.5000
        2024-01-01 offer_accept_rate 0.7500 0.5000 -0.2500
        2024-01-01 sla_compliance_rate 0.7500 0.5000 -0.2500
        2024-02-01 open_reqs_month_end 3.0000 1.0000 -2.0000
        2024-02-01 avg_time_to_fill_days - - -
        2024-02-01 offer_accept_rate 0.0000 - -
        2024-02-01 sla_compliance_rate - - -""",
    ("stream_load_quality_monitor", "loaded"): """
        2024-01-03 3 2 1 1 1 2
        2024-01-04 2 0 2 0 0 -""",
}


def line_of(row):
    return " ".join(
        "-" if value is None else format(value, ".4g" * isinstance(value, float))
        for value in row
    )


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    source_dirs = {}
    for delivery, tables in DATASETS.items():
        arrow_tables = {
            name: build_arrow_table(name, *rows) for name, rows in tables.items()
        }
        source_dirs[delivery] = write_sources(
            tmp_path_factory.mktemp("worked"), **arrow_tables
        )

    def run_query(name, delivery):
        return (
            QUERIES[name](spark, source_dirs[delivery])
            .filter(RESULT_FILTERS.get(name, "true"))
            .collect()
        )

    yield from precompute_results(request, run_query, "name", "delivery")


@pytest.mark.parametrize(("name", "delivery"), EXPECTED)
def test_query_returns_expected_rows(worked, name, delivery):
    expected = [line.strip() for line in EXPECTED[name, delivery].strip().splitlines()]
    assert sorted(map(line_of, worked[name, delivery].result())) == sorted(expected)


def test_duplicate_event_ties_sort_nulls_first_then_by_code_point(spark, tmp_path):
    application_ids = [None, *(f"A{i:02d}" for i in range(48)), "a"] * 2 + ["z"] * 3
    source_dir = write_sources(
        tmp_path,
        fact_stage_event=build_arrow_table(
            "fact_stage_event", "application_id", *application_ids
        ),
    )
    top_duplicates = QUERIES["duplicate_stage_events_top"](spark, source_dir).collect()
    assert [row.application_id for row in top_duplicates] == [
        "z",
        *application_ids[:49],
    ]

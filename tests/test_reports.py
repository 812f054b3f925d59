"""Tests for complex report logic on hand-computed cases, and for approximate queries against exact results."""

from collections import defaultdict
from datetime import date

import pytest

from hirelens.profiling.queries import approx_key_profile
from hirelens.reports import backlog, executive, queries, stages, time_to_fill
from tests.comparison import connect, rows_of, format_rows


@pytest.fixture(params=["sf0.1", "messy_dir", "empty_dir"])
def folder(request, data_dir):
    """Return each source directory: one large enough to show approximation error, then the messy and empty ones."""
    return (
        str(data_dir / "sf0.1")
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def test_vacancy_spells_merge_adjacent_intervals(raw):
    intervals = [(1, 5), (5, 8), (2, 4), (9, 9), (10, None), (25, None)]
    rows = [
        ("F1", date(2024, 1, open_day), close_day and date(2024, 1, close_day))
        for open_day, close_day in intervals
    ]
    requisitions = raw("fact_requisition", "facility_id open_date close_date", *rows)
    spells = backlog.vacancy_spells(requisitions, as_of=date(2024, 1, 20))
    assert format_rows(spells) == [
        "F1 2024-01-01 2024-01-07 7 3 2",
        "F1 2024-01-10 2024-01-20 11 1 1",
    ]


def test_survival_curve_censors_cancelled_and_open_requisitions(raw):
    outcomes = [
        ("Closed", "2024-01-11"),
        ("Cancelled", "2024-01-21"),
        (None, "2024-02-10"),
        ("Open", None),
    ]
    requisitions = raw(
        "fact_requisition",
        "open_date status close_date",
        *(("2024-01-01", *row) for row in outcomes),
    )
    curve = time_to_fill.estimate_survival(requisitions, horizons=(9, 10, 40))
    assert format_rows(curve) == [
        "UNKNOWN 9 4 0 1.0",
        "UNKNOWN 10 4 1 0.75",
        "UNKNOWN 40 4 2 0.375",
    ]


def test_repost_links_to_latest_cancelled_requisition_opened_before_it(raw):
    postings = [
        ("first", "Cancelled", "2024-01-01", "2024-01-10"),
        ("second", "Cancelled", "2024-02-09", "2024-03-01"),
        ("same day", "Cancelled", "2024-03-05", "2024-03-05"),
        ("third", "Closed", "2024-03-05", "2024-03-20"),
        ("too late", "Open", "2024-04-05", None),
    ]
    columns = "facility_id role_id req_id status open_date close_date"
    chains = time_to_fill.trace_repost_chains(
        raw("fact_requisition", columns, *(("F", "R", *row) for row in postings))
    )
    assert rows_of(chains) == [
        ("same day", "second", "first", 2, 64),
        ("second", "first", "first", 1, 39),
        ("third", "second", "first", 2, 64),
    ]


def test_scorecard_supports_custom_reporting_month(raw, no_rows):
    intervals = [
        ("2024-01-01", "2024-02-29"),
        ("2024-02-01", "2024-02-11"),
        ("2024-02-29", "2024-03-01"),
    ]
    tables = no_rows | {
        "fact_requisition": raw("fact_requisition", "open_date close_date", *intervals),
        "fact_application": raw(
            "fact_application", "application_id source_id campaign_id", ("A", "S", "C")
        ),
        "fact_hire_hris": raw(
            "fact_hire_hris",
            "application_id start_date",
            ("A", "2024-01-09"),
            ("A", "2024-03-09"),
        ),
        "fact_job_board_daily": raw(
            "fact_job_board_daily",
            "date source_id campaign_id spend_usd",
            *((f"2024-0{month}-01", "S", "C", f"{month}00.00") for month in (1, 2, 3)),
        ),
    }
    assert format_rows(executive.build_scorecard(tables, date(2024, 2, 14))) == [
        "2024-02-01 1 34.5 None None 100.00 None"
    ]


def test_outcome_probabilities_equal_absorption_limits_and_ignore_invalid_transitions(
    raw,
):
    transitions = [
        ("Screen", "Offer"),
        ("Screen", "Rejected"),
        ("Offer", "Screen"),
        ("Offer", "Hired"),
    ]
    invalid_transitions = [("Rejected", "Hired"), (None, "Screen"), ("Offer", None)]
    events = raw(
        "fact_stage_event", "from_stage to_stage", *transitions, *invalid_transitions
    )
    offer, screen = rows_of(stages.outcome_probabilities(events))
    assert offer == pytest.approx(("Offer", 2, 2 / 3, 1 / 3, 0))
    assert screen == pytest.approx(("Screen", 2, 1 / 3, 2 / 3, 0))


def test_outcome_probabilities_match_fixed_point_iteration(spark, folder):
    terminal_stages = ("Hired", "Rejected", "Withdrawn")
    transitions = defaultdict(dict)
    transition_counts = connect(folder).sql(
        "SELECT from_stage, to_stage, count(*) FROM fact_stage_event GROUP BY ALL"
    )
    for stage, target, count in transition_counts.fetchall():
        if stage not in (None, *terminal_stages) and target is not None:
            transitions[stage][target] = count

    actual = queries.stage_hire_probability(spark, folder).collect()
    assert {row.stage: row.moves for row in actual} == {
        stage: sum(targets.values()) for stage, targets in transitions.items()
    }
    for outcome in terminal_stages:
        probs = {outcome: 1.0}
        for _ in range(1000):
            for stage, targets in transitions.items():
                probs[stage] = sum(
                    n * probs.get(target, 0) for target, n in targets.items()
                ) / sum(targets.values())
        assert [row[f"p_{outcome.lower()}"] for row in actual] == pytest.approx(
            [probs[row.stage] for row in actual]
        )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    estimates = approx_key_profile(spark, folder).collect()
    conn = connect(folder)
    assert len(estimates) == 19
    for table, column, non_null_rows, estimate in estimates:
        row_count, distinct_count = conn.execute(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchone()
        assert non_null_rows == row_count >= estimate
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_approx_wait_quantiles_are_within_rank_tolerance(spark, folder):
    groups = connect(folder).sql(
        """SELECT date_trunc('month', event_ts)::DATE, from_stage, list(days ORDER BY days)
        FROM (SELECT event_ts, from_stage, days_in_previous_stage AS days FROM fact_stage_event)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""
    )
    waits = {(month, stage): days for month, stage, days in groups.fetchall()}
    actual = queries.approx_stage_wait_quantiles(spark, folder).collect()
    assert len(actual) == len(waits)
    for month, stage, count, *estimates in actual:
        days = waits[month, stage]
        assert count == len(days)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in {
                d
                for rank, d in enumerate(days, 1)
                if abs(rank - quantile * count) <= count / 200 + 1
            }


def test_approx_reach_counts_distinct_candidates_per_period(spark, folder):
    periods = connect(folder).sql(
        """SELECT unit, date_trunc(unit, apply_date)::DATE, coalesce(source_id, 'UNKNOWN'),
                  count(*), count(DISTINCT candidate_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS unit FROM fact_application)
        WHERE apply_date IS NOT NULL AND trim(candidate_id, ' ') <> '' GROUP BY ALL"""
    )
    estimates = rows_of(queries.approx_candidate_reach(spark, folder))
    for (*actual, estimate), (*expected, distinct_count) in zip(
        estimates, sorted(periods.fetchall()), strict=True
    ):
        assert actual == expected
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count

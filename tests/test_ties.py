"""Tests for query tie-breaking, using dense source data with frequent ties and boundary values."""

import random
from datetime import date, datetime, timedelta

import pytest

from hirelens.catalog import QUERIES
from hirelens.definitions import get_sql_definition
from tests.ahead import precompute_results
from tests.builders import build_arrow_table, write_sources
from tests.comparison import assert_matches_sql
from tests.messy import STAGES

TIE_BREAKING_QUERIES = (
    "application_status_upsert",
    "facility_vacancy_spells",
    "requisition_repost_chains",
    "stage_inventory_month_end",
    "stage_sequence_breaks",
    "stream_offer_start_match",
    "stream_stalled_applications",
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(11)

    def rand_date(*offsets):
        return date(2025, 1, 31) + timedelta(days=rng.choice(offsets))

    def rand_id(prefix, cardinality):
        return f"{prefix}{rng.randrange(cardinality)}"

    days = (0, 1, 2, 30, 31, 32, 61, 62)
    reqs = [
        (
            f"R{n}",
            rand_id("F", 60),
            "role",
            "Cancelled",
            rand_date(*days),
            rand_date(*days),
        )
        for n in range(300)
    ]
    event_times = [
        datetime(2025, 10, 31),
        datetime(2025, 11, 1),
        datetime(2025, 12, 31),
    ]
    load_times = [datetime(2025, 12, 31), datetime(2026, 1, 1), datetime(2026, 3, 1)]
    events = [
        (
            rand_id("A", 80),
            rng.choice(event_times),
            *rng.choices(STAGES, k=2),
            rng.choice(load_times),
        )
        for _ in range(300)
    ]
    offers = [(rand_id("A", 40), "Accepted", rand_date(0, 1)) for _ in range(60)]
    hires = [(rand_id("A", 40), rand_date(-1, 0, 180, 181)) for _ in range(60)]
    return write_sources(
        tmp_path_factory.mktemp("crowded"),
        fact_requisition=build_arrow_table(
            "fact_requisition",
            "req_id facility_id role_id status open_date close_date",
            *reqs,
        ),
        fact_stage_event=build_arrow_table(
            "fact_stage_event",
            "application_id event_ts from_stage to_stage loaded_ts",
            *events,
        ),
        fact_offer=build_arrow_table(
            "fact_offer", "application_id offer_status offer_date", *offers
        ),
        fact_hire_hris=build_arrow_table(
            "fact_hire_hris", "application_id start_date", *hires
        ),
    )


@pytest.fixture(scope="module")
def picks(request, spark, crowded_dir):
    yield from precompute_results(
        request, lambda name: QUERIES[name](spark, crowded_dir), "name"
    )


@pytest.mark.parametrize("name", TIE_BREAKING_QUERIES)
def test_tie_breaking_matches_sql_definition(picks, crowded_dir, name):
    result_df = picks[(name,)].result()
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_sql_definition(name), crowded_dir)

"""Check that every query with a SQL definition matches it exactly on sample, messy and empty sources."""

import pytest

from hirelens.catalog import QUERIES
from hirelens.definitions import get_sql_definition, has_sql_definition
from tests.ahead import precompute_results
from tests.comparison import assert_same_table, connect

# These queries are tested separately against brute-force references, known results or held-out rows.
QUERIES_WITHOUT_DEFINITION = {
    "approx_candidate_reach",
    "approx_key_profile",
    "approx_stage_wait_quantiles",
    "early_attrition_model",
    "label_synonym_mapping",
    "offer_decline_model",
    "outreach_checks",
    "stage_hire_probability",
    "table_copies",
    "time_to_fill_model",
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, messy_dir, empty_dir):
    source_dirs = {
        "sample_dir": sample_dir,
        "messy_dir": messy_dir,
        "empty_dir": empty_dir,
    }

    def run_query(name, sources):
        return QUERIES[name](spark, source_dirs[sources]).toArrow()

    yield from precompute_results(request, run_query, "name", "sources")


@pytest.mark.parametrize("sources", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_DEFINITION]
)
def test_query_matches_sql_definition(request, results, name, sources):
    expected = (
        connect(request.getfixturevalue(sources))
        .sql(get_sql_definition(name))
        .to_arrow_table()
    )
    assert_same_table(results[name, sources].result(), expected)
    if sources == "messy_dir":
        assert expected.num_rows > 0, "agreeing on nothing would prove nothing"


def test_only_exempt_queries_lack_sql_definition():
    assert {
        name for name in QUERIES if not has_sql_definition(name)
    } == QUERIES_WITHOUT_DEFINITION

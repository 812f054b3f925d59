"""Tests for memory use in text-processing tasks: partial aggregation and cached worker state."""

import weakref
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.llm.tasks import combine_counts, get_worker_state

TERM_STRATEGIES = {"string": st.text("abé", max_size=3), "int64": st.integers(-40, 40)}


def uses(terms, term_type="string"):
    return pa.table(
        {
            "term": pa.array(terms, term_type),
            "count": pa.array([1] * len(terms), pa.int64()),
        }
    )


@pytest.mark.parametrize("term_type", TERM_STRATEGIES)
@settings(deadline=None, max_examples=40, database=None)
@given(data=st.data(), most_held=st.integers(1, 80))
def test_combine_counts_preserves_totals_for_any_buffer_size(
    term_type, data, most_held
):
    batches = data.draw(
        st.lists(st.lists(TERM_STRATEGIES[term_type], max_size=30), max_size=6)
    )
    totals = Counter()
    for table in combine_counts(
        (uses(terms, term_type) for terms in batches), most_held
    ):
        for row in table.to_pylist():
            totals[row["term"]] += row["count"]
    assert totals == Counter(term for terms in batches for term in terms)


def test_emits_each_term_once_when_vocabulary_fits_in_buffer():
    words = [f"word{i}" for i in range(50)]
    combined = pa.concat_tables(combine_counts([uses(words)] * 20, most_held=100))
    assert sorted(combined["term"].to_pylist()) == sorted(words)
    assert set(combined["count"].to_pylist()) == {20}


def test_flushes_early_when_vocabulary_exceeds_buffer():
    tables = (uses(range(start, start + 50), "int64") for start in range(0, 1000, 50))
    next(combine_counts(tables, most_held=100))
    assert len(list(tables)) == 17


def test_worker_state_is_reused_within_job_and_released_by_next_job():
    state_ref = weakref.ref(get_worker_state("packing", Counter)[0])
    assert get_worker_state("packing", Counter)[0] is state_ref()
    assert get_worker_state("scoring") == ()
    assert state_ref() is None

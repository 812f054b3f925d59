"""Tests for toxic passage detection. The toxic words used here are made up."""

import random
from itertools import accumulate, combinations

import pytest

from hirelens.llm.segments import find_maximal_segments
from hirelens.llm.toxicity import drop_toxic_documents, score_toxicity, train_toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    get_preserved_columns,
    add_clashing_columns,
)

TOXIC_WORDS = ["zorp", "quux", "blargish", "blargness", "blarger"]
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    prefix_sums = [0, *accumulate(scores)]
    pairs = combinations(range(len(prefix_sums)), 2)
    spans = [
        (prefix_sums[end] - prefix_sums[start], start - end, start, end)
        for start, end in pairs
    ]
    score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left = reference_segments(scores[:start], offset)
    right = reference_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, score), *right]


def insulting(chance, words):
    tokens = prose(chance, words).split()
    for i in chance.sample(range(words), 3):
        tokens[i] = chance.choice(TOXIC_WORDS)
    return " ".join(tokens)


def test_linear_segment_scan_matches_recursive_reference():
    rng = random.Random(12)
    for _ in range(500):
        scores = [
            rng.choice([-2, -2, -2, -2, 1, 3, 4, 7]) for _ in range(rng.randint(0, 40))
        ]
        positions = [i for i, score in enumerate(scores) if score > 0]
        assert find_maximal_segments(
            positions, [scores[i] for i in positions], -2
        ) == reference_segments(scores)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(13)
    return [
        (n, (insulting if n % 7 == 0 else prose)(rng, rng.randint(20, 200)))
        for n in range(900)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (7, 0),
        (7, 1),
        (9000, 0),
        (9003, 0),
        (10**9, 1),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 7 == 0)) for n in range(600)] + edge_case_labels, LABELS_SCHEMA
    )
    return train_toxicity(
        add_clashing_columns(create_documents_df(spark, corpus + EDGE_CASE_ROWS)),
        labels_df,
    )


def test_classifies_held_out_documents(spark, corpus, model):
    scored_rows = score_toxicity(
        create_documents_df(spark, corpus[600:]), model
    ).collect()
    assert [row.doc_id for row in scored_rows if row.score >= 0.5] == list(
        range(602, 900, 7)
    )


def test_locates_all_toxic_passages_in_long_document(spark, model):
    rng = random.Random(14)
    text = f"{prose(rng, 1000)} Zorp, “QUUX”! {prose(rng, 500_000)} quux-zorp blargful"
    (row,) = score_toxicity(create_documents_df(spark, [(1, text)]), model).collect()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (1000, 1002),
        (501_002, 501_005),
    ]
    assert row.score > 0.5


def test_single_toxic_word_scores_lower_in_longer_documents(spark, model):
    rng = random.Random(15)
    rows = [
        (word_count, f"{prose(rng, word_count)} zorp")
        for word_count in (10, 1000, 100_000)
    ]
    short_score, medium_score, long_score = (
        row.score
        for row in score_toxicity(create_documents_df(spark, rows), model).collect()
    )
    assert short_score > medium_score > long_score


def test_edge_case_rows_are_non_toxic_and_conflicting_columns_have_no_effect(
    spark, corpus, model
):
    documents_df = add_clashing_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, corpus[0], corpus[0]])
    )
    scored_df = score_toxicity(documents_df, model)
    assert [0 <= row.score < 0.5 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    ) + [False] * 2
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "Score",
        "passages",
    }
    assert (
        drop_toxic_documents(documents_df, model).collect()
        == documents_df.collect()[:-2]
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


def test_training_respects_example_limit(spark, corpus):
    labels_df = spark.createDataFrame(
        [(n, int(n % 7 == 0)) for n in range(900)], LABELS_SCHEMA
    )
    sampled_counts, full_counts = (
        train_toxicity(
            create_documents_df(spark, corpus), labels_df, limit
        ).lexicon.uses
        for limit in (300, 900)
    )
    assert 0 < sampled_counts.toxic["zorp"] < 0.6 * full_counts.toxic["zorp"]


def test_model_trained_on_empty_input_drops_no_documents(spark, corpus):
    empty_model = train_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        drop_toxic_documents(
            create_documents_df(spark, corpus[:20]), empty_model
        ).count()
        == 20
    )


def test_detects_toxicity_despite_invalid_utf8(spark, model):
    # The invalid UTF-8 byte is synthetic test data.
    malformed_df = spark.sql("SELECT 'zorp ' || string(X'ff') || ' quux zorp' AS text")
    assert score_toxicity(malformed_df, model).select("score").first().score > 0.5

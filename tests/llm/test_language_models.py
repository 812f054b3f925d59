"""Tests for PPM and unigram scores against reference implementations that process one symbol at a time."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirelens.llm.ppm import BOUNDARY_BYTE, train_ppm
from hirelens.llm.scoring import score_texts
from hirelens.llm.unigram import train_unigram
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    prose,
    get_preserved_columns,
    add_clashing_columns,
    split_words,
)


def get_context_symbol_pairs(text, order):
    padded = (
        bytes([BOUNDARY_BYTE] * order)
        + lower_ascii(text).encode()
        + bytes([BOUNDARY_BYTE])
    )
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(training_texts, order):
    """Train a dict-based PPM model (method C, full exclusion) and return its log10 probability function."""
    context_counts = defaultdict(Counter)
    for text in training_texts:
        for context, symbol in get_context_symbol_pairs(text, order):
            for start in range(order + 1):
                context_counts[context[start:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts.get(context[start:]) for start in range(order + 1))
        ):
            total = len(counts) + sum(
                count for other, count in counts.items() if other not in excluded
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    def log10_probability(text):
        return sum(
            math.log10(probability(*pair))
            for pair in get_context_symbol_pairs(text, order)
        )

    return log10_probability


def collect_scores(spark, rows, model, **kwargs):
    df = create_documents_df(spark, rows).withColumn("original", col("text"))
    scored_rows = score_texts(df, {"model": model}, **kwargs).collect()
    assert Counter((row.doc_id, row.original) for row in scored_rows) == Counter(rows)
    return [(row.original, row.model) for row in scored_rows]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(6)
    return [
        (doc_id, prose(rng, 40).capitalize()) for doc_id in range(40)
    ] + EDGE_CASE_ROWS[:7]


@pytest.fixture(scope="module")
def unseen():
    rng = random.Random(7)
    return [(100, prose(rng, 60)), (101, "xq zz9 ~~ wvx kkkq")]


@pytest.mark.parametrize(("order", "frequent_terms"), [(0, 10**6), (2, 0), (4, 300)])
def test_ppm_matches_reference_at_any_broadcast_size(
    spark, training, unseen, order, frequent_terms
):
    reference_score = reference_ppm([text for _, text in training], order)
    model = train_ppm(create_documents_df(spark, training), order)
    for text, score in collect_scores(
        spark,
        [*training[:3], *unseen, *EDGE_CASE_ROWS],
        model,
        frequent_terms=frequent_terms,
    ):
        assert score.log10_probability == pytest.approx(
            reference_score(text), rel=1e-10
        )
        assert score.n_terms == len((text or "").encode()) + 1


def test_probabilities_sum_to_one_for_each_context(spark, training):
    model = train_ppm(create_documents_df(spark, training), 2)
    contexts = [int.from_bytes(context, "little") for context in (b"ba", b"~a", b"~~")]
    zero_counts = [
        (context | symbol << 16, 0) for context in contexts for symbol in range(256)
    ]
    query_df = spark.createDataFrame(zero_counts, model.counts.schema)
    term_weights = model.weigh(
        model.counts.union(query_df).groupBy("term").agg(F.sum("count").alias("count"))
    ).collect()
    for context in contexts:
        assert sum(
            10**row.weight for row in term_weights if row.term & 0xFFFF == context
        ) == pytest.approx(1)


def test_unseen_prose_has_much_lower_cross_entropy_than_noise_at_any_length(
    spark, training, unseen
):
    long_row = (102, unseen[0][1] * 10_000)
    scores = dict(
        collect_scores(
            spark,
            [*unseen, long_row],
            train_ppm(create_documents_df(spark, training), 2),
        )
    )
    prose_loss, noise_loss, long_text_loss = (
        -scores[text].log10_probability / scores[text].n_terms
        for _, text in [*unseen, long_row]
    )
    assert 2 * prose_loss < noise_loss and long_text_loss == pytest.approx(
        prose_loss, rel=0.05
    )


@pytest.mark.parametrize("frequent_terms", [0, 20, 10**6])
def test_unigram_scores_match_laplace_smoothing_formula(
    spark, training, unseen, frequent_terms
):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    training = [*training, (50, "long" * 30)]
    counts = Counter(token for _, text in training for token in tokenize(text))
    model, total_tokens = train_unigram(create_documents_df(spark, training))
    assert total_tokens == counts.total()
    for text, score in collect_scores(
        spark,
        [*training, *unseen, *EDGE_CASE_ROWS],
        model,
        frequent_terms=frequent_terms,
    ):
        token_counts = [counts[token] for token in tokenize(text)]
        expected = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert tuple(score) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(expected),
        )


def test_empty_models_are_uniform_and_scoring_preserves_other_columns(spark):
    empty_df = create_documents_df(spark, [])
    models = {"score": train_ppm(empty_df, 1), "term": train_unigram(empty_df)[0]}
    assert score_texts(empty_df, models).collect() == []
    scored_df = score_texts(
        add_clashing_columns(create_documents_df(spark, [(1, "ab")])), models
    )
    row = scored_df.first()
    assert (tuple(row.score), tuple(row.term)) == (
        (3, 0, pytest.approx(-3 * math.log10(256))),
        (2, 0, 0.0),
    )
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "Score",
        "term",
    }

"""Tests for document quality rules and host-level filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from hirelens.llm.quality import (
    drop_low_quality_documents,
    evaluate_document_quality,
    shrink_rates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    add_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "b ",
        "A",
        "é",
        "#",
        "<",
        "\n",
        "\n",
        " ",
        "\r",
        "\t",
        "\xa0",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    rows = [*enumerate([*texts, prose(rng, 500_000)]), *EDGE_CASE_ROWS]
    quality_df = evaluate_document_quality(
        create_documents_df(spark, [(*row, "host") for row in rows], SCHEMA)
    )
    actual = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_fails_only_beyond_its_threshold(spark):
    def make_text(num_words, suffix="", prefix="w"):
        return " ".join(f"{prefix}{i}{suffix}" for i in range(num_words)) + " "

    expected = {
        make_text(49): ["short"],
        make_text(50): [],
        make_text(25) * 2 + make_text(50, "x"): [],
        make_text(25) * 2 + make_text(49, "x"): ["repeated_phrases"],
        make_text(60) + "\nagain" * 3: [],
        make_text(60) + "\nagain" * 4: ["repeated_lines"],
        make_text(25, "#") + make_text(75): [],
        make_text(26, "#") + make_text(74): ["symbols"],
        make_text(60, prefix="W") + make_text(40): [],
        make_text(61, prefix="W") + make_text(39): ["capitals"],
    }
    results = sorted(
        evaluate_document_quality(
            create_documents_df(
                spark, [(*row, None) for row in enumerate(expected)], SCHEMA
            )
        ).collect()
    )
    assert [(row.failed_rules, row.kept) for row in results] == [
        (rules, not rules) for rules in expected.values()
    ]


@pytest.fixture(scope="module")
def crawl(spark):
    rng = random.Random(4)
    hosts = {f"site{n}": (18 - n % 4, 2 + n % 4) for n in range(20)}
    hosts |= {"farm": (10, 190), "tiny": (1, 3), None: (1, 40)}
    pages = [
        (prose(rng, num_words), host)
        for host, (num_good, num_bad) in hosts.items()
        for num_words in [60] * num_good + [5] * num_bad
    ]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    return create_documents_df(
        spark,
        [*rows, rows[0], (None, *pages[1]), *((*row, None) for row in EDGE_CASE_ROWS)],
        SCHEMA,
    )


def test_rejects_entire_content_farm_but_not_small_or_unknown_hosts(crawl):
    results = evaluate_document_quality(crawl).collect()
    assert len(results) == crawl.count()
    assert {row.host for row in results if row.host_rejected} == {"farm"}
    assert all(
        row.kept == (not row.failed_rules and row.host != "farm") for row in results
    )
    rates = {row.host: row.host_failure_rate for row in results}
    assert (
        rates["site0"] < rates["tiny"] < 0.6 < 0.9 < rates["farm"] < 0.95
        and rates[None] is None
    )


def test_filter_keeps_exactly_the_accepted_rows_and_preserves_columns(crawl):
    input_df = add_clashing_columns(crawl)
    filtered_df = drop_low_quality_documents(input_df)
    assert filtered_df.columns == input_df.columns
    accepted_df = evaluate_document_quality(input_df).filter("kept")
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in accepted_df.collect()
    )


def test_shrinkage_recovers_beta_prior_from_host_counts(spark):
    rng = np.random.default_rng(5)
    doc_counts = rng.integers(2, 60, 4000)
    hosts = [
        *zip(
            doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 4000)).tolist()
        ),
        (100, 100),
    ]
    rates_df = shrink_rates(
        spark.createDataFrame(hosts, "documents long, bad long"), ["bad"]
    )
    assert rates_df.filter("documents = 100").first().bad_rate == pytest.approx(
        102 / 110, abs=0.01
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    assert (
        evaluate_document_quality(empty_df).collect()
        == drop_low_quality_documents(empty_df).collect()
        == []
    )

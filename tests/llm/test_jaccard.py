"""Tests for prefix signatures and the shingle similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hirelens.llm import jaccard
from hirelens.llm.jaccard import (
    drop_near_duplicates,
    link_counts,
    near_duplicate_groups,
    similar_pairs,
)
from hirelens.llm.prefixes import min_shared_signatures, compute_prefix_signatures
from hirelens.llm.shingles import SHINGLE_BITS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    prose,
    reference_connected_components,
    add_clashing_columns,
    split_words,
)


def reference_shingles(text, width):
    words = split_words(lower_ascii(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"x{rng.randrange(10**6)}"]
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1, 10), Fraction(1)], ids=str
)
def test_sets_at_threshold_share_enough_signatures_for_any_token_classes(threshold):
    rng = np.random.default_rng(17)
    for trial in range(600):
        num_shared = int(rng.choice([1, 2, 3, 4, 5, 8, 13, 33, 50, 97, 400]))
        num_unshared = int(num_shared / threshold) - num_shared
        tokens = rng.integers(0, 1 << SHINGLE_BITS, num_shared + num_unshared)
        classes = rng.choice(3, len(tokens), p=rng.dirichlet([0.4] * 3))
        if trial % 2:
            # Worst case: all unshared tokens sort before the shared ones.
            order = np.lexsort([tokens, classes])
            tokens, classes = tokens[order], classes[order]
        sides = np.append(
            rng.random(num_unshared) < rng.choice([0, 0.3, 0.5]), [2] * num_shared
        )

        set_indices = [np.flatnonzero(sides != side) for side in (0, 1)]
        eligible_signatures = []
        for indices, other_indices in (set_indices, set_indices[::-1]):
            indices = indices[np.argsort(tokens[indices])]
            signatures, max_match_sizes = compute_prefix_signatures(
                tokens[indices], classes[indices], threshold
            )
            eligible_signatures.append(
                set(signatures[max_match_sizes >= len(other_indices)])
            )
        assert len(set.intersection(*eligible_signatures)) >= max(
            min_shared_signatures(len(indices), threshold) for indices in set_indices
        )


def test_single_shared_frequent_token_produces_no_candidate_pair():
    rng = np.random.default_rng(18)
    token_sets = [
        np.sort(np.append(rng.integers(1, 1 << SHINGLE_BITS, 60), 0)) for _ in range(2)
    ]
    for token_class, expected_overlap in [(0, 1), (1, 0), (2, 0)]:
        signatures = [
            set(
                compute_prefix_signatures(
                    tokens, np.full(61, token_class), Fraction(4, 5)
                )[0]
            )
            for tokens in token_sets
        ]
        assert len(signatures[0] & signatures[1]) == expected_overlap


@pytest.fixture(scope="module")
def texts():
    """Edited copies above and below the threshold, a chain of overlapping texts, and texts with shared boilerplate."""
    rng = random.Random(19)
    originals = [
        prose(rng, num_words)
        for num_words in [3, 5, 6, 9, 12, 25, 50, 80, 200, 600] * 2
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 250))
        for text in originals
        for _ in range(5)
    ]
    template = prose(rng, 150)
    boilerplate = prose(rng, 70)
    chain_words = prose(rng, 400).split()
    texts += [apply_random_edits(rng, template, rng.randint(1, 5)) for _ in range(220)]
    texts += [f"{prose(rng, rng.randint(3, 25))} {boilerplate}" for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "A B\tC\nD E F G",
        "É",
        "é",
        "a b",
        "a b c",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "pivots"), [(0.8, 5, True), (0.8, 5, False), (0.6, 3, True)]
)
def test_groups_match_brute_force(spark, monkeypatch, texts, threshold, width, pivots):
    if not pivots:
        # The pivot pass is only an optimization. The remaining pass must find every match without it.
        monkeypatch.setattr(
            jaccard,
            "_pivot_tiles",
            lambda *_: spark.createDataFrame([], "tile long, node long"),
        )
    shingle_sets = [reference_shingles(text, width) for text in texts]
    threshold_pct = round(100 * threshold)
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = reference_connected_components(len(shingle_sets), edges)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, list(enumerate(texts))),
        threshold,
        width,
        cell_bytes=20_000,
    )
    expected = [
        (i, len(shingle_sets[i]), root, i == root) for i, root in enumerate(roots)
    ]
    assert sorted(groups_df.drop("text_digest").collect()) == expected


def test_similar_pairs_match_brute_force_over_distinct_texts(spark, texts):
    distinct_docs = [
        (i, reference_shingles(text, 5))
        for i, text in enumerate(texts)
        if texts.index(text) == i
    ]
    similarities = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(distinct_docs, 2)
    ]
    pairs_df = similar_pairs(
        create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]),
        cell_bytes=20_000,
    )
    assert sorted(pairs_df.collect()) == [
        pair for pair in similarities if pair[2] >= 0.8
    ]


def test_link_counts_match_brute_force_over_all_rows(spark, texts):
    rows = [*enumerate(texts + texts[:40]), *EDGE_CASE_ROWS]
    shingle_sets = [reference_shingles(text or "", 5) for _, text in rows]
    expected_counts = [
        sum(100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    counts_df = link_counts(
        add_clashing_columns(create_documents_df(spark, rows)), cell_bytes=20_000
    ).drop("text_digest")
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, n) for (doc_id, _), n in zip(rows, expected_counts)
    )
    assert link_counts(create_documents_df(spark, [])).collect() == []


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(20)
    long_text = prose(rng, 450_000)
    return [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 100)),
        (3, "A text without an ID"),
    ]


def test_assigns_groups_to_edge_case_rows(spark, odd_rows):
    actual = near_duplicate_groups(
        add_clashing_columns(create_documents_df(spark, odd_rows))
    ).collect()
    singletons = [
        (doc_id, doc_id, True) for doc_id in (9000, 9001, 9002, None, 9004, 9004, -9005)
    ]
    grouped = [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (None, 3, False),
        (9003, 9003, True),
        (9003, 9003, False),
    ]
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in actual
    ) == Counter(singletons + grouped)
    assert {row.n_shingles for row in actual if row.doc_id in (9000, 9001, 9002)} == {0}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*EDGE_CASE_ROWS, (3, "A text without an ID"), (9000, None)]
    input_df = add_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    duplicates = Counter([(None, "a text without an id"), (9003, "the same row twice")])
    assert (
        Counter((row.doc_id, row.text) for row in deduplicated_df.collect())
        == Counter(rows) - duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []

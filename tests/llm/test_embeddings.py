"""Tests for near-duplicate vector detection against a brute-force comparison of all pairs."""

import math
from collections import Counter

import numpy as np

from hirelens.llm.embeddings import find_near_duplicate_vectors, plan_passes
from tests.llm.corpus import (
    create_documents_df,
    reference_connected_components,
    add_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_and_groups_match_brute_force_when_cluster_spans_many_windows(spark):
    rng = np.random.default_rng(11)
    random_vectors = rng.standard_normal((150, 24))
    near_threshold = random_vectors + 0.2 * rng.standard_normal(random_vectors.shape)
    cluster = random_vectors[0] + 0.12 * rng.standard_normal((180, 24))
    chain = np.array(
        [
            [math.cos(0.15 * step), math.sin(0.15 * step), *[0] * 22]
            for step in range(20)
        ]
    )
    vectors = np.vstack(
        [
            random_vectors,
            near_threshold,
            cluster,
            chain,
            cluster[:20],
            3 * random_vectors[:5],
        ]
    ).astype(np.float32)
    labels = np.where(rng.random(len(vectors)) < 0.85, 1, 2)

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), root, i == root) for i, root in enumerate(roots)
    ]
    assert adjacency.sum(axis=1).max() > 100 and (adjacency.sum(axis=1) == 0).sum() > 50

    df = create_documents_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    assert (
        sorted(
            find_near_duplicate_vectors(
                df, window=4, segment=32, miss_rate=1e-6
            ).collect()
        )
        == expected
    )


def test_invalid_vectors_match_nothing_and_duplicates_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (30, [1.0, 0.0], None)
    ] * 2
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    expected_by_input = {
        (2, (1.0, 0.0), 1): (2, 3, 1, False),
        (1, (1e30, -0.0), 1): (1, 3, 1, True),
        (2, (1e-30, 0.0), 1): (2, 3, 1, False),
        (None, (1.0, 0.0), 1): (None, 3, 1, False),
        (3, (1.0, 0.0, 0.0), 1): (3, 0, 3, True),
        (4, (1.0, 0.0), 2): (4, 0, 4, True),
        (None, (-1.0, 0.0), 1): (None, 0, None, True),
    }
    actual = find_near_duplicate_vectors(
        add_clashing_columns(
            create_documents_df(spark, [*rows, *expected_by_input], SCHEMA)
        )
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        [*expected_singletons, *expected_by_input.values()]
    )


def test_plan_bounds_bucket_size_and_miss_rate_at_any_scale():
    for num_vectors in (10, 10**4, 10**9):
        bits, passes = plan_passes(num_vectors, 0.98, 64, 1e-4)
        assert (
            num_vectors / 2**bits <= 32
            and (1 - (1 - math.acos(0.98) / math.pi) ** bits) ** passes <= 1e-4
        )
        assert passes < 50


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_documents_df(spark, [], SCHEMA)).collect()
        == []
    )

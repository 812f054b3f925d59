"""Tests for least-squares sequence packing plans and the assignment of pieces to sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hirelens.errors import InputError
from hirelens.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from hirelens.llm.packing_plan import (
    pack_best_fit_decreasing,
    find_exact_fit_combinations,
    solve_nnls_repeats,
    count_pieces_used,
    plan_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    add_clashing_columns,
)
from tests.llm.test_bpe import generate_random_texts, unpack


def random_histogram(seed, window, scale):
    rng = np.random.default_rng(seed)
    return np.append(0, rng.integers(0, scale, window) * (rng.random(window) < 0.7))


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


@pytest.mark.parametrize("scale", [1, 3, 500, 10**11])
@pytest.mark.parametrize("window", [1, 2, 17, 128])
def test_plan_assigns_each_piece_once_without_exceeding_window(window, scale):
    histogram = random_histogram(window, window, scale)
    assigned_counts = np.zeros_like(histogram)
    for length_counts, repeats in plan_sequences(histogram):
        assert (
            repeats > 0
            and 0 < sum(length * count for length, count in length_counts) <= window
        )
        for length, count in length_counts:
            assigned_counts[length] += count * repeats
    assert assigned_counts.tolist() == histogram.tolist()


@pytest.mark.parametrize("seed", range(5))
def test_nnls_repeats_satisfy_optimality_conditions(seed):
    histogram = random_histogram(seed, 90, 1000)
    combinations = find_exact_fit_combinations(histogram)
    repeats = solve_nnls_repeats(combinations, histogram, tolerance=1e-7)
    negative_gradient = (histogram - count_pieces_used(combinations, repeats, 90))[
        combinations
    ].sum(axis=1)
    assert (combinations.sum(axis=1) == 90).all() and repeats.min() >= 0
    assert (
        negative_gradient.max() < 1e-6
        and np.abs(negative_gradient[repeats > 0]).max() < 1e-6
    )


def test_least_squares_finds_optimal_packing_missed_by_best_fit_decreasing():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert (
        count_sequences(plan_sequences(histogram)),
        count_sequences(pack_best_fit_decreasing(histogram)),
    ) == (600, 700)


def test_every_token_is_packed_exactly_once(spark, tokenizer):
    rng = random.Random(10)
    texts = (
        [prose(rng, rng.randint(0, 60)) for _ in range(300)]
        + generate_random_texts(600)
        + ["many copies"] * 400
    )
    rows = [*enumerate([*texts, prose(rng, 20_000), " the" * 63]), *EDGE_CASE_ROWS]
    packed_df = pack_pieces(
        tokenize_and_split(
            add_clashing_columns(create_documents_df(spark, rows)), window=64
        ),
        window=64,
    )
    pieces = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert (
        Counter((p.doc_id, p.start, p.doc_tokens, *unpack(p.ids)) for p in pieces)
        == expected
    )

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(unpack(piece.ids)),
        )
        sequences[piece.sequence_id] += unpack(piece.ids)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )
    assert sum(map(len, sequences.values())) > 0.99 * 64 * len(sequences)

    assembled = {
        row.sequence_id: unpack(row.ids)
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    assert assembled == {
        sequence_id: ids + [7] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_pieces(tokenize_and_split(create_documents_df(spark, []))).collect() == []
    )


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(InputError, match="from 1 to 8 tokens"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            window=8,
        )

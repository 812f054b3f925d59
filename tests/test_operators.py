"""Tests for the operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from hirelens import runtime
from hirelens.files import Location
from hirelens.operators import markov
from hirelens.operators.graphs import connected_components, find_roots
from hirelens.operators.intervals import DAYS, Calendar, summarize_open_intervals
from hirelens.operators.joins import sum_over_join, prefilter_by_keys
from hirelens.operators.markov import absorption_probabilities
from hirelens.operators.quantiles import exact_quantiles, build_histogram
from hirelens.operators.ranking import with_row_number, with_pareto_rank
from hirelens.operators.similarity import find_similar_text_edges
from hirelens.operators.skew import repeat_rows, salted_join
from tests.comparison import rows_of


@pytest.fixture
def scattered(spark):
    """Return a session with AQE partition coalescing disabled, so small data spans many partitions like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_clusters(edges):
    clusters = {}
    for edge in edges:
        merged = frozenset().union(*(clusters.get(node, {node}) for node in edge))
        clusters.update(dict.fromkeys(merged, merged))
    return {cluster for cluster in clusters.values() if len(cluster) > 1}


def test_open_interval_summary_matches_daily_brute_force(spark):
    rng = random.Random(2)
    first_day = date(2024, 2, 10)
    days = [first_day + timedelta(days=offset) for offset in range(40)]
    rows = [
        (rng.choice(["a", "b", None]), *rng.choices([*days, None, None], k=2))
        for _ in range(80)
    ]
    rows += [("never open", days[-1], days[0])]
    df = spark.createDataFrame(rows, "group string, start date, end date")
    calendar = Calendar.spanning(df, "start", "end", grain=DAYS)
    actual = summarize_open_intervals(
        df, "start", "end", calendar, ["group"], older_than={"old": 5}, dense=True
    ).collect()

    assert len(actual) == 4 * len(days)
    for row in actual:
        as_of = row.snapshot_date
        valid = [
            (s, e)
            for group, s, e in rows
            if group == row.group and s and s <= (e or date.max)
        ]
        ages = [
            (as_of - start).days
            for start, end in valid
            if start <= as_of < (end or date.max)
        ]
        assert (row.opened, row.closed) == (
            sum(s == as_of for s, _ in valid),
            sum(e == as_of for _, e in valid),
        )
        assert (row.open_count, row.old) == (len(ages), sum(age > 5 for age in ages))
        assert row.max_age_days == max(ages, default=None)
        assert row.avg_age_days == (sum(ages) / len(ages) if ages else None)


def test_sum_over_join_avoids_many_to_many_row_explosion(spark):
    facts = spark.range(1_000_000).select(
        lit("hot").alias("key"), lit(1).alias("pairs")
    )
    tags = spark.range(1_000_000).select(
        lit("hot").alias("key"), (col("id") % 2).alias("tag")
    )
    assert rows_of(sum_over_join(facts, tags, "key")) == [
        (0, 5 * 10**11),
        (1, 5 * 10**11),
    ]


def test_rows_are_numbered_in_code_point_order_across_partitions(scattered):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aZ \téＡ\U0001f600", k=4)) for _ in range(500)]
    numbered_df = with_row_number(
        scattered.createDataFrame([(text,) for text in texts], "text string"),
        ["text"],
        "number",
    )
    assert rows_of(numbered_df) == list(enumerate(sorted(texts), 1))


def test_pareto_rank_matches_full_sort(scattered):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), f"{i:03d}", rng.randint(1, 4)) for i in range(300)]
    ranked_df = with_pareto_rank(
        scattered.createDataFrame(rows, "group string, id string, load long"),
        ["group"],
        "load",
        "id",
    )
    expected = []
    for group in "ab":
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1])
        )
        loads = [load for _, _, load in group_rows]
        expected += [
            (*row, rank, row[2] / sum(loads), sum(loads[:rank]) / sum(loads))
            for rank, row in enumerate(group_rows, 1)
        ]
    assert rows_of(ranked_df) == sorted(expected)


def test_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randint(-5, 20) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 200)
    }
    df = spark.createDataFrame(
        [(size, v) for size, values in groups.items() for v in values],
        "size int, v int",
    )
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    for size, *actual in exact_quantiles(
        build_histogram(df, ["size"], "v"), ["size"], "v", quantiles
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups[size], list(quantiles.values()))
        )


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_salted_join_matches_unsalted_join(scattered, how):
    rng = random.Random(12)

    def build_skewed_df(name):
        rows = [
            (rng.choice(["hot"] * 5 + [None, name, str(n % 7)]), rng.randrange(60))
            for n in range(90)
        ]
        return scattered.createDataFrame(rows, f"key string, {name} int")

    left = build_skewed_df("a")
    right = build_skewed_df("b")
    condition = expr("a - b BETWEEN 0 AND 1")
    expected_df = left.join(
        right.toDF("other", "b"), expr("key = other") & condition, how
    ).drop("other")
    assert (
        rows_of(salted_join(left, right, ["key"], condition, how, rows_per_part=7))
        == rows_of(expected_df)
        != []
    )


def test_repeat_rows_is_exact_at_chunk_boundaries(spark):
    counts = {"a": 1, None: 4, "c": 5, "d": 6, "e": 10}
    repeated_df = repeat_rows(
        spark.createDataFrame(counts.items(), "key string, copies long"),
        "copies",
        rows_per_part=5,
    )
    assert Counter(key for (key,) in repeated_df.collect()) == counts


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(100_000), spark.range(0, 100_000, 100), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 100_000, 100)) and len(retained_ids) < 1100


def test_find_roots_resolves_deep_and_branching_chains(spark):
    rng = random.Random(6)
    parents = {node: node - 1 for node in range(1, 100)} | {
        n: rng.randrange(200, n) for n in range(205, 300)
    }
    edges_df = spark.createDataFrame(
        [(n, p, n - p) for n, p in parents.items()], "node int, parent int, length int"
    )
    expected = []
    for node, parent in parents.items():
        root, depth = parent, 1
        while root in parents:
            root, depth = parents[root], depth + 1
        expected.append((node, parent, root, depth, node - root))
    assert rows_of(find_roots(edges_df)) == expected


def test_connected_components_of_shuffled_path_and_random_edges(spark):
    rng = random.Random(7)
    path = rng.sample(range(40), 40)
    edges = list(zip(path, path[1:])) + [
        tuple(rng.choices(range(100, 160), k=2)) for _ in range(30)
    ]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(cluster))
        for cluster in reference_clusters(edges)
        for node in cluster - {min(cluster)}
    ]
    assert rows_of(components) == sorted(expected)


@pytest.mark.parametrize("cheap_characters", [10**9, 0], ids=["listed", "pruned"])
@pytest.mark.parametrize(
    "lengths", [(1, 2, 5, 6, 7, 9), (5, 29, 30, 31, 64, 135)], ids=["short", "long"]
)
def test_similar_text_clusters_match_pairwise_edit_distance(
    spark, lengths, cheap_characters
):
    rng, alphabet = random.Random(8), "abé\U0001f600"

    def apply_random_edits(text):
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
            )
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths * 3]
    texts = sorted(
        {apply_random_edits(text) for text in originals for _ in range(4)}
        | set(originals)
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= 2
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    edges = rows_of(find_similar_text_edges(df, cheap_characters).distinct())
    assert {tuple(sorted(edge)) for edge in edges if edge[0] != edge[1]} <= set(
        similar_pairs
    )
    assert reference_clusters(edges) == reference_clusters(similar_pairs)


def test_absorption_handles_self_loops_sinks_and_closed_cycles(spark):
    transitions = {
        "a": {"a": 50, "b": 1, "won": 5, "dead end": 4},
        "b": {"a": 1, "lost": 19, "circle 1": 20},
        "circle 1": {"circle 2": 1},
        "circle 2": {"circle 1": 1},
        "stuck": {"stuck": 3},
    }
    rows = [
        (state, target, count)
        for state, targets in transitions.items()
        for target, count in targets.items()
    ]
    df = spark.createDataFrame(rows, "state string, target string, count long")
    actual = absorption_probabilities(df, ("won", "lost")).collect()

    states = [*transitions, "won", "lost", "dead end"]
    counts = np.array(
        [
            [transitions.get(state, {state: 1}).get(target, 0) for target in states]
            for state in states
        ]
    )
    limiting_matrix = np.linalg.matrix_power(
        counts / counts.sum(axis=1, keepdims=True), 2000
    )
    assert {state: count for state, count, _ in actual} == {
        s: sum(t.values()) for s, t in transitions.items()
    }
    for state, _, probabilities in actual:
        assert probabilities == pytest.approx(
            limiting_matrix[states.index(state), -3:-1], abs=1e-11
        )


def get_probabilities_and_pass_count(spark, monkeypatch, transitions):
    monkeypatch.setattr(markov, "_bypass", Mock(wraps=markov._bypass))
    df = absorption_probabilities(
        spark.createDataFrame(transitions, "state string, target string, count long"),
        ["won"],
    )
    return {
        state: probabilities[0] for state, _, probabilities in df.collect()
    }, markov._bypass.call_count


def test_cycle_with_low_exit_probability_is_solved_within_two_passes(
    spark, monkeypatch
):
    transitions = [("a", "b", 999), ("b", "a", 1000), ("a", "won", 1)]
    probabilities, pass_count = get_probabilities_and_pass_count(
        spark, monkeypatch, transitions
    )
    assert probabilities == {"a": 1.0, "b": 1.0} and pass_count <= 2


def test_large_gamblers_ruin_chain_is_solved_in_few_passes(spark, monkeypatch):
    states = ["lost", *map(str, range(1, 2000)), "won"]
    transitions = [
        (states[i], states[i + step], 1) for i in range(1, 2000) for step in (-1, 1)
    ]
    probabilities, pass_count = get_probabilities_and_pass_count(
        spark, monkeypatch, transitions
    )
    assert probabilities == pytest.approx(
        {str(i): i / 2000 for i in range(1, 2000)}, rel=1e-12
    )
    assert pass_count < 30


def test_iterative_operator_removes_intermediate_results_from_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        runtime, "shared_folder", lambda session: Location(session, str(tmp_path))
    )
    components = connected_components(
        spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    )
    assert len(list(tmp_path.iterdir())) == 1
    assert rows_of(components) == [(node, 0) for node in range(1, 21)]

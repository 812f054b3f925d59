"""Tests for sharding documents with a histogram sort."""

import random
from collections import Counter, defaultdict

import pytest

from hirelens.errors import InputError
from hirelens.llm.sharding import assign_shards, find_range_bounds, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    get_preserved_columns,
    add_clashing_columns,
)

TOLERANCE = 0.001


def get_size_in_bytes(text):
    return len((text or "").encode()) + 1


def assert_balanced(sharded_df, rows, num_shards):
    actual_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual_rows) == Counter(rows)
    target_size = sum(get_size_in_bytes(text) for _, text in rows) / num_shards
    max_doc_size = max(get_size_in_bytes(text) for _, text in rows)
    for shard in range(num_shards):
        shard_rows = [row for row in actual_rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(get_size_in_bytes(row.text) for row in shard_rows) - target_size
        ) <= max(max_doc_size, 2 * TOLERANCE * target_size)
    return actual_rows


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (doc_id, prose(rng, rng.randint(0, 30))) for doc_id in range(1500)
    ] + EDGE_CASE_ROWS


def test_multi_range_shards_are_balanced_with_contiguous_slots_after_one_shuffle(
    spark, rows, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    sharded_df = assign_shards(create_documents_df(session, rows), 5, TOLERANCE)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sharded_df.rdd.getNumPartitions() > 10
    assert_balanced(sharded_df, rows, 5)


@pytest.mark.parametrize(
    "ids",
    [range(2000, 3000), [7] * 1000, [None] * 1000],
    ids=["copies", "repeats", "null ids"],
)
def test_skewed_duplicates_are_spread_across_shards(spark, rows, ids):
    rows = rows + [(doc_id, "one text, over and over " * 3) for doc_id in ids]
    assert_balanced(
        assign_shards(create_documents_df(spark, rows), 16, TOLERANCE), rows, 16
    )


def test_duplicate_texts_are_colocated_when_tolerance_allows(spark, rows):
    duplicated_rows = [
        (3 * doc_id + copy_index, f"{doc_id} {text}")
        for doc_id, text in rows[:1500]
        for copy_index in range(3)
    ]
    shards_by_text = defaultdict(set)
    for row in assign_shards(
        create_documents_df(spark, duplicated_rows), 4, tolerance=0.02
    ).collect():
        shards_by_text[row.text].add(row.shard)
    assert {len(shard_ids) for shard_ids in shards_by_text.values()} == {1}


def test_document_larger_than_shard_is_not_split(spark):
    rows = [(1, "é" * 2_000_000), *EDGE_CASE_ROWS]
    assert_balanced(assign_shards(create_documents_df(spark, rows), 4), rows, 4)


def test_result_is_independent_of_partitioning_and_conflicting_columns(spark, rows):
    expected_df = assign_shards(create_documents_df(spark, rows[:1500]), 3)
    actual_df = assign_shards(
        add_clashing_columns(create_documents_df(spark, rows[:1500]).repartition(7)), 3
    )
    assert sorted(actual_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    assert get_preserved_columns(actual_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "shard",
        "SLOT",
    }


def test_range_bounds_have_exact_row_counts_for_clustered_keys(spark):
    keys = [base + offset for base in (0, 1 << 30, 1 << 61) for offset in range(400)]
    bounds = find_range_bounds(
        spark.createDataFrame([(key, 5) for key in keys], "key long, size long"), 8, 0.0
    )
    assert bounds.rows_below.tolist() == list(range(0, 1200, 150))
    assert bounds.rows_below.tolist() == [
        sum(key < lower_bound for key in keys) for lower_bound in bounds.keys
    ]


def test_output_is_partitioned_by_shard(spark, rows, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, rows), 2, TOLERANCE),
        str(tmp_path / "out"),
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert_balanced(spark.read.parquet(str(tmp_path / "out")), rows, 2)


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(create_documents_df(spark, []), 4).collect() == []
    with pytest.raises(InputError):
        assign_shards(create_documents_df(spark, []), 0)

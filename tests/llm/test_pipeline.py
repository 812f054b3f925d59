"""End-to-end tests for the corpus pipeline. The insults and the email address are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from hirelens.runtime import run_concurrently
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    get_preserved_columns,
    add_clashing_columns,
)
from tests.llm.test_bpe import unpack
from tests.llm.test_toxicity import LABELS_SCHEMA, insulting

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_input_df(spark, rows):
    full_rows = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return add_clashing_columns(create_documents_df(spark, full_rows, SCHEMA))


@pytest.fixture(scope="module")
def corpus():
    """Input rows grouped by their expected pipeline outcome."""
    rng = random.Random(21)
    clean_rows = [(doc_id, prose(rng, rng.randint(60, 200))) for doc_id in range(200)]
    toxic_rows = [(doc_id, insulting(rng, 150)) for doc_id in range(200, 240)]
    # This row's near duplicate has a smaller id, but the toxicity filter removes it before deduplication.
    non_toxic_variant = (400, prose(rng, 300))
    return {
        "kept": [
            *clean_rows,
            non_toxic_variant,
            (None, prose(rng, 60)),
            (401, prose(rng, 30_000)),
        ],
        "toxic": [*toxic_rows, (300, f"{non_toxic_variant[1]} zorp quux zorp")],
        "poor": [*EDGE_CASE_ROWS, (500, "again and " * 100)],
        "copied": [
            clean_rows[0],
            (600, clean_rows[1][1]),
            (601, f"{clean_rows[2][1]} more"),
        ],
        "personal": [(700, f"{prose(rng, 60)} someone@example.org")],
    }


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    create_input_df(
        spark, [row for rows in corpus.values() for row in rows]
    ).write.parquet(str(path / "documents.parquet"))
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(230)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_drops_or_redacts_only_expected_rows(
    spark, corpus, folder, tokenizer, tmp_path
):
    pieces = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()

    def read_stage_output(stage):
        df = spark.read.parquet(str(tmp_path / stage))
        assert df.dtypes == create_input_df(spark, []).dtypes and get_preserved_columns(
            df
        ) == set(CONFLICTING_COLUMN_NAMES)
        assert df.filter("n_chars != length(text)").isEmpty()
        return Counter((row.doc_id, row.text) for row in df.collect())

    unique_rows = Counter(corpus["kept"] + corpus["personal"])
    assert read_stage_output("toxicity") == unique_rows + Counter(
        corpus["copied"] + corpus["poor"]
    )
    assert read_stage_output("quality_rules") == unique_rows + Counter(corpus["copied"])
    assert read_stage_output("near_duplicates") == unique_rows
    redacted_rows = [
        (doc_id, text.replace("someone@example.org", "[EMAIL]"))
        for doc_id, text in unique_rows
    ]
    assert read_stage_output("personal_data") == Counter(redacted_rows)
    for doc_id, text in redacted_rows:
        doc_pieces = sorted(
            (piece.start, unpack(piece.ids))
            for piece in pieces
            if piece.doc_id == doc_id
        )
        assert [token for _, ids in doc_pieces for token in ids] == [
            *tokenizer.encode(text).ids,
            0,
        ]


@pytest.mark.parametrize(
    ("rows", "counts"),
    [(EDGE_CASE_ROWS, [10, 0, 9, 10, 10]), ([], [0] * 5)],
    ids=["odd", "empty"],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, folder, rows, counts):
    stages = dict(corpus_pipeline.STAGES).values()
    input_df = create_input_df(spark, rows)
    assert (
        run_concurrently(
            spark, lambda stage: len(stage(spark, input_df, folder).collect()), stages
        )
        == counts
    )

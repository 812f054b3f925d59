"""Test each operator with production settings on the sample corpus, including the digests its query reports."""

import math
import struct
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from hirelens.definitions import get_sql_definition
from hirelens.llm import queries
from hirelens.runtime import run_concurrently
from tests.comparison import assert_same_table, connect
from tests.llm.corpus import lower_ascii, split_words
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import reference_metrics

SAMPLE_QUERIES = (
    "shingle_duplicates",
    "language_model_scores",
    "document_shards",
    "personal_data_spans",
    "host_quality_verdicts",
    "packed_sequences",
    "embedding_duplicates",
    "token_round_trip",
    "url_verdicts",
)


@pytest.fixture(scope="module")
def answers(spark, sample_dir):
    tables = run_concurrently(
        spark,
        lambda name: getattr(queries, name)(spark, sample_dir).toArrow(),
        SAMPLE_QUERIES,
    )
    return dict(zip(SAMPLE_QUERIES, tables))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def pair_rows_with_texts(table, texts):
    rows = table.to_pylist()
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    return [(row, texts[row["doc_id"]]) for row in rows]


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", ["shingle_duplicates", "url_verdicts"])
def test_query_matches_sql_definition(answers, sample_dir, name):
    assert_same_table(
        answers[name],
        connect(sample_dir).sql(get_sql_definition(name)).to_arrow_table(),
    )


def test_shards_report_sizes_and_checksums(answers, texts):
    for row, text in pair_rows_with_texts(answers["document_shards"], texts):
        assert (row["size"], row["text_crc32"]) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )
    assert set(answers["document_shards"]["shard"].to_pylist()) == set(range(16))


def test_pii_spans_and_counts_match_reference(answers, texts):
    for row, text in pair_rows_with_texts(answers["personal_data_spans"], texts):
        expected = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        assert (
            row["spans"].startswith(expected)
            and row["base_sha256"] == sha256(expected.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == expected.count(kind) for kind in queries.BASIC_PII_KINDS
        )


def test_documents_failing_basic_quality_rules_are_rejected(answers, texts):
    for row, text in pair_rows_with_texts(answers["host_quality_verdicts"], texts):
        word_count, *_, repeat_count = metrics = reference_metrics(text)
        assert tuple(row.values())[1:7] == (
            *metrics,
            word_count < 50 or 2 * repeat_count > word_count,
        )
        assert not (row["base_failed"] and row["kept"])


def test_held_out_documents_are_scored_but_excluded_from_training(answers, texts):
    tokens = {
        doc_id: [*split_words(lower_ascii(text)), None]
        for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = train_counts.total()
    for row, _ in pair_rows_with_texts(answers["language_model_scores"], texts):
        frequencies = [train_counts[token] for token in tokens[row["doc_id"]]]
        num_in_vocab, denominator = (
            sum(map(bool, frequencies)),
            total + len(train_counts) + 1,
        )
        baseline = pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in frequencies)
        )
        assert tuple(row.values())[1:6] == (
            row["doc_id"] in held_out_ids,
            len(frequencies),
            num_in_vocab,
            total,
            baseline,
        )
        assert -math.inf < row["score"] < 0


def test_packed_sequences_cover_all_tokens_with_little_padding(
    answers, texts, tokenizer
):
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in texts.items()
    }
    chunks = answers["packed_sequences"].to_pylist()
    for chunk in chunks:
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(token_ids)
        assert chunk["ids_crc32"] == zlib.crc32(
            pack_token_ids(token_ids[chunk["start"] :][: chunk["length"]])
        )
    capacity = 1024 * len({chunk["sequence_id"] for chunk in chunks})
    assert (
        sum(chunk["length"] for chunk in chunks)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.95 * capacity
    )


def test_round_trip_reports_token_id_and_text_digests(answers, texts, tokenizer):
    for row, text in pair_rows_with_texts(answers["token_round_trip"], texts):
        ids = tokenizer.encode(text).ids
        assert tuple(row.values())[1:] == (
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )


def test_every_embedding_is_assigned_to_a_group(answers, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet")
    assert sorted(answers["embedding_duplicates"]["vec_id"].to_pylist()) == sorted(
        embeddings["vec_id"].to_pylist()
    )


def test_detects_toxicity_in_held_out_documents(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, source_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, source_dir, "labels"), "doc_id"
    )
    confusion = Counter(map(tuple, labelled_df.select("toxic", "predicted").collect()))
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )

"""Tests for byte-pair encoding, using the tokenizers library and round trips. The garbled texts are synthetic."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest

from hirelens.errors import InputError
from hirelens.llm import bpe, chunks
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    get_preserved_columns,
    add_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"aZ9.,!'|<>_ \t\n\r\x0b\x0c\x1c\0éàÅß中²\u0301\u200b\u180e\ufeff\U0001f600\ua7cb\ua7ce\U000e0080",
    *chunks.UNICODE_SPACES,
    *[" ", "  ", " the", "'s", "'ll", "'T", "ing", "2024", "<|endoftext|>", "<|endof"]
    * 3,
]


def generate_random_texts(count):
    rng = random.Random(8)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)
    ]


def unpack(packed):
    return np.frombuffer(packed, chunks.ID_TYPE).tolist()


@pytest.fixture(scope="module")
def codec(tokenizer):
    return bpe.BytePairCodec(json.loads(tokenizer.to_str()))


def test_edge_case_texts_match_reference_ids_and_round_trip(codec, tokenizer):
    texts = generate_random_texts(20_000)
    packed = codec.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert list(map(unpack, packed.to_pylist())) == expected
    assert codec.decode(packed).to_pylist() == texts


@pytest.mark.parametrize("slots", [1, 100, chunks.REMEMBERED_CHUNKS])
def test_cached_ids_are_correct_despite_slot_collisions(tokenizer, monkeypatch, slots):
    monkeypatch.setattr(chunks, "REMEMBERED_CHUNKS", slots)
    codec = bpe.BytePairCodec(json.loads(tokenizer.to_str()))
    texts = generate_random_texts(3000) + [
        letter * length for letter in "a\0" for length in range(2 * chunks.CHUNK_WIDTH)
    ]
    for batch in (texts[::2], texts, texts[::-1], [""]):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert list(map(unpack, codec.encode(pa.array(batch)).to_pylist())) == expected


def test_caches_only_short_chunks():
    encode_calls = []
    encoder = chunks.ChunkEncoder(
        lambda chunk: encode_calls.append(chunk) or bytes(4), []
    )
    long_chunk = " " + "y" * chunks.CHUNK_WIDTH
    for _ in range(2):
        assert encoder.encode(pa.array([f" x x{long_chunk}"])).to_pylist() == [
            bytes(12)
        ]
    assert encode_calls == [" x", long_chunk, long_chunk]


@pytest.mark.parametrize(
    "word", ["a" * 7, "=" * 1001, "ab" * 50_000, " " * 300], ids=len
)
def test_equal_ranks_merge_left_to_right_at_any_word_length(codec, tokenizer, word):
    assert codec.merge(word.encode()) == tokenizer.encode(word).ids


def test_every_row_round_trips(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, (1, prose(random.Random(9), 500_000))]
    encoded_df = bpe.round_trip(add_clashing_columns(create_documents_df(spark, rows)))
    assert get_preserved_columns(encoded_df) == set(CONFLICTING_COLUMN_NAMES) - {"ids"}
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert [
        (row.doc_id, unpack(row.ids), row.decoded) for row in encoded_df.collect()
    ] == expected
    decoded_df = bpe.decode(bpe.encode(create_documents_df(spark, EDGE_CASE_ROWS)))
    assert [row.decoded for row in decoded_df.collect()] == [
        text or "" for _, text in EDGE_CASE_ROWS
    ]
    assert bpe.round_trip(create_documents_df(spark, [])).collect() == []


def test_decoding_invalid_ids_matches_reference(spark, tokenizer):
    invalid_ids = [tokenizer.encode("a\U0001f600").ids[:-1], [64, 10**6, 65], []]
    packed = [np.array(ids, chunks.ID_TYPE).tobytes() for ids in invalid_ids]
    df = spark.createDataFrame(zip([*packed, None]), "ids binary")
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in invalid_ids]
    assert [row.decoded for row in bpe.decode(df).collect()] == [*expected, ""]


def test_rejects_unsupported_tokenizer(spark, tokenizer, tmp_path):
    path = tmp_path / "lowercasing.json"
    path.write_text(
        json.dumps(
            json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(InputError, match="byte-level"):
        bpe.encode(create_documents_df(spark, []), str(path))

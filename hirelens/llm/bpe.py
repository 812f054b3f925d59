"""Shuffle-free text encoding and decoding with a pretrained byte-level BPE vocabulary.

A word's symbols form a doubly linked list, and a priority queue orders candidate merges by rank,
then position. Entries invalidated by a merge stay in the queue and are skipped when popped (lazy
deletion), so encoding a word of n bytes takes O(n log n) time.
"""

import json
import struct
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from hirelens.errors import InputError
from hirelens.llm.chunks import ID_TYPE, ChunkEncoder, broadcast_tokenizer
from hirelens.llm.frames import text_or_empty, with_struct_fields
from hirelens.llm.tasks import map_texts
from hirelens.llm.terms import from_byte_buffer, to_byte_buffer, to_struct_array

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_SYMBOL = -1


def bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable Latin-1 to itself, the rest sequentially from U+0100."""
    fallbacks = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(fallbacks)
        for byte in range(256)
    ]


def pre_tokenize(text: str) -> list[str]:
    """Split text into words. BPE merges never cross word boundaries.

    Whether a recently added character is a letter depends on the regex engine's Unicode version. Text
    with such characters falls back to the reference `tokenizers` implementation to keep ids consistent.
    """
    if (
        text.isascii()
        or text.isprintable()
        or "Cn" not in map(unicodedata.category, text)
    ):
        return WORD_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def validate_byte_level_tokenizer(config: dict) -> None:
    """Raise `InputError` unless the tokenizer only splits on `WORD_PATTERN` and applies byte-level merges."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise InputError("only plain byte-level BPE tokenizers are supported")


class BytePairCodec:
    """A BPE encoder and decoder built from a tokenizer file's vocabulary and merges."""

    def __init__(self, config: dict) -> None:
        vocabulary = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._byte_ids = [vocabulary[character] for character in bytes_to_unicode()]

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._chunks = ChunkEncoder(self._encode_chunk, self._special)

        to_latin1 = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        id_to_bytes = {id_: text.encode() for text, id_ in self._special.items()}
        for token, id_ in vocabulary.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = token.translate(to_latin1).encode("latin-1")
        # The extra entry after the last id is an empty sentinel for out-of-vocabulary ids.
        self._strings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._chunks.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        data, offsets = to_byte_buffer(packed_ids)
        decoded, ends = to_byte_buffer(
            self._strings.take(np.minimum(data.view(ID_TYPE), len(self._strings) - 1))
        )
        texts = from_byte_buffer(decoded, ends[offsets // ID_TYPE.itemsize])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word in pre_tokenize(part):
                    ids += self.merge(word.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def merge(self, word: bytes) -> list[int]:
        """Return a word's token ids by repeatedly applying the lowest-ranked merge, leftmost first."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        byte_ids = self._byte_ids
        # The trailing sentinel terminates both ends of the list, since index -1 also points to it.
        symbols = [byte_ids[byte] for byte in word] + [_NO_SYMBOL]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        queue = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            symbol = symbols[pos] = merged_ids[rank]
            symbols[second_pos] = _NO_SYMBOL
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], symbol))) is not None:
                heappush(queue, (rank, left))
            if (rank := get_rank((symbol, symbols[right]))) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


@lru_cache(maxsize=1)
def _get_codec(source: str) -> BytePairCodec:
    """Return one shared codec per worker, so its chunk cache is reused across tasks."""
    return BytePairCodec(json.loads(source))


def validate_and_broadcast_tokenizer(df: DataFrame, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file using the session of `df`, raising `InputError` if it is unsupported."""
    source = broadcast_tokenizer(df.sparkSession, path)
    validate_byte_level_tokenizer(json.loads(source.value))
    return source


def encode(
    documents: DataFrame, tokenizer: str | None = None, text: str = "text"
) -> DataFrame:
    """Add an `ids` column with the packed token ids of the full text, empty for null or empty text.

    Special tokens are never inserted, but any that appear in the text are encoded with their own ids.
    """
    source = validate_and_broadcast_tokenizer(documents, tokenizer)
    ids = map_texts(
        lambda texts: _get_codec(source.value).encode(texts),
        "binary",
        text_or_empty(text),
    )
    return documents.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer: str | None = None, ids: str = "ids") -> DataFrame:
    """Add a `decoded` column with the text for each row's packed token ids, empty if they are null.

    Unknown ids are skipped. Invalid UTF-8, such as a truncated character, is replaced with U+FFFD.
    """
    source = validate_and_broadcast_tokenizer(df, tokenizer)
    decoded = map_texts(
        lambda packed: _get_codec(source.value).decode(packed),
        "string",
        coalesce(ids, lit(b"")),
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    documents: DataFrame, tokenizer: str | None = None, text: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker instead of two."""
    source = validate_and_broadcast_tokenizer(documents, tokenizer)

    def encode_decode(texts: pa.Array) -> pa.StructArray:
        codec = _get_codec(source.value)
        ids = codec.encode(texts)
        return to_struct_array(ids=ids, decoded=codec.decode(ids))

    return with_struct_fields(
        documents,
        map_texts(encode_decode, "ids binary, decoded string", text_or_empty(text)),
    )

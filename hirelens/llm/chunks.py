"""Batch byte-level BPE encoding that applies merges only once per distinct word.

Texts are split into chunks at guaranteed pre-tokenizer boundaries, which follow nearly every word.
Distinct chunks are encoded or read from a cache, and their ids are reassembled in the original order.
Ids are packed as little-endian unsigned 32-bit integers, which `numpy.frombuffer` reads directly.
"""

import os
import string
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from hirelens.errors import InputError
from hirelens.llm.terms import from_byte_buffer, to_byte_buffer, lengths_to_offsets

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker cache capacity (28 MB). To be cached, a chunk and its packed ids must be shorter than these widths.
REMEMBERED_CHUNKS = 1 << 19
CHUNK_WIDTH = 24
IDS_WIDTH = 7 * ID_TYPE.itemsize + 1

# Non-ASCII Unicode whitespace characters.
UNICODE_SPACES = (
    "\x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the default one"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


class _ChunkCache:
    """A fixed-size, direct-mapped cache of token ids for recently seen short chunks.

    Each chunk hashes to one slot and evicts any existing entry. The slot stores the full chunk as
    its key, so a collision causes a cache miss but never returns incorrect ids.
    """

    def __init__(self, encode_chunk: Callable[[str], bytes]) -> None:
        self._encode_chunk = encode_chunk
        self._chunks = np.zeros((REMEMBERED_CHUNKS, CHUNK_WIDTH), np.uint8).view(
            np.uint64
        )
        self._ids = np.zeros((REMEMBERED_CHUNKS, IDS_WIDTH), np.uint8)

    def ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk, encoding and caching on a miss."""
        keys = _pad_values(chunks, CHUNK_WIDTH).view(np.uint64)
        slots = self._slots_of(keys)
        key_fits = keys.any(axis=1)
        is_miss = ~(key_fits & (self._chunks[slots] == keys).all(axis=1))
        cached_ids = _unpad_values(self._ids[slots])
        uncached = chunks.filter(is_miss).to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._encode_chunk(chunk.decode(errors="replace")) for chunk in uncached],
            pa.binary(),
        )

        ids = _pad_values(encoded, IDS_WIDTH)
        cacheable = np.flatnonzero(key_fits[is_miss] & ids.any(axis=1))
        write_slots, first = np.unique(slots[is_miss][cacheable], return_index=True)
        self._chunks[write_slots], self._ids[write_slots] = (
            keys[is_miss][cacheable[first]],
            ids[cacheable[first]],
        )
        return pc.replace_with_mask(cached_ids, is_miss, encoded)

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for part in keys.T:
            hashes += part
            hashes ^= hashes >> 29
            hashes *= 0x9E3779B97F4A7C15
        return (hashes >> 32) % len(self._ids)


def _pad_values(values: pa.Array, width: int) -> np.ndarray:
    """Pad each value to a `width`-byte row with its length in the last byte. Oversized values become all zeros."""
    data, offsets = to_byte_buffer(values)
    lengths = np.diff(offsets)
    fits = lengths < width
    rows = np.zeros((len(values), width), np.uint8)
    rows[:, -1] = lengths * fits
    rows[np.arange(width) < rows[:, -1:]] = data[np.repeat(fits, lengths)]
    return rows


def _unpad_values(rows: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        rows[np.arange(rows.shape[1]) < rows[:, -1:]], lengths_to_offsets(rows[:, -1])
    )


class ChunkEncoder:
    """Encodes full texts using `encode_chunk`, which returns the packed token ids of a single chunk."""

    def __init__(
        self, encode_chunk: Callable[[str], bytes], special_tokens: Iterable[str]
    ) -> None:
        self._memory = _ChunkCache(encode_chunk)
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in UNICODE_SPACES:
            self._ends_wide_space[tuple(space.encode()[-2:])] = True

        # Lookup table of byte pairs that are safe to split: before whitespace, or between a letter and punctuation.
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[ord("!") :, list(string.whitespace.encode())] = True
        self._cuts[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token in special_tokens:
            for pair in pairwise(token.encode()):
                self._cuts[pair] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (data > 0x7F))
        is_boundary[multibyte_ends + 1] = ~self._ends_wide_space[
            data[multibyte_ends - 1], data[multibyte_ends]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._memory.ids_of(chunks.dictionary).take(chunks.indices)
        )
        return from_byte_buffer(ids, id_offsets[np.searchsorted(boundaries, offsets)])

"""Flat array representations of a batch of texts: byte buffers, encoded tokens and per-text aggregations."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms for a batch of texts, stored in order as indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, terms: pa.Array, offsets: np.ndarray) -> "Terms":
        """Dictionary-encode `terms`, where `terms[offsets[i]:offsets[i + 1]]` belongs to text i."""
        encoded = terms.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets.astype(np.int64)
        )

    @classmethod
    def from_lists(cls, term_lists: pa.ListArray) -> "Terms":
        """Dictionary-encode one list of terms per text, treating null lists as empty."""
        return cls.encode(
            term_lists.flatten(),
            lengths_to_offsets(term_lists.value_lengths().fill_null(0).to_numpy()),
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each term occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the terms of each text, given one value per vocabulary entry."""
        return segment_sums(values[self.codes], self.offsets)

    def distinct_uses(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, vocabulary index) pairs as two parallel arrays."""
        vocab_size = max(len(self.vocabulary), 1)
        return np.divmod(
            sorted_distinct(self.owners * vocab_size + self.codes), vocab_size
        )


def split_words(texts: pa.Array) -> Terms:
    """Split texts on ASCII whitespace (space and the control characters from tab to carriage return)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return Terms.from_lists(
        pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`, returning 0 for empty segments."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. Several times faster than `numpy.unique` on high-cardinality integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets that delimit its values."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and its byte `offsets`. Inverse of `to_byte_buffer`."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are split only when they exceed the window. A single packing plan is built for the whole corpus
from the histogram of piece lengths, and each piece is assigned a slot by its rank among pieces of that length.
"""

import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    inline_outer,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
)
from tokenizers import Tokenizer

from hirelens.errors import InputError
from hirelens.llm.bpe import bytes_to_unicode, validate_and_broadcast_tokenizer
from hirelens.llm.chunks import ID_TYPE, ChunkEncoder
from hirelens.llm.frames import broadcast_if_small, text_or_empty
from hirelens.llm.packing_plan import PackingPattern, plan_sequences
from hirelens.llm.tasks import map_texts
from hirelens.llm.terms import (
    from_byte_buffer,
    to_list_array,
    to_byte_buffer,
    segment_positions,
    to_struct_array,
)
from hirelens.runtime import materialize

WINDOW = 1024

# The planner allocates a window x window matrix.
MAX_WINDOW = 4096


def _build_encoder(tokenizer_json: str) -> ChunkEncoder:
    """Build an encoder backed by the tokenizers library."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_bpe = tokenizer.model.tokenize
    byte_to_char = bytes_to_unicode()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    can_use_fast_path = not any(
        token.strip(" ").isalpha() or token.isspace() for token in special_tokens
    )

    def encode_chunk(chunk: str) -> bytes:
        if can_use_fast_path and chunk.removeprefix(" ").isalpha():
            # A single word can skip pre-tokenization, which is slower than the BPE merges themselves.
            ids = [
                token.id
                for token in apply_bpe(
                    chunk.encode().decode("latin-1").translate(byte_to_char)
                )
            ]
        else:
            ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return ChunkEncoder(encode_chunk, special_tokens)


def tokenize_and_split(
    documents: DataFrame,
    window: int = WINDOW,
    end_id: int = 0,
    tokenizer: str | None = None,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result into full windows plus any remainder.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `doc_tokens` and the packed
    `ids`. A null or empty text yields one piece containing only `end_id`. Document ids may be null or
    duplicated, and other columns are ignored.
    """
    _validate_window(window)
    tokenizer_broadcast = validate_and_broadcast_tokenizer(documents, tokenizer)

    def encode_and_split(encoder: ChunkEncoder, texts: pa.Array) -> pa.ListArray:
        encoded = pc.binary_join_element_wise(
            encoder.encode(texts), struct.pack("<I", end_id), b""
        )
        data, offsets = to_byte_buffer(encoded)
        token_counts = np.diff(offsets) // ID_TYPE.itemsize
        piece_counts = -(-token_counts // window)
        start = segment_positions(piece_counts) * window
        doc_tokens = np.repeat(token_counts, piece_counts)
        ids = from_byte_buffer(
            data,
            np.append(
                np.repeat(offsets[:-1], piece_counts) + start * ID_TYPE.itemsize,
                len(data),
            ),
        )
        length = np.minimum(doc_tokens - start, window)
        return to_list_array(
            to_struct_array(start=start, length=length, doc_tokens=doc_tokens, ids=ids),
            piece_counts,
        )

    schema = "array<struct<start:long, length:long, doc_tokens:long, ids:binary>>"
    pieces = map_texts(
        encode_and_split,
        schema,
        text_or_empty(text),
        setup=lambda: _build_encoder(tokenizer_broadcast.value),
    )
    return documents.select(col(id_column).alias("doc_id"), inline_outer(pieces))


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, with no gaps between a sequence's pieces.

    Each piece needs a `doc_id`, a `start` and a `length` from 1 to `window`; other columns pass through.
    Pieces that tie on all three get adjacent slots, and empty input produces no sequences.
    """
    _validate_window(window)
    # Rank within each partition to avoid skew from shuffling the many full-window pieces into a single one.
    sorted_pieces = pieces.sortWithinPartitions("length", "doc_id", "start").select(
        F.struct("*").alias("piece"), "length"
    )
    id_columns = {
        "origin": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    indexed_pieces = materialize(sorted_pieces.withColumns(id_columns))
    partition_counts = materialize(
        indexed_pieces.groupBy("length", "origin").agg(
            F.count("*").alias("count"), F.min("serial").alias("first_serial")
        )
    )
    if not partition_counts.filter(
        col("length").isNull() | ~col("length").between(1, window)
    ).isEmpty():
        raise InputError(f"every piece must have from 1 to {window} tokens")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in partition_counts.groupBy("length").sum("count").collect():
        histogram[length] = count

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("origin")
    ) - col("count")
    rank_offsets = materialize(
        partition_counts.select(
            "length", "origin", (preceding_count - col("first_serial")).alias("shift")
        )
    )
    ranked_pieces = indexed_pieces.join(
        broadcast_if_small(rank_offsets), ["length", "origin"]
    ).select("piece", "length", (col("serial") + col("shift")).alias("rank"))

    # Safe to broadcast: the plan has only a few rows per length, regardless of corpus size.
    placements = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placement_table(plan_sequences(histogram))
        )
    )
    slot = col("rank") - col("first_rank")
    piece_with_position = (
        col("piece")
        .withField("sequence_id", col("first_sequence") + floor(slot / col("each")))
        .withField("offset", col("first_offset") + slot % col("each") * col("length"))
    )
    assigned_pieces = ranked_pieces.join(placements, "length").filter(
        (slot >= 0) & (slot < col("pieces"))
    )
    return assigned_pieces.select(piece_with_position.alias("piece")).select("piece.*")


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per run of each pattern, mapping a length's rank range to its starting sequence and offset."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for runs, repeats in patterns:
        first_offset = 0
        for length, per_sequence in runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * repeats,
                    per_sequence,
                    first_sequence,
                    first_offset,
                )
            )
            next_rank[length] += per_sequence * repeats
            first_offset += per_sequence * length
        first_sequence += repeats
    column_names = [
        "length",
        "first_rank",
        "pieces",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`: packed `ids` padded to the window, and its pieces' `doc_ids` and `lengths`."""
    pieces = sort_array(collect_list(F.struct("offset", "length", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids,
                window * ID_TYPE.itemsize,
                lit(struct.pack("<I", pad_id)),
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _validate_window(window: int) -> None:
    if not 1 <= window <= MAX_WINDOW:
        raise InputError(f"the window must be from 1 to {MAX_WINDOW} tokens")

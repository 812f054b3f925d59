"""Prediction by partial matching (PPM): a pretrained byte-level model for scoring how predictable a text is.

Each byte is predicted from the longest context it followed in training. Each longer context that was
observed without that byte adds an escape cost, estimated by method C, and excludes its observed bytes
from the shorter contexts. Below the empty context, all bytes not yet excluded are equally likely.

The context trie is stored as a table. Each edge is a `term`: a context and the next byte, packed into a
long with the oldest byte least significant. Shifting a term right by one byte gives its edge in the next
shorter context. No node has more than 256 edges or 256 children, so no join or window here has a hot key.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, struct, when

from hirelens.errors import InputError
from hirelens.llm.scoring import CountModel, count_all_terms
from hirelens.llm.terms import Terms, to_byte_buffer

DEFAULT_ORDER = 4
MAX_ORDER = 6

# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end of the text.
BOUNDARY_BYTE = 0xFF


def train_ppm(
    documents: DataFrame, order: int = DEFAULT_ORDER, text: str = "text"
) -> CountModel:
    """Train a PPM model on every byte of the ASCII-lowercased texts, with contexts of up to `order` bytes.

    Use it with `score_texts`; a text's code length in bits is its log10 probability times -log2(10).
    A null or empty text contributes only its end marker. With no training rows, each byte has probability 1/256.
    """
    if not 0 <= order <= MAX_ORDER:
        raise InputError(f"the order must be from 0 to {MAX_ORDER}")
    extract_terms = partial(_extract_edges, order=order)
    return CountModel(
        extract_terms,
        count_all_terms(documents, extract_terms, "long", text),
        partial(_compute_edge_weights, order=order),
    )


def _extract_edges(texts: pa.Array, order: int) -> Terms:
    """Return the highest-order trie edge for each byte of each text, including the end marker."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    ngram_size = order + 1
    padded = np.insert(
        data,
        np.repeat(offsets, [*[ngram_size] * len(texts), 8 + ngram_size]),
        BOUNDARY_BYTE,
    )[1:]
    starts = offsets + ngram_size * np.arange(len(offsets))
    ngrams = np.ndarray(starts[-1], "<i8", padded, strides=(1,)) & (
        (1 << 8 * ngram_size) - 1
    )
    padding_indices = (starts[1:, None] - np.arange(1, ngram_size)).ravel()
    return Terms.encode(
        pa.array(np.delete(ngrams, padding_indices)), offsets + np.arange(len(offsets))
    )


def _compute_edge_weights(edges: DataFrame, order: int) -> DataFrame:
    return _compute_level_weights(edges, order).select("term", "count", "weight")


def _compute_level_weights(edges: DataFrame, order: int) -> DataFrame:
    """For one trie level, add each edge's node `mass` and `weight` (log10 probability when coding starts there)."""
    if order == 0:
        uniform = struct(
            lit(1).alias("count"),
            lit(256).alias("mass"),
            log10(lit(1 / 256)).alias("weight"),
        )
        with_backoff = edges.withColumn("shorter", uniform)
    else:
        suffix = shiftright("term", 8)
        lower_order_weights = _compute_level_weights(
            edges.groupBy(suffix.alias("term")).agg(F.sum("count").alias("count")),
            order - 1,
        )
        backoff = lower_order_weights.select(
            col("term").alias("suffix"),
            struct("count", "mass", "weight").alias("shorter"),
        )
        with_backoff = edges.withColumn("suffix", suffix).join(backoff, "suffix")

    context_window = Window.partitionBy(col("term").bitwiseAND((1 << 8 * order) - 1))
    is_observed = col("count") > 0
    with_context_stats = with_backoff.withColumns(
        {
            "escapes": count_if(is_observed).over(context_window),
            "mass": F.sum(col("count") + is_observed.cast("long")).over(context_window),
            "excluded": F.sum(when(is_observed, col("shorter.count"))).over(
                context_window
            ),
        }
    )
    # Bytes observed in this context also occur in the next shorter one, so exclusion only removes mass from that node.
    exclusion_factor = col("shorter.mass") / (col("shorter.mass") - col("excluded"))
    weight = (
        when(is_observed, log10(col("count") / col("mass")))
        .when(col("mass") == 0, col("shorter.weight"))
        .otherwise(
            log10(col("escapes") / col("mass") * exclusion_factor)
            + col("shorter.weight")
        )
    )
    return with_context_stats.select("term", "count", "mass", weight.alias("weight"))

"""Unigram language model with add-one smoothing, used as a baseline for stronger models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from hirelens.llm.scoring import CountModel, count_all_terms
from hirelens.llm.terms import Terms


def train_unigram(
    documents: DataFrame, text_column: str = "text"
) -> tuple[CountModel, int]:
    """Train a unigram model on all documents and return it with the total token count.

    Tokens are ASCII-lowercased words plus one end-of-sequence (EOS) token per text, including null texts.
    A token seen c times among N tokens, with vocabulary size V, has probability (c + 1) / (N + V + 1).
    """
    counts = count_all_terms(documents, _tokenize_with_eos, "string", text_column)
    num_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    log_prob = log10((col("count") + 1) / (num_tokens + vocab_size + 1))
    return (
        CountModel(
            _tokenize_with_eos,
            counts,
            lambda terms: terms.withColumn("weight", log_prob),
        ),
        num_tokens,
    )


def _tokenize_with_eos(texts: pa.Array) -> Terms:
    """Tokenize texts, appending a space to produce an empty EOS token that cannot collide with a word."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    return Terms.from_lists(
        pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    )

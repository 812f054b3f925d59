"""Log-probability scoring of texts with a language model too large to fit on one machine.

The most frequent terms, up to a fixed limit, are broadcast and looked up map-side. All other terms
are joined against the full model table. The result is exact, the texts are never shuffled, and the
hot keys that would cause skew stay out of the join.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from hirelens.llm.frames import sanitize_utf8
from hirelens.llm.tasks import count_terms, map_texts
from hirelens.llm.terms import Terms, to_list_array, to_struct_array, segment_sums
from hirelens.operators.joins import lookup_join
from hirelens.runtime import materialize

# Together these cap the broadcast size at 20 MB per model.
MAX_FREQUENT_TERMS = 500_000
FREQUENT_TERM_BYTES = 32


@dataclass(frozen=True)
class CountModel:
    """A count-based language model in which a text's log probability is a sum over its terms.

    `split` tokenizes a batch of texts into terms, and `counts` holds each `term` seen in training with
    its `count`. `weigh` adds a log10 probability column, `weight`, to those rows and to any unseen
    terms appended with a count of 0.
    """

    split: Callable[[pa.Array], Terms]
    counts: DataFrame
    weigh: Callable[[DataFrame], DataFrame]


def count_all_terms(
    documents: DataFrame,
    tokenize: Callable[[pa.Array], Terms],
    term_type: str,
    text: str,
) -> DataFrame:
    """Return a materialized table of every `term` that `tokenize` produces, with its `count`."""

    def count_batch(texts: pa.Array) -> pa.Table:
        terms = tokenize(texts)
        return pa.table({"term": terms.vocabulary, "count": np.bincount(terms.codes)})

    return materialize(
        count_terms(
            documents.select(sanitize_utf8(text)),
            count_batch,
            f"term {term_type}, count long",
        )
    )


def score_texts(
    documents: DataFrame,
    models: Mapping[str, CountModel],
    text: str = "text",
    frequent_terms: int = MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Replace the `text` column with one score struct per model, named by its key, scanning the texts once.

    Each struct contains `n_terms`, `n_known` (terms seen in training) and `log10_probability`. Returns
    one row per input row regardless of the other columns' values. Null text is scored as an empty string.
    """
    sc = documents.sparkSession.sparkContext
    lookups = {
        name: (m.split, sc.broadcast(_collect_frequent_weights(m, frequent_terms)))
        for name, m in models.items()
    }

    def score_frequent_terms(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(
            **{
                name: _lookup_frequent_terms(tokenize(texts), weights.value)
                for name, (tokenize, weights) in lookups.items()
            }
        )

    schema = ", ".join(
        f"`{name}` struct<n_terms:long, weight:double, rare:array<{dict(model.counts.dtypes)['term']}>>"
        for name, model in models.items()
    )
    passthrough_columns = documents.drop(text, *models).columns
    partial_scores = materialize(
        documents.select(
            *(
                documents[f"`{name}`"].alias(f"carried{i}")
                for i, name in enumerate(passthrough_columns)
            ),
            map_texts(score_frequent_terms, schema, sanitize_utf8(text)).alias(
                "frequent"
            ),
        ).withColumn("row", monotonically_increasing_id())
    )

    scored, score_columns = partial_scores, []
    for i, (name, model) in enumerate(models.items()):
        frequent = col("frequent")[name]
        rare = col(f"rare{i}")
        rare_occurrences = partial_scores.select(
            "row", explode(frequent["rare"]).alias("term")
        )
        scored = scored.join(
            _sum_rare_weights(rare_occurrences, model).withColumnRenamed(
                "rare", f"rare{i}"
            ),
            "row",
            "left",
        )
        score_columns.append(
            struct(
                frequent["n_terms"].alias("n_terms"),
                (frequent["n_terms"] - coalesce(rare["unseen"], lit(0))).alias(
                    "n_known"
                ),
                (frequent["weight"] + coalesce(rare["weight"], lit(0.0))).alias(
                    "log10_probability"
                ),
            ).alias(name)
        )
    return scored.select(
        *(col(f"carried{i}").alias(name) for i, name in enumerate(passthrough_columns)),
        *score_columns,
    )


def _collect_frequent_weights(model: CountModel, max_terms: int) -> pd.Series:
    """Collect the weights of up to `max_terms` of the most frequent terms, using a histogram to avoid a sort."""
    count_bucket = floor(log2("count") * 8)
    min_bucket, cumulative_terms = None, 0
    for bucket, terms in sorted(
        model.counts.groupBy(count_bucket).count().collect(), reverse=True
    ):
        cumulative_terms += terms
        if cumulative_terms <= max_terms:
            min_bucket = bucket
    is_short = octet_length(col("term").cast("string")) <= FREQUENT_TERM_BYTES
    table = (
        model.weigh(model.counts)
        .where((count_bucket >= lit(min_bucket)) & is_short)
        .select("term", "weight")
        .toArrow()
    )
    terms = table["term"].to_numpy()
    return pd.Series(table["weight"].to_numpy(), pd.Index(terms, terms.dtype))


def _lookup_frequent_terms(terms: Terms, frequent_weights: pd.Series) -> pa.StructArray:
    vocabulary = terms.vocabulary.to_numpy(zero_copy_only=False)
    indices = frequent_weights.index.get_indexer(pd.Index(vocabulary, vocabulary.dtype))
    weights = np.zeros(len(indices))
    weights[indices >= 0] = frequent_weights.to_numpy()[indices[indices >= 0]]
    is_rare = (indices < 0)[terms.codes]
    rare_terms = to_list_array(
        terms.vocabulary.take(terms.codes[is_rare]),
        segment_sums(is_rare, terms.offsets),
    )
    return to_struct_array(
        n_terms=terms.lengths, weight=terms.totals(weights), rare=rare_terms
    )


def _sum_rare_weights(occurrences: DataFrame, model: CountModel) -> DataFrame:
    """Aggregate term occurrences by `row` into a `rare` struct with the total `weight` and the `unseen` count."""
    zero_counts = occurrences.select("term", lit(0).alias("count"))
    counts = materialize(
        model.counts.unionByName(zero_counts)
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )
    totals = struct(
        F.sum("weight").alias("weight"), count_if(col("count") == 0).alias("unseen")
    )
    return (
        lookup_join(occurrences, model.weigh(counts), "term", "inner")
        .groupBy("row")
        .agg(totals.alias("rare"))
    )

"""Rule-based quality filtering at the document and host level.

A host whose pages mostly fail the rules is likely to be a spam farm or a generated listing, and
its remaining pages are little better. Failure rates from small samples are unreliable, so each
host's rate is first shrunk towards the mean across hosts, using a beta prior fitted to all hosts.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    size,
    struct,
    var_pop,
    when,
    xxhash64,
)

from hirelens.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from hirelens.llm.tasks import map_texts
from hirelens.llm.terms import (
    Terms,
    to_byte_buffer,
    to_struct_array,
    segment_sums,
    split_words,
)
from hirelens.operators.frames import sum_by
from hirelens.runtime import materialize

METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_words",
)
SYMBOLS = b"#*$%&|<>"

# Each rule is a predicate on the metrics struct that is true when the document fails.
RULES: dict[str, Callable[[Column], Column]] = {
    "short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    "symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "capitals": lambda m: 100 * m["n_capital_words"] > 60 * m["n_words"],
}

MAX_HOST_FAILURE_RATE = 0.7

# The prior's pseudo-count is at least that of a uniform prior, even when each host is entirely good or entirely bad.
MIN_PRIOR_WEIGHT = 2.0
MAX_PRIOR_WEIGHT = 1000.0

# Salt the verdict join to avoid skew: each host's documents are spread over up to this many buckets.
NUM_SALT_BUCKETS = 1024


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the `METRIC_NAMES` counts for the full text; all are 0 for null or blank text.

    Blank lines are ignored. `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words in a trigram that occurs more than once.
    """
    return map_texts(
        _compute_batch_metrics,
        ", ".join(f"{name} long" for name in METRIC_NAMES),
        text_or_empty(text),
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    data, offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    lines = Terms.from_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    n_lines = lines.totals(has_word)
    text_indices, distinct_lines = lines.distinct_uses()
    return to_struct_array(
        n_words=words.lengths,
        word_chars=words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        n_symbols=segment_sums(is_symbol[data], offsets),
        n_lines=n_lines,
        n_dup_lines=n_lines
        - np.bincount(text_indices[has_word[distinct_lines]], minlength=len(texts)),
        n_repeat_words=segment_sums(_in_repeated_trigram(words), words.offsets),
        n_capital_words=words.totals(
            pc.ascii_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        ),
    )


def _in_repeated_trigram(words: Terms) -> np.ndarray:
    """Return a mask of the words that belong to a trigram repeated within the same text."""

    def dictionary_encode(keys: np.ndarray) -> np.ndarray:
        return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = words.owners[starts]
    for offset in range(3):
        # An n-gram can only repeat if its (n - 1)-gram prefix does.
        ngram_ids = dictionary_encode(
            ngram_ids * vocab_size + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def failed_rules(measured: Column) -> Column:
    """Return the names of the rules a document fails, given its metrics struct."""
    return array_compact(
        array(*(when(predicate(measured), name) for name, predicate in RULES.items()))
    )


def _fails_any_rule(measured: Column) -> Column:
    return reduce(or_, (predicate(measured) for predicate in RULES.values()))


def _salt(id_column: str, text: str) -> Column:
    return pmod(xxhash64(id_column, text), lit(NUM_SALT_BUCKETS))


def _compute_document_metrics(
    documents: DataFrame, host: str, text: str, id_column: str
) -> DataFrame:
    return documents.select(
        col(id_column).alias("doc_id"),
        col(host).alias("host"),
        _salt(id_column, text).alias("salt"),
        compute_text_metrics(text).alias("measures"),
    )


def _build_salted_host_verdicts(
    measured: DataFrame, max_failure_rate: float
) -> DataFrame:
    """Return each host's verdict, replicated for every salt value among its documents."""
    checks = {**RULES, "failure": _fails_any_rule}
    salted_counts = materialize(
        measured.filter(col("host").isNotNull())
        .groupBy("host", "salt")
        .agg(
            count("*").alias("documents"),
            *(
                count_if(predicate(col("measures"))).alias(name)
                for name, predicate in checks.items()
            ),
        )
    )
    host_rates = shrink_rates(
        materialize(sum_by(salted_counts.drop("salt"), "host")), list(checks)
    )
    verdict = struct(
        struct(*(col(f"{name}_rate").alias(name) for name in RULES)).alias(
            "host_rule_rates"
        ),
        col("failure_rate").alias("host_failure_rate"),
        (col("failure_rate") > max_failure_rate).alias("host_rejected"),
    )
    return salted_counts.select("host", "salt").join(
        host_rates.select("host", verdict.alias("verdict")), "host"
    )


def shrink_rates(hosts: DataFrame, count_columns: list[str]) -> DataFrame:
    """Add `<name>_rate` for each of `count_columns`: its posterior mean as a fraction of the host's `documents`.

    Each prior is fitted by the method of moments, after subtracting the sampling variance. Hosts
    are weighted equally so that one very large host cannot dominate the prior.
    """
    raw_rates = {name: col(name) / col("documents") for name in count_columns}
    noise, *moments = hosts.agg(
        avg(1 / col("documents")),
        *(struct(avg(rate), var_pop(rate)) for rate in raw_rates.values()),
    ).first()
    posterior_rates = {}
    for name, (mean, variance) in zip(count_columns, moments):
        prior_weight = (
            MAX_PRIOR_WEIGHT
            if mean is None
            else _estimate_prior_weight(mean, variance, noise)
        )
        posterior_rates[f"{name}_rate"] = (col(name) + prior_weight * (mean or 0.0)) / (
            col("documents") + prior_weight
        )
    return hosts.withColumns(posterior_rates)


def _estimate_prior_weight(mean: float, variance: float, noise: float) -> float:
    """Estimate alpha + beta from variance = mean (1 - mean) (noise + (1 - noise) / (alpha + beta + 1))."""
    between_host_variance = variance - mean * (1 - mean) * noise
    if between_host_variance <= 1e-12:
        return MAX_PRIOR_WEIGHT
    return min(
        max(
            mean * (1 - mean) * (1 - noise) / between_host_variance - 1,
            MIN_PRIOR_WEIGHT,
        ),
        MAX_PRIOR_WEIGHT,
    )


def evaluate_document_quality(
    documents: DataFrame,
    host: str = "source",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return `doc_id`, `host`, the metrics, `failed_rules`, the host verdict and `kept` for each input row.

    A document is kept if it passes every rule and its host's posterior failure rate is at most
    `max_failure_rate`. Documents with a null host are evaluated on the rules alone, and null text fails
    the `short` rule. Ids may be null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    measured = materialize(_compute_document_metrics(documents, host, text, id_column))
    verdicts = materialize(_build_salted_host_verdicts(measured, max_failure_rate))
    evaluated = measured.join(verdicts, ["host", "salt"], "left").select(
        "doc_id",
        "host",
        "measures.*",
        failed_rules(col("measures")).alias("failed_rules"),
        "verdict",
    )
    is_host_rejected = coalesce("host_rejected", lit(False))
    return (
        with_struct_fields(evaluated, col("verdict"))
        .drop("verdict")
        .withColumns(
            {
                "host_rejected": is_host_rejected,
                "kept": (size("failed_rules") == 0) & ~is_host_rejected,
            }
        )
    )


def drop_low_quality_documents(
    documents: DataFrame,
    host: str = "source",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the rows that `evaluate_document_quality` marks as kept, with their columns unchanged.

    Metrics are computed twice, which is cheaper than shuffling the texts to join them to per-document results.
    """
    verdicts = _build_salted_host_verdicts(
        _compute_document_metrics(documents, host, text, id_column), max_failure_rate
    )
    key_column = unique_column_name(documents, "rejected")
    rejected_keys = materialize(
        verdicts.filter("verdict.host_rejected").select(
            struct("host", "salt").alias(key_column)
        )
    )
    join_condition = (col(host) == col(key_column)["host"]) & (
        _salt(id_column, text) == col(key_column)["salt"]
    )
    return documents.filter(~_fails_any_rule(compute_text_metrics(text))).join(
        rejected_keys, join_condition, "left_anti"
    )

"""Toxic passage detection using maximum-scoring segment search.

Each word's toxic-versus-clean log-odds are estimated from labelled documents under a Dirichlet
prior. A scan finds every passage whose summed log-odds are a local maximum, and an extreme-value
distribution gives its significance for the length of the text. This keeps a short toxic passage
from being diluted by a long text, and a few isolated words from flagging a long text as toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hirelens.functions.numbers import total
from hirelens.llm.frames import sanitize_utf8, with_struct_fields
from hirelens.llm.segments import (
    Segment,
    fit_background_log_rate,
    find_maximal_segments,
    neg_log_e_value,
)
from hirelens.llm.tasks import count_terms, map_texts
from hirelens.llm.terms import Terms, from_byte_buffer, to_byte_buffer, split_words
from hirelens.runtime import materialize

MAX_EXAMPLES = 200_000
MAX_TERMS = 100_000
MAX_TERM_BYTES = 64

# Smoothing pseudocount per term, split between the classes in proportion to their total term counts.
PRIOR_PSEUDOCOUNT = 1.0

# A term is significant if its log-odds reach MIN_LOG_ODDS and its likelihood-ratio statistic reaches EVIDENCE_FACTOR
# times the log of the example count. Larger training sets contain more terms that could look significant by chance.
MIN_LOG_ODDS = 2.0
EVIDENCE_FACTOR = 1.4

# Words too rare to be significant back off to their longest significant prefix, which also covers inflections.
STEM_LENGTHS = (3, 5, 7)

# Report a passage if at most 5% of clean texts of the same length would contain one that scores as high.
MIN_SIGNIFICANCE = 3.0

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte > 0x7F for byte in range(256)])
_PUNCTUATION_TO_SPACE = np.where(_IS_WORD_BYTE, np.arange(256), ord(" ")).astype(
    np.uint8
)

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "surprise": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_PREDICTION_DDL = "score double, passages array<struct<start:long, end:long, log_odds:double, surprise:double>>"


@dataclass(frozen=True)
class Prior:
    """Prior that `toxic_share` of a term's occurrences are toxic, with `min_evidence` required to reject it."""

    toxic_share: float
    min_evidence: float

    def log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return posterior log-odds from per-class term counts, or 0 for terms that are not significant."""
        share = self.toxic_share
        totals = np.maximum(toxic + clean, 1)
        log_odds = np.log(
            (toxic / share + PRIOR_PSEUDOCOUNT)
            / (clean / (1 - share) + PRIOR_PSEUDOCOUNT)
        )
        g_stat = 2 * sum(
            n * np.log(np.maximum(n, 1) / (totals * p))
            for n, p in ((toxic, share), (clean, 1 - share))
        )
        return np.where(
            (log_odds >= MIN_LOG_ODDS) & (g_stat >= self.min_evidence), log_odds, 0.0
        )


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity, with their `toxic` and `clean` document frequencies.

    `gap_score` is the log-odds of a token that matches no significant term.
    """

    uses: pd.DataFrame
    prior: Prior
    gap_score: float

    def segments(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> list[tuple[int, list[Segment]]]:
        """Return the word count and maximal segments of each text.

        For training examples, pass their `labels` to get leave-one-out scores.
        """
        words = _tokenize(texts)
        scores = np.zeros(len(words.codes))
        for terms in _iter_stems_and_words(words):
            lexicon_indices = self.uses.index.get_indexer(
                terms.vocabulary.to_numpy(zero_copy_only=False)
            )[terms.codes]
            hits = np.flatnonzero(lexicon_indices >= 0)
            toxic, clean = self.uses.to_numpy()[lexicon_indices[hits]].T
            if labels is not None:
                in_text = labels[words.owners[hits]]
                toxic = np.maximum(toxic - in_text, 0)
                clean = np.maximum(clean - (1 - in_text), 0)
            log_odds = self.prior.log_odds(toxic, clean)
            scores[hits[log_odds > 0]] = log_odds[log_odds > 0]

        hits = np.flatnonzero(scores)
        results = []
        for start, length, (low, high) in zip(
            words.offsets, words.lengths, pairwise(hits.searchsorted(words.offsets))
        ):
            in_text = hits[low:high]
            results.append(
                (
                    int(length),
                    find_maximal_segments(
                        (in_text - start).tolist(),
                        scores[in_text].tolist(),
                        self.gap_score,
                    ),
                )
            )
        return results


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the background log rate of segments in clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    chance_rate: float
    slope: float
    intercept: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the toxicity `score` and significant `passages` of each text."""
        predictions = []
        for num_tokens, segments in self.lexicon.segments(texts):
            evidence = _compute_evidence(
                [segment.score for segment in segments], num_tokens, self.chance_rate
            )
            scored = [
                (*segment, neg_log_e_value(segment.score, num_tokens, self.chance_rate))
                for segment in segments
            ]
            passages = [
                passage for passage in scored if passage[-1] >= MIN_SIGNIFICANCE
            ]
            predictions.append(
                (_sigmoid(self.slope * evidence + self.intercept), passages)
            )
        return pa.array(predictions, _PREDICTION_TYPE)


def _tokenize(texts: pa.Array) -> Terms:
    """Split texts into lowercase runs of letters and digits."""
    data, offsets = to_byte_buffer(texts)
    raw = split_words(
        from_byte_buffer(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    return _remap_vocabulary(
        raw, pc.utf8_trim(pc.utf8_lower(raw.vocabulary), "«»‘’‚“”„…–—¡¿\xa0")
    )


def _iter_stems_and_words(words: Terms) -> Iterator[Terms]:
    """Yield `prefix*` stems for each of `STEM_LENGTHS` (empty unless the word is longer), then the full words."""
    lengths = pc.utf8_length(words.vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), "*", ""
        )
        yield _remap_vocabulary(
            words, pc.if_else(pc.greater(lengths, length), stems, "")
        )
    yield words


def _remap_vocabulary(terms: Terms, replacements: pa.Array) -> Terms:
    encoded = replacements.dictionary_encode()
    return Terms(
        encoded.dictionary, encoded.indices.to_numpy()[terms.codes], terms.offsets
    )


def _compute_evidence(scores: list[float], num_tokens: int, log_rate: float) -> float:
    """Combine a text's segment scores as log1p of the sum of their negative log Gumbel p-values."""
    neg_log_e = np.array(
        [neg_log_e_value(score, num_tokens, log_rate) for score in scores]
    )
    # Above 30, the p-value equals the E-value (the expected number of chance segments) to within rounding.
    neg_log_p = -np.log(-np.expm1(-np.exp(-neg_log_e.clip(-30, 30))))
    return float(np.log1p(np.maximum(neg_log_p, neg_log_e).sum()))


def _sigmoid(value: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(value / 2)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> ToxicityModel:
    """Train a model on the documents that `labels` marks as `toxic` (1) or clean (0).

    At most `max_examples` labelled ids are sampled by hash, and the lexicon is limited to the
    `MAX_TERMS` most informative terms. Null ids and labels are ignored, and an id with conflicting
    labels is treated as toxic. Without toxic examples, every text scores below 0.5.
    """
    sampled_labels = broadcast(_sample_examples(labels, id_column, max_examples))
    texts = documents.select(
        col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    examples = texts.join(sampled_labels, "id")
    lexicon = _fit_lexicon(examples.select("text", "toxic"), sampled_labels.count())
    broadcast_lexicon = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score_leave_one_out(texts: pa.Array, toxic: pa.Array) -> pa.StructArray:
        results = broadcast_lexicon.value.segments(texts, toxic.to_numpy())
        rows = [
            (num_tokens, [segment.score for segment in segments])
            for num_tokens, segments in results
        ]
        return pa.array(
            rows, pa.struct({"tokens": pa.int64(), "scores": pa.list_(pa.float64())})
        )

    loo_scores = map_texts(
        score_leave_one_out,
        "tokens long, scores array<double>",
        col("text"),
        col("toxic"),
    )
    # Deduplicate by id so the driver collects only one small row per example.
    scored = examples.select("id", "toxic", loo_scores.alias("trial"))
    deduplicated = scored.groupBy("id", "toxic").agg(F.max("trial").alias("trial"))
    return _calibrate(
        lexicon, deduplicated.select("id", "toxic", "trial.*").toArrow().sort_by("id")
    )


def _sample_examples(labels: DataFrame, id_column: str, max_examples: int) -> DataFrame:
    binarized = labels.select(
        col(id_column).alias("id"),
        (col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    deduplicated = materialize(
        binarized.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    hash_bucket = pmod(xxhash64("id"), lit(max(deduplicated.count(), 1)))
    return materialize(
        deduplicated.where(hash_bucket < max_examples)
        .orderBy(hash_bucket, "id")
        .limit(max_examples)
    )


def _count_terms_by_label(texts: pa.Array, labels: pa.Array) -> pa.Table:
    """Count `toxic` and `clean` texts per term and, for full words, occurrences in toxic texts (`tokens`)."""
    words = _tokenize(texts)
    is_toxic = labels.to_numpy() == 1
    tables = []
    for terms in _iter_stems_and_words(words):
        text_indices, term_codes = terms.distinct_uses()
        occurrences = {
            "toxic": term_codes[is_toxic[text_indices]],
            "clean": term_codes[~is_toxic[text_indices]],
            "tokens": words.codes[is_toxic[words.owners] & (terms is words)],
        }
        counts = {
            name: np.bincount(codes, minlength=len(terms.vocabulary))
            for name, codes in occurrences.items()
        }
        tables.append(pa.table({"term": terms.vocabulary, **counts}))
    return pa.concat_tables(tables)


def _fit_lexicon(examples: DataFrame, num_examples: int) -> Lexicon:
    term_counts = materialize(
        count_terms(
            examples,
            _count_terms_by_label,
            "term string, toxic long, clean long, tokens long",
        )
    )
    toxic, clean, num_tokens = term_counts.agg(
        *map(total, term_counts.columns[1:])
    ).first()
    prior = Prior(
        (toxic + 1) / (toxic + clean + 2),
        EVIDENCE_FACTOR * float(np.log1p(num_examples)),
    )

    def compute_log_odds(toxic_counts: pa.Array, clean_counts: pa.Array) -> pa.Array:
        return pa.array(
            prior.log_odds(toxic_counts.to_numpy(), clean_counts.to_numpy())
        )

    # Also keep terms that are significant with one fewer clean example, or leave-one-out scores would be optimistic.
    log_odds = arrow_udf(compute_log_odds, "double")(
        "toxic", greatest(col("clean") - 1, lit(0))
    )
    candidates = term_counts.where(
        (col("toxic") > 0) & octet_length("term").between(1, MAX_TERM_BYTES)
    )
    significant = materialize(
        candidates.withColumn("support", log_odds * col("toxic"))
    ).where(col("support") > 0)
    top_terms = significant.orderBy(desc("support"), "term").limit(MAX_TERMS).toArrow()

    counts = {name: top_terms[name].to_numpy() for name in ("toxic", "clean")}
    num_significant_tokens = (
        top_terms["tokens"].to_numpy()[prior.log_odds(*counts.values()) > 0].sum()
    )
    gap_score = float(np.log1p(-(num_significant_tokens + 1) / (num_tokens + 2)))
    return Lexicon(
        pd.DataFrame(counts, pd.Index(top_terms["term"].to_numpy(), object)),
        prior,
        gap_score,
    )


def _calibrate(lexicon: Lexicon, loo_scores: pa.Table) -> ToxicityModel:
    """Fit the extreme-value distribution on clean examples, then a logistic regression on all examples."""
    clean = loo_scores.filter(pc.equal(loo_scores["toxic"], 0))
    log_rate = fit_background_log_rate(
        pc.list_flatten(clean["scores"]).to_numpy(),
        int(clean["tokens"].to_numpy().sum()),
    )
    pairs = zip(loo_scores["scores"].to_pylist(), loo_scores["tokens"].to_pylist())
    evidence = np.array(
        [
            _compute_evidence(scores, num_tokens, log_rate)
            for scores, num_tokens in pairs
        ]
    )

    # Newton's method. A weak prior keeps the weights finite and biases texts without evidence towards clean.
    features = np.column_stack([evidence, np.ones(len(evidence))])
    labels = loo_scores["toxic"].to_numpy()
    prior_mean = np.array([1.0, -2.0])
    l2_penalty = 0.1
    weights = prior_mean
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (labels - probs) - l2_penalty * (weights - prior_mean)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2),
            gradient,
        )
        weights = weights + step / max(1.0, np.abs(step).max())
    return ToxicityModel(
        lexicon, log_rate, max(float(weights[0]), 0.0), float(weights[1])
    )


def _predict_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        lambda texts: broadcast_model.value.judge(texts),
        _PREDICTION_DDL,
        sanitize_utf8(text_column),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `passages` columns, which depend only on each row's full text.

    Each passage has `start` and `end` word offsets, `log_odds` and `surprise` (negative log E-value).
    Null and empty texts have no passages and score the same as any text without significant terms.
    """
    return with_struct_fields(
        documents, _predict_toxicity(documents, model, text_column)
    )


def drop_toxic_documents(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with the schema unchanged."""
    return documents.where(
        _predict_toxicity(documents, model, text_column)["score"] < threshold
    )

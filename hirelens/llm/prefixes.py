"""Prefix-filter signatures built from token combinations, for Jaccard similarity joins.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by
frequency class, rarest first, and then by hash. A token of class k - 1 is indexed only in
combinations of k tokens from its band (a hash range). Two sets that share no combination have at
most k - 1 tokens in common per band, so each additional token in a band is a guaranteed mismatch.
A prefix is extended until it guarantees more mismatches than the threshold allows, so any two sets
above the threshold must share a signature.

Long texts share a few signatures by chance. To filter out these false positives, the prefix is
extended with extra tokens, each of which requires a similar set to share one more signature.
"""

import math
from fractions import Fraction

import numpy as np

from hirelens.llm.shingles import SHINGLE_BITS
from hirelens.llm.terms import segment_positions

# Minimum thresholds for indexing a class by pairs and by triples, respectively. Lower thresholds allow
# so few bands that each would contain too many combinations.
CLASS_BOUNDARIES = (Fraction(1, 2), Fraction(3, 4))
NUM_FREQUENCY_CLASSES = 1 + len(CLASS_BOUNDARIES)

# A prefix gets one extra token per this many tokens of required overlap.
TOKENS_PER_EXTRA_MATCH = 32

# Maximum number of tokens per band, summed over all classes, that do not guarantee a mismatch.
_SLACK_TOKENS_PER_BAND = sum(range(NUM_FREQUENCY_CLASSES))
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_SIGN_BIT = np.iinfo(np.int64).min


def compute_prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of `tokens` (sorted ascending) and a size bound for each signature.

    The bound is the size of the largest set that can still be similar, given the mismatches guaranteed
    before that signature. Two similar sets share at least `min_shared_signatures` signatures for which
    each set is within the other's bound. A rare token is its own signature; all other signatures are negative.
    """
    size = len(tokens)
    if not size:
        return tokens, tokens
    min_overlap = math.ceil(threshold * size)
    extra_matches = _count_extra_matches(size, threshold)
    max_mismatches = size - min_overlap + extra_matches
    rare_tokens = tokens[classes == 0]

    chunks = [
        (
            rare_tokens[: max_mismatches + 1],
            np.arange(min(len(rare_tokens), max_mismatches + 1)),
        )
    ]
    if len(rare_tokens) <= max_mismatches:
        tokens_by_class = [
            tokens[classes == token_class]
            for token_class in range(1, NUM_FREQUENCY_CLASSES)
        ]
        # A pair's banding is determined by its smaller set, which has between `min_overlap` and `size` tokens.
        for band_bits in range(
            _max_band_bits(min_overlap, threshold), _max_band_bits(size, threshold) + 1
        ):
            max_partners = (
                sum(threshold >= boundary for boundary in CLASS_BOUNDARIES)
                if band_bits >= 0
                else 0
            )
            chunks += _extend_prefix(
                tokens_by_class,
                band_bits,
                max_partners,
                len(rare_tokens),
                max_mismatches,
            )
    signatures, prior_mismatches = map(np.concatenate, zip(*chunks))
    max_overlap = size - np.maximum(prior_mismatches - extra_matches, 0)
    return (
        signatures,
        max_overlap
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
        - size,
    )


def min_shared_signatures(size: int, threshold: Fraction) -> int:
    """Return the minimum number of signatures a set of this size shares with any similar set."""
    return 1 + _count_extra_matches(math.ceil(threshold * size), threshold)


def _count_extra_matches(size: int, threshold: Fraction) -> int:
    return (math.ceil(threshold * size) - 1) // TOKENS_PER_EXTRA_MATCH


def _max_band_bits(size: int, threshold: Fraction) -> int:
    """Return the maximum number of band hash bits at which a set of this size can still guarantee enough mismatches.

    Returns -1 if the set is so small that only single-token signatures can be used.
    """
    return (
        (math.ceil(threshold * size) - 1 - _count_extra_matches(size, threshold))
        // _SLACK_TOKENS_PER_BAND
    ).bit_length() - 1


def _extend_prefix(
    tokens_by_class: list[np.ndarray],
    band_bits: int,
    max_partners: int,
    mismatches: int,
    max_mismatches: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Extend a prefix into the frequent classes, returning their signatures and the mismatch count before each.

    A token of class k is combined with every choice of k preceding tokens in its band, with k capped at `max_partners`.
    """
    chunks = []
    for token_class, tokens in enumerate(tokens_by_class, 1):
        num_partners = min(token_class, max_partners)
        bands = tokens >> SHINGLE_BITS - band_bits
        rank_in_band = np.arange(len(tokens)) - np.searchsorted(bands, bands)
        indices = np.flatnonzero(rank_in_band >= num_partners)[
            : max_mismatches + 1 - mismatches
        ]
        signatures = tokens[indices] + band_bits
        prior_mismatches = mismatches + np.arange(len(indices))
        mismatches += len(indices)
        for _ in range(num_partners):
            num_choices = rank_in_band[indices]
            indices = (
                np.repeat(indices, num_choices) - 1 - segment_positions(num_choices)
            )
            signatures = (
                np.repeat(signatures, num_choices) * _HASH_MULTIPLIER + tokens[indices]
            )
            prior_mismatches = np.repeat(prior_mismatches, num_choices)
        chunks.append((signatures | _SIGN_BIT, prior_mismatches))
    return chunks

"""Hashed word stems and their log-likelihood ratios for detecting harmful text.

A few insults barely affect a model over all n-grams, since the rest of the text is ordinary. They
are easier to detect from stems that are common in harmful examples and rare elsewhere. A stem is the
first four to eight bytes of a lowercased token, which groups inflected forms in any language.
"""

from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import Packed, sliding_uint64, mix64, run_bounds
from tillstar.llm.text import Words

_STEM_BYTES = range(4, 9)
# Smoothing term added to the token count, so one word cannot dominate a very short text's score.
_PRIOR_TOKENS = 100


class HarmThresholds(NamedTuple):
    """Thresholds for selecting discriminative stems and classifying a document as harmful.

    A stem must occur in at least ``min_examples`` and ``min_share`` of the harmful examples, and be
    at least ``min_ratio`` times as frequent there as in the harmless ones. ``false_alarm_cost`` is
    the cost of a false positive relative to a false negative.
    """

    min_examples: int = 3
    min_share: float = 0.01
    min_ratio: float = 10.0
    false_alarm_cost: float = 3.0


def stem_buckets(words: Words, bits: int) -> Packed:
    """Hash stems into buckets, returning one row of bucket indices per token of each text."""
    n_bytes = np.minimum((words.ends - words.starts)[:, None], _STEM_BYTES)
    stems = sliding_uint64(words.data)[words.starts, None] << (64 - 8 * n_bytes).astype(
        np.uint64
    )
    return Packed((mix64(stems) >> np.uint64(64 - bits)).view(np.int64), words.bounds)


def distinct_buckets_per_text(stems: Packed, bits: int) -> np.ndarray:
    """Return a flat array of bucket indices, deduplicated within each text."""
    keys = np.sort(stems.owners()[:, None] << bits | stems.values, axis=None)
    return keys[run_bounds(keys)[:-1]] % (1 << bits)


def discriminative_log_ratios(
    harmful_counts: np.ndarray,
    harmless_counts: np.ndarray,
    n_harmful: int,
    n_harmless: int,
    thresholds: HarmThresholds,
) -> np.ndarray:
    """Compute each bucket's log ratio from per-class document counts, or 0 if below a threshold."""
    harmful_rates = harmful_counts / max(n_harmful, 1)
    ratios = harmful_rates * (n_harmless + 1) / (harmless_counts + 1)
    is_common = (harmful_counts >= thresholds.min_examples) & (
        harmful_rates >= thresholds.min_share
    )
    return np.log(np.where(is_common & (ratios >= thresholds.min_ratio), ratios, 1))


def harm_scores(stems: Packed, log_ratios: np.ndarray) -> np.ndarray:
    """Score each text as the smoothed mean of each token's highest stem log ratio."""
    totals = np.bincount(
        stems.owners(), log_ratios[stems.values].max(axis=1), len(stems.lengths)
    )
    return totals / (stems.lengths + _PRIOR_TOKENS)

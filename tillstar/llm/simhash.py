"""SimHash fingerprints of short texts, split into blocks for a pigeonhole search.

Each bit is a majority vote over a text's features, its distinct character 4-grams. The projection
is sparse: each feature contributes to one block, selected by its hash. As with any SimHash,
fingerprints that differ in fewer bits than there are blocks match on a whole block. So do texts
that differ in fewer 4-grams than there are blocks, provided that block has enough features. With a
dense projection, one typo in a short line would affect every block.

Unrelated lines in the same language share many 4-grams, so their majority bits collide too often.
Part of each block is therefore computed only from its *bottom-k* features, the few with the
smallest hashes. Edits rarely affect those, and unrelated lines almost never have the same ones.
"""

import hashlib
from itertools import pairwise

import numpy as np

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    Packed,
    mix64,
    run_bounds,
    filter_by_mask,
    slice_by_cost,
    repeat_indices,
)

N_BLOCKS = 8
BLOCK_BYTES = 6

_LEADER_BYTES = 2
_N_LEADERS = 5
_GRAM_CHARS = 4
_MIN_BLOCK_FEATURES = 4
# Features are packed into 32 bits for fast sorting: the text index, then the n-gram hash.
_HASH_BITS = 22
_TEXTS_AT_ONCE = 1 << (32 - _HASH_BITS)
_CHARS_AT_ONCE = 1 << 17
_BITS_BELOW_BLOCK = _HASH_BITS - (N_BLOCKS.bit_length() - 1)
_GOLDEN_32 = np.uint32(GOLDEN_RATIO_64 >> 32)
_FEATURE_HASHES = mix64(np.arange(1 << 16, dtype=np.uint64) + GOLDEN_RATIO_64)
# Mask of each byte's lowest bit: one addition updates eight counters of up to 255 each (SWAR).
_LANES = np.uint64(0x0101_0101_0101_0101)
_LANES_TO_BITS = np.uint64(0x8040_2010_0804_0201)
_MAX_LANE_COUNT = 255


def compute_digests(texts: Packed) -> np.ndarray:
    """Return each text's SHA-256 digest, truncated to a row of two 64-bit integers."""
    data = texts.values.tobytes()
    bounds = texts.bounds * texts.values.itemsize
    digests = [
        hashlib.sha256(data[start:end]).digest()
        for start, end in pairwise(bounds.tolist())
    ]
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, :2]


def compute_fingerprints(texts: Packed, text_digests: np.ndarray) -> np.ndarray:
    """Compute a fingerprint of ``N_BLOCKS * BLOCK_BYTES`` bytes for each text of code points.

    A block with very few features would collide across unrelated texts, so it is combined with the
    next block. If there are still too few, it falls back to the digest of the whole text. Very
    short texts therefore match only their exact duplicates.
    """
    n_texts = len(text_digests)
    block_hashes, n_features = np.zeros((2, n_texts, N_BLOCKS), "<u8")
    costs = np.maximum(texts.lengths, _CHARS_AT_ONCE // _TEXTS_AT_ONCE)
    for part in slice_by_cost(costs, _CHARS_AT_ONCE):
        features = _distinct_grams(texts.part(part.start, part.stop))
        block_ids = features >> _BITS_BELOW_BLOCK
        feature_hashes = Packed(
            _FEATURE_HASHES.take(features & 0xFFFF, mode="wrap"), run_bounds(block_ids)
        )
        flat_idx = part.start * N_BLOCKS + block_ids[feature_hashes.bounds[:-1]]
        block_hashes.put(flat_idx, _compute_block_hashes(feature_hashes))
        n_features.put(flat_idx, feature_hashes.lengths)

    blocks = np.select(
        [
            n_features >= _MIN_BLOCK_FEATURES,
            n_features + np.roll(n_features, -1, axis=1) >= _MIN_BLOCK_FEATURES,
        ],
        [block_hashes, block_hashes ^ np.roll(block_hashes, -1, axis=1)],
        mix64(
            text_digests[:, :1] + GOLDEN_RATIO_64 * np.arange(N_BLOCKS, dtype=np.uint64)
        ),
    )
    byte_view = blocks.reshape(-1, 1).view(np.uint8)
    return byte_view[:, :BLOCK_BYTES].reshape(n_texts, N_BLOCKS * BLOCK_BYTES)


def _distinct_grams(texts: Packed) -> np.ndarray:
    """Return the sorted, distinct features, excluding n-grams that run past the end of a text."""
    hashes = texts.values * _GOLDEN_32
    is_gram_start = np.ones(len(hashes) + _GRAM_CHARS, bool)
    for step in range(1, _GRAM_CHARS):
        hashes[:-step] += texts.values[step:]
        hashes *= _GOLDEN_32
        is_gram_start[texts.bounds - step] = False
    hashes >>= 32 - _HASH_BITS
    hashes |= np.repeat(
        np.arange(len(texts.lengths), dtype=np.uint32) << _HASH_BITS, texts.lengths
    )
    features = np.sort(filter_by_mask(hashes, is_gram_start[: len(hashes)]))
    is_first = np.ones(len(features), bool)
    is_first[1:] = features[1:] != features[:-1]
    return filter_by_mask(features, is_first)


def _compute_block_hashes(feature_hashes: Packed) -> np.ndarray:
    """Return one integer per block: the majority bits of all its features, then of its bottom-k."""
    n_bytes = BLOCK_BYTES - _LEADER_BYTES
    k = np.minimum(feature_hashes.lengths, _N_LEADERS)
    ranks = np.arange(_N_LEADERS)[:, None]
    bottom_k = feature_hashes.values.take(
        feature_hashes.bounds[:-1] + ranks, mode="clip"
    ) * (ranks < k)
    values = np.zeros((len(k), 8), np.uint8)
    values[:, :n_bytes] = _bitwise_majority(feature_hashes, n_bytes)
    for bit in range(n_bytes, BLOCK_BYTES):
        values[:, bit] = _pack_majority_bits((bottom_k >> bit & _LANES).sum(axis=0), k)
    return values.view("<u8")


def _pack_majority_bits(lanes: np.ndarray, n_features: np.ndarray) -> np.ndarray:
    """Reduce eight lane counts to a byte, setting a bit for each count above half of ``n_features``."""
    biased = lanes + (127 - n_features // 2).view(np.uint64) * _LANES
    return ((biased >> 7 & _LANES) * _LANES_TO_BITS >> 56).astype(np.uint8)


def _bitwise_majority(feature_hashes: Packed, n_bytes: int) -> np.ndarray:
    """Return ``n_bytes`` of majority bits for each group of feature hashes."""
    n_features = feature_hashes.lengths
    oversized = np.flatnonzero(n_features > _MAX_LANE_COUNT)
    group_idx, chunk_idx = repeat_indices(
        (n_features[oversized] - 1) // _MAX_LANE_COUNT
    )
    extra_starts = (
        feature_hashes.bounds[oversized[group_idx]] + (chunk_idx + 1) * _MAX_LANE_COUNT
    )
    starts = np.insert(
        feature_hashes.bounds[:-1], oversized[group_idx] + 1, extra_starts
    )
    lanes = np.empty((n_bytes, len(starts)), "<u8")
    lane_bits = np.empty_like(feature_hashes.values)
    for bit in range(n_bytes):
        np.right_shift(feature_hashes.values, bit, out=lane_bits)
        lane_bits &= _LANES
        np.add.reduceat(lane_bits, starts, out=lanes[bit])

    # Only oversized groups span multiple chunks and have counts that can overflow a byte.
    extra_chunks = oversized[group_idx] + 1 + np.arange(len(group_idx))
    first_chunks = np.delete(np.arange(len(starts)), extra_chunks)
    majority = _pack_majority_bits(lanes.take(first_chunks, axis=1), n_features).T
    counts = lanes.view(np.uint8).reshape(n_bytes, -1, 8).swapaxes(0, 1)
    totals = counts[first_chunks[oversized]].astype(np.int32)
    np.add.at(totals, group_idx, counts[extra_chunks])
    majority[oversized] = np.packbits(
        totals > n_features[oversized, None, None] // 2
    ).reshape(-1, n_bytes)
    return majority


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)

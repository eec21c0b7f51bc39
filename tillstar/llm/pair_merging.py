"""Batched byte-pair encoding (BPE) merges using a ranked vocabulary.

Each piece starts as a sequence of bytes. The adjacent pair that forms the lowest-ranked token is
merged, with ties broken left to right, until no mergeable pair remains. A token's rank is its id.
"""

import base64
import heapq
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import Packed, from_bytes

# Pieces up to this length use the vectorized merge. Longer ones are merged individually via a heap.
_SHORT_PIECE_BYTES = 48
_MAX_CACHED_PIECES = 1 << 19

_ID_BITS = 24
_NO_TOKEN = (1 << _ID_BITS) - 1


class Vocabulary(NamedTuple):
    """BPE lookup tables: id to token, byte to id, and id pair to merged token id."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    joined_ids: np.ndarray

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << _ID_BITS | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.joined_ids[indices], _NO_TOKEN
        )


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a rank file with one Base64-encoded token and its rank per line. Ranks start at 0."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if sorted(ranks.values()) != list(range(len(ranks))) or len(ranks) >= _NO_TOKEN:
        raise ValueError(
            f"the ranks in {path} must count from 0, without gaps, below {_NO_TOKEN}"
        )
    merges = {_NO_TOKEN << _ID_BITS | _NO_TOKEN: _NO_TOKEN}
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                merges[ranks[token[:split]] << _ID_BITS | ranks[token[split:]]] = rank
    pair_keys = sorted(merges)
    return Vocabulary(
        pa.array(sorted(ranks, key=ranks.get), pa.binary()),
        np.array([ranks[bytes([byte])] for byte in range(256)]),
        np.array(pair_keys),
        np.array([merges[key] for key in pair_keys]),
    )


class PieceCache:
    """Piece encoder with a bounded cache. Pieces in the vocabulary map directly to their token id."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = _MAX_CACHED_PIECES):
        n_tokens = len(vocabulary.tokens)
        self._vocabulary = vocabulary
        self._capacity = n_tokens + capacity
        self._pieces = vocabulary.tokens
        self._ids = Packed(
            np.arange(n_tokens, dtype=np.int32), np.arange(n_tokens + 1)
        ).to_lists()

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        n_cached = len(self._pieces)
        indexed = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, _merge(indexed.dictionary[n_cached:], self._vocabulary)]
        )
        # Frequent pieces tend to appear first, so keep the earliest entries when the cache is full.
        self._pieces, self._ids = (
            indexed.dictionary[: self._capacity],
            ids[: self._capacity],
        )
        return ids.take(indexed.indices[n_cached:])


def _merge(pieces: pa.BinaryArray, vocabulary: Vocabulary) -> pa.ListArray:
    is_long = from_bytes(pieces).lengths > _SHORT_PIECE_BYTES
    short_ids = _merge_vectorized(
        from_bytes(pieces.filter(~is_long)), vocabulary
    ).to_lists()
    long_ids = [
        _merge_by_heap(piece, vocabulary)
        for piece in pieces.filter(is_long).to_pylist()
    ]
    indices = (
        np.where(is_long, len(short_ids) + is_long.cumsum(), (~is_long).cumsum()) - 1
    )
    return pa.concat_arrays([short_ids, pa.array(long_ids, short_ids.type)]).take(
        indices
    )


def _merge_vectorized(pieces: Packed, vocabulary: Vocabulary) -> Packed:
    """Apply BPE to all pieces at once, merging each piece's lowest-ranked pair per iteration.

    A ``_NO_TOKEN`` sentinel prevents merges across piece boundaries.
    """
    ids = np.insert(vocabulary.byte_ids[pieces.values], pieces.bounds, _NO_TOKEN)
    pair_ranks = vocabulary.join(ids, np.roll(ids, -1))
    while True:
        boundaries = np.flatnonzero(ids == _NO_TOKEN)
        best_pairs = np.minimum.reduceat(
            pair_ranks << 32 | np.arange(len(ids)), boundaries
        )
        pos = best_pairs[best_pairs >> 32 != _NO_TOKEN] & 0xFFFFFFFF
        if not len(pos):
            return Packed(
                np.delete(ids, boundaries).astype(np.int32),
                boundaries - np.arange(len(boundaries)),
            )
        ids[pos] = pair_ranks[pos]
        pair_ranks[pos - 1] = vocabulary.join(ids[pos - 1], ids[pos])
        pair_ranks[pos] = vocabulary.join(ids[pos], ids[pos + 2])
        ids = np.delete(ids, pos + 1)
        pair_ranks = np.delete(pair_ranks, pos + 1)


def _merge_by_heap(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE to one piece in O(n log n) using a heap and a linked list, skipping stale entries."""
    padded = np.pad(vocabulary.byte_ids[list(piece)], 1, constant_values=_NO_TOKEN)
    ids = padded.tolist()
    pair_ranks = vocabulary.join(padded, np.roll(padded, -1)).tolist()
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted(
        (rank, pos) for pos, rank in enumerate(pair_ranks) if rank != _NO_TOKEN
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if pair_ranks[pos] != rank:
            continue
        right = next_pos[pos]
        ids[pos], ids[right], pair_ranks[right] = rank, _NO_TOKEN, _NO_TOKEN
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            pair_ranks[left] = int(vocabulary.join(ids[left], ids[next_pos[left]]))
            if pair_ranks[left] != _NO_TOKEN:
                heapq.heappush(heap, (pair_ranks[left], left))
    return [token_id for token_id in ids if token_id != _NO_TOKEN]

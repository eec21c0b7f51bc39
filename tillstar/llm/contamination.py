"""Benchmark decontamination: find evaluation items in documents, allowing for small edits.

By the q-gram lemma, a passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m - q + 1 - k * q`` of its q-grams with the text, on ``k + 1`` adjacent diagonals. Shared
q-grams are counted in overlapping diagonal bands, and only bands that reach this threshold are
aligned. The filter has no false negatives (Rasmussen, Stoye and Myers, 2006).

Items are sent to the tasks in blocks of bounded size, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, make_valid_utf8, pmod, xxhash64

from tillstar.llm.alignment import banded_edit_distance
from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    Packed,
    sliding_uint64,
    slice_by_cost,
    split_batches,
    repeat_indices,
)
from tillstar.llm.corpus import (
    deduplicate_by_id,
    filter_by_id,
    map_batches,
    stored_result,
    select_texts,
)
from tillstar.llm.text import normalise
from tillstar.runtime.scratch import materialize

Q = 8

_HITS_AT_ONCE = 1 << 20
_WINDOWS_AT_ONCE = 1 << 14
_SLOTS_PER_GRAM = 8


class MatchOptions(NamedTuple):
    """Thresholds for leak detection. Lengths are in characters of normalised text.

    Each item is split into passages of about ``passage_chars`` with 50% overlap. Every sliding
    window of exactly ``passage_chars`` also counts as a passage, so a quote of that length is found
    at any offset. A passage may differ by ``edit_rate`` of its length, but always by less than one
    edit per ``Q`` characters, the limit of the q-gram lemma. Items shorter than
    ``min_item_chars``, such as a lone "yes", are not evidence of a leak and never match.
    """

    edit_rate: float = 0.1
    passage_chars: int = 100
    min_item_chars: int = 24

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.edit_rate + 1e-9).astype(np.int64), lengths // Q - 1
        )

    def needed_hits(self, lengths: np.ndarray) -> np.ndarray:
        return lengths - Q + 1 - self.budgets(lengths) * Q


class _QGramIndex(NamedTuple):
    """Inverted index from q-gram hash slots to passages of the items in ``points``.

    Each passage also represents the ``n_windows`` windows that start before the next passage, and
    is indexed under their q-grams too.
    """

    points: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    n_windows: np.ndarray
    needed: np.ndarray
    slot_bits: int
    slot_bounds: np.ndarray
    gram_passages: np.ndarray
    gram_offsets: np.ndarray


@stored_result
def find_leaks(
    docs: DataFrame,
    /,
    items: DataFrame,
    matching: MatchOptions = MatchOptions(),
    block_chars: int = 1 << 19,
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id`` and ``edit_rate``.

    ``items`` must have ``item_id`` and ``text`` columns. Case, punctuation and whitespace are
    ignored on both sides. The edit rate is that of the best-matching passage, 0 for an exact match.
    The documents are scanned once per ``block_chars`` characters of items.

    Null and empty texts never match. Items are deduplicated, and an item without an id is reported
    with a null ``item_id``. Documents with a null id are dropped and the rest are deduplicated by
    id. If either input is empty, the result is empty.
    """
    if min(matching.min_item_chars, matching.passage_chars // 2) < Q:
        raise ValueError(f"items and half passages need at least {Q} characters")
    texts = select_texts(deduplicate_by_id(docs))
    items = items.select("item_id", make_valid_utf8("text").alias("text")).dropna(
        subset="text"
    )
    items = materialize(items.distinct(), "items")
    n_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars
    )
    schema = f"doc_id bigint, item_id {dict(items.dtypes)['item_id']}, edit_rate double"

    def search_block(block_id: int) -> DataFrame:
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        matches = map_batches(
            texts, _search_batches, schema, items=block.toArrow(), matching=matching
        )
        return materialize(_select_best_matches(matches), "leaks")

    return _select_best_matches(
        reduce(DataFrame.union, map(search_block, range(n_blocks)))
    )


def remove_leaks(
    docs: DataFrame, items: DataFrame, matching: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return the documents that ``find_leaks`` does not flag, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return filter_by_id(docs, find_leaks(docs, items, matching), "anti")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc_id", "item_id").agg(
        F.min("edit_rate").alias("edit_rate")
    )


def _hash_qgrams(code_points: np.ndarray, slot_bits: int) -> np.ndarray:
    """Return each q-gram's hash slot. Collisions can add false hits but never hide real ones."""
    folded_bytes = (code_points ^ (code_points >> 8)).astype(np.uint8)
    qgrams = sliding_uint64(folded_bytes)[:-Q]
    return ((qgrams * GOLDEN_RATIO_64) >> np.uint64(64 - slot_bits)).view(np.int64)


def _build_index(items: pa.Table, matching: MatchOptions) -> _QGramIndex:
    texts = normalise(items["text"].combine_chunks())
    n_halves = 2 * np.maximum(
        np.rint(texts.lengths / matching.passage_chars), 1
    ).astype(np.int64)
    item_idx, half_idx = repeat_indices(
        np.where(texts.lengths >= matching.min_item_chars, n_halves - 1, 0)
    )
    starts, ends = (
        texts.bounds[item_idx]
        + texts.lengths[item_idx] * (half_idx + step) // n_halves[item_idx]
        for step in (0, 2)
    )
    lengths = ends - starts
    window_len = np.full_like(lengths, matching.passage_chars)
    item_ends = texts.bounds[item_idx + 1]
    next_starts = np.where(ends < item_ends, np.roll(starts, -1), item_ends)
    n_windows = np.maximum(
        np.minimum(next_starts, item_ends - window_len + 1) - starts, 0
    )
    min_hits = np.minimum(
        *map(matching.needed_hits, (lengths, np.where(n_windows, window_len, lengths)))
    )
    covered_chars = np.maximum(
        lengths, np.where(n_windows, n_windows - 1 + window_len, 0)
    )

    passage_idx, offsets = repeat_indices(covered_chars - Q + 1)
    slot_bits = (_SLOTS_PER_GRAM * len(passage_idx) + 1).bit_length()
    slots = _hash_qgrams(texts.values, slot_bits)[starts[passage_idx] + offsets]
    order = np.argsort(slots)
    slot_bounds = np.zeros((1 << slot_bits) + 1, np.int32)
    np.add.at(slot_bounds, slots + 1, 1)
    np.cumsum(slot_bounds, out=slot_bounds, dtype=np.int32)
    return _QGramIndex(
        points=texts.values,
        item_ids=items["item_id"].combine_chunks(),
        items=item_idx,
        starts=starts,
        lengths=lengths,
        n_windows=n_windows,
        needed=min_hits,
        slot_bits=slot_bits,
        slot_bounds=slot_bounds,
        gram_passages=passage_idx[order],
        gram_offsets=offsets[order],
    )


def _search_batches(
    batches: Batches, items: pa.Table, matching: MatchOptions
) -> Batches:
    index = _build_index(items, matching)
    if not len(index.starts):
        return
    width = (
        int(matching.budgets(np.append(index.lengths, matching.passage_chars)).max())
        + 1
    )
    for batch in split_batches(batches):
        texts = _pad_texts(normalise(batch["text"]), width)
        for doc_idx, item_idx, edit_rates in _find_matches(
            texts, index, matching, width
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "item_id": index.item_ids.take(item_idx),
                    "edit_rate": edit_rates,
                }
            )


def _find_matches(
    texts: Packed, index: _QGramIndex, matching: MatchOptions, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield text indices, item indices and edit rates for passage matches, then window matches.

    An exact match cannot be improved, so an item's windows are skipped in a text that has one.
    """
    passage_idx, diagonals, hits = _find_candidate_bands(texts.values, index, width)
    item_idx = index.items[passage_idx]
    n_items = len(index.item_ids)
    margin = width - 1

    def align_bands(bands: np.ndarray, shift: np.ndarray | int, lengths: np.ndarray):
        starts = index.starts[passage_idx[bands]] + shift
        first_diagonals = diagonals[bands] + shift - margin
        edits, ends = banded_edit_distance(
            index.points,
            starts,
            lengths,
            texts.values,
            first_diagonals,
            width + 2 * margin,
        )
        is_match = edits <= matching.budgets(lengths)
        doc_idx = texts.owners_at((ends - lengths // 2)[is_match])
        return doc_idx, item_idx[bands[is_match]], (edits / lengths)[is_match]

    def get_exact_match_keys(
        doc_idx: np.ndarray, item_idx: np.ndarray, edit_rates: np.ndarray
    ) -> np.ndarray:
        return (doc_idx * n_items + item_idx)[edit_rates == 0]

    passage_bands = np.flatnonzero(
        hits >= matching.needed_hits(index.lengths[passage_idx])
    )
    yield (
        matches := align_bands(
            passage_bands, 0, index.lengths[passage_idx[passage_bands]]
        )
    )
    exact_keys = get_exact_match_keys(*matches)

    window_len = np.full_like(passage_idx, matching.passage_chars)
    n_windows = index.n_windows[passage_idx] * (
        hits >= matching.needed_hits(window_len)
    )
    first_doc, last_doc = (
        texts.owners_at(diagonals + window_len // 2 + offset)
        for offset in (-margin, n_windows + width + margin)
    )
    pair_keys = np.where(first_doc == last_doc, first_doc * n_items + item_idx, -1)
    for chunk in slice_by_cost(n_windows, _WINDOWS_AT_ONCE):
        bands = chunk.start + np.flatnonzero(
            n_windows[chunk] * ~np.isin(pair_keys[chunk], exact_keys)
        )
        rows, shift = repeat_indices(n_windows[bands])
        starts, n_chars = (
            index.starts[passage_idx[bands]],
            n_windows.max() + matching.passage_chars,
        )
        cum_shared = _count_shared_qgrams(
            index.points, starts, n_chars, texts.values, diagonals[bands], width
        )
        n_shared = (
            cum_shared[rows, shift + window_len[rows] - Q + 1] - cum_shared[rows, shift]
        )
        is_candidate = n_shared >= matching.needed_hits(window_len[rows])
        yield (
            matches := align_bands(
                bands[rows[is_candidate]],
                shift[is_candidate],
                window_len[rows[is_candidate]],
            )
        )
        exact_keys = np.union1d(exact_keys, get_exact_match_keys(*matches))


def _count_shared_qgrams(
    patterns: np.ndarray,
    starts: np.ndarray,
    n_chars: int,
    text: np.ndarray,
    diagonals: np.ndarray,
    width: int,
) -> np.ndarray:
    """For each band and offset, count the preceding q-grams that match exactly within the band."""
    pattern_chars = patterns.take(starts[:, None] + np.arange(n_chars), mode="clip")
    text_chars = text.take(
        diagonals[:, None] + np.arange(n_chars + 2 * width - 1), mode="clip"
    )
    is_equal = (
        sliding_window_view(text_chars, n_chars, axis=1) == pattern_chars[:, None]
    )
    qgram_matches = reduce(
        np.logical_and, (is_equal[..., i : n_chars - Q + 1 + i] for i in range(Q))
    )
    return np.pad(qgram_matches.any(axis=1).cumsum(axis=1), ((0, 0), (1, 0)))


def _pad_texts(texts: Packed, pad_width: int) -> Packed:
    """Pad the texts with zeros, which never match, so that no match can span two texts."""
    padded = np.insert(texts.values, np.repeat(texts.bounds, pad_width), 0)
    return Packed(padded, texts.bounds + pad_width * np.arange(len(texts.bounds)))


def _find_candidate_bands(
    code_points: np.ndarray, index: _QGramIndex, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage, first diagonal and hit count of each band meeting the q-gram threshold.

    Hits are counted in bins of ``width`` diagonals, and a band consists of two adjacent bins.
    """
    slots = _hash_qgrams(code_points, index.slot_bits)
    slot_starts = index.slot_bounds[slots]
    n_hits = index.slot_bounds[slots + 1] - slot_starts
    hit_positions = np.flatnonzero(n_hits)
    max_span = int(index.gram_offsets.max()) + Q
    n_bins = (len(code_points) + max_span) // width + 2

    candidates = [np.empty((2, 0), np.int64)]
    for chunk in slice_by_cost(n_hits[hit_positions], _HITS_AT_ONCE):
        # Overlap the next chunk enough to include all hits of the bands that start in this one.
        stop = np.searchsorted(
            hit_positions, hit_positions[chunk.stop - 1] + max_span + 2 * width
        )
        chunk_positions = hit_positions[chunk.start : stop]
        position_idx, slot_offsets = repeat_indices(n_hits[chunk_positions])
        positions = chunk_positions[position_idx]
        gram_idx = slot_starts[positions] + slot_offsets
        bin_idx = (positions - index.gram_offsets[gram_idx] + max_span) // width
        keys, counts = np.unique(
            index.gram_passages[gram_idx] * n_bins + bin_idx, return_counts=True
        )
        counts[:-1] += counts[1:] * (np.diff(keys) == 1)
        is_candidate = counts >= index.needed[keys // n_bins]
        candidates.append(np.stack([keys[is_candidate], counts[is_candidate]]))
    keys, counts = np.concatenate(candidates, axis=1)
    keys, band_idx = np.unique(keys, return_inverse=True)
    hits = np.zeros(len(keys), np.int64)
    np.maximum.at(hits, band_idx, counts)
    passage_idx, bin_idx = np.divmod(keys, n_bins)
    return passage_idx, bin_idx * width - max_span, hits

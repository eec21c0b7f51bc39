"""Seed index over a block of texts that finds every candidate match within an edit budget.

A text with a budget of ``k`` edits starts with ``k + 2`` equal-length *segments*. In its alignment
with a near-duplicate, take the last segment ``i`` (zero-based) preceded by at least ``i`` edits.
Then exactly ``i`` edits precede it, it contains none, and the next ``j`` segments contain at most
``j``. One half of the next segment is therefore intact: either the first half, unshifted, or the
second half, shifted by at most one character.

Such a segment and half form a *seed*. Every near-duplicate pair shares one, however its edits are
distributed. Unrelated texts often share single segments but rarely share a seed.

The edit budget bounds how far a seed can shift, so texts are matched one *zone* of positions at a
time. The seeds of the indexed segments (*entries*) are sorted together with the seeds at every
position of the query texts (*probes*), and only the few that collide are kept. A seed that recurs
throughout a zone, as in a repeated phrase, is stored once and matches any position in that zone,
which avoids a cross product of its positions in the two texts. Similar texts share most of their
seeds, so these *hits* are checked per text pair, and individually only if that is inconclusive.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillstar.llm.alignment import banded_edit_distance
from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    Packed,
    lengths_to_bounds,
    coalesce_chunks,
    run_bounds,
    slice_by_cost,
)
from tillstar.llm.text import code_points

_PLACES_AT_ONCE = 1 << 16
_SEGMENTS_AT_ONCE = 1 << 15
_HITS_AT_ONCE = 1 << 16
_PROBES_AT_ONCE = 3 << 24
_LARGE_RUN_THRESHOLD = 16
_LOW_ENTRY_THRESHOLD = 4
_LOW_SEED_THRESHOLD = 4
_HIGH_SEED_THRESHOLD = 12
_WORD_BYTES = 4
_LOOKAHEAD_SEGMENTS = 4
# Narrower zones produce fewer spurious collisions, but index more seeds twice.
_BUDGETS_PER_ZONE = 1.25
# A denser Bloom filter has more false positives, but is more likely to stay in the CPU cache.
_SEGMENTS_PER_SLOT = 4
_GOLDEN_32 = np.uint32(GOLDEN_RATIO_64 >> 32)
# Separate salts distinguish the two halves of a segment.
_SALTS = 0x27D4_EB2F, 0xC2B2_AE35

# Batches of seeds as (hashes, payloads). A payload is the low bits: the text id and position.
_SeedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class SeedIndex(NamedTuple):
    """The low bytes of the indexed texts and their segmentation. ``by_group`` sorts rows by group.

    A seed is packed into one integer: its hash, then a ``seed_bits`` payload with its text id and,
    in the low ``place_bits``, its position. Ids go to indexed texts in group order, then to query
    texts. An entry's position is its segment number, and a probe's is its offset. A recurring seed
    has all position bits set. For each id, ``traits`` packs a group code above a 32-bit length.
    """

    texts: Packed
    sizes: np.ndarray
    groups: np.ndarray
    budgets: np.ndarray
    by_group: np.ndarray
    percent: int
    segment_chars: int
    zone_chars: int
    n_zones: int
    place_bits: int
    seed_bits: int = 0
    traits: np.ndarray | None = None


class _Matches(NamedTuple):
    """Colliding seeds for the query texts before ``end``. Equal hashes form a numbered *run*.

    ``entries`` store the run id in place of the hash and are delimited by ``run_bounds``.
    ``probes`` store the run id in their low bits, so they sort by text.
    """

    entries: np.ndarray
    run_bounds: np.ndarray
    probes: np.ndarray
    end: int


class _Hits(NamedTuple):
    """Collisions between an entry and one of ``probes``, grouped by text pair.

    Each key packs the row of the query text's first probe, the entry and, in the low ``row_bits``,
    the row of the matching probe.
    """

    keys: np.ndarray
    pair_bounds: np.ndarray
    probes: np.ndarray
    row_bits: int


def build_index(
    texts: pa.Array | Packed, groups: np.ndarray, percent: int
) -> SeedIndex:
    """Index strings of similar length, or their low bytes, for a minimum similarity of ``percent``."""
    texts = _low_bytes(texts if isinstance(texts, Packed) else code_points(texts))
    sizes = texts.lengths
    budgets = sizes * (100 - percent) // 100
    n_chars = max(int((sizes // (budgets + 2)).min()), 1)
    n_segments = int(budgets.max()) + 2
    n_positions = int(budgets.max()) * n_chars + 1
    n_zones = max(int(n_positions / (_BUDGETS_PER_ZONE * n_segments)), 1)
    zone_chars = -(-n_positions // n_zones)
    layout = (
        n_chars,
        zone_chars,
        n_zones,
        max(n_segments, n_zones * zone_chars).bit_length(),
    )
    return SeedIndex(
        texts, sizes, groups, budgets, np.argsort(groups), percent, *layout
    )


def find_candidate_pairs(
    index: SeedIndex, texts: Packed, groups: np.ndarray, are_held: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate near-duplicate pairs as (index rows, query rows), ordered by query row.

    The query ``texts`` are code points or their low bytes, and only match indexed texts at least as
    long. Each call scans the whole index, so pass large batches. A query's candidates with the most
    shared seeds come first. Set ``are_held`` only if the queries are the last rows of the index, so
    that their entries can be reused as probes.
    """
    n_indexed = len(index.groups)
    emitted = np.empty(0, np.int64)
    texts = _low_bytes(texts)
    _, group_codes = np.unique(
        np.append(index.groups[index.by_group], groups), return_inverse=True
    )
    traits = group_codes << 32 | np.append(index.sizes[index.by_group], texts.lengths)
    index = index._replace(
        seed_bits=len(traits).bit_length() + index.place_bits, traits=traits
    )
    hits = _shared_seeds(index, texts, groups, are_held)
    for index_rows, segment, query_rows, offsets, n_seeds in coalesce_chunks(
        hits, _HITS_AT_ONCE
    ):
        pairs, pair_idx = np.unique(
            query_rows * n_indexed + index_rows, return_inverse=True
        )
        seed_counts = np.bincount(pair_idx, n_seeds)
        accepted = seed_counts > _LOW_SEED_THRESHOLD
        accepted[pair_idx[segment < 0]] = True
        pending = np.flatnonzero(~accepted[pair_idx])
        accepted[
            pair_idx[
                pending[
                    _passes_lookahead_check(
                        index,
                        texts,
                        index_rows[pending],
                        segment[pending],
                        offsets[pending],
                    )
                ]
            ]
        ] = True

        # The last query's seeds may continue in the next batch, so track its pairs to deduplicate.
        pairs = pairs[accepted][
            np.lexsort([-seed_counts[accepted], pairs[accepted] // n_indexed])
        ]
        pairs = pairs[~np.isin(pairs, emitted, assume_unique=True, kind="sort")]
        emitted = np.append(emitted, pairs)
        emitted = emitted[emitted >= query_rows.max() * n_indexed]
        yield pairs % n_indexed, pairs // n_indexed


def _low_bytes(texts: Packed) -> Packed:
    """Truncate each code point to its low byte, which never increases an edit distance."""
    return Packed(texts.values.astype(np.uint8, copy=False), texts.bounds)


def _chunk_slices(first: int, end: int, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, end)) for start in range(first, end, size))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def _read_words(
    texts: Packed, part: slice, offset: int, n_positions: int
) -> np.ndarray:
    """Return one row per text in ``part``, with the four-byte word at each position from ``offset``.

    A row may extend into the following texts.
    """
    values = texts.values[texts.bounds[part.start] :]
    width = n_positions + _WORD_BYTES - 1
    starts = texts.bounds[part] - texts.bounds[part.start] + offset
    if len(values) < starts[-1] + width:
        values = np.pad(values, (0, starts[-1] + width - len(values)))
    windows = np.ndarray(len(values) - width + 1, f"V{width}", values, strides=(1,))[
        starts
    ]
    return np.ndarray((len(starts), n_positions), "<u4", windows, strides=(width, 1))


def _half_hashes(
    words_at: Callable[[int], np.ndarray], n_chars: int
) -> Iterator[np.ndarray]:
    """Yield the flattened hashes of each half of the segments, given their words at each offset."""
    for (start, end), salt in zip(pairwise([0, n_chars // 2, n_chars]), _SALTS):
        if end - start < _WORD_BYTES:
            hashes = (words_at(start) & (1 << 8 * (end - start)) - 1) * salt
        else:
            hashes = words_at(end - _WORD_BYTES) * salt
        for offset in range(start, end - _WORD_BYTES, _WORD_BYTES):
            hashes += words_at(offset)
            hashes *= salt
        yield hashes.ravel()


def _bloom_masks(hashes: np.ndarray) -> np.ndarray:
    first, second = hashes >> 22, hashes >> 27
    first &= 31
    np.left_shift(1, first, out=first)
    first |= np.left_shift(1, second, out=second)
    return first


def _set_bits(table: np.ndarray, slots: np.ndarray, bits: np.ndarray) -> None:
    """A faster ``np.bitwise_or.at``. Only one write per slot persists, so lost writes are retried."""
    table[slots] = table.take(slots, mode="wrap") | bits
    lost_writes = np.flatnonzero(bits & ~table[slots] != 0)
    np.bitwise_or.at(table, slots[lost_writes], bits[lost_writes])


def _bloom_slots(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 33 - len(bloom_filter).bit_length()).astype(np.intp)


def _append_seeds(
    seeds: np.ndarray, n_seeds: int, batches: _SeedBatches, seed_bits: int
) -> int:
    """Pack and append seeds after the first ``n_seeds``, and return the new count."""
    for hashes, payloads in batches:
        added = seeds[n_seeds : n_seeds + len(hashes)]
        added[:] = hashes
        added <<= seed_bits
        added |= payloads.view(np.uint64)
        n_seeds += len(hashes)
    return n_seeds


def _generate_entries(
    index: SeedIndex, bloom_filter: np.ndarray, zone: int, max_length: int
) -> _SeedBatches:
    """Yield a zone's entries for queries up to ``max_length``, and add them to ``bloom_filter``.

    The filter stores a seed's half in the slot of its segment, so one lookup covers all seeds at a
    position. Each slot has 32 bits for first halves and 32 for second halves.
    """
    # The query is no longer than the indexed text, so insertions before a seed must be offset by
    # deletions after it. A segment is therefore indexed if its text's budget covers its segment
    # number, its distance to the zone and the minimum length difference.
    n_chars = index.segment_chars
    segments = np.arange(index.budgets.max() + 1)
    distances = zone * index.zone_chars - segments * n_chars
    segments = segments[
        np.maximum(distances, 1 - index.zone_chars - distances) <= segments
    ]
    n_indexed = len(index.groups)
    n_columns = len(segments) + 1
    if not len(segments):
        return
    sentinel = index.budgets.max() + 1
    prefix_costs = np.append(segments, sentinel)
    total_costs = np.append(segments + distances[segments], sentinel)
    slack = index.budgets - (index.sizes - max_length).clip(0, index.budgets)
    shifted_ids = np.empty(n_indexed, np.int64)
    shifted_ids[index.by_group] = np.arange(n_indexed) << index.place_bits

    for part in _chunk_slices(0, n_indexed, _SEGMENTS_AT_ONCE // n_columns + 1):
        words = _read_words(
            index.texts, part, segments[0] * n_chars, n_columns * n_chars
        )
        first_half, second_half = _half_hashes(
            lambda offset, words=words: words[:, offset::n_chars].copy(), n_chars
        )
        in_budget = (prefix_costs <= index.budgets[part, None]) & (
            total_costs <= slack[part, None]
        )
        flat_idx = np.flatnonzero(in_budget)
        segment_hashes = (first_half + second_half).take(flat_idx) * _GOLDEN_32
        first_half = first_half[1:].take(flat_idx)
        second_half = second_half[1:].take(flat_idx)
        masks = _bloom_masks(second_half).astype(np.uint64) << 32 | _bloom_masks(
            first_half
        )
        _set_bits(bloom_filter, _bloom_slots(bloom_filter, segment_hashes), masks)
        payloads = (
            shifted_ids[part, None] + (segments[0] + np.arange(n_columns))
        ).take(flat_idx)
        yield segment_hashes + first_half, payloads
        yield segment_hashes + second_half, payloads


def _generate_probes(
    index: SeedIndex,
    bloom_filter: np.ndarray,
    zone: int,
    texts: Packed,
    part: slice,
    n_self_probes: np.ndarray,
) -> _SeedBatches:
    """Yield a zone's probes that pass the filter, except each text's first ``n_self_probes`` entries."""
    n_chars = index.segment_chars
    n_steps = index.zone_chars
    n_rows = part.stop - part.start
    words = _read_words(texts, part, zone * n_steps, n_steps + 2 * n_chars).T.copy()
    halves = list(
        _half_hashes(
            lambda offset: words[offset : offset + n_steps + n_chars + 1], n_chars
        )
    )
    segment_hashes = halves[0][: n_steps * n_rows] + halves[1][: n_steps * n_rows]
    segment_hashes *= _GOLDEN_32
    slot_values = (
        bloom_filter.take(_bloom_slots(bloom_filter, segment_hashes), mode="wrap")
        .view("<u4")
        .reshape(-1, 2)
    )
    offsets = zone * n_steps + np.arange(n_steps)
    aligned_steps = slice(-offsets[0] % n_chars, None, n_chars)
    is_new = offsets[aligned_steps, None] // n_chars >= n_self_probes[part]
    # A flat index is `step * n_rows + row`. Shifting it and adding its step's base gives the payload.
    payload_bases = (
        len(index.groups) + part.start - np.arange(n_steps) * n_rows
    ) << index.place_bits
    payload_bases += offsets
    for half, set_bits, shifts in zip(halves, slot_values.T, ([0], [-1, 0, 1])):
        required_bits = _bloom_masks(half)
        unset_bits = ~set_bits
        for shift in shifts:
            next_segment = slice(
                (n_chars + shift) * n_rows, (n_chars + shift + n_steps) * n_rows
            )
            passes_filter = required_bits[next_segment] & unset_bits == 0
            if not shift:
                passes_filter.reshape(n_steps, n_rows)[aligned_steps] &= is_new
            (flat_idx,) = passes_filter.nonzero()
            payloads = payload_bases.take(flat_idx // n_rows) + (
                flat_idx << index.place_bits
            )
            yield segment_hashes.take(flat_idx) + half[next_segment].take(
                flat_idx
            ), payloads


def _chunk_by_run(index: SeedIndex, seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Split sorted seeds into small chunks at run boundaries."""
    starts = seeds.searchsorted(
        seeds[:: 2 * _PLACES_AT_ONCE] >> index.seed_bits << index.seed_bits
    )
    return (
        seeds[start:end] for start, end in pairwise([*np.unique(starts), len(seeds)])
    )


def _find_colliding_seeds(index: SeedIndex, seeds: np.ndarray) -> Packed:
    """Return the runs of sorted seeds that have more than one member, with hashes stripped."""
    same_hash = np.zeros(len(seeds) + 1, bool)
    same_hash[1:-1] = seeds[1:] ^ seeds[:-1] < 1 << index.seed_bits
    seeds = seeds.compress(same_hash[:-1] | same_hash[1:])

    recurring = np.flatnonzero(
        seeds[:-_LOW_SEED_THRESHOLD] ^ seeds[_LOW_SEED_THRESHOLD:]
        < 1 << index.place_bits
    )
    if len(recurring):
        seeds[recurring] |= (1 << index.place_bits) - 1
        seeds = np.delete(
            seeds, recurring + np.arange(1, _LOW_SEED_THRESHOLD + 1)[:, None]
        )
    bounds = run_bounds(seeds >> index.seed_bits)
    return Packed(seeds.view(np.int64) & (1 << index.seed_bits) - 1, bounds)


def _derive_self_probes(
    index: SeedIndex, entries: np.ndarray, zone: int, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the entries that also act as probes in this zone, and those probes.

    ``query_ids`` maps each indexed text to its id as a query, or to 0 if it is not one.
    """
    text_ids, segments, recurs = _unpack_seeds(index, entries)
    text_ids = query_ids.take(text_ids)
    positions = segments * index.segment_chars
    entry_idx = np.flatnonzero(
        (text_ids > 0) & (recurs | (positions // index.zone_chars == zone))
    )
    positions[recurs] = segments[recurs]
    return entry_idx, (text_ids << index.place_bits | positions).take(entry_idx)


def _check_hit_constraints(
    index: SeedIndex, entries: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of hits that pass the group and length checks, and the position check as well."""
    indexed_ids, segment, entry_recurs = _unpack_seeds(index, entries)
    query_ids, positions, probe_recurs = _unpack_seeds(index, probes)
    indexed_traits = index.traits.take(indexed_ids)
    query_traits = index.traits.take(query_ids)
    sizes = indexed_traits & 0xFFFF_FFFF
    length_diff = sizes - (query_traits & 0xFFFF_FFFF)
    budgets = sizes * (100 - index.percent) // 100
    is_eligible = (
        (length_diff >= 0)
        & (length_diff <= budgets)
        & (indexed_traits ^ query_traits > 0xFFFF_FFFF)
    )

    # Edits before a seed must account for its shift, and the rest for the length difference after it.
    shift = positions - segment * index.segment_chars
    in_range = (abs(shift) <= segment) & (abs(shift + length_diff) <= budgets - segment)
    return is_eligible, is_eligible & (in_range | entry_recurs | probe_recurs)


def _find_candidate_runs(
    index: SeedIndex,
    seeds: np.ndarray,
    zone: int,
    query_ids: np.ndarray,
    first_run_id: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries, entry counts and probes of the runs that may contain a valid hit."""
    colliding, bounds = _find_colliding_seeds(index, seeds)
    is_entry = colliding < len(index.groups) << index.place_bits
    runs = np.zeros(len(colliding), np.int64)
    runs[bounds[1:-1]] = 1
    runs = runs.cumsum()
    n_entries = np.bincount(runs.compress(is_entry), minlength=len(bounds) - 1)
    has_match = n_entries.take(runs) > is_entry
    entry_idx = np.flatnonzero(has_match & is_entry)
    probe_idx = np.flatnonzero(has_match & ~is_entry)
    self_probe_idx, probes = _derive_self_probes(
        index, colliding[entry_idx], zone, query_ids
    )
    probes, runs = (
        np.append(probes, colliding[probe_idx]),
        runs[np.append(entry_idx[self_probe_idx], probe_idx)],
    )

    # Most short runs are spurious collisions, which are cheaper to prune than to keep.
    n_hits = n_entries.take(runs)
    keep_mask = n_hits > _LOW_ENTRY_THRESHOLD
    rows = [
        np.flatnonzero(~keep_mask & (n_hits > step))
        for step in range(_LOW_ENTRY_THRESHOLD)
    ]
    entry_rows = np.concatenate(
        [bounds[runs[step_rows]] + step for step, step_rows in enumerate(rows)]
    )
    rows = np.concatenate(rows)
    keep_mask[
        rows.compress(
            _check_hit_constraints(index, colliding[entry_rows], probes[rows])[1]
        )
    ] = True
    probes, runs = probes.compress(keep_mask), runs.compress(keep_mask)

    run_ids = np.bincount(runs, minlength=len(n_entries))
    probed_runs = np.flatnonzero(run_ids > 0)
    run_ids[probed_runs], lengths = (
        first_run_id + np.arange(len(probed_runs)),
        n_entries[probed_runs],
    )
    entries = colliding[_concat_ranges(bounds[probed_runs], lengths)]
    entries |= np.repeat(run_ids[probed_runs] << index.seed_bits, lengths)
    return (
        entries,
        lengths.astype(np.int32),
        probes << 64 - index.seed_bits | run_ids[runs],
    )


def _match_seeds(
    index: SeedIndex, texts: Packed, start: int, are_held: bool
) -> _Matches:
    """Match query texts from ``start`` onwards, stopping once the probe limit is exceeded."""
    n_indexed = len(index.groups)
    end = len(texts.bounds) - 1
    n_runs = 0
    seed_bits = index.seed_bits
    n_self_probes = are_held * (texts.lengths * (100 - index.percent) // 100 + 1)
    query_ids = (index.by_group + end) * (
        are_held & (index.by_group + end >= n_indexed + start)
    )
    buffers = entries, lengths, probes = bytearray(), bytearray(), bytearray()
    n_segments = int((index.budgets + 1).sum())
    max_probes = _PROBES_AT_ONCE // (index.n_zones + 1)
    seeds = np.empty(
        2 * n_segments + max_probes + 4 * (_PLACES_AT_ONCE + index.zone_chars), "u8"
    )
    max_length = texts.lengths.max()
    n_slots = n_segments // (_SEGMENTS_PER_SLOT * index.n_zones) + 1
    bloom_filter = np.empty(1 << n_slots.bit_length(), np.uint64)
    for zone in range(index.n_zones):
        bloom_filter.fill(0)
        n_seeds = n_entries = _append_seeds(
            seeds,
            0,
            _generate_entries(index, bloom_filter, zone, max_length),
            seed_bits,
        )
        for part in _chunk_slices(start, end, _PLACES_AT_ONCE // index.zone_chars + 1):
            probe_batches = _generate_probes(
                index, bloom_filter, zone, texts, part, n_self_probes
            )
            n_seeds = _append_seeds(seeds, n_seeds, probe_batches, seed_bits)
            if n_seeds > n_entries + max_probes:
                end = part.stop
                break
        seeds[:n_seeds].sort()
        for chunk in _chunk_by_run(index, seeds[:n_seeds]):
            matched = _find_candidate_runs(index, chunk, zone, query_ids, n_runs)
            for buffer, values in zip(buffers, matched):
                buffer += values.data
            n_runs += len(matched[1])
    probes = np.frombuffer(probes, np.uint64)
    probes.sort()
    upper_bound = np.uint64(n_indexed + end << 64 - index.seed_bits + index.place_bits)
    probes = probes[: probes.searchsorted(upper_bound)]
    bounds = lengths_to_bounds(np.frombuffer(lengths, "i4"))
    return _Matches(np.frombuffer(entries, np.int64), bounds, probes, end)


def _shared_seeds(
    index: SeedIndex, texts: Packed, groups: np.ndarray, are_held: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the index row, segment, query row, offset in ``texts`` and weight of each valid hit.

    The segment is -1 if the seed recurs in either text. The weight is the number of seeds the hit
    represents, since one valid hit is enough for a pair that shares many.
    """
    sorted_groups = index.groups[index.by_group]
    start = 0
    group_bounds = [
        sorted_groups.searchsorted(groups, side) for side in ("left", "right")
    ]
    while start < len(groups):
        matches = _match_seeds(index, texts, start, are_held)
        for hits in _meetings(index, matches, group_bounds):
            hit_idx, n_seeds = _filter_hits_by_position(index, hits)
            entries, probes = _get_hit_seeds(index, hits, hit_idx)
            indexed_ids, segment, entry_recurs = _unpack_seeds(index, entries)
            query_rows, positions, probe_recurs = _unpack_seeds(index, probes)
            segment[entry_recurs | probe_recurs] = -1
            query_rows -= len(sorted_groups)
            yield index.by_group[indexed_ids], segment, query_rows, texts.bounds[
                query_rows
            ] + positions, n_seeds
        start = matches.end


def _filter_hits_by_position(
    index: SeedIndex, hits: _Hits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hits at valid positions, and how many hits each represents."""
    starts = hits.pair_bounds[:-1]
    n_hits = np.diff(hits.pair_bounds)
    midpoints = starts + n_hits // 2
    is_eligible, is_valid = _check_hit_constraints(
        index, *_get_hit_seeds(index, hits, midpoints)
    )
    accepted = is_valid & (n_hits > _HIGH_SEED_THRESHOLD)
    pending_pairs = np.flatnonzero(is_eligible & ~accepted & (is_valid | (n_hits > 1)))
    hit_idx = _concat_ranges(starts[pending_pairs], n_hits[pending_pairs])
    hit_idx = hit_idx.compress(
        _check_hit_constraints(index, *_get_hit_seeds(index, hits, hit_idx))[1]
    )
    return np.append(midpoints[accepted], hit_idx), np.append(
        n_hits[accepted], np.ones_like(hit_idx)
    )


def _unpack_seeds(
    index: SeedIndex, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack hash-stripped seeds into text ids, positions and a mask of recurring seeds."""
    position_mask = (1 << index.place_bits) - 1
    positions = seeds & position_mask
    return seeds >> index.place_bits, positions, positions == position_mask


def _meetings(
    index: SeedIndex, matches: _Matches, group_bounds: list[np.ndarray]
) -> Iterator[_Hits]:
    """Join each probe to the entries of its run, yielding hits in query order."""
    row_bits = (63 - index.seed_bits) // 2
    for chunk in _chunk_slices(
        0, len(matches.probes), min(_HITS_AT_ONCE, 1 << row_bits - 1)
    ):
        probes, starts, n_hits = _entry_ranges(index, matches, chunk, group_bounds)
        text_bounds = run_bounds(probes >> index.place_bits)
        rows = np.repeat(
            text_bounds[:-1] << index.seed_bits + row_bits, np.diff(text_bounds)
        )
        rows |= np.arange(len(probes))
        for part in slice_by_cost(n_hits, _HITS_AT_ONCE):
            keys = matches.entries.take(_concat_ranges(starts[part], n_hits[part]))
            keys &= (1 << index.seed_bits) - 1
            keys <<= row_bits
            keys |= np.repeat(rows[part], n_hits[part])
            keys.sort()
            yield _Hits(
                keys, run_bounds(keys >> index.place_bits + row_bits), probes, row_bits
            )


def _get_hit_seeds(
    index: SeedIndex, hits: _Hits, hit_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry and probe of each selected hit."""
    keys = hits.keys.take(hit_idx)
    entries = keys >> hits.row_bits & (1 << index.seed_bits) - 1
    return entries, hits.probes.take(keys & (1 << hits.row_bits) - 1)


def _entry_ranges(
    index: SeedIndex, matches: _Matches, chunk: slice, group_bounds: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probes in ``chunk`` in order, each with the start and length of its entry range.

    ``group_bounds`` holds the start and end ids of the indexed texts in each query's group. A large
    run is split into two ranges that skip those ids, to avoid joining a group to itself.
    """
    run_bits = 64 - index.seed_bits
    probes = (matches.probes[chunk] >> run_bits).view(np.int64)
    runs = (matches.probes[chunk] & (1 << run_bits) - 1).view(np.int64)
    starts = matches.run_bounds[runs]
    ends = matches.run_bounds[1:][runs]
    split_idx = np.flatnonzero(ends - starts > _LARGE_RUN_THRESHOLD)
    rows = (probes[split_idx] >> index.place_bits) - len(index.groups)
    shares_group = group_bounds[1][rows] - group_bounds[0][rows] > 1
    split_idx, rows = split_idx[shares_group], rows[shares_group]
    low, high = (
        runs[split_idx] << index.seed_bits | bound[rows] << index.place_bits
        for bound in group_bounds
    )
    _, unique_idx, inverse = np.unique(low, return_index=True, return_inverse=True)
    skip_starts, skip_ends = (
        matches.entries.searchsorted(bound[unique_idx])[inverse]
        for bound in (low, high)
    )
    starts = np.insert(starts, split_idx + 1, skip_ends)
    ends = np.insert(ends, split_idx, skip_starts)
    return np.insert(probes, split_idx, probes[split_idx]), starts, ends - starts


def _passes_lookahead_check(
    index: SeedIndex,
    texts: Packed,
    index_rows: np.ndarray,
    segment: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Check whether the next few segments after each seed's segment are within their edit budget."""
    n_chars = index.segment_chars
    lookahead = _LOOKAHEAD_SEGMENTS
    starts = (segment + 1) * n_chars
    lengths = np.minimum(lookahead * n_chars, index.sizes[index_rows] - starts)
    indexed_spans = index.texts.values, index.texts.bounds[index_rows] + starts, lengths
    edits, _ = banded_edit_distance(
        *indexed_spans, texts.values, offsets + n_chars - lookahead, 2 * lookahead + 1
    )
    return edits <= np.minimum(lookahead, index.budgets[index_rows] - segment)

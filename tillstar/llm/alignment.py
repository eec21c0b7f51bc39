"""Bounded Levenshtein distance (insert, delete, substitute) for verifying candidate matches."""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstar.llm.arrays import GOLDEN_RATIO_64, Packed, run_bounds, slice_by_cost

_CELLS_AT_ONCE = 1 << 18
_MAX_STRIDE = 1 << 12
_MIN_SEGMENT_LENGTH = 64
# Up to budget / _SMALL_EDIT_BUDGET edits, diagonal transition is far cheaper than the full band.
_SMALL_EDIT_BUDGET = 10
_GRAM_BYTES = 4
_BINS_PER_GRAM = 2
_MAX_BIN_BITS = 16


def banded_edit_distance(
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    text: np.ndarray,
    diagonals: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Align each slice of ``patterns`` to ``text`` within a band of ``width`` diagonals.

    Each band starts at the slice's entry in ``diagonals``, and an alignment may start and end
    anywhere in it. Returns the minimum edit distance and end position for each slice. Positions
    outside the text are clamped to its first or last value.
    """
    distances, ends = np.zeros((2, len(starts)), np.int64)
    shifts = [1 << power for power in range(int(width - 1).bit_length())]
    for batch in slice_by_cost(lengths + width, _CELLS_AT_ONCE):
        max_length = lengths[batch].max()
        pattern_values = patterns.take(
            starts[batch] + np.arange(max_length)[:, None], mode="clip"
        )
        text_values = text.take(
            diagonals[batch] + np.arange(max_length + width)[:, None], mode="clip"
        )
        costs = np.zeros(
            (width, pattern_values.shape[1]), np.min_scalar_type(max_length + width)
        )
        last_rows = set(np.unique(lengths[batch] - 1).tolist())
        for row in range(max_length):
            deletion_costs = costs[1:] + 1
            costs += text_values[row : row + width] != pattern_values[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for shift in shifts:
                np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
            if row in last_rows:
                finished = np.flatnonzero(lengths[batch] == row + 1)
                distances[batch][finished] = costs[:, finished].min(axis=0)
                ends[batch][finished] = costs[:, finished].argmin(axis=0)
    return distances, diagonals + lengths + ends


def find_approximate_matches(
    pattern: np.ndarray, text: np.ndarray, budget: int
) -> list[tuple[int, int, int]]:
    """Return ``(distance, start, end)`` for each end position matching within ``budget`` edits."""
    # Encode each DP cell as distance * scale + start, so a single minimum propagates both values.
    scale = len(text) + 1
    insertion_costs = np.arange(scale) * scale
    dp_row = np.arange(scale)
    for value in pattern:
        substitution_costs = dp_row[:-1] + scale * (text != value)
        dp_row += scale
        np.minimum(dp_row[1:], substitution_costs, out=dp_row[1:])
        dp_row = np.minimum.accumulate(dp_row - insertion_costs) + insertion_costs
    ends = np.flatnonzero(dp_row // scale <= budget)
    return [(*divmod(int(dp_row[end]), scale), int(end)) for end in ends]


def edit_distance_lower_bound(
    texts: Packed, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the edit distance for pairs of byte strings, all of similar length.

    Uses a q-gram count filter over hashed bins: one edit changes at most four of a text's 4-grams.
    """
    lengths = texts.lengths
    bin_bits = min(int(_BINS_PER_GRAM * lengths.max()).bit_length(), _MAX_BIN_BITS)
    counts = np.zeros((len(lengths), 1 << bin_bits), np.min_scalar_type(lengths.max()))
    padded = np.pad(texts.values, (0, _GRAM_BYTES))
    grams = np.ndarray(len(texts.values), "<u4", padded, strides=(1,))
    for batch in slice_by_cost(lengths + (1 << bin_bits), _CELLS_AT_ONCE // 4):
        hashes = grams[
            texts.bounds[batch.start] : texts.bounds[batch.stop]
        ] * np.uint32(GOLDEN_RATIO_64 >> 32)
        flat_indices = np.repeat(
            np.arange(batch.stop - batch.start) << bin_bits, lengths[batch]
        )
        flat_indices += hashes >> 32 - bin_bits
        np.add.at(counts[batch].ravel(), flat_indices, counts.dtype.type(1))

    overlap = np.zeros(len(left), np.int64)
    for batch in slice_by_cost(np.full(len(left), 1 << bin_bits), _CELLS_AT_ONCE):
        overlap[batch] = np.minimum(counts[left[batch]], counts[right[batch]]).sum(
            1, counts.dtype
        )
    # Floor division accounts for the last three 4-grams of a text, which extend into the next text.
    return (np.maximum(lengths[left], lengths[right]) - overlap) // _GRAM_BYTES


def within_edits(
    texts: Packed, left: np.ndarray, right: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Return whether the global edit distance of each pair of texts is at most its budget."""
    is_match = _within_budget_ukkonen(texts, left, right, budgets // _SMALL_EDIT_BUDGET)
    lengths = texts.lengths
    longer, shorter = np.where(
        lengths[left] >= lengths[right], [left, right], [right, left]
    )
    candidates = np.flatnonzero(
        ~is_match & (lengths[longer] - lengths[shorter] <= budgets)
    )
    costs = lengths[longer] + budgets + 1
    candidates = candidates[np.argsort(costs[candidates])]
    for start, end in pairwise(
        run_bounds(np.floor(2 * np.log2(costs[candidates]))).tolist()
    ):
        for batch in slice_by_cost(costs[candidates[start:end]], 2 * _CELLS_AT_ONCE):
            pairs = candidates[start:end][batch]
            is_match[pairs] = _within_budget_myers(
                texts, longer[pairs], shorter[pairs], budgets[pairs]
            )
    return is_match


def _within_budget_myers(
    texts: Packed, longer: np.ndarray, shorter: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Check edit budgets with the banded variant of Myers' bit-vector algorithm (Hyyro, 2003).

    Each pair occupies one lane of a big integer, with one bit per diagonal plus a carry bit.
    ``vp``/``vn`` and ``hp``/``hn`` mark the positive/negative vertical and horizontal deltas, and
    ``d0`` marks zero diagonal deltas. Both texts in a pair are zero-padded so that all lanes finish
    together; the padding does not affect the distance.

    Distances are non-decreasing along a diagonal, so a pair is pruned as soon as its final
    diagonal exceeds the budget.
    """
    lengths = [
        texts.bounds[indices + 1] - texts.bounds[indices]
        for indices in (longer, shorter)
    ]
    length_diffs = lengths[0] - lengths[1]
    n_columns = int(lengths[1].max())
    band_offsets = (budgets - length_diffs) // 2
    n_bits = 8 * (max(int(budgets.max()) + 1, n_columns.bit_length()) // 8 + 1)
    counter_bits = np.arange(n_columns.bit_length())

    def pad_texts(indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(indices), n_columns + n_bits), texts.values.dtype)
        spans = zip(
            offsets.tolist(),
            texts.bounds[indices].tolist(),
            texts.bounds[indices + 1].tolist(),
        )
        for row, (offset, start, end) in zip(rows, spans):
            row[offset : offset + end - start] = texts.values[start:end]
        return rows.astype(np.min_scalar_type(rows.max()))

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def unpack_bits(lanes: int) -> np.ndarray:
        data = np.frombuffer(lanes.to_bytes(bit_index.size // 8, "little"), np.uint8)
        return (
            np.unpackbits(data, bitorder="little")
            .view(np.int8)
            .reshape(bit_index.shape)
        )

    patterns = pad_texts(longer, band_offsets)
    targets = pad_texts(shorter, 0 * band_offsets)
    pairs, top_distances = np.arange(len(budgets)), band_offsets.copy()
    deltas = np.where(np.arange(n_bits) < band_offsets[:, None], -1, 1)
    segment_length = max(n_bits // 2, _MIN_SEGMENT_LENGTH)
    for col in range(0, n_columns, segment_length):
        bit_index = np.broadcast_to(np.arange(n_bits), deltas.shape)
        band_mask = pack_bits(bit_index < n_bits - 1)
        top_mask = pack_bits(bit_index == 0)
        vp = pack_bits(deltas > 0) & band_mask
        vn = pack_bits(deltas < 0)
        zero_delta_counts = 0
        n_steps = min(segment_length, n_columns - col)
        pattern_segment, target_segment = (
            padded[pairs, col : col + segment_length + n_bits]
            for padded in (patterns, targets)
        )
        for eq in _equalities(pattern_segment, target_segment[:, :n_steps], n_bits):
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
            hp = vn | (band_mask ^ (d0 | vp))
            hn = d0 & vp
            d0_shifted = d0 >> 1
            vp = hn | (band_mask ^ ((d0_shifted | hp) & band_mask))
            vn = d0_shifted & hp
            zero_delta_counts += d0 & top_mask

        top_distances[pairs] += n_steps - unpack_bits(zero_delta_counts)[
            :, counter_bits
        ] @ (1 << counter_bits)
        deltas = unpack_bits(vp) - unpack_bits(vn)
        distances = top_distances[pairs] + (
            deltas * (bit_index < (band_offsets + length_diffs)[pairs, None])
        ).sum(axis=1)
        is_active = distances <= budgets[pairs]
        pairs, deltas = pairs[is_active], deltas[is_active]
        if not len(pairs):
            break
    return np.isin(np.arange(len(budgets)), pairs)


def _equalities(
    patterns: np.ndarray, targets: np.ndarray, n_bits: int
) -> Iterator[int]:
    """Yield a match bitmask for each column of ``targets``, with one lane per row.

    Each lane marks which of the next ``n_bits`` pattern values equal the target value.
    """
    windows = sliding_window_view(patterns, n_bits, axis=1)[
        :, : targets.shape[1]
    ].swapaxes(0, 1)
    n_bytes = len(patterns) * n_bits // 8
    batch_size = _CELLS_AT_ONCE // (8 * n_bytes) + 1
    for batch_start in range(0, len(windows), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        matches = np.equal(windows[batch], targets.T[batch, :, None], order="C")
        data = np.packbits(matches, bitorder="little").tobytes()
        for start in range(0, len(data), n_bytes):
            yield int.from_bytes(data[start : start + n_bytes], "little")


def _within_budget_ukkonen(
    texts: Packed, left: np.ndarray, right: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Check edit budgets with Ukkonen's diagonal transition algorithm.

    Tracks the furthest-reaching position on each of ``2d + 1`` diagonals after ``d`` edits. The
    cost grows with the text length plus the square of the edit distance.
    """
    is_match = np.zeros(len(left), bool)
    lengths = texts.lengths
    windows = sliding_window_view(np.pad(texts.values, (0, _MAX_STRIDE)), _MAX_STRIDE)
    for batch in slice_by_cost(2 * budgets + 1, _CELLS_AT_ONCE):
        pairs = np.arange(batch.start, batch.stop)
        wavefront = np.zeros((len(pairs), 1), np.int64)
        for n_edits in count():
            a, b = left[pairs, None], right[pairs, None]
            diagonals = np.arange(-n_edits, n_edits + 1)
            limits = np.minimum(lengths[a], lengths[b] - diagonals)
            wavefront = np.minimum(wavefront, limits)
            left_pos = texts.bounds[a] + wavefront
            right_pos = texts.bounds[b] + wavefront + diagonals
            wavefront += _common_lengths(
                windows, left_pos, right_pos, limits - wavefront
            )
            reached_end = (wavefront == lengths[a]) & (
                diagonals == lengths[b] - lengths[a]
            )
            is_match[pairs] = reached_end.any(axis=1)

            is_active = ~is_match[pairs] & (budgets[pairs] > n_edits)
            if not is_active.any():
                break
            pairs = pairs[is_active]
            padded = np.pad(
                wavefront[is_active],
                ((0, 0), (2, 2)),
                constant_values=-len(texts.values) - 2,
            )
            wavefront = np.maximum(
                padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
            )
    return is_match


def _common_lengths(
    windows: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length at each pair of positions, capped at ``max_lengths``.

    Values are compared in increasing strides. Row ``i`` of ``windows`` holds the values starting
    at position ``i``, so each stride is copied as one contiguous block.
    """
    shape = max_lengths.shape
    left_pos, right_pos, max_lengths = (
        left_pos.ravel(),
        right_pos.ravel(),
        max_lengths.ravel(),
    )
    prefix_lengths = np.zeros(len(max_lengths), np.int64)
    values = windows[:, 0]
    first_equal = values.take(left_pos, mode="clip") == values.take(
        right_pos, mode="clip"
    )
    active = np.flatnonzero(first_equal & (max_lengths > 0))
    stride = 2
    while len(active):
        stride = max(1, min(4 * stride, _MAX_STRIDE, _CELLS_AT_ONCE // len(active)))
        left_block, right_block = (
            windows[pos[active] + prefix_lengths[active], :stride]
            for pos in (left_pos, right_pos)
        )
        mismatches = np.ones((len(active), stride + 1), bool)
        np.not_equal(left_block, right_block, out=mismatches[:, :stride])
        n_matched = mismatches.argmax(axis=1)
        prefix_lengths[active] += n_matched
        active = active[
            (n_matched == stride) & (prefix_lengths[active] < max_lengths[active])
        ]
    return np.minimum(prefix_lengths, max_lengths).reshape(shape)

"""Vectorised tokenisation, n-gram hashing and code point conversion for batches of texts."""

import re
import unicodedata
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    Packed,
    lengths_to_bounds,
    from_bytes,
    hash_slices,
    filter_by_mask,
    repeat_indices,
)

_SPACE = ord(" ")
_N_ASCII = 128


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> Packed:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return Packed(hash_slices(self.data, self.starts, self.ends), self.bounds)

    def spellings(self) -> pa.BinaryArray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = Packed(self.data, offsets).to_binary()
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


class CompactTexts(NamedTuple):
    """Code points split into ``low`` bytes and ``high`` bits, stored only for texts needing them."""

    low: Packed
    high: Packed

    def code_points(self, row_indices: np.ndarray) -> Packed:
        low = self.low.take(row_indices)
        high = self.high.take(row_indices)
        if not len(high.values):
            return low
        points = low.values.astype(np.uint32)
        points[np.repeat(high.lengths > 0, low.lengths)] |= (
            high.values.astype(np.uint32) << 8
        )
        return Packed(points, low.bounds)


def compact_texts(columns: Iterable[pa.Array]) -> CompactTexts:
    """Pack string columns into two growable buffers, to avoid holding any text in memory twice."""
    low = bytearray()
    high = bytearray()
    lengths = []
    wide_flags = []
    for column in columns:
        data, bounds = from_bytes(column)
        # Merge each continuation byte (10xxxxxx) with two bits of the previous byte, then drop that.
        prev_idx = np.flatnonzero(data.view(np.int8) < -0x40) - 1
        is_last = np.ones(len(data), bool)
        is_last[prev_idx], merged = False, data.copy()
        merged[prev_idx + 1] = data[prev_idx] << 6 | data[prev_idx + 1] & 0x3F
        low += filter_by_mask(merged, is_last).data
        # Code points above 255 have a UTF-8 lead byte of 0xC4 or greater.
        is_wide = np.diff(prev_idx[data[prev_idx] >= 0xC4].searchsorted(bounds)) > 0
        high += (code_points(column.filter(is_wide)).values >> 8).astype(np.uint16).data
        lengths.append(np.diff(bounds - prev_idx.searchsorted(bounds)))
        wide_flags.append(is_wide)
    lengths = np.concatenate(lengths)
    wide_flags = np.concatenate(wide_flags)
    return CompactTexts(
        Packed(np.frombuffer(low, np.uint8), lengths_to_bounds(lengths)),
        Packed(np.frombuffer(high, np.uint16), lengths_to_bounds(lengths * wide_flags)),
    )


def byte_classes(*patterns: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of its first matching character class, or 0 if none."""
    matches = [
        [bool(re.match(p, bytes([byte]))) for byte in range(256)] for p in patterns
    ]
    return np.select(matches, range(1, len(patterns) + 1)).astype(np.uint8)


def split_words(column: pa.Array, classes: np.ndarray) -> Words:
    """Tokenise texts into maximal runs of bytes of the same class, skipping class 0."""
    data, bounds = from_bytes(column)
    class_ids = classes.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[bounds] = True
    run_offsets = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[run_offsets[:-1]])
    starts = run_offsets[word_runs]
    return Words(
        data, starts, run_offsets[word_runs + 1], np.searchsorted(starts, bounds)
    )


def ngram_hashes(word_hashes: Packed, n: int) -> Packed:
    """Return a rolling hash of every word n-gram in each text, in order."""
    counts = np.maximum(word_hashes.lengths - n + 1, 0)
    text_idx, positions = repeat_indices(counts)
    rolling_hashes = word_hashes.values.copy()
    for step in range(1, n):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[:-step] += word_hashes.values[step:]
    return Packed(
        rolling_hashes[word_hashes.bounds[text_idx] + positions],
        lengths_to_bounds(counts),
    )


def valid_strings(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD. The column must not contain nulls."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        texts = column.cast(pa.large_binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], column.type)
    return column


def code_points(column: pa.Array) -> Packed:
    utf32_bytes = from_bytes(column).values.tobytes().decode().encode("utf-32-le")
    return Packed(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_bounds(pc.utf8_length(column).to_numpy()),
    )


def from_code_points(texts: Packed) -> pa.StringArray:
    """Encode code points as UTF-8 strings. Inverse of ``code_points``."""
    points, bounds = texts
    data = np.frombuffer(str(points.data, "utf-32-le").encode(), np.uint8)
    non_ascii_idx = np.flatnonzero(points >= _N_ASCII)
    bounds = (
        bounds
        + lengths_to_bounds(_utf8_widths(points[non_ascii_idx]) - 1)[
            non_ascii_idx.searchsorted(bounds)
        ]
    )
    return Packed(data, bounds).to_binary().view(pa.string())


def translate(
    points: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling ``map_char`` once per distinct character."""
    seen = np.zeros(points.max(initial=_N_ASCII) + 1, bool)
    seen[:_N_ASCII] = seen[points[points >= _N_ASCII]] = True
    table = np.zeros(len(seen), dtype)
    table[seen] = [map_char(chr(point)) for point in np.flatnonzero(seen).tolist()]
    return table.take(points)


def normalise(column: pa.Array) -> Packed:
    """Return the result of ``normalised_strings`` as code points."""
    return code_points(normalised_strings(column))


def normalised_strings(column: pa.Array) -> pa.StringArray:
    """Normalise each text to lowercase words separated by single spaces.

    Words consist of Unicode letters, marks and numbers; all other characters are separators.
    """
    texts = _casefold_bytes(column)
    is_space = texts.values == _SPACE
    texts = texts.without(is_space & np.append(True, is_space)[:-1])
    return pc.ascii_trim(texts.to_binary().view(pa.string()), " ")


def _casefold_bytes(column: pa.Array) -> Packed:
    """Lowercase texts and replace separators with spaces. The fast path decodes only non-ASCII."""
    data, bounds = from_bytes(column)
    non_ascii_idx = np.flatnonzero(data >= _N_ASCII)
    points = np.frombuffer(
        data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    folded = translate(points, _casefold_char, np.uint32)
    widths = _utf8_widths(points)
    is_space = folded == _SPACE
    if ((_utf8_widths(folded) != widths) & ~is_space).any():
        # Lowercasing changes the UTF-8 width of a few characters, which shifts all later offsets.
        points, bounds = code_points(column)
        return from_bytes(
            from_code_points(
                Packed(translate(points, _casefold_char, np.uint32), bounds)
            )
        )
    table = bytes(_casefold_char(chr(byte)) for byte in range(_N_ASCII)).ljust(256)
    data = np.frombuffer(bytearray(data).translate(table), np.uint8)
    folded = np.repeat(folded, np.where(is_space, widths, 1))
    data[non_ascii_idx] = np.frombuffer(
        str(folded.data, "utf-32-le").encode(), np.uint8
    )
    return Packed(data, bounds)


def _utf8_widths(points: np.ndarray) -> np.ndarray:
    return np.uint8(1) + (points >= _N_ASCII) + (points >= 0x800) + (points >= 0x10000)


def _casefold_char(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.lower()[0]) if is_word_char else _SPACE

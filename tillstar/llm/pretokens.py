r"""Regex-free pre-tokenization for byte-level BPE.

Splits text into independently encoded pieces, equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. A small
finite-state machine over those classes detects piece boundaries. Each class defines a state
transition function, and function composition is associative, so a parallel prefix scan computes
all states for a batch in a few array operations.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import Packed, from_bytes
from tillstar.llm.text import code_points, translate

# QUOTE_1 and QUOTE_2 are apostrophes that start a one- or two-letter contraction suffix. LAST_SPACE
# (U+0020) and LAST_BLANK (other whitespace) immediately precede a non-whitespace character.
_CLASSES = LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2, BLANK, LAST_SPACE, LAST_BLANK = (
    range(8)
)

# OWES_1 and OWES_2 track how many letters of a contraction suffix remain to be consumed.
_STATES = range(8)
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE, OWES_1, OWES_2 = (
    _STATES
)

_CONTRACTIONS = {QUOTE_1: ("s", "t", "m", "d"), QUOTE_2: ("re", "ve", "ll")}

# Letter and number ranges added in Unicode 16. Python 3.13 reports them as unassigned.
_RECENT_UNICODE_ADDITIONS = {
    LETTER: "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 "
    "11380-11389 1138B-1138B 1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 "
    "11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0",
    NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
_RECENT_UNICODE_RANGES = [
    (char_class, *(chr(int(bound, 16)) for bound in hex_range.split("-")))
    for char_class, hex_ranges in _RECENT_UNICODE_ADDITIONS.items()
    for hex_range in hex_ranges.split()
]


def split_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Pre-tokenize texts, returning a flat array of pieces in order and each text's bounds in it."""
    codepoints = code_points(texts)
    classes = _classify_code_points(codepoints)
    text_starts = codepoints.bounds[:-1][codepoints.lengths > 0]
    prev_states = np.roll(_scan_states(classes, text_starts), 1)
    prev_states[text_starts] = FRESH
    piece_starts = np.flatnonzero(
        _BEGINS_PIECE.take(classes * len(_STATES) + prev_states)
    )

    data = from_bytes(texts).values
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    pieces = Packed(data, np.append(byte_offsets[piece_starts], len(data)))
    return pieces.to_binary(), np.searchsorted(piece_starts, codepoints.bounds)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category == "Cn":
        matches = (
            char_class
            for char_class, first, last in _RECENT_UNICODE_RANGES
            if first <= char <= last
        )
        return next(matches, OTHER)
    if category[0] == "Z" or char in "\t\n\v\f\r\x85":
        return BLANK
    return {"L": LETTER, "N": NUMBER}.get(category[0], OTHER)


def _classify_code_points(texts: Packed) -> np.ndarray:
    codepoints = texts.values
    classes = translate(codepoints, _classify_char, np.uint8)

    is_non_blank = np.append(classes != BLANK, False)
    is_non_blank[texts.bounds] = False
    last_blanks = np.flatnonzero((classes == BLANK) & is_non_blank[1:])
    classes[last_blanks] = np.where(
        codepoints[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
    )

    quotes = np.flatnonzero(codepoints == ord("'"))
    n_remaining = texts.bounds[texts.owners_at(quotes) + 1] - quotes
    for char_class, suffixes in _CONTRACTIONS.items():
        for suffix in suffixes:
            matches = quotes[n_remaining > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[codepoints[matches + offset] == ord(letter)]
            classes[matches] = char_class
    return classes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of this class starts a new piece."""
    if char_class == LETTER and state in (OWES_1, OWES_2):
        return (FRESH if state == OWES_1 else OWES_1), False
    if char_class in (QUOTE_1, QUOTE_2) and state not in (IN_OTHERS, AFTER_SPACE):
        return (OWES_1 if char_class == QUOTE_1 else OWES_2), True
    if char_class in (LAST_SPACE, LAST_BLANK):
        return (AFTER_SPACE if char_class == LAST_SPACE else FRESH), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, BLANK: IN_BLANKS}.get(
        char_class, IN_OTHERS
    )
    return next_state, state not in (next_state, AFTER_SPACE)


def _build_transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to every transition function generated by a sequence of character classes.

    The constant function for state ``s`` has id ``s``. Returns the function id of each class and a
    composition table whose entry ``[f, g]`` is the id of ``f`` followed by ``g``.
    """
    class_functions = [
        tuple(_transition(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys(
            [*((state,) * len(_STATES) for state in _STATES), *class_functions]
        )
    )
    for first in functions:
        compositions = (
            tuple(second[state] for state in first) for second in class_functions
        )
        functions.extend(
            function for function in compositions if function not in functions
        )
    table = [
        [functions.index(tuple(g[s] for s in f)) for g in functions] for f in functions
    ]
    return np.array([functions.index(f) for f in class_functions], np.uint8), np.array(
        table, np.uint8
    )


_FUNCTION_OF, _COMPOSED = _build_transition_monoid()
_BEGINS_PIECE = np.array(
    [
        [_transition(state, char_class)[1] for state in _STATES]
        for char_class in _CLASSES
    ]
)


def _scan_states(classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Compute the state after each code point with an inclusive scan over transition functions.

    A position is resolved once its composed function is constant.
    """
    function_ids = _FUNCTION_OF.take(classes)
    function_ids[text_starts] = _COMPOSED[FRESH, function_ids[text_starts]]
    pending = np.flatnonzero(function_ids >= len(_STATES))
    stride = 1
    while len(pending):
        function_ids[pending] = _COMPOSED[
            function_ids[pending - stride], function_ids[pending]
        ]
        pending = pending[function_ids[pending] >= len(_STATES)]
        stride *= 2
    return function_ids

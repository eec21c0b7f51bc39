"""Test the shared array utilities against pure-Python reference implementations."""

import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import edit_distance
from tillstar.llm.alignment import (
    banded_edit_distance,
    find_approximate_matches,
    within_edits,
)
from tillstar.llm.arrays import split_batches, align_batches_by_key
from tillstar.llm.text import byte_classes, code_points, normalise, split_words

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
texts = st.lists(st.text("aBé7 ,\n\0", max_size=30), max_size=6)


def to_code_points(*strings: str):
    return code_points(pa.array(strings, pa.string()))


@thorough_settings
@given(texts)
def test_word_hashes_match_iff_spellings_match(strings):
    words = split_words(pa.array(["skipped", *strings])[1:], byte_classes(rb"[^ \n]"))
    expected = [re.findall(rb"[^ \n]+", text.encode()) for text in strings]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    spellings = words.spellings().to_pylist()
    hashes = words.hashes().values.tolist()
    assert spellings == sum(expected, [])
    assert len(set(spellings)) == len(set(hashes)) == len(set(zip(spellings, hashes)))


@thorough_settings
@given(texts)
def test_normalise_returns_lowercase_words(strings):
    actual = normalise(pa.array(strings, pa.string())).split()
    expected = [" ".join(re.findall(r"\w+", text.lower())) for text in strings]
    assert ["".join(map(chr, points)) for points in actual] == expected


@thorough_settings
@given(
    st.lists(st.text("aZ É—\xa0中😀𐐀İȺ", max_size=8) | st.text(max_size=8), max_size=4)
)
def test_normalise_handles_multibyte_characters(strings):
    def normalise_char(character: str) -> str:
        return (
            character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
        )

    actual = normalise(pa.array(["skipped", *strings])[1:]).split()
    expected = [
        " ".join("".join(map(normalise_char, text)).split()) for text in strings
    ]
    assert ["".join(map(chr, points)) for points in actual] == expected


@thorough_settings
@given(st.lists(st.integers(0, 5), max_size=40).map(sorted), st.integers(1, 2000))
def test_groups_are_never_split_between_batches(keys, n_bytes):
    schema = pa.schema({"key": pa.int64(), "text": pa.string()})
    table = pa.table([keys, ["x"] * len(keys)], schema=schema)
    batches = align_batches_by_key(
        split_batches(table.to_batches(7), n_bytes=n_bytes), "key"
    )
    actual = [
        list(run) for batch in batches for _, run in groupby(batch["key"].to_pylist())
    ]
    assert actual == [list(run) for _, run in groupby(keys)]


@thorough_settings
@given(st.lists(st.text("ab", max_size=14), min_size=1, max_size=5), st.integers(0, 9))
def test_within_edits_matches_reference(strings, max_edits):
    strings = [*strings, "abab"]
    left, right = np.indices((len(strings),) * 2).reshape(2, -1)
    actual = within_edits(
        to_code_points(*strings), left, right, np.full(len(left), max_edits)
    )
    assert actual.tolist() == [
        edit_distance(a, b) <= max_edits for a in strings for b in strings
    ]


@thorough_settings
@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=20))
def test_finds_best_approximate_match(pattern, text):
    min_edits = edit_distance(pattern, text, anywhere=True)
    pattern_points = to_code_points(pattern).values
    text_points = to_code_points(f".{text}.").values
    band = (np.array([-len(pattern)]), len(text) + 2 * len(pattern) + 2)
    assert banded_edit_distance(
        pattern_points,
        np.array([0]),
        np.array([len(pattern_points)]),
        text_points,
        *band,
    )[0] == [min_edits]
    edits, start, end = min(
        find_approximate_matches(pattern_points, text_points[1:-1], len(pattern))
    )
    assert edits == min_edits == edit_distance(pattern, text[start:end])

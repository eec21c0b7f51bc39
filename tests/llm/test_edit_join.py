from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import edit_distance, reference_connected_components
from tillstar.llm import alignment, edit_join, seed_index
from tillstar.llm.edit_join import plan_tiles
from tillstar.llm.seed_index import build_index, find_candidate_pairs
from tillstar.llm.text import code_points, compact_texts, from_code_points

# All texts are synthetic. The alphabet is small so that many alignments are near-optimal.
LETTERS = "abéš中𐐨"


def apply_random_edits(rng, text: str, n_edits: int) -> str:
    """Apply random edits, either spread across the text or clustered at its start or end."""
    low, high = rng.choice([(0, 1), (0, 1), (0, 0.3), (0.7, 1)])
    for _ in range(n_edits):
        pos = round(rng.uniform(low, high) * len(text))
        letter = rng.choice(LETTERS)
        inserted, n_deleted = rng.choice([(letter, 0), ("", 1), (letter, 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def collect_candidate_pairs(
    indexed_texts: list[str], probe_texts: list[str], percent: int
) -> set[tuple[int, int]]:
    index = build_index(pa.array(indexed_texts), np.arange(len(indexed_texts)), percent)
    groups = len(indexed_texts) + np.arange(len(probe_texts))
    batches = find_candidate_pairs(index, code_points(pa.array(probe_texts)), groups)
    return {pair for batch in batches for pair in zip(*batch)}


@pytest.mark.parametrize("percent", [40, 75, 90, 97])
def test_every_similar_pair_shares_a_seed(rng, percent):
    for size in [*range(2, 45), 99, 100, 180, 400]:
        indexed_texts = [
            "".join(rng.choices(LETTERS, k=size))
            for _ in range(40 if percent > 50 else 8)
        ]
        probe_texts = [
            apply_random_edits(rng, text, size * (100 - percent) // 100)
            for text in indexed_texts
        ]
        expected = {
            (row, row) for row, text in enumerate(probe_texts) if len(text) <= size
        }
        assert expected <= collect_candidate_pairs(indexed_texts, probe_texts, percent)


def test_shared_vocabulary_produces_few_candidates(rng):
    words = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(20)]
    lines = [" ".join(rng.choices(words, k=20)) + "." for _ in range(600)]
    assert len(collect_candidate_pairs(lines[:300], lines[300:], 90)) < 0.01 * 300 * 300


def test_similar_texts_are_checked_per_pair_not_per_seed(rng, monkeypatch):
    seed_counts = []
    original = seed_index._shared_seeds

    def spy_shared_seeds(*args):
        for columns in original(*args):
            seed_counts.append(len(columns[0]))
            yield columns

    monkeypatch.setattr(seed_index, "_shared_seeds", spy_shared_seeds)
    text = rng.randbytes(250).hex()
    variants = [f"{text[:pos]}_{text[pos + 1 :]}" for pos in range(0, 500, 10)]
    assert collect_candidate_pairs(variants[:25], variants[25:], 90) == set(
        product(range(25), repeat=2)
    )
    assert sum(seed_counts) == 25 * 25


def test_discards_seed_matches_within_small_group(rng, monkeypatch):
    texts = [rng.randbytes(100).hex() for _ in range(50)]
    texts = pa.array([variant for text in texts for variant in (text, text[:-1])])
    groups, retained_probes = np.arange(100) // 2, []
    monkeypatch.setattr(
        seed_index,
        "_meetings",
        lambda _, matches, __: retained_probes.append(matches.probes) or [],
    )
    list(
        find_candidate_pairs(
            build_index(texts, groups, 90), code_points(texts), groups, True
        )
    )
    assert [len(probes) for probes in retained_probes] == [0]


def generate_repetitive_text(rng, size: int) -> str:
    """Generate a short random prefix followed by a repeating phrase."""
    return (
        "".join(rng.choices(LETTERS, k=rng.randint(0, size // 4))) + "ab éš " * size
    )[:size]


def test_index_hits_are_bounded_for_repetitive_text(rng, monkeypatch):
    hit_counts = []
    original = seed_index._entry_ranges

    def spy_entry_ranges(*args):
        seeds, starts, lengths = original(*args)
        hit_counts.append(lengths.sum())
        return seeds, starts, lengths

    monkeypatch.setattr(seed_index, "_entry_ranges", spy_entry_ranges)
    for size in (2000, 8000):
        indexed_texts = [generate_repetitive_text(rng, size) for _ in range(2)]
        assert {(0, 0), (1, 1)} <= collect_candidate_pairs(
            indexed_texts, [text[7:] for text in indexed_texts], 90
        )
        assert hit_counts.pop() < size


@pytest.mark.parametrize("are_held", [False, True])
@pytest.mark.parametrize("percent", [40, 90, 97])
def test_finds_similar_pairs_with_or_without_repeated_seeds(rng, percent, are_held):
    for size in [*range(2, 30), 100, 300, 700, 1500] * 3:
        for text in (
            generate_repetitive_text(rng, size),
            "".join(rng.choices(LETTERS, k=size)),
        ):
            variant = apply_random_edits(rng, text, size * (100 - percent) // 100)
            texts = pa.array(sorted([text, variant], key=len, reverse=True))
            index = build_index(texts[: 1 + are_held], np.arange(1 + are_held), percent)
            batches = find_candidate_pairs(
                index, code_points(texts[1:]), np.array([1]), are_held
            )
            assert (0, 0) in {pair for batch in batches for pair in zip(*batch)}


def test_alignment_stops_early_when_edit_threshold_is_exceeded(rng, monkeypatch):
    texts = code_points(
        pa.array(["".join(rng.choices(LETTERS, k=3000)) for _ in range(2)])
    )
    calls, original = [], np.packbits
    monkeypatch.setattr(
        np,
        "packbits",
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    assert not alignment.within_edits(
        texts, np.array([0]), np.array([1]), np.array([300])
    ).any()
    assert 0 < len(calls) < 1000


def test_large_edit_threshold_avoids_per_edit_iteration(rng, monkeypatch):
    texts = []
    for size in [*range(40), 120, 200] * 3:
        texts.append("".join(rng.choices(LETTERS + "\0", k=size)))
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(0, size)))
    distances = np.array(
        [edit_distance(*pair) for pair in zip(texts[::2], texts[1::2])]
    )
    calls, original = [], alignment._common_lengths
    monkeypatch.setattr(
        alignment, "_common_lengths", lambda *args: calls.append(1) or original(*args)
    )
    points = code_points(pa.array(texts))
    left = np.arange(0, len(texts), 2)
    for max_edits in (distances, distances + 1, np.maximum(distances - 1, 0)):
        is_match = alignment.within_edits(points, left, left + 1, max_edits)
        assert is_match.tolist() == (distances <= max_edits).tolist()
    assert len(calls) < distances.max()


@pytest.mark.parametrize("percent, block_chars", [(90, 10_000), (90, 25), (60, 90)])
def test_tiles_are_bounded_and_cover_each_eligible_pair_once(rng, percent, block_chars):
    sizes = np.array(sorted(rng.sample(range(9, 60), 30)))
    char_counts = np.array([rng.choice([3, 20, 150]) for _ in sizes])
    routes, loads = plan_tiles(sizes, char_counts, percent, block_chars)
    assert loads.max() <= 6 * block_chars

    index_tiles, probe_tiles = {}, {}
    for size, _, start, end, tile, role in zip(*routes.to_pydict().values()):
        index_tiles.setdefault((size, start, end), set()).update([tile] * (role < 2))
        probe_tiles.setdefault((size, start, end), set()).update([tile] * (role > 0))
    assert sum(end - start for _, start, end in index_tiles) == char_counts.sum()
    for shorter, longer in product(index_tiles, index_tiles):
        if shorter <= longer and 100 * shorter[0] >= percent * longer[0]:
            assert len(probe_tiles[shorter] & index_tiles[longer]) == 1


def test_text_is_probed_once_when_its_length_group_fits_in_a_block():
    sizes = np.arange(100, 1000)
    routes, _ = plan_tiles(sizes, 50 * sizes, 90, 1 << 24)
    assert sorted(
        routes["size"].filter(routes["role"].to_numpy() > 0).to_pylist()
    ) == list(sizes)


def compute_tile_roots(
    texts: list[str], groups: list[int], percent: int
) -> dict[int, int]:
    columns = {
        "tile": [0] * len(texts),
        "role": [1] * len(texts),
        "group": groups,
        "text": texts,
    }
    edges = pa.concat_batches(
        list(edit_join._link_batches([pa.record_batch(columns)], percent))
    )
    return reference_connected_components(
        sorted(set(groups)), list(zip(*edges.to_pydict().values()))
    )


def test_skips_alignment_for_texts_sharing_only_a_passage(rng, monkeypatch):
    aligned_rows = []
    original = edit_join.within_edits
    monkeypatch.setattr(
        edit_join,
        "within_edits",
        lambda *args: aligned_rows.extend(args[1]) or original(*args),
    )
    passage = rng.randbytes(50).hex()
    texts = [passage + rng.randbytes(150).hex() for _ in range(30)]
    roots = compute_tile_roots([*texts, texts[3][:-40]], list(range(31)), 90)
    assert {node: root for node, root in roots.items() if node != root} == {30: 3}
    assert len(aligned_rows) == 1


@pytest.mark.parametrize("at_once", [None, 64])
@pytest.mark.parametrize("percent", [60, 90])
def test_tile_matches_brute_force_regardless_of_batch_size(
    rng, monkeypatch, percent, at_once
):
    for unit in ("PLACES", "SEGMENTS", "HITS", "PROBES") if at_once else ():
        monkeypatch.setattr(seed_index, f"_{unit}_AT_ONCE", at_once)
    texts = [
        generate_repetitive_text(rng, 50),
        *("".join(rng.choices(LETTERS, k=50)) for _ in range(6)),
    ]
    for _ in range(30):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.randint(1, 105 - percent))
        )
    variants = [apply_random_edits(rng, texts[-1], 2) for _ in range(20)]
    texts, groups = texts + variants, [
        *range(len(texts)),
        *[len(texts)] * len(variants),
    ]
    edges = [
        (left_group, right_group)
        for (left, left_group), (right, right_group) in combinations(
            zip(texts, groups), 2
        )
        if 100 * edit_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    assert compute_tile_roots(texts, groups, percent) == reference_connected_components(
        sorted(set(groups)), edges
    )


def test_qgram_lower_bound_never_exceeds_edit_distance(rng):
    texts = []
    for size in [*range(1, 60)] * 4:
        texts.append(rng.randbytes(size).hex()[:size])
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(0, 3)))
    left = np.arange(0, len(texts), 2)
    lower_bounds = alignment.edit_distance_lower_bound(
        compact_texts([pa.array(texts)]).low, left, left + 1
    )
    assert (
        lower_bounds <= [edit_distance(*pair) for pair in zip(texts[::2], texts[1::2])]
    ).all()
    assert lower_bounds.max() > 1


def test_few_columns_are_compared_for_unrelated_texts(rng, monkeypatch):
    texts = code_points(
        pa.array(["".join(rng.choices(LETTERS, k=3000)) for _ in range(2)])
    )
    columns, original = [], alignment._equalities
    monkeypatch.setattr(
        alignment,
        "_equalities",
        lambda *args: columns.extend(args[1].T) or original(*args),
    )
    assert not alignment.within_edits(
        texts, np.array([0]), np.array([1]), np.array([300])
    ).any()
    assert 0 < len(columns) < 1000


def test_distinguishes_code_points_with_same_low_byte():
    assert compute_tile_roots(["ab" * 20, "šb" * 20, "šb" * 19], [0, 1, 2], 90) == {
        0: 0,
        1: 1,
        2: 1,
    }
    texts = ["", LETTERS, "plain", "ÿé", "\x7f\x80\u0100\u07ff\u0800\uffff\U0010ffff"]
    compact = compact_texts([pa.array(texts)[:2], pa.array(texts)[2:]])
    for rows in ([4, 0, 1, 3, 1], [3, 2]):
        actual = compact.code_points(np.array(rows)).split()
        assert ["".join(map(chr, points)) for points in actual] == [
            texts[row] for row in rows
        ]


def test_code_points_round_trip():
    texts = ["", LETTERS, "plain", "", "\x7f\x80߿ࠀ￿\U00010000"]
    assert from_code_points(code_points(pa.array(texts))).to_pylist() == texts

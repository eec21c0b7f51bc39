import re
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    generate_text,
    reference_connected_components,
    replace_random_words,
)
from tillstar.definitions import load_sql
from tillstar.llm import queries
from tillstar.llm.arrays import Packed, lengths_to_bounds, mix64
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.setsketch import JointEstimate, merge_sketches, compute_sketches


def build_sketches(*sets: range) -> np.ndarray:
    elements = np.concatenate([np.array(members, np.uint64) for members in sets])
    return compute_sketches(
        Packed(mix64(elements), lengths_to_bounds([len(members) for members in sets])),
        320,
    )


def reference_near_duplicates(texts: list[str | None]) -> dict[int, tuple]:
    words = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return {i: (len(shingle_sets[i]), root, i == root) for i, root in roots.items()}


def test_merged_sketches_equal_sketch_of_union():
    small, large, union, empty = build_sketches(
        range(3), range(2, 9000), range(9000), range(0)
    )
    assert (merge_sketches(small, large) == union).all()
    assert (merge_sketches(small, empty) == small).all()


@pytest.mark.parametrize(
    "n_left, n_right, n_common", [(3, 4, 3), (70, 70, 60), (900, 300, 200)]
)
def test_joint_estimate_is_accurate_and_never_rejects_true_jaccard(
    n_left, n_right, n_common
):
    starts = range(0, 1_000_000, 5000)
    left = build_sketches(*(range(start, start + n_left) for start in starts))
    shift = n_left - n_common
    right = build_sketches(
        *(range(start + shift, start + shift + n_right) for start in starts)
    )
    estimate = JointEstimate(
        left, right, np.full(len(left), n_left), np.full(len(left), n_right)
    )
    true_jaccard = n_common / (n_left + n_right - n_common)
    mle = estimate.most_likely()
    assert abs(mle.mean() - true_jaccard) < 0.005 and mle.std() < 0.03
    assert (estimate.log_likelihood(mle) >= estimate.log_likelihood(mle - 0.01)).all()
    assert estimate.allows(true_jaccard, log_odds=16).all()


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e f g", "A\tB c d  e f g h", "a b c d e f g x y"]
    texts += ["é", "É", "é ", None, " ", ""]
    assert collect_by_id(
        near_duplicates(create_documents_df(spark, texts)), "n_shingles", "component_id"
    ) == dict(
        enumerate(
            [(3, 0), (4, 0), (5, 2), (1, 3), (1, 4), (1, 3), (0, 6), (0, 7), (0, 8)]
        )
    )


def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, either_limits, rng
):
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    chain_words = generate_text(rng, 400).split()
    texts = [
        *(replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(60)),
        *(f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *[base, "word " * 3000, "word " * 5, "word " * 4, None] * 3,
    ]
    rng.shuffle(texts)
    result = near_duplicates(create_documents_df(spark, texts))
    assert collect_by_id(
        result, "n_shingles", "component_id", "kept"
    ) == reference_near_duplicates(texts)


def test_query_matches_reference_sql(spark, data_dirs):
    expected = run_sql(load_sql("near_duplicate_components"), data_dirs["medium"])
    result = queries.near_duplicate_components(spark, data_dirs["medium"])
    assert_same_rows(result.toArrow(), expected)

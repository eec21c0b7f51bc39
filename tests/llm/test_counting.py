from collections import Counter

import pytest

from tests.examples import create_df
from tillstar.llm.counting import HASHES_PER_BATCH, find_duplicate_hashes


@pytest.mark.parametrize("at_once", [5, HASHES_PER_BATCH.default])
def test_duplicate_counts_match_python_counter(
    spark, rng, either_limits, with_settings, at_once
):
    with_settings({HASHES_PER_BATCH.setting: str(at_once)})
    distinct_hashes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    hashes = [
        *rng.choices(distinct_hashes, k=1200),
        *[-(2**63), -1, 0, 2**63 - 1] * 2,
        *[42] * 600,
    ]
    rng.shuffle(hashes)
    duplicates_df = find_duplicate_hashes(
        create_df(spark, zip(hashes), "value bigint"), len(hashes)
    )
    assert sorted(duplicates_df.collect()) == sorted(
        row for row in Counter(hashes).items() if row[1] > 1
    )


@pytest.mark.parametrize("n_rows", [0, 100])
def test_distinct_hashes_return_no_duplicates(spark, n_rows):
    assert find_duplicate_hashes(spark.range(n_rows), n_rows).collect() == []

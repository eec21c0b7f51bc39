import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import collect_by_id, create_documents_df
from tillstar.definitions import load_sql
from tillstar.llm import queries
from tillstar.llm.exact_duplicates import exact_duplicates


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = {5: "a b", 4: "ab", 9: "a\x0b\tb", 7: "a\r\nb", 1: "a\xa0b", 2: "AB"}
    texts |= {3: None, 8: " ", 6: ""}
    result_df = exact_duplicates(create_documents_df(spark, texts))
    assert collect_by_id(result_df, "keep_id", "group_size", "kept") == {
        **dict.fromkeys([4, 5, 9], (7, 4, False)),
        **dict.fromkeys([3, 6], (8, 3, False)),
        7: (7, 4, True),
        8: (8, 3, True),
        1: (1, 1, True),
        2: (2, 1, True),
    }
    assert collect_by_id(result_df, "digest")[9] == hashlib.sha256(b"ab").digest()


@pytest.mark.parametrize("fan_in", [2, 8])
def test_groups_duplicates_regardless_of_tree_depth(spark, either_limits, fan_in):
    texts = ["hot" if i % 3 == 0 else f"text {i % 40}" for i in range(300)]
    result_df = exact_duplicates(
        create_documents_df(spark, texts, n_partitions=11), fan_in
    )
    expected = {
        i: (texts.index(text), texts.count(text)) for i, text in enumerate(texts)
    }
    assert collect_by_id(result_df, "keep_id", "group_size") == expected


@pytest.mark.parametrize("witness_collides", [False, True])
def test_raises_on_digest_collision(spark, monkeypatch, witness_collides):
    monkeypatch.setattr(F, "sha2", lambda *_: lit("00"))
    if witness_collides:
        monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    with pytest.raises(Exception, match="same SHA-256"):
        exact_duplicates(create_documents_df(spark, ["one", "two"]))


def test_query_matches_reference_sql(spark, data_dirs):
    expected = run_sql(load_sql("exact_duplicate_groups"), data_dirs["medium"])
    assert_same_rows(
        queries.exact_duplicate_groups(spark, data_dirs["medium"]).toArrow(), expected
    )

import hashlib
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, create_documents_df, generate_text
from tillstar.llm import byte_bpe, queries, tables
from tillstar.llm.pair_merging import PieceCache
from tillstar.llm.pretokens import split_pieces

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.load_default_vocabulary()


@pytest.fixture(scope="module")
def standard(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("''strevmldS  \n\xa0\x1c7½.é語😀", max_size=16), min_size=1, max_size=4
    )
)
def test_pretokenization_matches_regex(texts):
    pieces, bounds = split_pieces(pa.array(texts))
    actual = [pieces[start:end].to_pylist() for start, end in zip(bounds, bounds[1:])]
    assert actual == [
        [piece.encode() for piece in regex.findall(PATTERN, text)] for text in texts
    ]


def test_character_classes_match_tiktoken():
    all_chars = "".join(
        chr(point) for point in range(0x40000) if not 0xD800 <= point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"):
        class_encoder = tiktoken.Encoding(
            "", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_chars = bytes(class_encoder.encode_ordinary(all_chars)).decode()
        assert len(split_pieces(pa.array([class_chars]))[0]) == 1


def test_full_cache_does_not_affect_encoding(vocabulary, standard, rng):
    cache = PieceCache(vocabulary, capacity=5)
    words = generate_text(rng, 40).split()
    for _ in range(4):
        pieces = rng.choices(words, k=60)
        actual = cache.encode(pa.array(pieces, pa.binary())).to_pylist()
        assert actual == [standard.encode_ordinary(piece) for piece in pieces]


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, standard, rng
):
    texts = [
        *(
            None,
            "",
            " ",
            "it's  we'll\n\n they'RE",
            "<|endoftext|>",
            "\0﻿語😀 ٣٤",
            "=" * 48,
        ),
        *(
            "a" * 30_001,
            " " * 999 + "x",
            generate_text(rng, 3000).replace(" ", ""),
            generate_text(rng, 200_000),
        ),
    ]
    encoded_df = byte_bpe.encode(create_documents_df(spark, texts), vocabulary)
    decoded_df = byte_bpe.decode(
        encoded_df.withColumn("ids", encoded_df.token_ids), vocabulary
    )
    for doc_id, (ids, offsets, decoded_bytes) in collect_by_id(
        decoded_df, "ids", "token_offsets", "decoded"
    ).items():
        text = texts[doc_id] or ""
        assert ids == standard.encode_ordinary(text)
        assert (
            offsets
            == [0, *accumulate(map(len, standard.decode_tokens_bytes(ids)))][:-1]
        )
        assert decoded_bytes == text.encode()


def test_decode_raises_on_unknown_id_and_treats_null_as_empty(spark, vocabulary):
    def decode_ids(ids):
        return byte_bpe.decode(
            spark.createDataFrame([(ids,)], "token_ids array<int>"), vocabulary
        )

    assert decode_ids(None).first().decoded == b""
    with pytest.raises(Exception, match="out of bounds"):
        decode_ids([60_000]).collect()


def test_query_digests_match_tiktoken(spark, data_dirs, standard):
    def compute_expected(text: str) -> tuple:
        ids = standard.encode_ordinary(text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    texts = collect_by_id(tables.documents(spark, data_dirs["medium"]), "text")
    result_df = queries.byte_bpe_round_trip(spark, data_dirs["medium"])
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        i: compute_expected(text) for i, text in texts.items()
    }

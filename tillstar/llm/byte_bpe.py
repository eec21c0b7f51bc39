"""Byte-level BPE encoding and decoding of a corpus, without a shuffle."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstar.llm.arrays import (
    BATCH_BYTES,
    Batches,
    Packed,
    lengths_to_bounds,
    from_bytes,
    from_lists,
    slice_by_cost,
    split_batches,
)
from tillstar.llm.corpus import map_batches, select_texts
from tillstar.llm.pair_merging import PieceCache, Vocabulary, read_vocabulary
from tillstar.llm.pretokens import split_pieces

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>, token_offsets array<int>"


def load_default_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the 50k vocabulary from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        Path(directory or os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, ``token_ids`` and ``token_offsets``.

    Offsets are the tokens' starting byte positions in the UTF-8 text, so any token span can be
    decoded and traced to its source. Special tokens are treated as ordinary text. Null and empty
    texts produce no tokens; rows with a null or duplicate id are encoded like any other. Empty
    input returns an empty result.
    """
    return map_batches(
        select_texts(docs), _encode_batches, _ENCODED_SCHEMA, vocabulary=vocabulary
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in the same task, returning the ``encode`` columns plus ``decoded``."""
    schema = f"{_ENCODED_SCHEMA}, decoded binary"
    return map_batches(
        select_texts(docs), _round_trip_batches, schema, vocabulary=vocabulary
    )


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with their ``decoded`` bytes, preserving the other columns.

    The result is binary because a token span may end inside a multi-byte character. A null list
    decodes to empty bytes, and an out-of-vocabulary id fails the job.
    """
    tokens = tokens.drop("decoded")
    schema = StructType(list(tokens.drop("token_ids").schema)).add("decoded", "binary")
    return map_batches(tokens, _decode_batches, schema, tokens=vocabulary.tokens)


def _encode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    cache = PieceCache(vocabulary)
    token_lengths = from_bytes(vocabulary.tokens).lengths
    for batch in split_batches(batches):
        pieces, piece_bounds = split_pieces(batch["text"])
        ids_by_piece = from_lists(cache.encode(pieces))
        ids = Packed(ids_by_piece.values, ids_by_piece.bounds[piece_bounds])
        batch_offsets = lengths_to_bounds(token_lengths[ids.values])
        offsets = batch_offsets[:-1] - np.repeat(
            batch_offsets[ids.bounds[:-1]], ids.lengths
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": ids.to_lists(),
                "token_offsets": Packed(
                    offsets.astype(np.int32), ids.bounds
                ).to_lists(),
            }
        )


def _decode_batches(batches: Batches, tokens: pa.BinaryArray) -> Batches:
    for batch in batches:
        n_tokens = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
        for rows in slice_by_cost(n_tokens, BATCH_BYTES):
            decoded = _decode_token_ids(batch["token_ids"][rows], tokens)
            yield batch[rows].drop_columns("token_ids").append_column(
                "decoded", decoded
            )


def _round_trip_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in _encode_batches(batches, vocabulary):
        yield batch.append_column(
            "decoded", _decode_token_ids(batch["token_ids"], vocabulary.tokens)
        )


def _decode_token_ids(
    token_ids: pa.ListArray, tokens: pa.BinaryArray
) -> pa.BinaryArray:
    ids = from_lists(token_ids)
    token_bytes = from_bytes(tokens.take(ids.values))
    return Packed(token_bytes.values, token_bytes.bounds[ids.bounds]).to_binary()

"""Near-duplicate document detection using the Jaccard similarity of word shingles.

A single pass computes SetSketch registers for each document. Exact duplicates are collapsed to one
representative. LSH banding generates candidate pairs, a joint likelihood test over all registers
filters them, and the remaining pairs are verified against the full shingle sets.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2, unhex

from tillstar.llm.arrays import (
    Batches,
    Packed,
    lengths_to_bounds,
    split_batches,
    repeat_indices,
)
from tillstar.llm.corpus import (
    deduplicate_by_id,
    filter_by_id,
    map_batches,
    stored_result,
    select_texts,
)
from tillstar.llm.linking import Matcher, PairPredicate, linked_groups
from tillstar.llm.setsketch import REGISTER, JointEstimate, compute_sketches
from tillstar.llm.text import Words, byte_classes, ngram_hashes, split_words
from tillstar.operators.lookup import lookup
from tillstar.runtime.scratch import materialize

_WORD_BYTES = byte_classes(rb"[^\x20\x09-\x0D]")


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at exactly 75% similarity shares no band with probability 3e-8, and
    the candidate filter rejects it about as rarely. Both false negative rates drop sharply as
    similarity increases.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 64
    band_registers: int = 5
    screen_log_odds: float = 16.0


@stored_result
def near_duplicates(
    docs: DataFrame, /, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    The component id is the smallest ``doc_id`` in the component, and that document is kept.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
    shingle size produces a single shingle.

    Null, empty and blank texts have no shingles and never match. Rows with a null id are dropped,
    rows are deduplicated by id, and empty input returns an empty result.
    """
    texts = select_texts(deduplicate_by_id(docs))
    sketches = map_batches(
        texts.withColumn("digest", unhex(sha2("text", 256))),
        _sketch_batches,
        "doc_id bigint, digest binary, size bigint, signature binary",
        similarity=similarity,
    )
    sketches = materialize(sketches, "sketches")
    exact_dups = sketches.filter("size > 0").groupBy("digest")
    exact_dups = exact_dups.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    ).filter("n > 1")
    nodes = lookup(
        sketches.drop("signature"), materialize(exact_dups, "copies"), ["digest"]
    )
    nodes = nodes.select("doc_id", "size", coalesce("node", "doc_id").alias("node"))
    nodes = materialize(nodes, "representatives")

    representatives = filter_by_id(
        sketches.filter("size > 0"), nodes.filter("node <> doc_id"), "anti"
    )
    roots = linked_groups(
        representatives.withColumn("node", col("doc_id")),
        lambda node_ids: filter_by_id(texts, node_ids, "semi").toDF("node", "text"),
        Matcher(
            similarity.n_bands,
            similarity.band_registers * REGISTER.itemsize,
            partial(_build_candidate_filter, similarity=similarity),
            partial(_build_pair_verifier, similarity=similarity),
        ),
    )
    component_id = coalesce("root", "node")
    return lookup(nodes, roots, ["node"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return filter_by_id(
        docs, near_duplicates(docs, similarity).filter("not kept"), "anti"
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _pad_short_texts(words: Packed, shingle_size: int) -> Packed:
    """Right-pad non-empty texts with zeros to at least ``shingle_size`` words."""
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    values = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    return Packed(values, lengths_to_bounds(words.lengths + pad_lengths))


def _deduplicate_shingles(shingles: Packed) -> Packed:
    for values in shingles.split():
        values.sort()
    is_duplicate = np.zeros(len(shingles.values) + 1, bool)
    is_duplicate[1:-1] = shingles.values[1:] == shingles.values[:-1]
    is_duplicate[shingles.bounds] = False
    return shingles.without(is_duplicate[:-1])


def _sketch_batches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    shingle_size = similarity.shingle_words
    n_registers = similarity.n_bands * similarity.band_registers
    for batch in split_batches(batches):
        shingle_sets = _deduplicate_shingles(
            ngram_hashes(
                _pad_short_texts(_tokenize(batch["text"]).hashes(), shingle_size),
                shingle_size,
            )
        )
        bounds = np.arange(len(batch) + 1) * n_registers
        registers = Packed(compute_sketches(shingle_sets, n_registers).ravel(), bounds)
        yield (
            batch.select(["doc_id", "digest"])
            .append_column("size", pa.array(shingle_sets.lengths))
            .append_column("signature", registers.to_binary())
        )


def _build_candidate_filter(
    signatures: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> PairPredicate:
    registers = signatures.view(REGISTER)

    def passes_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_size, max_size = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = 100 * min_size >= similarity.percent * max_size
        left = left[is_candidate]
        right = right[is_candidate]
        estimate = JointEstimate(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate[is_candidate] = estimate.allows(
            similarity.percent / 100, similarity.screen_log_odds
        )
        return is_candidate

    return passes_filter


def _build_pair_verifier(
    texts: pa.Array, similarity: SimilarityConfig
) -> PairPredicate:
    """Build a predicate that checks exact Jaccard similarity against the threshold.

    Words and shingles are dictionary-encoded, so hash collisions cannot affect the result.
    """
    shingle_size = similarity.shingle_words
    words = _tokenize(texts)
    word_ids = words.spellings().dictionary_encode().indices.to_numpy() + 1
    padded = _pad_short_texts(Packed(word_ids, words.bounds), shingle_size)
    n_shingles = padded.lengths - shingle_size + 1
    text_idx, position = repeat_indices(n_shingles)
    windows = padded.values[
        (padded.bounds[text_idx] + position)[:, None] + np.arange(shingle_size)
    ]
    shingles = Packed(
        windows.ravel(), np.arange(len(windows) + 1) * shingle_size
    ).to_binary()
    shingles = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
    shingle_sets = _deduplicate_shingles(
        Packed(shingles, lengths_to_bounds(n_shingles))
    )
    shingles_by_text = shingle_sets.split()
    sizes = shingle_sets.lengths
    in_left_set = np.zeros(len(shingles), bool)

    def intersection_size(left_idx: int, right_idx: int) -> int:
        in_left_set[shingles_by_text[left_idx]] = True
        count = np.count_nonzero(in_left_set[shingles_by_text[right_idx]])
        in_left_set[shingles_by_text[left_idx]] = False
        return count

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_common = np.fromiter(map(intersection_size, left, right), np.int64)
        return 100 * n_common >= similarity.percent * (
            sizes[left] + sizes[right] - n_common
        )

    return meets_threshold

"""Fuzzy line deduplication that also matches lines differing by a typo, a date or a word.

Lines are normalised and fingerprinted with SimHash. Exact duplicates are collapsed into one
*variant* before comparison, so a footer on a billion pages is one row. Variants that share a
fingerprint block are verified by edit similarity, which merges large clusters cheaply. An exact
search across groups then adds the remaining links, and one occurrence is kept per group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from tillstar.llm.alignment import within_edits
from tillstar.llm.arrays import (
    Batches,
    Packed,
    lengths_to_bounds,
    from_bytes,
    split_batches,
    repeat_indices,
)
from tillstar.llm.corpus import (
    deduplicate_by_id,
    map_batches,
    stored_result,
    sanitize_text,
)
from tillstar.llm.edit_join import united_groups
from tillstar.llm.linking import Matcher, PairPredicate, linked_groups
from tillstar.llm.simhash import (
    BLOCK_BYTES,
    N_BLOCKS,
    compute_digests,
    compute_fingerprints,
    hamming_distances,
)
from tillstar.llm.text import code_points, normalise, normalised_strings, valid_strings
from tillstar.operators.lookup import broadcast_if_small, lookup
from tillstar.runtime.scratch import materialize
from tillstar.runtime.session import changed_settings

# Three eighths of the fingerprint bits. Unrelated lines differ in nearly half of them.
MAX_HAMMING_DISTANCE = 3 * N_BLOCKS * BLOCK_BYTES

_DIGEST_COLUMNS = ["high", "low"]
_SERIAL_BITS = 40
# Spark's default batch size of 4,096 rows needs multi-megabyte buffers when rows are documents.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "256"}
_LINE_SCHEMA = (
    "doc_id bigint, n_worded bigint, line int, is_first boolean, serial bigint, "
    "high bigint, low bigint, size bigint, signature binary"
)


def repeated_lines(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Return ``doc_id``, 0-based ``removed_lines`` and ``emptied`` for each affected document.

    Text is split on line feeds and compared ignoring case, punctuation and whitespace. Two lines
    match if their edit similarity, relative to the longer line, is at least ``percent``. Each
    connected component keeps its first line in the document with the smallest id. Lines without a
    letter or digit are always kept, and a document is ``emptied`` if no other lines remain.

    Null and empty texts are unaffected. Rows with a null id are dropped, rows that share an id are
    treated as one document, and empty input produces an empty result.
    """
    return _repeated_lines(deduplicate_by_id(docs), percent)


def remove_repeated_lines(
    docs: DataFrame,
    percent: int = 90,
    report: str | None = None,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove the lines found by ``repeated_lines``, preserving all document columns.

    Texts with nothing to remove, including nulls, are unchanged. ``report`` names an output column
    for the removed line numbers. If ``keep_emptied`` is false, emptied documents are dropped.
    """
    docs = deduplicate_by_id(docs)
    removals = broadcast_if_small(_repeated_lines(docs, percent))
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    if not keep_emptied:
        joined = joined.filter("emptied is not true")
    has_removals = col("removed_lines").isNotNull()
    joined = joined.withColumn(
        "lines", when(has_removals, _split_lines(sanitize_text("row.text")))
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    row = col("row").withField(
        "text", when(has_removals, cleaned_text).otherwise(col("row.text"))
    )
    if report:
        row = row.withField(
            report, coalesce("removed_lines", array().cast("array<int>"))
        )
    return joined.select(row.alias("row")).select("row.*")


@stored_result
def _repeated_lines(docs: DataFrame, percent: int) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    # Defer encoding validation to where the text is used, since Arrow does it faster than Spark.
    text = coalesce(col("text").cast("string"), lit(""))
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    )
    predicate_factories = (
        partial(factory, percent=percent)
        for factory in (_make_signature_filter, _make_edit_distance_check)
    )
    with changed_settings(docs.sparkSession, _SMALL_READ_BATCH_CONF):
        lines = _fingerprinted_lines(texts)
        roots = linked_groups(
            lines.filter("signature is not null"),
            partial(_get_variant_texts, texts=texts),
            Matcher(N_BLOCKS, BLOCK_BYTES, *predicate_factories),
        )
        roots = _completed_roots(roots, lines, texts, percent)
    grouped = _grouped_lines(lines, roots)
    position = struct("doc_id", "line")
    first_occurrences = materialize(
        grouped.groupBy("root").agg(F.min(position).alias("keeper")), "keepers"
    )
    return (
        lookup(grouped, first_occurrences, ["root"], "inner")
        .filter(position != col("keeper"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("line")).alias("removed_lines"),
            (count("*") == F.max("n_worded")).alias("emptied"),
        )
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


@stored_result
def _fingerprinted_lines(texts: DataFrame) -> DataFrame:
    """Fingerprint each line and assign it a ``node`` id. Exact duplicates share a ``variant``.

    Only the variant keeps its signature. Within a document, node ids increment with line numbers.
    """
    lines = map_batches(texts, _fingerprint_line_batches, _LINE_SCHEMA)
    node = shiftleft(spark_partition_id().cast("bigint"), _SERIAL_BITS) + col("serial")
    lines = materialize(lines.withColumn("node", node).drop("serial"), "lines")
    duplicates = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("node").alias("variant"), count("*").alias("n")
    )
    duplicates = materialize(duplicates.filter("n > 1").drop("n"), "copies")
    signature = expr("if(variant <> node, null, signature)")
    return (
        lookup(lines, duplicates, _DIGEST_COLUMNS)
        .withColumn("signature", signature)
        .drop(*_DIGEST_COLUMNS)
    )


@stored_result
def _grouped_lines(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the lines that have an exact or near duplicate, each with its group's ``root``."""
    members = materialize(
        roots.union(roots.select("root", "root").distinct()), "linked-variants"
    )
    line_columns = ["doc_id", "line", "n_worded"]
    lines = lines.select(
        *line_columns, "variant", coalesce("variant", "node").alias("node")
    )
    root = coalesce("root", "variant").alias("root")
    return (
        lookup(lines, members, ["node"])
        .select(*line_columns, root)
        .filter("root is not null")
    )


@stored_result
def _completed_roots(
    roots: DataFrame, lines: DataFrame, texts: DataFrame, percent: int
) -> DataFrame:
    """Return ``roots`` updated with the near-duplicate variants that SimHash blocking missed."""
    variant_sizes = lines.filter("variant is null or variant = node").select("size")
    merged_roots = united_groups(
        _normalise_variants(_outlines(lines, roots), texts), variant_sizes, percent
    )
    remapped = lookup(roots, merged_roots.toDF("root", "new_root"), ["root"])
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


@stored_result
def _outlines(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return line 0's node id, the ``copies`` and the ``linked`` lines per document with a variant.

    Most lines are singleton groups and are omitted, so the result is far smaller than ``lines``.
    """
    lines = lookup(lines.drop("size", "signature"), roots, ["node"])
    relevant_lines = lines.filter("is_first or variant <> node or root is not null")
    summaries = relevant_lines.groupBy("doc_id").agg(
        expr("min(node - line) as first_node"),
        expr("collect_list(struct(line)) filter (where variant <> node) as copies"),
        expr(
            "collect_list(struct(line, root)) filter (where root is not null) as linked"
        ),
        F.max("n_worded").alias("n"),
    )
    return summaries.filter("size(copies) < n").drop("n")


def _normalise_variants(summaries: DataFrame, texts: DataFrame) -> DataFrame:
    joined = texts.join(broadcast_if_small(summaries), "doc_id")
    return map_batches(
        joined, _normalise_batches, "group bigint, size bigint, text string"
    )


def _normalise_batches(batches: Batches) -> Batches:
    def get_flat_indices(line_lists: pa.ListArray, n_lines: np.ndarray) -> np.ndarray:
        doc_offsets = np.repeat(
            lengths_to_bounds(n_lines)[:-1], pc.list_value_length(line_lists).to_numpy()
        )
        return doc_offsets + line_lists.flatten().field("line").to_numpy()

    for batch in split_batches(batches):
        lines_by_doc = pc.split_pattern(valid_strings(batch["text"]), "\n")
        n_lines = pc.list_value_length(lines_by_doc).to_numpy()
        doc_indices, line_numbers = repeat_indices(n_lines)
        groups = batch["first_node"].to_numpy()[doc_indices] + line_numbers
        groups[get_flat_indices(batch["linked"], n_lines)] = (
            batch["linked"].flatten().field("root")
        )
        variant_indices = np.delete(
            np.arange(len(groups)), get_flat_indices(batch["copies"], n_lines)
        )
        lines = normalised_strings(lines_by_doc.flatten().take(variant_indices))
        sizes = pc.utf8_length(lines).to_numpy().astype(np.int64)
        columns = {"group": groups[variant_indices], "size": sizes, "text": lines}
        yield pa.record_batch(columns).filter(sizes > 0)


def _get_variant_texts(variants: DataFrame, texts: DataFrame) -> DataFrame:
    line_ref = struct("node", "line")
    requested_lines = variants.groupBy("doc_id").agg(
        collect_list(line_ref).alias("wanted")
    )
    return (
        texts.join(
            broadcast_if_small(materialize(requested_lines, "wanted-lines")), "doc_id"
        )
        .withColumn("lines", _split_lines(col("text")))
        .select("lines", inline("wanted"))
        .select("node", col("lines")[col("line")].alias("text"))
        .withColumn("text", sanitize_text("text"))
    )


def _fingerprint_line_batches(batches: Batches) -> Batches:
    """Yield each line's position, 128-bit digest (as two halves), length and fingerprint."""
    line_offset = 0
    for batch in split_batches(batches):
        lines_by_doc = pc.split_pattern(valid_strings(batch["text"]), "\n")
        doc_indices, line_numbers = repeat_indices(
            pc.list_value_length(lines_by_doc).to_numpy()
        )
        strings = normalised_strings(lines_by_doc.flatten())
        has_words = pc.binary_length(strings).to_numpy() > 0
        strings = strings.filter(has_words)
        doc_indices = doc_indices[has_words]
        lines = code_points(strings)
        line_digests = compute_digests(from_bytes(strings))
        high, low = line_digests.view(np.int64).T
        fingerprints = compute_fingerprints(lines, line_digests)
        signatures = Packed(
            fingerprints.ravel(),
            np.arange(len(fingerprints) + 1) * fingerprints.shape[1],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "n_worded": np.bincount(doc_indices)[doc_indices],
                "line": line_numbers[has_words].astype(np.int32),
                "is_first": np.diff(doc_indices, prepend=-1) > 0,
                "serial": line_offset + np.flatnonzero(has_words),
                "high": high,
                "low": low,
                "size": lines.lengths,
                "signature": signatures.to_binary(),
            }
        )
        line_offset += len(has_words)


def _edit_budgets(
    left_lengths: np.ndarray, right_lengths: np.ndarray, percent: int
) -> np.ndarray:
    return np.maximum(left_lengths, right_lengths) * (100 - percent) // 100


def _make_signature_filter(
    signatures: np.ndarray, sizes: np.ndarray, percent: int
) -> PairPredicate:
    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_edits = _edit_budgets(sizes[left], sizes[right], percent)
        distances = hamming_distances(signatures[left], signatures[right])
        return (abs(sizes[left] - sizes[right]) <= max_edits) & (
            distances <= MAX_HAMMING_DISTANCE
        )

    return is_candidate


def _make_edit_distance_check(texts: pa.Array, percent: int) -> PairPredicate:
    lines = normalise(texts)

    def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_edits = _edit_budgets(lines.lengths[left], lines.lengths[right], percent)
        return within_edits(lines, left, right, max_edits)

    return is_match

"""Suffix-array deduplication: remove byte spans that already occurred earlier in the corpus.

A *window* is the first ``length`` bytes of a suffix. Equal windows are adjacent in the suffix
array, which is built to that depth by bucket-pointer refinement (Schürmann and Stoye, 2007):

1. Each suffix is bucketed by its minimizer, the q-gram with the smallest hash in its window. Equal
   windows share a bucket, as do dozens of consecutive suffixes, which are stored as one *run*.
2. Buckets with a single run are skipped. Only the remaining runs are extracted and shuffled.
3. Tasks refine whole buckets: suffixes are sorted by the bucket pointers at later offsets, and the
   updated pointers become the sort keys of the next iteration. This compares the actual bytes.

Hashes are only used for bucketing, so the result is exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    substring,
    when,
    xxhash64,
)

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    Packed,
    sliding_uint64,
    from_bytes,
    from_lists,
    mix64,
    run_bounds,
    split_batches,
    repeat_indices,
    align_batches_by_key,
)
from tillstar.llm.corpus import (
    deduplicate_by_id,
    map_batches,
    stored_result,
    select_texts,
)
from tillstar.operators.lookup import broadcast_if_small
from tillstar.runtime.limits import Limit
from tillstar.runtime.scratch import materialize

MAX_RUNS_PER_BUCKET = Limit("spark.tillstar.llm.bucketRuns", 16_384)

_INITIAL_DEPTH = 8
_WINDOWS_PER_RUN = 128
_REFINED_AT_ONCE = 1 << 18


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap, never cross documents, and are matched against the original input.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``
    inclusive, ``end`` exclusive) and the ``kept`` bytes, as binary since a removal may split a
    character. Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows
    with a null id are dropped, the rest are deduplicated by id, and empty input gives empty output.
    """
    if length < _INITIAL_DEPTH:
        raise ValueError(f"repeats must be at least {_INITIAL_DEPTH} bytes long")
    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", col("text").cast("binary")
    )
    with_edges = texts.join(
        broadcast_if_small(_repeat_edges(texts, length)), "doc_id", "left"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>"
    return map_batches(
        with_edges, _remove_span_batches, f"{schema}, kept binary", length=length
    )


@stored_result
def _repeat_edges(texts: DataFrame, length: int) -> DataFrame:
    """Return the alternating start and end offsets of each document's duplicate window ranges.

    A window in a shared bucket is a duplicate unless it is the first occurrence. Subtracting the
    first occurrences avoids a join back to the duplicates, which may be very numerous.
    """
    shared_runs = _shared_runs(texts, length)
    segments = _split_oversized_buckets(
        _distinct_segments(shared_runs, texts, length), length
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    schema = "doc_id bigint, start int, n_windows int"
    first_occurrences = map_batches(
        buckets, _first_window_batches, schema, length=length
    )

    def to_boundary_deltas(runs: DataFrame, sign: int) -> DataFrame:
        deltas = stack(
            lit(2), "start", lit(sign), expr("start + n_windows"), lit(-sign)
        )
        return runs.select("doc_id", deltas.alias("offset", "step"))

    return (
        to_boundary_deltas(shared_runs, 1)
        .union(to_boundary_deltas(first_occurrences, -1))
        .groupBy("doc_id", "offset")
        .agg(F.sum("step").alias("step"))
        .filter("step <> 0")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("offset")).alias("edges"))
    )


@stored_result
def _shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs whose minimizer occurs more than once, partitioned by document."""
    schema = "doc_id bigint, start int, n_windows int, bucket bigint, recurs boolean"
    runs = materialize(
        map_batches(texts, _extract_run_batches, schema, length=length), "runs"
    )
    n_occurrences = F.sum(when(col("recurs"), 2).otherwise(1))
    shared_buckets = (
        runs.groupBy("bucket").agg(n_occurrences.alias("n")).filter("n > 1")
    )
    runs = runs.drop("recurs").join(
        materialize(shared_buckets.drop("n"), "buckets"), "bucket", "semi"
    )
    return runs.repartition("doc_id").sortWithinPartitions("doc_id", "start")


@stored_result
def _distinct_segments(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Extract and deduplicate each run's bytes. Only the earliest copy can hold a first occurrence."""
    runs_by_doc = runs.groupBy("doc_id").agg(
        collect_list(struct("start", "n_windows", "bucket")).alias("runs")
    )
    schema = "doc_id bigint, start int, bucket bigint, segment binary"
    return (
        map_batches(
            texts.join(runs_by_doc, "doc_id"),
            _extract_segment_batches,
            schema,
            length=length,
        )
        .groupBy("bucket", "segment")
        .agg(F.min(struct("doc_id", "start")).alias("earliest"))
        .select("bucket", "segment", "earliest.*")
    )


def _split_oversized_buckets(segments: DataFrame, length: int) -> DataFrame:
    """Split buckets that are too large for one task by rehashing each window on its full content."""
    bucket_sizes = segments.groupBy("bucket").count()
    oversized = bucket_sizes.filter(
        col("count") > MAX_RUNS_PER_BUCKET.get(segments.sparkSession)
    )
    oversized = materialize(oversized, "large-buckets")
    if oversized.isEmpty():
        return segments
    oversized = broadcast_if_small(oversized)
    shifts = sequence(lit(0), F.length("segment") - length)
    windows = (
        segments.join(oversized, "bucket", "semi")
        .withColumn("shift", explode(shifts))
        .withColumn("start", col("start") + col("shift"))
        .groupBy(substring("segment", col("shift") + 1, lit(length)).alias("segment"))
        .agg(F.min(struct("doc_id", "start")).alias("earliest"))
        .select(xxhash64("segment").alias("bucket"), "segment", "earliest.*")
    )
    return segments.join(oversized, "bucket", "anti").unionByName(windows)


def _compute_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and the minimum q-gram hash of each window."""
    hashes = mix64(sliding_uint64(data)[:-_INITIAL_DEPTH])
    q = _INITIAL_DEPTH
    while 6 * q <= length:
        hashes = mix64(hashes[:-q] * GOLDEN_RATIO_64 + hashes[q:])
        q = 2 * q
    minimizers, covered = hashes, q
    while covered < length:
        step = min(covered - q + 1, length - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return hashes[: len(minimizers)], minimizers


def _extract_run_batches(batches: Batches, length: int) -> Batches:
    for batch in split_batches(batches):
        texts = from_bytes(batch["text"])
        if len(texts.values) < length:
            continue
        first_hashes, minimizers = _compute_minimizers(texts.values, length)
        bounds = np.sort(
            np.append(run_bounds(minimizers), np.minimum(texts.bounds, len(minimizers)))
        )
        bounds = bounds[run_bounds(bounds)[:-1]]
        starts = bounds[:-1]
        text_idx = texts.owners_at(starts)
        n_windows = (
            np.minimum(bounds[1:], texts.bounds[text_idx + 1] - length + 1) - starts
        ).clip(0)
        # If the minimum is unchanged after the minimizer leaves the window, it occurs twice in the run.
        minimizer_repeats = (first_hashes == minimizers) & (
            minimizers == np.roll(minimizers, -1)
        )
        recurs = np.logical_or.reduceat(minimizer_repeats, starts)

        run_idx, chunk_idx = repeat_indices(-(-n_windows // _WINDOWS_PER_RUN))
        offsets = chunk_idx * _WINDOWS_PER_RUN
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx[run_idx]),
                "start": ((starts - texts.bounds[text_idx])[run_idx] + offsets).astype(
                    np.int32
                ),
                "n_windows": (n_windows[run_idx] - offsets)
                .clip(0, _WINDOWS_PER_RUN)
                .astype(np.int32),
                "bucket": minimizers[starts[run_idx]].view(np.int64),
                "recurs": recurs[run_idx],
            }
        )


def _extract_segment_batches(batches: Batches, length: int) -> Batches:
    """Emit one segment per run. Spark's ``substring`` would copy the whole text for each run."""
    for batch in split_batches(batches):
        texts = from_bytes(batch["text"])
        text_idx, _ = repeat_indices(pc.list_value_length(batch["runs"]).to_numpy())
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        starts = texts.bounds[text_idx] + runs["start"].to_numpy()
        ends = starts + runs["n_windows"].to_numpy() + length - 1
        data = texts.values.tobytes()
        segments = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx),
                "start": runs["start"],
                "bucket": runs["bucket"],
                "segment": pa.array(segments, pa.binary()),
            }
        )


def refine_buckets(segments: Packed, length: int) -> Packed:
    """Return the buckets of two or more suffixes that share their first ``length`` bytes.

    A suffix's pointer identifies its bucket. Sorting a bucket by the pointers ``offset`` bytes
    ahead extends the compared prefix by that much (prefix doubling). A suffix is dropped once it,
    or the suffix ``offset`` bytes ahead, is in a singleton bucket.
    """
    n = len(segments.values)
    suffix_lengths = np.repeat(segments.bounds[1:], segments.lengths) - np.arange(n)
    depth = _INITIAL_DEPTH
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    keys = sliding_uint64(segments.values)[suffixes].byteswap()
    while True:
        order = np.argsort(keys)
        buckets = Packed(suffixes[order], run_bounds(keys[order]))
        buckets = buckets.without(np.repeat(buckets.lengths == 1, buckets.lengths))
        if depth == length:
            return Packed(
                buckets.values, buckets.bounds[run_bounds(buckets.bounds)[:-1]]
            )
        pointers = np.zeros(n, np.int64)
        pointers[buckets.values] = np.repeat(buckets.bounds[1:], buckets.lengths)

        offset = min(depth, length - depth)
        depth += offset
        suffixes = buckets.values[suffix_lengths[buckets.values] >= depth]
        suffixes = suffixes[pointers[suffixes + offset] > 0]
        keys = pointers[suffixes] * (n + 1) + pointers[suffixes + offset]


def _first_window_batches(batches: Batches, length: int) -> Batches:
    """Emit the ranges of windows that have no earlier occurrence."""
    for batch in align_batches_by_key(
        split_batches(batches, "segment", _REFINED_AT_ONCE), "bucket"
    ):
        # Sort so that a lower position in the batch means an earlier window in the corpus.
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        segments = from_bytes(batch["segment"])
        segment_idx, shift = repeat_indices(segments.lengths - length + 1)
        is_first = np.zeros(len(segments.values), bool)
        is_first[segments.bounds[segment_idx] + shift] = True
        buckets = refine_buckets(segments, length)
        is_first[buckets.values] = False
        is_first[np.minimum.reduceat(buckets.values, buckets.bounds[:-1])] = True

        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        segment_idx = segments.owners_at(starts)
        doc_offsets = (
            batch["start"].to_numpy()[segment_idx]
            + starts
            - segments.bounds[segment_idx]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(segment_idx),
                "start": doc_offsets.astype(np.int32),
                "n_windows": (ends - starts).astype(np.int32),
            }
        )


def _remove_span_batches(batches: Batches, length: int) -> Batches:
    for batch in split_batches(batches):
        texts = from_bytes(batch["text"])
        edges = from_lists(batch["edges"])
        text_idx = edges.owners()[::2]
        starts, ends = edges.values.astype(np.int64).reshape(-1, 2).T + [
            [0],
            [length - 1],
        ]
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (text_idx[1:] != text_idx[:-1]) | (starts[1:] > ends[:-1])
        text_idx = text_idx[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        split_points = (texts.bounds[text_idx] + [starts, ends]).T.ravel()
        interval_lengths = np.diff(split_points, prepend=0, append=len(texts.values))
        is_removed = np.repeat(
            np.arange(len(interval_lengths)) % 2 == 1, interval_lengths
        )
        span_bounds = np.searchsorted(text_idx, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": texts.lengths,
                "removed": pa.ListArray.from_arrays(span_bounds, spans),
                "kept": texts.without(is_removed).to_binary(),
            }
        )

"""Exact deduplication using a tree merge of sorted digest runs. No Python runs on the executors.

Each input partition produces one run of digests. In each round of a ``fan_in``-nomial tree, runs
whose index has a non-zero digit at that round's position send their entries to the run with a zero
there, which merges them and keeps one verified entry per digest. This avoids skew: a text with a
billion copies reaches each merge as a few entries, and each merged run is partitioned by digest
across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillstar.errors import JobError
from tillstar.llm.corpus import deduplicate_by_id, stored_result, select_texts
from tillstar.operators.lookup import broadcast_if_small, lookup
from tillstar.runtime.scratch import materialize

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_COLLISION_MESSAGE = "two different texts have the same SHA-256 digest"


@stored_result
def exact_duplicates(
    docs: DataFrame, /, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Group documents that are identical after removing all ASCII whitespace.

    Each group keeps the document with the most code points, breaking ties by smallest id. Returns
    one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary
    ``digest``. Null, empty and blank texts form one group. Rows with a null id are dropped and the
    rest are deduplicated by id. Empty input returns an empty result.

    Every merge checks its entries for collisions using a second, independent hash. With
    ``compare_texts``, an extra scan compares the texts in each group. A mismatch fails the job.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    texts = select_texts(deduplicate_by_id(docs))
    digests = materialize(_compute_digests(texts), "digests")
    duplicate_groups = materialize(
        _tree_merge(digests, fan_in).filter("group_size > 1"), "copy-groups"
    )
    members = lookup(digests.select("doc_id", "digest"), duplicate_groups, ["digest"])
    if compare_texts:
        _check_digest_collisions(texts, members.filter("group_size > 1"))
    keep_id = coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def _text_without_whitespace() -> Column:
    return regexp_replace("text", _WHITE_SPACE, "")


def _compute_digests(texts: DataFrame) -> DataFrame:
    return texts.withColumn("content", _text_without_whitespace()).select(
        spark_partition_id().cast("bigint").alias("run"),
        unhex(sha2("content", 256)).alias("digest"),
        xxhash64("content").alias("witness"),
        length("text").alias("n_points"),
        "doc_id",
    )


def _tree_merge(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs into one row per ``digest``, with its ``keep_id`` and ``group_size``."""
    last_run = digests.agg(F.max("run")).first()[0] or 0
    sort_key = struct((-col("n_points")).alias("shortness"), "doc_id")
    runs = digests.withColumns({"best": sort_key, "group_size": lit(1)})
    width = fan_in
    runs = _merge_round(runs, width)
    while width <= last_run:
        width *= fan_in
        runs = _merge_round(runs, width)
    return runs.select("digest", col("best.doc_id").alias("keep_id"), "group_size")


def _merge_round(runs: DataFrame, width: int) -> DataFrame:
    """Merge the runs of each group of ``width`` adjacent partitions into the group's first run.

    ``min`` over a struct uses sort-based aggregation: entries are sorted by digest on both sides of
    the exchange and merged in one streaming pass.
    """
    target_run = col("run") - col("run") % width
    hashes_match = F.min("witness") == F.max("witness")
    return runs.groupBy(target_run.alias("run"), "digest").agg(
        when(hashes_match, F.min("best"))
        .otherwise(raise_error(_COLLISION_MESSAGE))
        .alias("best"),
        F.min("witness").alias("witness"),
        F.sum("group_size").alias("group_size"),
    )


def _check_digest_collisions(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise ``JobError`` if any group contains texts that differ beyond ASCII whitespace.

    Comparing each group's min and max is sufficient, and allows map-side partial aggregation.
    """
    duplicates = materialize(duplicates.select("doc_id", "keep_id"), "copies")
    contents = texts.join(broadcast_if_small(duplicates), "doc_id").withColumn(
        "content", _text_without_whitespace()
    )
    groups = contents.groupBy("keep_id").agg(
        (F.min("content") != F.max("content")).alias("mixed")
    )
    if not groups.filter("mixed").isEmpty():
        raise JobError(_COLLISION_MESSAGE)

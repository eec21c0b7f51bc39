"""Queries that run each corpus operator with default settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from tillstar.llm import byte_bpe, tables
from tillstar.llm.contamination import find_leaks
from tillstar.llm.exact_duplicates import exact_duplicates
from tillstar.llm.fuzzy_lines import remove_repeated_lines
from tillstar.llm.importance import importance_resample
from tillstar.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tillstar.llm.licenses import scan_licenses
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.personal_data import (
    KINDS,
    LEARNED_KIND,
    SEED_RULES,
    find_personal_data,
)
from tillstar.llm.perspectives import render_perspectives
from tillstar.llm.repeated_spans import remove_repeated_spans


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as training examples from each participant's perspective."""
    return render_perspectives(tables.conversations(spark, data_dir))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is toxic or sampled.

    Documents labeled as good quality define the target distribution.
    """
    docs = tables.documents(spark, data_dir)
    return importance_resample(docs, tables.quality_labels(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return near_duplicates(tables.documents(spark, data_dir))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated span statistics and a digest of the remaining text for each document."""
    return remove_repeated_spans(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def fuzzy_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with exact and near duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(
        tables.documents(spark, data_dir), report="removed_lines"
    )
    n_removed = _array_size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", "text", n_removed, "removed_lines")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts by kind, a digest of seed spans and a list of all spans."""
    docs = tables.documents(spark, data_dir)
    kind = col("kind")
    sortable_span = struct(
        array_position(lit(list(KINDS)), kind),
        "start",
        concat_ws(":", "kind", "start", "end").alias("span"),
    )

    def concat_spans(condition: Column) -> Column:
        return array_join(
            sort_array(collect_list(when(condition, sortable_span)))["span"], ","
        )

    spans = _ids(docs).join(find_personal_data(docs), "doc_id", "left")
    return spans.groupBy("doc_id").agg(
        *(count_if(kind == rule.kind).alias(f"n_{rule.kind}") for rule in SEED_RULES),
        sha2(concat_spans(kind != LEARNED_KIND), 256).alias("base_sha256"),
        concat_spans(kind.isNotNull()).alias("spans"),
        count_if(kind == LEARNED_KIND).alias("n_learnt"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and where it mentions the three common families."""
    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_template_ids)
    )

    def concat_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(family_matches).alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        concat_labels(family_matches).alias("base_labels"),
        concat_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = byte_bpe.round_trip(
        tables.documents(spark, data_dir), byte_bpe.load_default_vocabulary()
    )
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit rate."""
    docs = tables.documents(spark, data_dir)
    leaks = _ids(docs).join(
        find_leaks(docs, tables.benchmark(spark, data_dir)), "doc_id", "left"
    )
    return leaks.groupBy("doc_id").agg(
        (count("edit_rate") > 0).alias("contaminated"),
        count("edit_rate").alias("n_items"),
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("edit_rate").alias("edit_rate"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring whitespace) and which one is kept."""
    groups = exact_duplicates(tables.documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def _ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")

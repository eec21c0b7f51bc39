"""Pipeline that filters, deduplicates and tokenizes raw documents for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage takes the session, the previous stage's output, and the data directory containing the
labels and the benchmark. Each stage's output is materialized as Parquet before the next reads it.

Texts are never truncated, and empty input produces empty output. The first four stages pass extra
columns through unchanged regardless of their names or nulls, drop rows with a null id, and
deduplicate rows by id. Ties are broken by the smallest id.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tillstar.llm import byte_bpe, tables
from tillstar.llm.contamination import remove_leaks
from tillstar.llm.corpus import stored_result
from tillstar.llm.fuzzy_lines import remove_repeated_lines
from tillstar.llm.importance import select_resampled
from tillstar.llm.near_duplicates import remove_near_duplicates
from tillstar.runtime.scratch import job_scratch
from tillstar.runtime.session import build_session


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents similar to those labeled good, dropping toxic, null and blank texts."""
    return select_resampled(docs, tables.quality_labels(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and update ``n_chars``. Documents with no lines left are dropped."""
    deduped_df = remove_repeated_lines(docs, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return remove_leaks(docs, tables.benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and the SHA-256 of the decoded text. Nulls yield no tokens."""
    return byte_bpe.round_trip(docs, byte_bpe.load_default_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized output."""
    return _after_stages(tables.documents(spark, sf_dir), len(STAGES), sf_dir)


@stored_result
def _after_stages(docs: DataFrame, n_stages: int, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages, freeing each output once the next is materialized."""
    if n_stages > 1:
        docs = _after_stages(docs, n_stages - 1, sf_dir)
    _, stage = STAGES[n_stages - 1]
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    session = build_session()
    with job_scratch(session):
        run(session, sys.argv[1]).write.parquet(sys.argv[2])

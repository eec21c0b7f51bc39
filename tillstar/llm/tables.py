"""Readers for the text tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels per ``doc_id``: ``wanted`` (quality) and, if rated, ``harmful`` (toxicity)."""
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    harmful_exprs = ["toxic = 1 as harmful"] if "toxic" in labels_df.columns else []
    return labels_df.selectExpr("doc_id", "quality = 1 as wanted", *harmful_exprs)


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must stay out of training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")

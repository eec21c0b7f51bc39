"""Find spelling variants that split one dimension member into several."""

import unicodedata
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    pandas_udf,
    struct,
    when,
    zeroifnull,
)

from tillstar.functions.money import AMOUNT, as_double, exact_sum
from tillstar.operators.components import find_component_roots
from tillstar.runtime.scratch import materialize
from tillstar.runtime.tasks import sent_with_tasks


def cluster_spellings(df: DataFrame, column: str) -> DataFrame:
    """Cluster a text column's values and use each cluster's most frequent spelling as canonical.

    Two spellings share an edge if their Levenshtein distance is at most 1 after Unicode
    normalisation, lowercasing and trimming spaces. Each cluster is a connected component.
    Everything after the initial count operates on distinct spellings.
    """
    spellings = (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(count("*").alias("n_transactions"))
    )
    # The generated ids are non-deterministic, so materialize them before they are referenced.
    spellings = spellings.withColumn("node", monotonically_increasing_id())
    spellings = materialize(spellings, "spellings")
    roots = find_component_roots(_build_spelling_edges(spellings, column))
    clustered = spellings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    clusters = clustered.groupBy("root").agg(
        min_by(column, struct(-col("n_transactions"), column)).alias(
            f"canonical_{column}"
        ),
        count("*").alias("n_spellings"),
    )
    return clustered.join(clusters, "root").select(
        column, "n_transactions", f"canonical_{column}", "n_spellings"
    )


def aggregate_conformed_sales(transactions: DataFrame, column: str) -> DataFrame:
    """Aggregate sales by the canonical spelling of a text column. Nulls form their own group.

    ``misspelt_amount`` is the portion of sales recorded under non-canonical spellings.
    """
    canonical_column = f"canonical_{column}"
    canonical_lookup = cluster_spellings(transactions, column).select(
        column, canonical_column
    )
    totals = transactions.groupBy(column).agg(
        count("*").alias("n"), exact_sum().alias(AMOUNT)
    )
    misspelt_amount = when(col(column) != col(canonical_column), col(AMOUNT))
    return (
        totals.join(canonical_lookup, column, "left")
        .groupBy(canonical_column)
        .agg(
            count(column).alias("n_spellings"),
            F.sum("n").alias("n_transactions"),
            as_double(F.sum(AMOUNT)).alias(AMOUNT),
            as_double(zeroifnull(F.sum(misspelt_amount))).alias("misspelt_amount"),
        )
    )


def _build_spelling_edges(spellings: DataFrame, column: str) -> DataFrame:
    """Build edges that connect all spellings within one edit, without pairwise comparison.

    A pattern is a string with one wildcard that matches zero or one character. Two spellings
    are within one edit if and only if they share a pattern, so it is enough to link each
    spelling to the lowest node id for each pattern it shares.
    """

    @pandas_udf("array<binary>")
    def hash_patterns_udf(texts: pd.Series) -> pd.Series:
        return texts.map(_hash_wildcard_patterns)

    patterns = spellings.select(
        "node", explode(hash_patterns_udf(column)).alias("pattern")
    )
    patterns = materialize(patterns, "patterns")
    stats = patterns.groupBy("pattern").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    return patterns.join(stats.where("n > 1"), "pattern").select("node", "first")


@sent_with_tasks
def _hash_wildcard_patterns(text: str) -> list[bytes]:
    """Return each wildcard pattern of the normalised text as a prefix hash plus a suffix hash.

    Spark has no Unicode normalisation, so this step runs in Python. Hashes are computed
    incrementally, which keeps the cost linear in the length of the text.
    """

    def extend_hash(digest: bytes, character: str) -> bytes:
        return blake2b(digest + character.encode(), digest_size=len(digest)).digest()

    normalised = unicodedata.normalize("NFC", text).lower().strip(" ")
    prefixes = list(accumulate(normalised, extend_hash, initial=bytes(16)))
    suffixes = list(accumulate(reversed(normalised), extend_hash, initial=bytes(16)))[
        ::-1
    ]
    return [
        prefix + suffix
        for skip in (0, 1)
        for prefix, suffix in zip(prefixes, suffixes[skip:])
    ]

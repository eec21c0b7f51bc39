"""Synthetic text generators and pure-Python reference implementations for the operator tests."""

import random
import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.examples import create_df

# Disable broadcasting and lower the limits so that a few dozen rows overflow a tile or bucket.
LOW_LIMITS_CONF = {
    "spark.tillstar.llm.tileSide": "3",
    "spark.tillstar.llm.bucketRuns": "2",
    "spark.tillstar.broadcastBytes": "0",
    "spark.tillstar.singleTaskBytes": "0",
    "spark.tillstar.hotKeyRows": "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


def create_documents_df(
    spark: SparkSession, texts: Mapping | Sequence, n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping, or a sequence with 0-based ids."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_df(spark, rows, "doc_id bigint, text string").repartition(
        n_partitions
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def generate_text(rng: random.Random, n_words: int) -> str:
    lengths = (rng.randint(3, 8) for _ in range(n_words))
    return " ".join("".join(rng.choices(string.ascii_lowercase, k=n)) for n in lengths)


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        inserted, n_deleted = rng.choice([("x", 0), ("", 1), ("z", 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def replace_random_words(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_words):
        words[pos] = generate_text(rng, 1)
    return " ".join(words)


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}

"""Detect hot keys, which have too many rows for one task, so they can be processed separately."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from tillstar.runtime.limits import HOT_KEY_ROW_THRESHOLD

# Expected number of sampled rows for a key at the hot-key threshold. Sets the sample fraction.
HOT_KEY_SAMPLE_HITS = 100

# With this many of the most frequent keys isolated, no other key has over 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches hot keys, or None if there are none.

    The predicate is based on sampled key hashes, so use it only to choose an execution path. All
    rows of a key take the same path, and both paths must produce the same result.
    """
    threshold = HOT_KEY_ROW_THRESHOLD.get(df.sparkSession)
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(expr(key_hash)).count()
    hot_keys = counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    hashes = ", ".join(f"{value}L" for value, _ in hot_keys.take(MAX_HOT_KEYS))
    return expr(f"{key_hash} in ({hashes})") if hashes else None

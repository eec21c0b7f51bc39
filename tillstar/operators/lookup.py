"""Many-to-one joins that broadcast a table only when it is known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillstar.operators.hot_keys import build_hot_key_predicate
from tillstar.runtime.limits import BROADCAST_BYTES, fits_size_limit
from tillstar.runtime.scratch import materialize


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    return (
        broadcast(stored_df)
        if fits_size_limit(stored_df, BROADCAST_BYTES)
        else stored_df
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per key, using null-safe equality.

    A small lookup table is broadcast to avoid a shuffle. For a large one, only the entries for
    hot keys are broadcast, and only the rows with other keys are shuffled.
    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes differ"
        )
    if fits_size_limit(lookup_df, BROADCAST_BYTES):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return join_null_safe(df, lookup_df, keys, how)

    hot_entries = broadcast_if_small(
        materialize(lookup_df.filter(is_hot), "hot-entries")
    )
    hot_joined = join_null_safe(df.filter(is_hot), hot_entries, keys, how)
    return hot_joined.unionByName(
        join_null_safe(df.filter(~is_hot), lookup_df, keys, how)
    )


def semi_join(
    keys_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored_df`` whose key is in the materialized table ``keys_df``.

    ``stored_df`` can be any size. If ``keys_df`` is small, such as one feed batch, ``stored_df``
    is scanned but not shuffled.
    """
    return join_null_safe(
        stored_df, broadcast_if_small(keys_df.select(*keys)), keys, "semi"
    )


def anti_join(
    candidates: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidates (one per key) with no null-safe key match in ``stored_df``."""
    existing_keys = stored_df.select(*keys)
    if fits_size_limit(existing_keys, BROADCAST_BYTES):
        return join_null_safe(candidates, broadcast(existing_keys), keys, "anti")
    candidates = materialize(candidates, "candidates")
    return join_null_safe(
        candidates, semi_join(candidates, existing_keys, keys), keys, "anti"
    )

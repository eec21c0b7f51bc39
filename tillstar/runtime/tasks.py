"""Helpers for running Python functions inside Spark tasks."""

import math
import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Function = TypeVar("Function", bound=Callable)


def sent_with_tasks(func: Function) -> Function:
    """Pickle the function's module by value so that executors need not install this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func


def compute_num_shards(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the shard count: one per core, subject to the minimum and maximum rows per shard."""
    preferred_shards = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(1, preferred_shards, math.ceil(n_rows / max_rows))

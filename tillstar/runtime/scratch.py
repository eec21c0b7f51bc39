"""Materialize intermediate tables in shared cluster storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.runtime.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder in shared storage."""
    return (
        f"{_job_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within the context when it exits.

    Intended for jobs that write their results: DataFrames built inside may be unreadable later.
    """
    parent = _get_application_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        shared_folder = _get_local_folder()
    return f"{shared_folder.rstrip('/')}/tillstar-{sc.applicationId}"


@cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tillstar-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder

"""Size thresholds at which operators switch execution plans. They do not affect results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Limit(NamedTuple):
    """A session config key and its default value."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = Limit("spark.tillstar.broadcastBytes", 10 * 1024 * 1024)
SINGLE_TASK_BYTES = Limit("spark.tillstar.singleTaskBytes", 128 * 1024)
HOT_KEY_ROW_THRESHOLD = Limit("spark.tillstar.hotKeyRows", 50_000)


def fits_size_limit(df: DataFrame, limit: Limit) -> bool:
    """Return whether the total size of the source files of ``df`` is within a byte limit.

    This bounds the size of ``df`` as long as it has no more rows than its source files. A
    DataFrame that is not file-backed has no known size and never fits.
    """
    # Use the sizes in the plan to avoid relisting files or fetching their names from the JVM.
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    if any(scan.nodeName() != "LogicalRelation" for scan in scans):
        return False
    return sum(scan.relation().sizeInBytes() for scan in scans) <= limit.get(
        df.sparkSession
    )

"""Compaction and retention helpers for destinations with frequent appends or refreshes."""

import math
from collections import defaultdict

from pyspark.sql import SparkSession

from tillstar.runtime.files import FileSystem
from tillstar.sources.destination import Destination, Table

SMALL_PART_BYTES = 1024**3
PARTS_PER_TIER = 8


def compact_table(
    spark: SparkSession,
    destination: str,
    name: str,
    small_bytes: int = SMALL_PART_BYTES,
) -> int:
    """Compact small appended parts into evenly sized files and return the number of parts merged.

    Month and id range partitions are left unchanged.
    """
    published = Destination(spark, destination)
    table = published.table(name)
    small_parts = list(_find_small_parts(published, table, small_bytes))
    if len(small_parts) < 2:
        return 0
    published.publish({name: _merge_parts(published, name, table, small_parts)})
    return len(small_parts)


def compact_by_tier(published: Destination, name: str, table: Table) -> Table:
    """Compact each size tier with at least ``PARTS_PER_TIER`` small parts and return the table.

    This keeps the part count low for streaming appends while limiting write amplification.
    """
    if len(table.parts) < PARTS_PER_TIER:
        return table
    tiers = defaultdict(list)
    for label, n_bytes in _find_small_parts(published, table, SMALL_PART_BYTES).items():
        tiers[int(math.log(1 + n_bytes / 1024**2, PARTS_PER_TIER))].append(label)
    for labels in tiers.values():
        if len(labels) >= PARTS_PER_TIER:
            table = _merge_parts(published, name, table, labels)
    return table


def find_unused_folders(
    spark: SparkSession, destination: str, keep_releases: int = 2
) -> list[str]:
    """Return the data folders not referenced by the latest ``keep_releases`` releases.

    Jobs never delete data written by an earlier process, so pass this list to a retention
    policy. It also includes folders of jobs that are still running or waiting to be resumed.
    """
    if keep_releases < 1:
        raise ValueError("the current release must be kept")
    published = Destination(spark, destination)
    retained_releases = range(published.release, 0, -1)[:keep_releases]
    referenced_paths = {
        folder.partition("/part=")[0]
        for release in retained_releases
        for table in published.open(release).tables.values()
        for folder in table.parts.values()
    }
    return [
        f"{published.root}/{path}"
        for path in published.written()
        if path not in referenced_paths
    ]


def _find_small_parts(
    published: Destination, table: Table, small_bytes: int
) -> dict[str, int]:
    appended = table.only(
        label for label, folder in table.parts.items() if label == folder
    )
    fs = FileSystem(published.spark, published.root)
    part_sizes = zip(appended.parts, map(fs.folder_size, published.folders(appended)))
    return {label: n_bytes for label, n_bytes in part_sizes if n_bytes < small_bytes}


def _merge_parts(
    published: Destination, name: str, table: Table, labels: list[str]
) -> Table:
    merged = published.write(published.read(table.only(labels)).hint("rebalance"), name)
    return table.without(labels).plus(merged)

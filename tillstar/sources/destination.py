"""Publish multiple tables atomically, so that readers never see a partial change.

Spark writes each table to a new folder. A small, numbered release manifest then lists the current
folders. Nothing is overwritten, so a job can safely fail at any point and may read the table that
it replaces. For tools that do not read manifests, a published folder can then be moved to its
table's fixed path. A marker file records its load id so that releases can still resolve it::

    <root>/fact_sales/<id>/part-*.parquet
    <root>/current/fact_sales/part-*.parquet
    <root>/_releases/00000007.json
"""

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import cache
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillstar.errors import ConflictError, MissingInputError
from tillstar.runtime.files import FileSystem
from tillstar.sources.csv_tables import read_csv, write_csv

FILE_FORMATS = ("parquet", "csv")

_MARKER = ".load"


def get_full_load_folder(root: str, name: str) -> str:
    """Return the fixed path of a table's latest full load."""
    return f"{root.rstrip('/')}/current/{name}"


@dataclass(frozen=True)
class Table:
    """Table metadata. ``parts`` holds the data folders, keyed by partition value or by path."""

    schema: dict[str, Any]
    file_format: str
    parts: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names

    @property
    def load_ids(self) -> set[str]:
        """The ids of the load folders that contain the table's parts."""
        return {folder.split("/")[1] for folder in self.parts.values()}

    def only(self, labels: Iterable[str]) -> "Table":
        return replace(
            self, parts={k: self.parts[k] for k in labels if k in self.parts}
        )

    def without(self, labels: Iterable[str]) -> "Table":
        return self.only(sorted(self.parts.keys() - set(labels)))

    def plus(self, other: "Table") -> "Table":
        """Return a copy with the parts of ``other`` added. Part labels must not overlap."""
        if duplicate_labels := other.parts.keys() & self.parts.keys():
            raise ValueError(
                f"the table already has parts labelled {sorted(duplicate_labels)}"
            )
        return replace(self, parts=self.parts | other.parts)

    def select(self, *columns: str) -> "Table":
        """Return a projection of the given columns, backed by the same Parquet files."""
        schema = StructType.fromJson(self.schema)
        return replace(
            self, schema=StructType([schema[name] for name in columns]).jsonValue()
        )


class Destination:
    """The tables and metadata (``notes``) of the latest release under ``root``.

    ``log`` is the folder of release manifests. A job that passes tables between tasks uses a
    separate log, which is not visible to readers of the published tables.
    """

    def __init__(self, spark: SparkSession, root: str, log: str = "_releases"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.release = 0
        self.tables: dict[str, Table] = {}
        self.notes: dict[str, Any] = {}
        self._log = f"{self.root}/{log}"
        self._files = FileSystem(spark, root)
        self._publishing = Lock()
        if latest_manifest := self._files.last_name(self._log, suffix=".json"):
            self.open(int(latest_manifest.removesuffix(".json")))

    def open(self, release: int) -> "Destination":
        """Switch to the tables and notes of the given release."""
        manifest = json.loads(self._files.read_text(self._release_file(release)))
        self.release, self.notes = release, manifest["notes"]
        self.tables = {
            name: Table(**entry) for name, entry in manifest["tables"].items()
        }
        return self

    def catch_up(self) -> "Destination":
        """Advance to the latest release without listing the log folder."""
        while self._files.exists(self._release_file(self.release + 1)):
            self.open(self.release + 1)
        return self

    def holds(self, name: str) -> bool:
        """Return whether the release includes this table and all its folders still exist."""
        return name in self.tables and all(
            map(self._files.exists, self.folders(self.tables[name]))
        )

    def table(self, name: str) -> Table:
        if name not in self.tables:
            raise MissingInputError(f"{self._log} names no table {name}")
        return self.tables[name]

    def read(self, table: str | Table) -> DataFrame:
        """Read a published table by name, or one that is written but not yet published."""
        table = self.table(table) if isinstance(table, str) else table
        schema = StructType.fromJson(table.schema)
        if table.file_format == "csv":
            return read_csv(self.spark, self.folders(table), schema)
        return self.spark.read.schema(schema).parquet(*self.folders(table))

    def read_or_empty(self, name: str, template: DataFrame) -> DataFrame:
        """Read the columns of ``template`` from a table, or return no rows if it is unpublished."""
        return (
            self.read(name).select(*template.columns)
            if name in self.tables
            else template.limit(0)
        )

    def folders(self, table: Table) -> list[str]:
        """Resolve the paths of a table's data folders, for use by external readers."""
        get_current_load_id = cache(self._load_in_place)

        def resolve_path(folder: str) -> str:
            name, load_id, *subfolders = folder.split("/")
            if load_id == get_current_load_id(name):
                return "/".join([get_full_load_folder(self.root, name), *subfolders])
            return f"{self.root}/{folder}"

        return list(map(resolve_path, table.parts.values()))

    def written(self) -> list[str]:
        """List the load folders written under the root, whether published or not."""
        return sorted(
            f"{name}/{entry}"
            for name in self._files.names(self.root)
            if not name.startswith("_")
            for entry in self._files.names(f"{self.root}/{name}")
            if re.fullmatch("[0-9a-f]{32}", entry)
        )

    def write(self, df: DataFrame, name: str, file_format: str = "parquet") -> Table:
        """Write ``df`` to a new folder. It becomes visible once the table is published."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        folder = self._new_folder(name)
        if file_format == "csv":
            write_csv(df, f"{self.root}/{folder}")
        else:
            df.write.parquet(f"{self.root}/{folder}")
        return Table(df.schema.jsonValue(), file_format, {folder: folder})

    def write_parts(self, df: DataFrame, name: str, partition: Column) -> Table:
        """Write partitioned Parquet in one pass. Partition values use letters, digits or dashes."""
        folder = self._new_folder(name)
        df.withColumn("part", partition).write.partitionBy("part").parquet(
            f"{self.root}/{folder}"
        )
        entries = self._files.names(f"{self.root}/{folder}")
        labels = sorted(
            entry.removeprefix("part=") for entry in entries if "=" in entry
        )
        parts = {label: f"{folder}/part={label}" for label in labels}
        return Table(df.schema.jsonValue(), "parquet", parts)

    def extended(self, name: str, new_data: DataFrame | Table) -> Table:
        """Return the table with rows or written parts appended, or a new table if none exists."""
        if isinstance(new_data, DataFrame):
            # A partitioned write of an empty DataFrame leaves no folder for readers to open.
            new_data = self.write_parts(new_data, name, lit(0))
        table = self.tables.get(name, new_data.only([]))
        if (table.file_format, table.columns) != ("parquet", new_data.columns):
            raise ConflictError(f"{name} is not a Parquet table of {new_data.columns}")
        return table.plus(
            replace(new_data, parts={path: path for path in new_data.parts.values()})
        )

    def publish(self, tables: Mapping[str, Table], **notes: Any) -> None:
        """Atomically commit these tables and notes, leaving all others unchanged.

        Jobs that publish different tables may share a destination. If another job has changed
        one of these tables since it was opened, nothing is published.
        """
        with self._publishing:
            base_tables = [self.tables.get(name) for name in tables]
            while not self._add_release(self.tables | dict(tables), self.notes | notes):
                self.open(self.release + 1)
                if [self.tables.get(name) for name in tables] != base_tables:
                    raise ConflictError(
                        f"another job changed {sorted(tables)} in {self.root}"
                    )

    def put_in_place(self, name: str, table: Table) -> None:
        """Move a table written as a single load under ``name`` to its fixed path.

        The previous load is moved back to its original folder. Loads of this table that the
        release no longer references are then deleted if this process wrote them. Safe to retry.
        """
        (new_id,) = table.load_ids or {self._files.own_name(f"{self.root}/{name}")}
        old_id = self._load_in_place(name)
        fixed_path = get_full_load_folder(self.root, name)
        if old_id != new_id:
            self._files.create_text(
                f"{self.root}/{name}/{new_id}/_{new_id}{_MARKER}", ""
            )
            if old_id:
                self._files.move(fixed_path, f"{self.root}/{name}/{old_id}")
            self._files.move(f"{self.root}/{name}/{new_id}", fixed_path)
        referenced_ids = {new_id}.union(
            *(current.load_ids for current in self.tables.values())
        )
        self._files.discard_own_folders(f"{self.root}/{name}", keep=referenced_ids)

    def _load_in_place(self, name: str) -> str | None:
        marker = self._files.last_name(get_full_load_folder(self.root, name), _MARKER)
        return marker and marker.removeprefix("_").removesuffix(_MARKER)

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._files.own_name(f'{self.root}/{name}')}"

    def _add_release(self, tables: dict[str, Table], notes: dict[str, Any]) -> bool:
        manifest_json = json.dumps({"tables": tables, "notes": notes}, default=asdict)
        if not self._files.create_text(
            self._release_file(self.release + 1), manifest_json
        ):
            return False
        self.release, self.tables, self.notes = self.release + 1, tables, notes
        return True

    def _release_file(self, release: int) -> str:
        return f"{self._log}/{release:08d}.json"

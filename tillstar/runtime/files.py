"""File utilities for any file system that Spark can access."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Random folder names generated by this process, keyed by parent. Only these can be discarded.
_own_folders: dict[str, set[str]] = defaultdict(set)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def depth(self, path: str) -> int:
        """Return the number of path components from the file system root to ``path``."""
        return self._fs.makeQualified(self._path(path)).depth()

    def folder_size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def last_name(self, folder: str, suffix: str) -> str | None:
        """Return the last name in sort order with ``suffix``, fetching only it from the JVM."""
        sorted_statuses = self._fs.globStatus(
            self._path(f"{_escape_glob(folder)}/*{suffix}")
        )
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def hidden_files(self, folder: str) -> Iterator[str]:
        """Yield files that Spark ignores because a path component starts with ``_`` or ``.``."""
        pattern = _escape_glob(folder.rstrip("/"))
        while self._fs.globStatus(self._path(f"{pattern}/*")):
            for status in self._fs.globStatus(self._path(f"{pattern}/[_.]*")):
                if status.getPath().getName() != "_temporary":
                    yield from self._files_at(status)
            pattern += "/[^_.]*"

    def move(self, source: str, target: str) -> None:
        """Rename a folder. The target path must not exist."""
        target_path = self._path(target)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(source), target_path
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a file atomically. Return False, changing nothing, if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target_path):
            raise OSError(f"could not create {path}")
        return False

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a randomly named folder and delete it when the context exits."""
        folder = f"{parent}/job-{uuid4().hex}"
        self._fs.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def own_name(self, parent: str) -> str:
        """Generate a random folder name and register it as owned by this process."""
        name = uuid4().hex
        _own_folders[parent].add(name)
        return name

    def discard_own_folders(self, parent: str, keep: Collection[str]) -> None:
        """Delete the folders this process registered via ``own_name``, except those in ``keep``."""
        for name in _own_folders[parent] - set(keep):
            self._fs.delete(self._path(f"{parent}/{name}"), True)
            _own_folders[parent].discard(name)

    def _files_at(self, status) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().toString()
        else:
            for child in self._fs.listStatus(status.getPath()):
                yield from self._files_at(child)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)

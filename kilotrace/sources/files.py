"""File operations that the DataFrame API lacks, implemented with the Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def listing_without_locations(spark: SparkSession) -> Iterator[None]:
    """Temporarily omit block locations from Spark's file listings, which are held in driver memory."""
    config_key = "spark.sql.sources.ignoreDataLocality"
    was_enabled = spark.conf.get(config_key) == "true"
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(config_key, "false")


class Folder:
    """A directory of datasets and small JSON documents. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self.child(name)))

    def remove(self) -> None:
        """Delete the directory recursively. Use only on working directories that the caller created."""
        self._file_system.delete(self._hadoop_path(self.path), True)

    def size(self, name: str) -> int:
        """Return the total size in bytes of a child file or directory."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def holds_only(self, pattern: str) -> bool:
        """Return whether the path is missing or is a directory whose entries all match a glob pattern."""
        is_file = self._file_system.isFile(self._hadoop_path(self.path))
        return not is_file and len(self._glob("*")) == len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._file_system.globStatus(self._hadoop_path(self.child(pattern))) or []
        )

    def first_line(self, suffix: str) -> str | None:
        """Recursively search non-hidden files ending in ``suffix`` and return the first non-empty line found."""
        java_io = self._jvm.java.io
        for file in self._visible_files(
            self._file_system.globStatus(self._hadoop_path(self.path)) or []
        ):
            if not file.getName().endswith(suffix):
                continue
            reader = java_io.BufferedReader(
                java_io.InputStreamReader(self._file_system.open(file), "UTF-8")
            )
            try:
                for line in iter(reader.readLine, None):
                    if text := line.removeprefix("\ufeff"):
                        return text
            finally:
                reader.close()
        return None

    def _visible_files(self, statuses: Iterable) -> Iterator:
        for status in statuses:
            if status.isFile():
                yield status.getPath()
            else:
                children = self._file_system.listStatus(status.getPath())
                yield from self._visible_files(
                    child
                    for child in children
                    if child.getPath().getName()[0] not in "_."
                )

    def read_json(self, name: str) -> dict:
        stream = self._file_system.open(self._hadoop_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Atomically create a JSON file by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(self.child(f"_draft-{uuid.uuid4().hex}"))
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1, default=str).encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._hadoop_path(self.child(name))
        ):
            raise FileExistsError(
                f"{self.child(name)} was written by another job at the same time"
            )


class Journal:
    """An append-only log of sequentially numbered JSON entries. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        latest_file = self._folder.last_name("*.json")
        self._number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.latest: dict = self._folder.read_json(latest_file) if latest_file else {}

    def append(self, entry: dict) -> None:
        """Append an entry. Fails if another writer has appended one since this journal was opened."""
        self._folder.create_json(f"{self._number + 1:010d}.json", entry)
        self._number += 1
        self.latest = entry

"""File operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from bisect import bisect_left
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def join(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def uri(self, name: str) -> str:
        return self._fs.makeQualified(self._entry(name)).toUri().toString()

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.join(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._entry("")):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(""))
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def is_file(self, name: str) -> bool:
        return self._fs.getFileStatus(self._entry(name)).isFile()

    def modified_at(self, name: str) -> int:
        return self._fs.getFileStatus(self._entry(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.join(name)} was written by someone else")


class Journal:
    """An append-only log of numbered JSON records in a directory. The latest record is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _file(number: int) -> str:
        return f"{number:010d}.json"

    def __len__(self) -> int:
        """Count records by binary search, because listing gets slow as a long-running stream accumulates them."""

        def is_missing(number: int) -> bool:
            return not self._folder.has(self._file(number))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def get(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._file(number)))

    def last(self) -> dict[str, Any] | None:
        length = len(self)
        return self.get(length) if length else None

    def add(self, record: dict[str, Any], number: int | None = None) -> None:
        """Append a record. Pass its expected ``number`` to fail if a concurrent writer committed first."""
        self._folder.create(
            self._file(number or len(self) + 1), json.dumps(record).encode()
        )

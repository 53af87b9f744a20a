"""Directory and small-file operations on the file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Storage:
    """A thin wrapper around the Hadoop FileSystem API. No method deletes data."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str, description: str) -> None:
        if not self.exists(path):
            raise FileNotFoundError(f"{description} is missing: {path}")

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        # Fetch the listing from the JVM as one string to avoid a Py4J call per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def numbers(self, folder: str, prefix: str) -> list[int]:
        """Return the numeric suffixes of the entries named ``<prefix><number>`` in ``folder``."""
        return [
            int(name[len(prefix) :])
            for name in self.names(folder)
            if name.startswith(prefix)
        ]

    def state(self, path: str) -> set[tuple[str, int, int]]:
        """Return the path, size and mtime of every file under ``path``, for change detection."""
        fs, hadoop_path = self._locate(path)
        file_iterator = fs.listFiles(hadoop_path, True)
        snapshot = set()
        while file_iterator.hasNext():
            status = file_iterator.next()
            snapshot.add(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return snapshot

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the path of each file or directory matching a glob pattern to its size in bytes."""
        fs, hadoop_path = self._locate(pattern)
        sizes = {}
        for status in fs.globStatus(hadoop_path) or []:
            path = status.getPath()
            size = (
                status.getLen()
                if status.isFile()
                else fs.getContentSummary(path).getLength()
            )
            sizes[path.toString()] = size
        return sizes

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a UTF-8 file. Fails if the file already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def write_json(self, path: str, value: Any) -> None:
        self.write_text(path, json.dumps(value, ensure_ascii=False, indent=2) + "\n")

    def pin(self, folder: str, settings: str) -> None:
        """Save a resumable job's settings on its first run, and raise if a later run's differ."""
        path = f"{folder}/_settings"
        if not self.exists(path):
            with self.publishing(path) as staging_path:
                self.write_text(staging_path, settings)
        elif (saved_settings := self.read_text(path)) != settings:
            raise ValueError(
                f"{folder} was begun with other settings: {saved_settings}"
            )

    def rename(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"refusing to replace {target}")
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def publishing(self, folder: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to ``folder`` if the block succeeds.

        Output under its final name is therefore always complete. A staging path left by an
        interrupted job keeps its leading underscore, so Spark readers ignore it.
        """
        if self.exists(folder):
            raise FileExistsError(f"refusing to replace {folder}")
        parent, separator, _ = folder.rstrip("/").rpartition("/")
        staging_path = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
        yield staging_path
        self.rename(staging_path, folder)

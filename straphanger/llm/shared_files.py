"""Binary file I/O on shared storage for Spark tasks, using PyArrow filesystems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default filesystem so every task resolves it the same way."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield a unique filename and an output stream, renaming the file into place on success.

    Task attempts never share a filename. A file completed by an attempt that Spark discards is not
    referenced in any result, so readers that take filenames from the results never see it.
    """
    fs, path = FileSystem.from_uri(folder)
    filename = f"{uuid.uuid4().hex}{suffix}"
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/_{filename}.open", compression=None) as stream:
        yield filename, stream
    fs.move(f"{path}/_{filename}.open", f"{path}/{filename}")


def open_file(folder: str, filename: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{filename}")

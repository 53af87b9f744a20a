"""Helpers for reading file source streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# By default, Spark ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval``, the query processes all available files and stops. With one, such as
    '1 minute', it keeps running. ``files_per_batch`` limits each micro-batch, not the total input.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def watch(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Stream rows from the Parquet files that arrive under ``path``."""
        return self._reader(spark).schema(schema).parquet(path)

    def watch_names(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream the ``path`` and ``length`` of new files without reading their contents."""
        files_df = (
            self._reader(spark)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(path)
        )
        return files_df.select("path", "length")

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def writer(self, stream_df: DataFrame, output: str) -> DataStreamWriter:
        """Return a writer that checkpoints under ``output`` so a restarted query can resume."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{output}/_checkpoint"
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_path
        ).trigger(**trigger)

    def each_batch(
        self,
        stream_df: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. The last micro-batch may be replayed after a restart."""
        return (
            self.writer(stream_df, output)
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .start()
        )

"""Versioned Parquet tables that support upserts by primary key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, shiftright, trunc, xxhash64
from pyspark.sql.types import StructType

from straphanger.operators.joins import join_lookup
from straphanger.session import materialize, create_small_df
from straphanger.sources.storage import Storage

# Tiered compaction: every 16th version also gets a copy compacted with the previous 15, every 256th
# with the previous 255, and so on. Reads scan few directories and write amplification stays low.
VERSIONS_PER_MERGE = 16

# These rows compress so well that a typically sized file would be too large for one read task.
ROWS_PER_FILE = 500_000

# Salt each date into eight buckets to spread skewed dates across tasks at any data volume.
SALT_BITS = 3

# Upper bound on the memory used by one key field in a broadcast.
BYTES_PER_KEY_FIELD = 64


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates. The size is bounded by the date range, not row count."""
    return [row[0] for row in rows.select(column).distinct().collect()]


class BatchKeys(NamedTuple):
    """A batch's key values, an upper bound on the key count, and the dates the batch covers."""

    keys: DataFrame
    most_keys: int
    days: list[date] | None

    @classmethod
    def by(
        cls, batch_df: DataFrame, columns: Sequence[str], day: str | None = None
    ) -> BatchKeys:
        keys_df = batch_df.select(*columns, *filter(None, [day])).distinct()
        if day is None:
            return cls(keys_df, keys_df.count(), None)
        counts_by_date = dict(keys_df.groupBy(day).count().collect())
        return cls(
            keys_df.select(*columns), sum(counts_by_date.values()), list(counts_by_date)
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Semi-join ``rows`` to the batch keys. Small key sets are broadcast to avoid a shuffle."""
        estimated_bytes = self.most_keys * len(self.keys.columns) * BYTES_PER_KEY_FIELD
        return join_lookup(
            rows, self.keys, self.keys.columns, "semi", lookup_bytes=estimated_bytes
        )


class KeyedTable:
    """A merge-on-read table that returns the latest row for each key.

    Each write adds a ``version=N`` directory of changed rows. Versions are atomic and immutable,
    so an interrupted write cannot corrupt the table and cost scales with the size of the change,
    not of the table. Concurrent writers are not supported.

    ``day`` names a date column that must be immutable per key. If set, rows are partitioned by
    month and sorted by date, so date-filtered reads skip the rest of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        day: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.day = day
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, version int" + (", month date" if day else "")
        self._merged_path = f"{path}/_merged"
        self._storage = Storage(spark)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has never been written."""
        return max(self._versions(self.path), default=0)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update ``rows``, which must be unique by key."""
        version = version or self.version + 1
        self._write(rows, f"{self.path}/version={version}")
        if (span := _compaction_span(version)) > 1:
            compacted_df = self._current(self._written(version - span, version))
            self._write(compacted_df, f"{self._merged_path}/version={version}")

    def read(
        self,
        days: Sequence[date] | None = None,
        as_of: int | None = None,
        touched: BatchKeys | None = None,
    ) -> DataFrame:
        """Return the latest snapshot, or that of version ``as_of``, optionally limited to ``days``.

        ``touched`` filters to a batch's keys and dates before any shuffle.
        Its columns must be immutable for each key of this table.
        """
        rows = self._written(0, as_of)
        days = touched.days if touched and days is None else days
        if days is not None:
            months = sorted({day.replace(day=1) for day in days})
            rows = rows.filter(
                col("month").isin(months) & col(self.day).isin(list(days))
            )
        return self._current(touched.among(rows) if touched else rows)

    def changed_after(self, version: int) -> DataFrame:
        """Return the latest row for each key written after ``version``."""
        return self._current(self._written(version))

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self.key).orderBy(desc("version"))
        return (
            versioned_df.withColumn("_age", row_number().over(latest_first_window))
            .filter(col("_age") == 1)
            .select(*self.columns)
        )

    def _written(self, after: int, until: int | None = None) -> DataFrame:
        """Read versions in ``(after, until]``, using compacted directories that fit the range."""
        until = math.inf if until is None else until
        delta_versions = {
            version for version in self._versions(self.path) if after < version <= until
        }
        compacted_versions = set()
        for version in sorted(self._versions(self._merged_path), reverse=True):
            start = version - _compaction_span(version)
            if version in delta_versions and start >= after:
                compacted_versions.add(version)
                delta_versions -= set(range(start + 1, version + 1))
        rows = self._scan(self.path, delta_versions)
        return (
            rows.unionByName(self._scan(self._merged_path, compacted_versions))
            if compacted_versions
            else rows
        )

    def _scan(self, folder: str, versions: set[int]) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option("basePath", folder)
        return reader.parquet(
            *(f"{folder}/version={version}" for version in sorted(versions))
        )

    def _versions(self, folder: str) -> list[int]:
        return self._storage.numbers(folder, "version=")

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows = rows.select(*self.columns)
        with self._storage.publishing(folder) as staging_path:
            if self.day is None:
                rows.write.parquet(staging_path)
            else:
                salt = shiftright(xxhash64(*self.key), 64 - SALT_BITS)
                (
                    rows.withColumn("_salt", salt)
                    .hint("rebalance", self.day, "_salt")
                    .drop("_salt")
                    .withColumn("month", trunc(self.day, "month"))
                    .sortWithinPartitions("month", self.day)
                    .write.partitionBy("month")
                    .option("maxRecordsPerFile", ROWS_PER_FILE)
                    .parquet(staging_path)
                )


class AppendOnlyTable(KeyedTable):
    """A keyed table of immutable rows, which any Parquet reader can read directly."""

    def add(self, rows: DataFrame) -> int:
        """Append rows with new keys and return the new version.

        Rows that share a key are assumed to be exact duplicates.
        """
        version = self.version + 1
        self.upsert(self.unseen(rows.select(*self.columns).distinct()), version)
        return version

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table.

        Only the dates present in ``rows`` are scanned, so duplicates are detected however late
        they arrive without holding every historical key in memory.
        """
        if not self._storage.exists(self.path):
            return rows
        rows = materialize(rows)
        existing_df = self.read(touched=BatchKeys.by(rows, self.key, self.day))
        return rows.join(existing_df.select(*self.key), self.key, "anti")

    def _current(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.select(*self.columns)


def _compaction_span(version: int) -> int:
    """Return the number of versions covered by the compaction at ``version``."""
    span = 1
    while version % (span * VERSIONS_PER_MERGE) == 0:
        span *= VERSIONS_PER_MERGE
    return span

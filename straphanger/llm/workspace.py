"""Materialize intermediate results as Parquet on shared storage so they survive executor loss."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from straphanger.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    The write's shuffle files are not needed afterwards, so eager shuffle cleanup is enabled for it.
    Peak shuffle disk usage of a multi-step job is then that of its largest step, not of all steps.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "workspace")
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        return store(df, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from straphanger.session import new_scratch_path
from straphanger.sources.schemas import INPUT_TABLE_SCHEMAS
from straphanger.sources.storage import Storage


class SchemaError(ValueError):
    """Raised when a table's required columns are missing or have the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_merged_roster(
    spark: SparkSession, path: str, needed: Iterable[str] = ()
) -> DataFrame:
    """Read a training roster: merged from daily files, as delivered, or built from card taps."""
    Storage(spark).require(path, "the merged roster")
    roster_df = spark.read.parquet(path).drop("batch")
    if "row_id" not in roster_df.columns:
        roster_df = roster_df.withColumnsRenamed(
            {"tap_id": "row_id", "board_date": "file_date"}
        )
    missing_columns = [name for name in needed if name not in roster_df.columns]
    if missing_columns:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return roster_df


def validate_schema(rows: DataFrame, schema: str) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type."""
    actual_types = dict(rows.dtypes)
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'absent')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def write_table(
    rows: DataFrame, path: str, divided_by: Iterable[str] = ()
) -> DataFrame:
    """Write a new table partitioned by ``divided_by`` and read it back. Fails if ``path`` exists."""
    rows.write.partitionBy(*divided_by).parquet(path)
    return _read_back(rows, path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared scratch directory.

    Unlike a checkpoint, this supports column pruning and gives joins accurate size statistics.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def overwrite_date_partitions(rows: DataFrame, path: str, date_column: str) -> None:
    """Overwrite the ``date_column`` partitions present in ``rows``, leaving the others unchanged.

    Rebalancing writes a small partition as one file and splits a skewed one across tasks.
    """
    (
        rows.hint("rebalance", date_column)
        .write.partitionBy(date_column)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the declared columns, in schema order, regardless of the table's partitioning."""
    struct = StructType.fromDDL(schema)
    return spark.read.schema(struct).parquet(path).select(*struct.names)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )

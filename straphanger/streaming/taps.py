"""Incrementally update rides, support counts, headways and labels as card taps arrive.

Records can arrive weeks late and be redelivered at any time, so no watermark could safely evict
state. These streams therefore use their output tables instead of a state store, and each
micro-batch shuffles only the rows that it can affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from straphanger.operators.taps import get_rejected_records, get_ride_records
from straphanger.plans.incremental import HeadwayTable, LabelTable, SupportTable
from straphanger.session import run_concurrently
from straphanger.sources import schemas
from straphanger.sources.keyed_table import AppendOnlyTable
from straphanger.streaming.files import Pace


def get_ride_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    schema = f"{schemas.BUS_RIDES_SCHEMA}, board_date date"
    return AppendOnlyTable(spark, f"{output}/rides", schema, ["tap_id"], "board_date")


def get_rejected_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark,
        f"{output}/rejected",
        schemas.REJECTED_TAPS_SCHEMA,
        ["tap_id"],
        "board_date",
    )


def collect_rides(
    tap_folder: str, bus_types: DataFrame, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Stream deduplicated bus rides to the ride table and all other taps to the rejected table."""
    spark = bus_types.sparkSession
    ride_table = get_ride_table(spark, output)
    rejected_table = get_rejected_table(spark, output)

    def process_batch(taps_df: DataFrame) -> None:
        run_concurrently(
            spark,
            [
                lambda: ride_table.add(get_ride_records(taps_df, bus_types)),
                lambda: rejected_table.add(get_rejected_records(taps_df, bus_types)),
            ],
        )

    return pace.each_batch(
        pace.watch(spark, tap_folder, schemas.CARD_TAPS_SCHEMA), output, process_batch
    )


def count_segments(
    tap_folder: str, bus_types: DataFrame, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that incrementally updates the ``SupportTable`` in ``output``."""
    return _start_table_stream(SupportTable, tap_folder, bus_types, output, pace)


def track_headways(
    tap_folder: str, bus_types: DataFrame, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that incrementally updates the ``HeadwayTable`` in ``output``."""
    return _start_table_stream(HeadwayTable, tap_folder, bus_types, output, pace)


def label_rides(
    tap_folder: str, bus_types: DataFrame, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a stream that incrementally updates the ``LabelTable`` in ``output``."""
    return _start_table_stream(LabelTable, tap_folder, bus_types, output, pace)


def _start_table_stream(
    table_cls: type, tap_folder: str, bus_types: DataFrame, output: str, pace: Pace
) -> StreamingQuery:
    table = table_cls(bus_types.sparkSession, output)
    stream_df = pace.watch(bus_types.sparkSession, tap_folder, schemas.CARD_TAPS_SCHEMA)
    return pace.each_batch(
        stream_df,
        output,
        lambda taps_df: table.add(get_ride_records(taps_df, bus_types)),
    )

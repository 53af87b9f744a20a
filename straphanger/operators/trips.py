"""Derive trip summaries, headways and per-segment sample counts from rides.

``records`` are ride records that may contain duplicates; ``rides`` are deduplicated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    row_number,
    struct,
    to_date,
)

from straphanger.functions.clock import seconds_between
from straphanger.operators.ordered_groups import OrderedGroups, apply_per_group
from straphanger.operators.taps import deduplicate_taps
from straphanger.settings import MIN_SAMPLE_COUNT, SEGMENT_KEYS

TRIP_KEY = "trip_round_id"
STOP_KEYS = ("route_id", "board_stop_id")
STOP_VISIT_KEYS = (*STOP_KEYS, TRIP_KEY)
RIDE_TIME_COLUMNS = ("board_datetime", "alight_datetime")


def is_open() -> Column:
    """Return whether a ride's alighting time precedes its boarding time, or either is null."""
    return coalesce(col("alight_datetime") < col("board_datetime"), lit(True))


def last_tap_time() -> Column:
    """Return the later of the boarding and alighting times. Its maximum is the trip's end time."""
    return greatest("board_datetime", "alight_datetime")


def apply_per_trip(
    records: DataFrame,
    func: Callable[[DataFrame, OrderedGroups], DataFrame],
    columns: Sequence[str] = (),
    trip_keys: Sequence[str] = (TRIP_KEY,),
) -> DataFrame:
    """Apply ``func`` per trip to deduplicated rides with their keys, timestamps and ``columns``."""
    records = records.select(
        *dict.fromkeys(["tap_id", *trip_keys, *RIDE_TIME_COLUMNS, *columns])
    )
    return apply_per_group(
        records, trip_keys, lambda df, groups: func(groups.distinct(df), groups)
    )


def summarize_trips(records: DataFrame) -> DataFrame:
    """Return each trip's daily sequence number, most frequent route, ride counts and time span."""
    trip_keys = [TRIP_KEY, "vehicle_id", "depart_datetime"]

    def summarize(rides: DataFrame, _: OrderedGroups) -> DataFrame:
        by_route = rides.groupBy(*trip_keys, "route_id").agg(
            count("*").alias("rides"),
            count_if(is_open()).alias("open_rides"),
            F.min("board_datetime").alias("first_boarding"),
            F.max(last_tap_time()).alias("trip_end"),
        )
        return by_route.groupBy(*trip_keys).agg(
            F.min(struct(-col("rides"), "route_id"))["route_id"].alias("route_id"),
            F.sum("rides").alias("rides"),
            F.sum("open_rides").alias("open_rides"),
            F.min("first_boarding").alias("first_boarding"),
            F.max("trip_end").alias("trip_end"),
        )

    trips = apply_per_trip(records, summarize, [*trip_keys, "route_id"])
    # A vehicle has at most one trip per second, so each vehicle-day partition is bounded.
    vehicle_day_window = Window.partitionBy(
        "vehicle_id", to_date("depart_datetime")
    ).orderBy("depart_datetime")
    return trips.select(
        *trip_keys,
        row_number().over(vehicle_day_window).alias("round_no"),
        *trips.columns[len(trip_keys) :]
    )


def compute_stop_arrivals(records: DataFrame, *trip_columns: str) -> DataFrame:
    """Estimate each trip's arrival time at each stop of a route as its earliest boarding there."""
    return records.groupBy(*STOP_VISIT_KEYS, *trip_columns).agg(
        F.min("board_datetime").alias("arrived_at")
    )


def with_headway(arrivals: DataFrame, stops: OrderedGroups) -> DataFrame:
    """Add ``headway_sec``, the seconds since the route's previous bus at the stop."""
    return (
        stops.previous(arrivals, ["arrived_at", TRIP_KEY], "_previous")
        .withColumn("headway_sec", seconds_between("_previous", "arrived_at"))
        .drop("_previous")
    )


def headways(records: DataFrame) -> DataFrame:
    """Return the arrival time and headway of each trip at each stop."""
    return apply_per_group(
        records,
        STOP_KEYS,
        lambda df, stops: with_headway(compute_stop_arrivals(df), stops),
    )


def count_rides_by_segment(rides: DataFrame) -> DataFrame:
    """Count rides per route, stop pair and boarding hour as ``sample_count``."""
    return (
        rides.filter(col("alight_stop_id").isNotNull())
        .withColumn("hour", hour("board_datetime"))
        .groupBy(*SEGMENT_KEYS)
        .agg(count("*").alias("sample_count"))
    )


def with_sufficiency_flag(
    counts: DataFrame, min_sample_count: int = MIN_SAMPLE_COUNT
) -> DataFrame:
    return counts.withColumn("is_sufficient", col("sample_count") >= min_sample_count)


def compute_segment_support(
    records: DataFrame, min_sample_count: int = MIN_SAMPLE_COUNT
) -> DataFrame:
    """Count distinct rides per segment and hour, and flag the counts sufficient for prediction."""
    rides = deduplicate_taps(records, *STOP_KEYS, "alight_stop_id", "board_datetime")
    return with_sufficiency_flag(count_rides_by_segment(rides), min_sample_count)

"""ID validation and feature enrichment for the requests riders send by scanning at a stop."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from straphanger.functions.rows import explode_literals, unpivot_columns
from straphanger.operators.conditions import WeatherIndex, with_calendar, with_weather
from straphanger.operators.joins import join_lookup
from straphanger.session import run_concurrently
from straphanger.settings import SEGMENT_KEYS
from straphanger.sources.tables import stored

ID_FIELDS = ("route_id", "board_stop_id", "alight_stop_id")
_STOP_HOUR_KEYS = ("route_id", "board_stop_id", "hour")


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate retried requests and drop client metadata, which does not affect predictions."""
    return requests_df.select("request_id", "requested_at", *ID_FIELDS).distinct()


def is_missing(id_column: str) -> Column:
    return coalesce(col(id_column) == "", lit(True))


def count_id_matches(
    requests_df: DataFrame, bus_routes_df: DataFrame, bus_stops_df: DataFrame
) -> DataFrame:
    """Count requests per ID field and reference-table match status: 'known', 'unknown' or 'missing'."""
    route_ids_df = bus_routes_df.select(lit("route_id"), "route_id").distinct()
    stop_ids_df = bus_stops_df.select(explode_literals(ID_FIELDS[1:]), "stop_id")
    known_ids_df = (
        route_ids_df.union(stop_ids_df)
        .toDF("field_name", "id")
        .withColumn("is_listed", lit(True))
    )
    id_counts_df = (
        deduplicate_requests(requests_df)
        .select(
            unpivot_columns({name: col(name) for name in ID_FIELDS}, "field_name", "id")
        )
        .groupBy("field_name", "id")
        .count()
    )
    status = (
        when(is_missing("id"), "missing")
        .when(col("is_listed"), "known")
        .otherwise("unknown")
    )
    total_requests = F.sum("requests").over(Window.partitionBy("field_name"))
    return (
        join_lookup(id_counts_df, known_ids_df, ["field_name", "id"])
        .groupBy("field_name", status.alias("id_status"))
        .agg(F.sum("count").alias("requests"), count("id").alias("distinct_ids"))
        .withColumn("share", col("requests") / total_requests)
    )


@dataclass(frozen=True)
class RequestContext:
    """Lookup tables for the model features that are not included in a request."""

    usual_headways: DataFrame
    support: DataFrame
    holidays: DataFrame
    bus_stops: DataFrame
    weather: WeatherIndex

    @classmethod
    def of(
        cls,
        roster_df: DataFrame,
        holidays_df: DataFrame,
        bus_stops_df: DataFrame,
        weather_reports_df: DataFrame,
    ) -> RequestContext:
        """Build a context by aggregating the roster in one pass and indexing the weather reports."""
        roster_df = roster_df.withColumn("hour", col("hour").try_cast("int"))
        segments_df = roster_df.groupBy(*SEGMENT_KEYS).agg(
            F.max("sample_count_route_segment_hour")
            .cast("bigint")
            .alias("sample_count"),
            F.sum("headway_sec").alias("seconds"),
            count("headway_sec").alias("headways"),
        )
        jobs = partial(stored, segments_df), partial(
            WeatherIndex.of, weather_reports_df
        )
        segments_df, weather_index = run_concurrently(roster_df.sparkSession, jobs)
        mean_headway = try_divide(F.sum("seconds"), F.sum("headways")).alias(
            "headway_sec"
        )
        return cls(
            segments_df.groupBy(*_STOP_HOUR_KEYS).agg(mean_headway),
            segments_df.select(*SEGMENT_KEYS, "sample_count"),
            holidays_df,
            bus_stops_df,
            weather_index,
        )

    def with_reports(self, weather_reports_df: DataFrame) -> RequestContext:
        return replace(self, weather=WeatherIndex.of(weather_reports_df))

    def complete(self, requests_df: DataFrame) -> DataFrame:
        """Deduplicate requests and enrich them with all eight features and the segment's ``sample_count``."""
        df = with_calendar(
            deduplicate_requests(requests_df), self.holidays, "requested_at"
        )
        df = with_weather(df, self.bus_stops, self.weather, "requested_at")
        df = join_lookup(df, self.usual_headways, _STOP_HOUR_KEYS)
        return join_lookup(df, self.support, SEGMENT_KEYS).withColumns(
            {
                "is_holiday": col("is_holiday").cast("int"),
                "sample_count": zeroifnull("sample_count"),
            }
        )

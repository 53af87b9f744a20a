"""Data quality checks for ingested rosters: missing values and data contract violations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    hour,
    inline,
    lit,
    map_from_arrays,
    split,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from straphanger.functions.clock import weekday_name
from straphanger.functions.rows import unpivot_columns
from straphanger.functions.text import is_blank
from straphanger.operators.conditions import with_holiday
from straphanger.operators.joins import join_lookup
from straphanger.operators.quantiles import exact_quantiles
from straphanger.operators.splits import is_train
from straphanger.settings import SEATS_BY_BUS_TYPE

# Ingestion metadata that identifies a row's source and is not part of the ride data.
INGESTION_COLUMNS = ("row_id", "file_date")


def profile_nulls(
    roster_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count rows and nulls per column for all rides ('loaded') and those with an alighting stop ('cleaned')."""
    columns = columns or [
        name for name in roster_df.columns if name not in INGESTION_COLUMNS
    ]
    stage_filters = {"loaded": lit(True), "cleaned": col("alight_stop_id").isNotNull()}
    null_stats = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            count_if(condition).alias("row_count"),
            count_if(condition & col(name).isNull()).alias("null_count"),
        )
        for stage, condition in stage_filters.items()
        for name in columns
    ]
    return (
        roster_df.agg(array(*null_stats).alias("figures"))
        .select(inline("figures"))
        .withColumn("null_share", try_divide("null_count", "row_count"))
    )


def has_invalid_label() -> Column:
    return ~col("is_standing").isin("Y", "N")


def _violation_conditions() -> dict[str, Column]:
    """Map each validation rule to a condition that is true when a row violates it."""
    expected_seats = map_from_arrays(
        lit(list(SEATS_BY_BUS_TYPE)), lit(list(SEATS_BY_BUS_TYPE.values()))
    )[col("bus_type_code")]
    seconds = col("standing_seconds")
    seated_with_standing_time = (seconds > 0) & (col("is_standing") == "N")
    string_cols = ("route_id", "board_stop_id", "alight_stop_id", "weather")
    return {
        "hour": col("hour") != hour("board_datetime"),
        "weekday": col("weekday") != weekday_name("board_datetime"),
        "holiday": col("is_holiday") != col("_in_calendar"),
        "bus_type": expected_seats.isNull(),
        "seats": col("seat_capacity") != expected_seats,
        "user_type": col("_known_rider").isNull(),
        "label": has_invalid_label(),
        "seconds": seconds.isNull() | (seconds < 0) | seated_with_standing_time,
        "blank": greatest(*map(is_blank, string_cols)),
    }


def find_invalid_rows(
    roster_df: DataFrame, holidays_df: DataFrame, user_types_df: DataFrame
) -> DataFrame:
    """Return the rows that fail validation, with the violated rule names in ``broken_rules``."""
    known_types_df = user_types_df.select(
        "usertype_code", lit(True).alias("_known_rider")
    )
    enriched_df = with_holiday(roster_df, holidays_df, "board_datetime", "_in_calendar")
    violations = concat_ws(
        ",",
        *(when(condition, name) for name, condition in _violation_conditions().items()),
    )
    return (
        join_lookup(enriched_df, known_types_df, ["usertype_code"])
        .filter(violations != "")
        .select(*roster_df.columns, split(violations, ",").alias("broken_rules"))
    )


def explode_violations(invalid_df: DataFrame) -> DataFrame:
    """Return one row per roster row and violated rule."""
    return invalid_df.select(
        "row_id", explode("broken_rules").alias("rule_name"), "file_date"
    )


def impute_headway(df: DataFrame) -> DataFrame:
    """Add ``headway_filled``, imputed with the train split's median, and a ``headway_missing`` flag."""
    median = exact_quantiles(df.filter(is_train()), "headway_sec", [50]).by_pct[50]
    return df.withColumns(
        {
            "headway_filled": coalesce("headway_sec", lit(median or 0.0)),
            "headway_missing": col("headway_sec").isNull(),
        }
    )


def audit_daily_files(
    roster_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count file rows, misdated rows, duplicates and boardings per calendar date.

    The output covers every date in the expected range, plus any other file or boarding date.
    Duplicates are pre-aggregated, so each window partition has one row per file containing that
    record.
    """
    data_cols = [name for name in roster_df.columns if name not in INGESTION_COLUMNS]
    record_counts_df = roster_df.groupBy("file_date", *data_cols).agg(
        count("*").alias("copies"), F.min("row_id").alias("first_id")
    )
    has_first_occurrence = col("first_id") == F.min("first_id").over(
        Window.partitionBy(*data_cols)
    )
    row_count = col("copies")
    file_date = col("file_date")
    board_date = to_date("board_datetime")
    unpivoted_dates = unpivot_columns(
        {"file": file_date, "boarding": board_date}, "role", "calendar_date"
    )
    unpivoted_df = record_counts_df.withColumn(
        "repeats", row_count - has_first_occurrence.cast("int")
    ).select(
        row_count,
        "repeats",
        datediff(board_date, file_date).alias("gap"),
        unpivoted_dates,
    )
    offsets_df = roster_df.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine_df = offsets_df.select(
        date_add(lit(start_date), offsets_df.id.cast("int")).alias("calendar_date")
    )

    def sum_where(condition: Column, value: Column = row_count) -> Column:
        return zeroifnull(F.sum(when(condition, value)))

    is_file_date = col("role") == "file"
    return (
        unpivoted_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupBy("calendar_date")
        .agg(
            (sum_where(is_file_date) > 0).alias("has_file"),
            sum_where(is_file_date).alias("file_rows"),
            sum_where(is_file_date & (col("gap") < 0)).alias("boarded_earlier"),
            sum_where(is_file_date & (col("gap") > 0)).alias("boarded_later"),
            sum_where(is_file_date, col("repeats")).alias("repeated_rows"),
            sum_where(~is_file_date).alias("boardings"),
        )
    )

"""Summary statistics for training data. All use partial aggregation, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    log,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from straphanger.functions.risk import INSUFFICIENT_DATA
from straphanger.functions.rows import unpivot_columns
from straphanger.operators.roster_quality import has_invalid_label
from straphanger.operators.splits import is_train, is_valid
from straphanger.settings import MIN_SAMPLE_COUNT, SEGMENT_KEYS

CONDITION_COLUMNS = (
    "board_stop_id",
    "hour",
    "weekday",
    "is_holiday",
    "weather",
    "bus_type_code",
    "usertype_code",
)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def aggregate_standing_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ride and standing counts, standing rate and standing riders' mean duration per group."""
    return df.groupBy(*keys).agg(
        count("*").alias("rides"),
        F.sum("y").alias("standers"),
        avg("y").alias("standing_rate"),
        avg("seconds_label").alias("mean_seconds"),
    )


def aggregate_standing_by_feature(
    df: DataFrame, features: Sequence[str] = CONDITION_COLUMNS
) -> DataFrame:
    """Compute standing statistics for each value of each feature in a single pass."""
    feature_values = unpivot_columns(
        {f: col(f).cast("string") for f in features}, "feature", "feature_value"
    )
    return aggregate_standing_stats(
        df.select("y", "seconds_label", feature_values), ["feature", "feature_value"]
    )


def aggregate_standing_by_segment(
    df: DataFrame, min_sample_count: int = MIN_SAMPLE_COUNT
) -> DataFrame:
    """Compute standing statistics per segment-hour, flagging those below ``min_sample_count`` rides."""
    status = when(col("rides") < min_sample_count, INSUFFICIENT_DATA).otherwise("OK")
    return aggregate_standing_stats(df, SEGMENT_KEYS).withColumn(
        "support_status", status
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute the row count, share and rank of the seated and standing classes."""
    class_counts_df = df.groupBy("y").agg(
        count("*").alias("row_count"), count_if(has_invalid_label()).alias("odd_labels")
    )
    all_classes_window = Window.partitionBy(col("y") >= 0)
    return class_counts_df.select(
        "y",
        "row_count",
        (col("row_count") / F.sum("row_count").over(all_classes_window)).alias("share"),
        row_number()
        .over(all_classes_window.orderBy(desc("row_count"), "y"))
        .alias("class_rank"),
        "odd_labels",
    )


def summarize_splits(df: DataFrame) -> DataFrame:
    """Compute row counts and constant baseline predictions per split and for the 'full' table."""
    prior = avg("y")
    return (
        df.rollup("split_name")
        .agg(
            count("*").alias("rows_a"),
            F.sum("y").alias("standers"),
            count("seconds_label").alias("rows_b"),
            prior.alias("prior"),
            log(try_divide(prior, 1 - prior)).alias("log_odds"),
            greatest(prior, 1 - prior).alias("majority_accuracy"),
            avg("seconds_label").alias("mean_seconds"),
        )
        .fillna({"split_name": "full"})
    )


def compute_support_coverage(
    df: DataFrame, thresholds: Sequence[int] = (1, 5, 10, 30, 100)
) -> DataFrame:
    """For each threshold, count validation rows whose segment-hour has at least that many train rows."""
    segments_df = df.groupBy(*SEGMENT_KEYS).agg(
        count_if(is_train()).alias("support"), count_if(is_valid()).alias("asked")
    )

    def count_covered_rows(min_support: int):
        return coalesce(
            F.sum(when(col("support") >= min_support, col("asked"))), lit(0)
        )

    coverage_stats = [
        struct(
            lit(threshold).alias("min_sample_count"),
            count_covered_rows(0).alias("valid_rows"),
            count_covered_rows(threshold).alias("answered_rows"),
        )
        for threshold in thresholds
    ]
    return (
        segments_df.agg(array(*coverage_stats).alias("figures"))
        .select(inline("figures"))
        .withColumn("answered_share", try_divide("answered_rows", "valid_rows"))
    )


def estimate_monthly_cardinality(df: DataFrame) -> DataFrame:
    """Compute monthly row counts and approximate distinct counts of trips, stops and segment-hours."""

    def estimate_distinct_count(*columns: str):
        return hll_sketch_estimate(
            hll_sketch_agg(xxhash64(*columns), HLL_PRECISION_BITS)
        )

    month = trunc(to_date("board_datetime"), "month").alias("month_start")
    return df.groupBy(month).agg(
        count("*").alias("row_count"),
        estimate_distinct_count("trip_round_id").alias("trips"),
        estimate_distinct_count("board_stop_id").alias("board_stops"),
        estimate_distinct_count(*SEGMENT_KEYS).alias("segment_hours"),
    )

"""A historical-average baseline that trained models must outperform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from straphanger.functions.rows import unpivot_columns
from straphanger.operators import metrics
from straphanger.operators.joins import join_lookup
from straphanger.operators.splits import is_train, is_valid
from straphanger.session import create_small_df
from straphanger.settings import MIN_SAMPLE_COUNT, SEGMENT_KEYS
from straphanger.sources.tables import stored

# Grouping keys for each aggregation grain, from coarsest to finest.
GRAINS = {
    "overall": (),
    "route_hour": ("route_id", "hour"),
    "stop_hour": ("route_id", "board_stop_id", "hour"),
    "segment_hour": SEGMENT_KEYS,
}


def evaluate_lookup_baseline(
    df: DataFrame, min_samples: int = MIN_SAMPLE_COUNT
) -> DataFrame:
    """Evaluate, per grain, how well training group averages predict the validation rides.

    A group with fewer than ``min_samples`` labels falls back to the next coarser grain, separately
    for standing probability and duration. The rides are scanned once and pre-aggregated to counts.
    """
    seconds = col("seconds_label")
    weight = col("rides")
    aggregated_df = stored(
        df.groupBy(
            "split_name", *SEGMENT_KEYS, "y", when(is_valid(), seconds).alias("waited")
        ).agg(
            count("*").alias("rides"),
            count(seconds).alias("waits"),
            F.sum(seconds).alias("seconds"),
            lit(0).alias("_all"),
        )
    )

    scored_df = aggregated_df.filter(is_valid())
    predictions = {}
    proba = predicted_seconds = lit(None).cast("double")
    for grain, keys in GRAINS.items():
        min_count = max(min_samples, 1) if keys else 1
        standing_rate = when(
            F.sum(weight) >= min_count, F.sum(col("y") * weight) / F.sum(weight)
        )
        mean_wait = when(F.sum("waits") >= min_count, F.sum("seconds") / F.sum("waits"))
        means = struct(standing_rate.alias("rate"), mean_wait.alias("wait")).alias(
            grain
        )
        means = aggregated_df.filter(is_train()).groupBy("_all", *keys).agg(means)
        scored_df = join_lookup(scored_df, means, ["_all", *keys])
        grain_means = col(grain)
        proba = coalesce(grain_means["rate"], proba)
        predicted_seconds = coalesce(grain_means["wait"], predicted_seconds)
        predictions[grain] = struct(
            proba.alias("proba"),
            (predicted_seconds - col("waited")).alias("error"),
            (grain_means["rate"].isNull() & proba.isNotNull()).alias("falls_back"),
        )
    scored_df = scored_df.select(
        "y", weight, unpivot_columns(predictions, "grain", "told")
    )
    scored_df = stored(scored_df.select("grain", "y", weight, "told.*"))

    counts_df = scored_df.groupBy("grain").agg(
        F.sum(weight).alias("valid_rows"),
        F.sum(when(col("falls_back"), weight)).alias("fallback_rows"),
    )
    classification_df = metrics.compute_classification_metrics(
        scored_df.dropna(subset="proba"), ["grain"], weight
    )
    errors_by_grain = scored_df.dropna(subset="error").groupBy("grain")
    report_df = create_small_df(
        df.sparkSession, ({"grain": name} for name in GRAINS), "grain string"
    )
    for metrics_df in (
        counts_df,
        classification_df,
        errors_by_grain.agg(*metrics.regression_metric_aggs(col("error"), weight)),
    ):
        report_df = report_df.join(metrics_df, "grain", "left")
    count_cols = (
        zeroifnull(name).alias(name) for name in ("valid_rows", "fallback_rows")
    )
    return report_df.select("grain", *count_cols, "auc", "accuracy", "mae", "rmse")

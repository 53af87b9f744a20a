"""Evaluation of the predictions that each model version logged for holdout rides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from straphanger.functions import risk
from straphanger.functions.rows import explode_literals, unpivot_columns
from straphanger.operators import metrics
from straphanger.operators.golden import COMMON_FROM
from straphanger.operators.splits import standing_label
from straphanger.operators.taps import is_vulnerable
from straphanger.settings import (
    MIN_SAMPLE_COUNT,
    VULNERABLE_RIDER_CODES,
    RiskThresholds,
)

VERSION_COLUMN = "model_version"
_TWO_STAGE_COLUMNS = ("proba", "predicted_seconds", "standing_seconds")


def get_unique_predictions(
    log_df: DataFrame, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with nulls in ``required_cols``, add label ``y`` and deduplicate by ride and version."""
    for col_name in required_cols:
        log_df = log_df.filter(col(col_name).isNotNull())
    return log_df.withColumn("y", standing_label()).dropDuplicates(
        ["ride_no", VERSION_COLUMN]
    )


def _seconds_error() -> Column:
    return col("predicted_seconds") - col("standing_seconds")


def compute_classification_metrics(log_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, majority-class baseline and log loss per version."""
    predicted_pos = metrics.is_predicted_standing()
    actual_pos = col("y") == 1
    return (
        get_unique_predictions(log_df, ["proba"])
        .groupBy(VERSION_COLUMN)
        .agg(
            count("*").alias("row_count"),
            count_if(predicted_pos & actual_pos).alias("true_pos"),
            count_if(predicted_pos & ~actual_pos).alias("false_pos"),
            count_if(~predicted_pos & actual_pos).alias("false_neg"),
            count_if(~predicted_pos & ~actual_pos).alias("true_neg"),
            avg(metrics.is_correct_prediction()).alias("accuracy"),
            greatest(avg("y"), avg(1 - col("y"))).alias("majority_accuracy"),
            avg(metrics.log_loss()).alias("log_loss"),
        )
    )


def compute_duration_metrics(log_df: DataFrame) -> DataFrame:
    """Compute standing-duration error metrics per version, for riders who actually stood."""
    return (
        get_unique_predictions(
            log_df.filter(col("is_standing") == "Y"), _TWO_STAGE_COLUMNS[1:]
        )
        .groupBy(VERSION_COLUMN)
        .agg(
            count("*").alias("row_count"),
            *metrics.regression_metric_aggs(_seconds_error()),
            avg("standing_seconds").alias("mean_seconds"),
        )
    )


def compute_end_to_end_error(log_df: DataFrame) -> DataFrame:
    """Compare reported and actual seconds, applying model B only to riders predicted to stand."""
    actual_pos = col("y") == 1
    reported_seconds = risk.told_seconds(col("proba"), col("predicted_seconds"))
    actual_seconds = when(actual_pos, col("standing_seconds")).otherwise(0.0)
    outcome = concat(
        when(metrics.is_predicted_standing(), "warned").otherwise("unwarned"),
        when(actual_pos, "_stood").otherwise("_sat"),
    )
    return (
        get_unique_predictions(log_df, _TWO_STAGE_COLUMNS)
        .groupBy(VERSION_COLUMN, outcome.alias("outcome"))
        .agg(
            count("*").alias("row_count"),
            avg(reported_seconds).alias("mean_told"),
            avg(actual_seconds).alias("mean_real"),
            avg(F.abs(reported_seconds - actual_seconds)).alias("mae"),
        )
    )


def sweep_thresholds(
    log_df: DataFrame, threshold_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute warning and error counts, precision, recall and accuracy per version and threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only that small aggregate is
    exploded across the candidate thresholds.
    """
    max_threshold_met = coalesce(
        *(
            when(col("proba") >= pct / 100, pct)
            for pct in sorted(threshold_pcts, reverse=True)
        ),
        lit(-1),
    )
    predicted_pos = col("reached") >= col("threshold_pct")
    actual_pos = col("y") == 1

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        get_unique_predictions(log_df, ["proba"])
        .groupBy(VERSION_COLUMN, "y", max_threshold_met.alias("reached"))
        .count()
        .withColumn("threshold_pct", explode_literals(threshold_pcts))
        .groupBy(VERSION_COLUMN, "threshold_pct")
        .agg(
            count_where(predicted_pos).alias("warned"),
            count_where(predicted_pos & ~actual_pos).alias("false_alarms"),
            count_where(~predicted_pos & actual_pos).alias("missed"),
            try_divide(
                count_where(predicted_pos & actual_pos), count_where(predicted_pos)
            ).alias("warn_precision"),
            try_divide(
                count_where(predicted_pos & actual_pos), count_where(actual_pos)
            ).alias("warn_recall"),
            (count_where(predicted_pos == actual_pos) / F.sum("count")).alias(
                "accuracy"
            ),
        )
    )


def assign_risk_levels(
    log_df: DataFrame, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Derive the rider-facing standing flag, duration and risk level for each logged prediction."""
    proba = col("proba")
    seconds = col("predicted_seconds")
    return get_unique_predictions(log_df).select(
        "ride_no",
        VERSION_COLUMN,
        risk.standing_flag(proba, thresholds.standing_proba).alias(
            "predicted_standing"
        ),
        risk.told_seconds(proba, seconds, thresholds.standing_proba).alias(
            "told_seconds"
        ),
        risk.risk_level(proba, seconds, col("sample_count"), thresholds).alias(
            "risk_level"
        ),
    )


def sweep_risk_thresholds(
    log_df: DataFrame,
    threshold_pcts: Sequence[int] = (30, 50, 70),
    medium_limits: Sequence[int] = (120, 300, 600),
    vulnerable_codes: Sequence[str] = VULNERABLE_RIDER_CODES,
    min_sample_count: int = MIN_SAMPLE_COUNT,
) -> DataFrame:
    """Count vulnerable riders by predicted and actual risk level for each candidate threshold pair."""
    eligible_df = log_df.filter(
        is_vulnerable(vulnerable_codes) & (col("sample_count") >= min_sample_count)
    )
    limit = col("medium_sec")
    predicted_pos = col("proba") >= col("threshold_pct") / 100
    predicted_level = risk.classify_severity(
        predicted_pos, col("predicted_seconds"), limit
    ).alias("told_level")
    actual_level = risk.classify_severity(
        col("y") == 1, col("standing_seconds"), limit
    ).alias("real_level")
    return (
        get_unique_predictions(eligible_df, _TWO_STAGE_COLUMNS)
        .withColumn("threshold_pct", explode_literals(threshold_pcts))
        .withColumn("medium_sec", explode_literals(medium_limits))
        .groupBy(
            VERSION_COLUMN, "threshold_pct", "medium_sec", predicted_level, actual_level
        )
        .agg(count("*").alias("row_count"))
    )


def compute_metrics_by_slice(
    log_df: DataFrame, vulnerable_codes: Sequence[str] = VULNERABLE_RIDER_CODES
) -> DataFrame:
    """Compute AUC, accuracy and MAE per version, sliced by route, hour, rider type and support."""
    sample_count = col("sample_count")
    slices = {
        "route": col("route_id"),
        "hour": col("hour").cast("string"),
        "rider": when(is_vulnerable(vulnerable_codes), "vulnerable").otherwise("other"),
        "support": when(sample_count >= COMMON_FROM, "common")
        .when(sample_count >= MIN_SAMPLE_COUNT, "middle")
        .otherwise("thin"),
    }
    keys = [VERSION_COLUMN, "slice_name", "slice_value"]
    abs_error = when(col("y") == 1, F.abs(_seconds_error()))
    totals_df = metrics.compute_exact_auc(
        get_unique_predictions(log_df, ["proba"]).select(
            "*", unpivot_columns(slices, "slice_name", "slice_value")
        ),
        keys,
        right=metrics.is_correct_prediction(),
        error=abs_error,
        errors=abs_error.isNotNull().cast("int"),
    )
    row_count = col("positives") + col("negatives")
    return totals_df.select(
        *keys,
        row_count.alias("row_count"),
        "auc",
        (col("right") / row_count).alias("accuracy"),
        try_divide("error", "errors").alias("mae"),
    )


def compute_version_disagreement(log_df: DataFrame) -> DataFrame:
    """Compare the predictions of each pair of model versions on the rides both scored.

    Each ride's predictions are collected into a set, which deduplicates them and holds one entry
    per version regardless of log size. Pairs are generated within that row to avoid a self-join.
    """
    prediction = struct(
        VERSION_COLUMN,
        "proba",
        "predicted_seconds",
        metrics.is_predicted_standing().alias("warns"),
    )
    a = col("a")
    b = col("b")
    predictions = col("answers")
    later_versions = F.slice(predictions, col("place") + 2, size(predictions))
    proba_diff = F.abs(a["proba"] - b["proba"])
    return (
        log_df.filter(col("proba").isNotNull())
        .groupBy("ride_no")
        .agg(sort_array(collect_set(prediction)).alias("answers"))
        .select(predictions, posexplode(predictions).alias("place", "a"))
        .select(a, explode(later_versions).alias("b"))
        .groupBy(
            a[VERSION_COLUMN].alias("version_a"), b[VERSION_COLUMN].alias("version_b")
        )
        .agg(
            count("*").alias("shared_rides"),
            count_if(a["warns"] & ~b["warns"]).alias("warned_a_only"),
            count_if(b["warns"] & ~a["warns"]).alias("warned_b_only"),
            avg(proba_diff).alias("mean_proba_gap"),
            F.max(proba_diff).alias("max_proba_gap"),
            avg(F.abs(a["predicted_seconds"] - b["predicted_seconds"])).alias(
                "mean_seconds_gap"
            ),
        )
    )

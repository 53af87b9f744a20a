"""Evaluation metrics for classification (label ``y``, score ``proba``) and duration regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from straphanger.settings import STANDING_PROBA_THRESHOLD

LOG_LOSS_EPSILON = 1e-15

# Each score bucket holds at most 2**16 distinct scores.
SCORE_BUCKET_BITS = 16


def is_predicted_standing() -> Column:
    return col("proba") >= STANDING_PROBA_THRESHOLD


def is_correct_prediction() -> Column:
    """Return 1 if the predicted class matches the label, else 0."""
    return (is_predicted_standing() == (col("y") == 1)).cast("int")


def log_loss() -> Column:
    """Return the per-row negative log-likelihood of the true label."""
    likelihood = when(col("y") == 1, col("proba")).otherwise(1 - col("proba"))
    return -log(greatest(likelihood, lit(LOG_LOSS_EPSILON)))


def regression_metric_aggs(error: Column, weight: Column | int = 1) -> list[Column]:
    """Return the ``mae``, ``l2`` and ``rmse`` aggregates. ``error`` must not be null."""
    total_weight = F.sum(lit(weight))
    mae = F.sum(F.abs(error) * weight) / total_weight
    l2 = F.sum(error * error * weight) / total_weight
    return [mae.alias("mae"), l2.alias("l2"), sqrt(l2).alias("rmse")]


def compute_classification_metrics(
    scored_df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute ``auc``, ``accuracy`` and ``log_loss`` per group."""
    total_weight = col("positives") + col("negatives")
    return compute_exact_auc(
        scored_df, keys, weight, right=is_correct_prediction(), loss=log_loss()
    ).select(
        *keys,
        "auc",
        (col("right") / total_weight).alias("accuracy"),
        (col("loss") / total_weight).alias("log_loss"),
    )


def compute_exact_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    weight: Column | int = 1,
    **extra_sums: Column,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``distinct_scores`` and the exact ``auc`` per group.

    Rows are pre-aggregated by score so that ties do not cause skew. The counts are then bucketed
    by score range, each bucket is reduced to one row, and the buckets are merged in order. Each row
    counts as ``weight`` rides. ``extra_sums`` are additional values to sum in the same pass.
    """
    score_counts_df = (
        scored_df.groupBy(*keys, "proba")
        .agg(
            F.sum(col("y") * weight).alias("positives"),
            F.sum((1 - col("y")) * weight).alias("negatives"),
            lit(1).alias("distinct_scores"),
            *(F.sum(value * weight).alias(name) for name, value in extra_sums.items()),
        )
        .repartitionByRange(*keys, "proba")
        .sortWithinPartitions(*keys, "proba")
        .withColumn(
            "_range", shiftright(monotonically_increasing_id(), SCORE_BUCKET_BITS)
        )
        .withColumn("_wins", _pair_count() / 2)
    )
    return _with_auc(
        _merge_auc_partials(
            _merge_auc_partials(score_counts_df, [*keys, "_range"], "proba"),
            keys,
            "_range",
        )
    )


def compute_approximate_auc(
    scored_df: DataFrame, keys: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Compute exact ``positives`` and ``negatives`` and an approximate ``auc`` per group.

    Each class is summarized by evenly spaced score quantiles from a mergeable sketch. This shifts
    each class's CDF by at most 0.7/``num_quantiles``, regardless of score distribution or ties. The
    AUC error is at most the sum of the two shifts, so it stays below 2/``num_quantiles``.
    """
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    class_quantiles_df = scored_df.groupBy(*keys, "y").agg(
        count("*").alias("size"),
        percentile_approx("proba", midpoints, 5 * num_quantiles).alias("at"),
    )
    class_size = when(col("point") == 0, col("size")).otherwise(0)
    score_counts_df = (
        class_quantiles_df.select(
            *keys, "y", "size", posexplode("at").alias("point", "proba")
        )
        .groupBy(*keys, "proba")
        .agg(
            F.sum("y").alias("positives"),
            F.sum(1 - col("y")).alias("negatives"),
            F.sum(class_size * col("y")).alias("all_positives"),
            F.sum(class_size * (1 - col("y"))).alias("all_negatives"),
        )
        .withColumn("_wins", _pair_count() / 2)
    )
    return _with_auc(_merge_auc_partials(score_counts_df, keys, "proba")).select(
        *keys,
        col("all_positives").alias("positives"),
        col("all_negatives").alias("negatives"),
        "auc",
    )


def _pair_count() -> Column:
    return col("positives").cast("double") * col("negatives")


def _merge_auc_partials(
    partials_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial aggregates in score order; each one's positives outrank all preceding negatives."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = coalesce(
        F.sum("negatives").over(preceding_window), lit(0)
    ).cast("double")
    sum_cols = [name for name in partials_df.columns if name not in (*keys, order_col)]
    return (
        partials_df.withColumn(
            "_wins", col("_wins") + col("positives") * preceding_negatives
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _with_auc(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn("auc", try_divide("_wins", _pair_count())).drop("_wins")

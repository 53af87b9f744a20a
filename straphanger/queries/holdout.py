"""Queries on the holdout predictions logged by earlier model versions."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.operators import holdout, metrics
from straphanger.sources.tables import read_table


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


_SCORES_CTE = """
WITH logged AS (
    SELECT DISTINCT *, coalesce(is_standing = 'Y', false)::INT AS y FROM holdout_scores),
scored AS (SELECT *, proba >= 0.5 AS warned FROM logged WHERE proba IS NOT NULL),
answered AS (
    SELECT * FROM scored WHERE predicted_seconds IS NOT NULL AND standing_seconds IS NOT NULL)"""

# ROC AUC using the rank-sum formula. Expects the rows produced by _mid_ranks_sql.
_AUC_EXPR = """(sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"""


def _mid_ranks_sql(table: str, partition_keys: str) -> str:
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {partition_keys} ORDER BY proba)
        + (count(*) OVER (PARTITION BY {partition_keys}, proba) - 1) / 2 AS mid_rank
    FROM {table})"""


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model version."""
    predictions = holdout.get_unique_predictions(
        _read_holdout_scores(spark, data_dir), ["proba"]
    )
    return metrics.compute_exact_auc(predictions, [holdout.VERSION_COLUMN])


HOLDOUT_AUC_SQL = f"""{_SCORES_CTE}
SELECT model_version, sum(y)::BIGINT AS positives, sum(1 - y)::BIGINT AS negatives,
    count(DISTINCT proba) AS distinct_scores, {_AUC_EXPR} AS auc
FROM {_mid_ranks_sql("scored", "model_version")} GROUP BY ALL
"""


def holdout_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model version to within 0.002, without sorting the scores."""
    predictions = holdout.get_unique_predictions(
        _read_holdout_scores(spark, data_dir), ["proba"]
    )
    return metrics.compute_approximate_auc(predictions, [holdout.VERSION_COLUMN])


def holdout_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, log loss and majority-class baseline per version."""
    return holdout.compute_classification_metrics(_read_holdout_scores(spark, data_dir))


HOLDOUT_CLASS_METRICS_SQL = f"""{_SCORES_CTE}
SELECT model_version, count(*) AS row_count,
    count(*) FILTER (warned AND y = 1) AS true_pos,
    count(*) FILTER (warned AND y = 0) AS false_pos,
    count(*) FILTER (NOT warned AND y = 1) AS false_neg,
    count(*) FILTER (NOT warned AND y = 0) AS true_neg,
    (true_pos + true_neg) / row_count AS accuracy,
    greatest(avg(y), 1 - avg(y)) AS majority_accuracy,
    avg(-ln(greatest(if(y = 1, proba, 1 - proba), 1e-15))) AS log_loss
FROM scored GROUP BY model_version
"""


def holdout_duration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standing duration error metrics per version, over riders who actually stood."""
    return holdout.compute_duration_metrics(_read_holdout_scores(spark, data_dir))


HOLDOUT_DURATION_METRICS_SQL = f"""{_SCORES_CTE}
SELECT model_version, count(*) AS row_count, avg(abs(miss)) AS mae, avg(miss * miss) AS l2,
    sqrt(avg(miss * miss)) AS rmse, avg(standing_seconds) AS mean_seconds
FROM (SELECT *, predicted_seconds - standing_seconds AS miss FROM logged)
WHERE y = 1 AND miss IS NOT NULL GROUP BY ALL
"""


def two_stage_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-to-end duration error, using 0 seconds for riders predicted to sit."""
    return holdout.compute_end_to_end_error(_read_holdout_scores(spark, data_dir))


TWO_STAGE_ERROR_SQL = f"""{_SCORES_CTE}
SELECT model_version, if(warned, 'warned', 'unwarned') || if(y = 1, '_stood', '_sat') AS outcome,
    count(*) AS row_count, avg(told) AS mean_told, avg(lived) AS mean_real,
    avg(abs(told - lived)) AS mae
FROM (
    SELECT *, if(warned, greatest(predicted_seconds, 0), 0) AS told,
        if(y = 1, standing_seconds, 0) AS lived
    FROM answered)
GROUP BY ALL
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted positives, false negatives and false positives per probability threshold."""
    return holdout.sweep_thresholds(_read_holdout_scores(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""{_SCORES_CTE}
SELECT model_version, pct::INT AS threshold_pct, count(*) FILTER (alarm) AS warned,
    count(*) FILTER (alarm AND y = 0) AS false_alarms,
    count(*) FILTER (NOT alarm AND y = 1) AS missed,
    avg(y) FILTER (alarm) AS warn_precision, avg(alarm::INT) FILTER (y = 1) AS warn_recall,
    avg((alarm::INT = y)::INT) AS accuracy
FROM (
    SELECT *, proba >= pct / 100 AS alarm
    FROM (SELECT *, unnest(range(5, 100, 5)) AS pct FROM scored))
GROUP BY ALL
"""


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk level to each logged prediction, unless its sample count is too low."""
    return holdout.assign_risk_levels(_read_holdout_scores(spark, data_dir))


RISK_LEVELS_SQL = f"""{_SCORES_CTE}
SELECT ride_no, model_version,
    CASE WHEN proba >= 0.5 THEN 'Y' WHEN proba < 0.5 THEN 'N' END AS predicted_standing,
    CASE predicted_standing WHEN 'N' THEN 0
        WHEN 'Y' THEN if(predicted_seconds < 0, 0, predicted_seconds) END AS told_seconds,
    CASE WHEN sample_count IS NULL OR sample_count < 10 THEN 'INSUFFICIENT_DATA'
        WHEN told_seconds IS NULL THEN 'UNSCORED' WHEN predicted_standing = 'N' THEN 'LOW'
        WHEN told_seconds <= 300 THEN 'MEDIUM' ELSE 'HIGH' END AS risk_level
FROM logged
"""


def risk_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual risk levels of vulnerable riders over a threshold grid."""
    return holdout.sweep_risk_thresholds(_read_holdout_scores(spark, data_dir))


RISK_THRESHOLD_GRID_SQL = f"""{_SCORES_CTE}
SELECT model_version, threshold_pct, medium_sec,
    CASE WHEN proba < threshold_pct / 100 THEN 'LOW'
        WHEN predicted_seconds <= medium_sec THEN 'MEDIUM' ELSE 'HIGH' END AS told_level,
    CASE WHEN y = 0 THEN 'LOW'
        WHEN standing_seconds <= medium_sec THEN 'MEDIUM' ELSE 'HIGH' END AS real_level,
    count(*) AS row_count
FROM (
    SELECT *, unnest([120, 300, 600]) AS medium_sec
    FROM (SELECT *, unnest([30, 50, 70]) AS threshold_pct FROM answered))
WHERE usertype_code IN ('02', '04', '05') AND sample_count >= 10
GROUP BY ALL
"""


def holdout_metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by route, hour, rider type and sample count bucket to find weak slices."""
    return holdout.compute_metrics_by_slice(_read_holdout_scores(spark, data_dir))


HOLDOUT_METRICS_BY_SLICE_SQL = f"""{_SCORES_CTE},
sliced AS (
    SELECT *, unnest(['route', 'hour', 'rider', 'support']) AS slice_name,
        unnest([
            route_id, hour::VARCHAR, if(usertype_code IN ('02', '04', '05'), 'vulnerable', 'other'),
            CASE WHEN sample_count >= 100 THEN 'common' WHEN sample_count >= 10 THEN 'middle'
                ELSE 'thin' END
        ]) AS slice_value
    FROM scored)
SELECT model_version, slice_name, slice_value, count(*) AS row_count, {_AUC_EXPR} AS auc,
    avg((warned::INT = y)::INT) AS accuracy,
    avg(abs(predicted_seconds - standing_seconds)) FILTER (y = 1) AS mae
FROM {_mid_ranks_sql("sliced", "model_version, slice_name, slice_value")} GROUP BY ALL
"""


def version_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many predictions differ, and by how much, for each pair of model versions."""
    return holdout.compute_version_disagreement(_read_holdout_scores(spark, data_dir))


VERSION_DISAGREEMENT_SQL = f"""{_SCORES_CTE}
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_rides,
    count(*) FILTER (a.warned AND NOT b.warned) AS warned_a_only,
    count(*) FILTER (b.warned AND NOT a.warned) AS warned_b_only,
    avg(abs(a.proba - b.proba)) AS mean_proba_gap, max(abs(a.proba - b.proba)) AS max_proba_gap,
    avg(abs(a.predicted_seconds - b.predicted_seconds)) AS mean_seconds_gap
FROM scored a JOIN scored b ON a.ride_no = b.ride_no AND a.model_version < b.model_version
GROUP BY ALL
"""

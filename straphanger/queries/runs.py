"""Queries on training run artifacts: run records, logs, saved models and golden samples."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.operators import run_records, run_texts
from straphanger.plans import run_archive
from straphanger.session import new_scratch_path
from straphanger.settings import CATEGORICAL_FEATURES
from straphanger.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_files")


def _load_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_records.parse_records(_files(spark, data_dir))


_RECORDS_CTE = """
WITH documents AS (SELECT run_ts, file_name, TRY_CAST(file_text AS JSON) AS j FROM run_files),
records AS (
    SELECT run_ts, j, j->>'dataset_label' AS dataset_label, j->>'split_type' AS split_type,
        (j->>'n_estimators')::INT AS n_estimators, (j->>'$.model_a.auc')::DOUBLE AS auc,
        (j->>'$.model_b.mae')::DOUBLE AS mae,
        (j->'feature_importance_a_gain')::MAP(VARCHAR, DOUBLE) AS gains_a,
        (j->'feature_importance_b_gain')::MAP(VARCHAR, DOUBLE) AS gains_b
    FROM documents WHERE file_name = 'metrics.json' AND json_type(j) = 'OBJECT')"""


def _first_per_id_sql(file_name: str) -> str:
    return f"""(
    SELECT run_ts, item->>'sample_id' AS sample_id, arg_min(item, place) AS item
    FROM (
        SELECT run_ts, unnest(j->'$[*]') AS item, generate_subscripts(j->'$[*]', 1) AS place
        FROM documents WHERE file_name = '{file_name}' AND json_type(j) = 'ARRAY')
    WHERE (item->>'sample_id') IS NOT NULL GROUP BY 1, 2)"""


def load_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all run records into one table, reconciling schema drift between runs."""
    return run_archive.load_runs(
        _files(spark, data_dir), new_scratch_path(spark, "runs")
    )


LOAD_RUN_RECORDS_SQL = f"""{_RECORDS_CTE}
SELECT run_ts, j->>'run_label' AS run_label, dataset_label, split_type,
    (j->>'sample_every_n_days')::INT AS sample_every_n_days, n_estimators,
    len((j->'features')::VARCHAR[])::INT AS feature_count,
    (j->>'feature_fraction')::DOUBLE AS feature_fraction,
    coalesce(j->>'learning_rate_a', j->>'learning_rate')::DOUBLE AS learning_rate_a,
    coalesce(j->>'learning_rate_b', j->>'learning_rate')::DOUBLE AS learning_rate_b,
    coalesce(j->>'num_leaves_a', j->>'num_leaves')::INT AS num_leaves_a,
    coalesce(j->>'num_leaves_b', j->>'num_leaves')::INT AS num_leaves_b,
    coalesce(j->>'min_child_samples_a', j->>'min_child_samples')::INT AS min_child_samples_a,
    coalesce(j->>'min_child_samples_b', j->>'min_child_samples')::INT AS min_child_samples_b,
    (j->>'reg_lambda_a')::DOUBLE AS reg_lambda_a, (j->>'reg_lambda_b')::DOUBLE AS reg_lambda_b,
    (j->>'train_rows_a')::BIGINT AS train_rows_a, (j->>'train_rows_b')::BIGINT AS train_rows_b,
    auc, (j->>'$.model_a.accuracy')::DOUBLE AS accuracy,
    mae, (j->>'$.model_b.rmse')::DOUBLE AS rmse,
    coalesce(j->>'$.model_a.actual_trees', j->>'$.model_a.trees')::INT AS trees_a,
    coalesce(j->>'$.model_b.actual_trees', j->>'$.model_b.trees')::INT AS trees_b,
    (j->>'$.model_a.fit_seconds')::DOUBLE AS fit_seconds_a,
    (j->>'$.model_b.fit_seconds')::DOUBLE AS fit_seconds_b
FROM records
"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by validation metrics within each dataset and split type."""
    return run_records.leaderboard(_load_run_records(spark, data_dir))


RUN_LEADERBOARD_SQL = f"""{_RECORDS_CTE}
SELECT run_ts, dataset_label, split_type, n_estimators, auc, mae,
    rank() OVER (peers ORDER BY auc DESC)::INT AS auc_rank,
    rank() OVER (peers ORDER BY mae)::INT AS mae_rank, max(auc) OVER peers - auc AS auc_behind
FROM records WHERE auc IS NOT NULL AND mae IS NOT NULL
WINDOW peers AS (PARTITION BY dataset_label, split_type)
"""


def run_setting_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in best AUC and MAE for each increase in tree or leaf count."""
    return run_records.compute_hyperparameter_gains(_load_run_records(spark, data_dir))


RUN_SETTING_GAINS_SQL = f"""{_RECORDS_CTE}
SELECT *, best_auc - lag(best_auc) OVER by_trees AS auc_step_trees,
    best_mae - lag(best_mae) OVER by_trees AS mae_step_trees,
    best_auc - lag(best_auc) OVER by_leaves AS auc_step_leaves,
    best_mae - lag(best_mae) OVER by_leaves AS mae_step_leaves
FROM (
    SELECT dataset_label, split_type, n_estimators AS trees,
        coalesce(j->>'num_leaves_a', j->>'num_leaves', '31')::INT AS leaves,
        count(*) AS runs, max(auc) AS best_auc, min(mae) AS best_mae
    FROM records WHERE n_estimators IS NOT NULL AND auc IS NOT NULL AND mae IS NOT NULL
    GROUP BY ALL)
WINDOW by_trees AS (PARTITION BY dataset_label, split_type, leaves ORDER BY trees),
    by_leaves AS (PARTITION BY dataset_label, split_type, trees ORDER BY leaves)
"""


def run_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by gain, to compare feature importance across runs."""
    return run_records.rank_feature_importance(_load_run_records(spark, data_dir))


RUN_IMPORTANCE_RANKING_SQL = f"""{_RECORDS_CTE}
SELECT *, gain / nullif(sum(gain) OVER model, 0) AS gain_share,
    row_number() OVER (model ORDER BY gain DESC, feature)::INT AS gain_rank
FROM (
    SELECT run_ts, model_name, unnest(map_keys(gains)) AS feature, unnest(map_values(gains)) AS gain
    FROM (
        SELECT run_ts, 'model_a' AS model_name, gains_a AS gains FROM records
        UNION ALL SELECT run_ts, 'model_b', gains_b FROM records))
WHERE gain IS NOT NULL
WINDOW model AS (PARTITION BY run_ts, model_name)
"""


def run_fit_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training throughput by model and leaf count, to estimate future run times."""
    return run_records.compute_training_throughput(_load_run_records(spark, data_dir))


RUN_FIT_SPEED_SQL = f"""
WITH runs AS ({LOAD_RUN_RECORDS_SQL})
SELECT model_name, coalesce(size, 31) AS leaves, count(*) AS fits,
    sum(spent) / sum(trees) AS seconds_per_tree,
    sum(train_rows::DOUBLE * trees) / sum(spent) AS row_trees_per_second
FROM (
    SELECT 'model_a', num_leaves_a, train_rows_a, trees_a, fit_seconds_a FROM runs
    UNION ALL SELECT 'model_b', num_leaves_b, train_rows_b, trees_b, fit_seconds_b FROM runs
) AS fits (model_name, size, train_rows, trees, spent)
WHERE train_rows > 0 AND trees > 0 AND spent > 0 GROUP BY ALL
"""


def zero_gain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features as droppable when they had zero gain in every model trained on a dataset."""
    return run_records.find_zero_gain_features(_load_run_records(spark, data_dir))


ZERO_GAIN_FEATURES_SQL = f"""{_RECORDS_CTE}
SELECT dataset_label, feature, count(*) AS runs,
    count(*) FILTER (coalesce(gains_a[feature], 0) = 0 AND coalesce(gains_b[feature], 0) = 0)
        AS idle_runs,
    idle_runs = runs AS can_drop
FROM (
    SELECT *, unnest(list_distinct(map_keys(gains_a) || map_keys(gains_b))) AS feature
    FROM records WHERE n_estimators > 1 AND gains_a IS NOT NULL AND gains_b IS NOT NULL)
GROUP BY dataset_label, feature
"""


def logged_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loss curves of past runs from their training logs."""
    return run_texts.parse_logged_losses(_files(spark, data_dir))


LOGGED_LOSS_HISTORY_SQL = r"""
WITH logs AS (
    SELECT run_ts, regexp_split_to_array(file_text, '\r?\n') AS lines
    FROM run_files WHERE file_name = 'train_log.txt'),
loss_lines AS (
    SELECT run_ts, line_no, TRY_CAST(regexp_extract(line, '\d+') AS INT) AS round_no,
        string_split(line, chr(9))[2:] AS entries
    FROM (SELECT run_ts, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM logs)
    WHERE regexp_full_match(line,
        '\[\d+\](\t(train|valid|valid_0)''s (binary_logloss|l2): \d+(\.\d+)?([eE][+-]?\d+)?)+'))
SELECT run_ts, if(entry LIKE '% l2: %', 'model_b', 'model_a') AS model_name,
    entry[:5] AS split_name, round_no,
    first(split_part(entry, ': ', 2)::DOUBLE ORDER BY line_no, entry_no) AS loss
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM loss_lines WHERE round_no IS NOT NULL)
GROUP BY ALL
"""


def logged_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on the logged validation losses of past runs."""
    return run_texts.simulate_early_stopping(
        run_texts.parse_logged_losses(_files(spark, data_dir))
    )


LOGGED_EARLY_STOP_SQL = f"""
WITH losses AS (SELECT * FROM ({LOGGED_LOSS_HISTORY_SQL}) WHERE split_name = 'valid'),
bests AS (
    SELECT a.run_ts, a.model_name, a.round_no, min(b.loss) AS best_loss,
        first(b.round_no ORDER BY b.loss, b.round_no) AS best_round
    FROM losses a JOIN losses b
        ON a.run_ts = b.run_ts AND a.model_name = b.model_name AND b.round_no <= a.round_no
    GROUP BY ALL)
SELECT run_ts, model_name, best_round, best_loss,
    min(round_no) FILTER (round_no - best_round >= 30) OVER fit AS stop_round,
    max(round_no) OVER fit AS last_round
FROM bests
WINDOW fit AS (PARTITION BY run_ts, model_name)
QUALIFY round_no = coalesce(stop_round, last_round)
"""


def extract_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract category code tables for the serving backend from saved text model files."""
    return run_archive.extract_codes(
        _files(spark, data_dir), new_scratch_path(spark, "stored-codes")
    )


EXTRACT_CATEGORY_CODES_SQL = rf"""
WITH footers AS (
    SELECT run_ts, file_name[:7] AS model_name,
        TRY_CAST(regexp_extract(file_text, '(?:^|\n)[^:\n]*:([^\n]*)\s*$', 1) AS JSON) AS j
    FROM run_files WHERE file_name IN ('model_a.txt', 'model_b.txt')),
lists AS (
    SELECT run_ts, model_name, unnest({list(CATEGORICAL_FEATURES)}) AS feature,
        unnest(j->'$[*]')->>'$[*]' AS entries
    FROM footers WHERE json_type(j, '$[*]') = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY', 'ARRAY'])
SELECT run_ts, model_name, feature, category, (max(place) - 1)::INT AS category_code
FROM (SELECT *, unnest(entries) AS category, generate_subscripts(entries, 1) AS place FROM lists)
WHERE category IS NOT NULL GROUP BY ALL
"""


def load_golden_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested golden sample files of all releases into one table."""
    output_path = new_scratch_path(spark, "stored-samples")
    return run_archive.load_golden_samples(_files(spark, data_dir), output_path)


LOAD_GOLDEN_SAMPLES_SQL = f"""{_RECORDS_CTE}
SELECT run_ts, sample_id, item->>'sample_type' AS sample_type,
    {", ".join(f"item->>'$.raw_input.{name}' AS {name}" for name in CATEGORICAL_FEATURES)},
    (item->>'$.raw_input.hour')::BIGINT AS hour,
    (item->>'$.raw_input.is_holiday')::INT AS is_holiday,
    (item->>'$.raw_input.headway_sec')::DOUBLE AS headway_sec,
    (item->>'$.expected_output.model_a_proba_standing')::DOUBLE AS proba,
    item->>'$.expected_output.model_a_is_standing' AS is_standing,
    (item->>'$.expected_output.model_b_predicted_standing_seconds')::DOUBLE AS predicted_seconds,
    count(*) OVER (PARTITION BY run_ts, sample_type) AS type_count
FROM {_first_per_id_sql("golden_test_samples.json")}
"""


def golden_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving backend's responses with each release's golden samples."""
    output_path = new_scratch_path(spark, "backend-check")
    return run_archive.compare_backend(_files(spark, data_dir), output_path)


GOLDEN_COMPARE_SQL = f"""{_RECORDS_CTE}
SELECT run_ts, sample_id, abs(e.proba - (item->>'proba')::DOUBLE) AS proba_gap,
    abs(e.predicted_seconds - (item->>'seconds')::DOUBLE) AS seconds_gap,
    CASE WHEN r.sample_id IS NULL THEN 'no_reply' WHEN e.sample_id IS NULL THEN 'unexpected'
        WHEN proba_gap <= 1e-6 AND seconds_gap <= 1e-2 AND e.is_standing = (item->>'is_standing')
        THEN 'match' ELSE 'mismatch' END AS verdict
FROM ({LOAD_GOLDEN_SAMPLES_SQL}) e
FULL JOIN {_first_per_id_sql("golden_backend.json")} r USING (run_ts, sample_id)
"""

"""Roster queries: data quality, standing stats, splits, category encoding and golden samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from straphanger.operators import (
    categories,
    golden,
    quantiles,
    roster_quality,
    roster_summary,
)
from straphanger.operators.baseline import GRAINS, evaluate_lookup_baseline
from straphanger.operators.splits import (
    RandomSplit,
    TemporalSplit,
    in_model_b,
    build_training_rows,
)
from straphanger.plans import datasets
from straphanger.session import new_scratch_path, create_small_df
from straphanger.settings import CANDIDATE_CATEGORICAL_FEATURES, CATEGORICAL_FEATURES
from straphanger.sources.tables import read_table, read_tables, table_path


def _load_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training rows and assign the temporal train/validation split."""
    return TemporalSplit().assign(
        build_training_rows(read_table(spark, data_dir, "roster"))
    )


def _load_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return golden.complete_rows(read_table(spark, data_dir, "roster"))


_ROSTER_CTE = """
WITH used AS (
    SELECT * REPLACE (is_holiday::INT AS is_holiday), (is_standing = 'Y')::INT AS y,
        CASE WHEN is_standing = 'Y' THEN standing_seconds END AS seconds_label,
        CASE WHEN board_datetime < TIMESTAMP '2024-12-01' THEN 'train' ELSE 'valid' END
            AS split_name
    FROM roster WHERE alight_stop_id IS NOT NULL),
complete AS (SELECT * FROM used WHERE headway_sec IS NOT NULL),
modelled AS (
    SELECT 'model_a' AS model_name, * FROM used
    UNION ALL SELECT 'model_b', * FROM used WHERE seconds_label IS NOT NULL)"""

_STANDING_AGG_EXPRS = """count(*) AS rides, sum(y)::BIGINT AS standers, avg(y) AS standing_rate,
    avg(seconds_label) AS mean_seconds"""


def _unpivot_features_sql(table: str, features=CATEGORICAL_FEATURES) -> str:
    """Build a subquery that unpivots ``features`` into name and string value columns."""
    selects = (
        f"SELECT *, '{f}' AS feature, {f}::VARCHAR AS category FROM {table}"
        for f in features
    )
    return f"({' UNION ALL '.join(selects)})"


def roster_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls per column, before and after dropping rides with no alighting stop."""
    return roster_quality.profile_nulls(read_table(spark, data_dir, "roster"))


ROSTER_NULL_PROFILE_SQL = """
WITH described AS (SELECT * EXCLUDE (row_id, file_date) FROM roster),
filled AS (
    SELECT 'loaded' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM described
    UNION ALL
    SELECT 'cleaned', count(*), count(COLUMNS(*)) FROM described WHERE alight_stop_id IS NOT NULL)
SELECT stage, column_name, row_count, row_count - present AS null_count,
    (row_count - present) / nullif(row_count, 0) AS null_share
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (stage, row_count)) INTO NAME column_name VALUE present)
"""


def roster_spec_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the roster against the column spec, quarantine bad rows and return violations."""
    raw_df = spark.read.parquet(table_path(data_dir, "roster"))
    lookups = read_tables(spark, data_dir, "holidays", "user_types")
    return datasets.check_roster(
        raw_df, *lookups, new_scratch_path(spark, "roster-check")
    )


ROSTER_SPEC_CHECK_SQL = """
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN hour <> hour(board_datetime) THEN 'hour' END,
        CASE WHEN weekday <> strftime(board_datetime, '%a') THEN 'weekday' END,
        CASE WHEN is_holiday <> (board_datetime::DATE IN (SELECT holiday_date FROM holidays))
            THEN 'holiday' END,
        CASE WHEN bus_type_code NOT IN ('105', '151', '115', '120', '121', '122')
            THEN 'bus_type' END,
        CASE WHEN bus_type_code IN ('105', '151') AND seat_capacity <> 20
            OR bus_type_code IN ('115', '120', '121', '122') AND seat_capacity <> 25
            THEN 'seats' END,
        CASE WHEN usertype_code NOT IN (SELECT usertype_code FROM user_types) THEN 'user_type' END,
        CASE WHEN is_standing NOT IN ('Y', 'N') THEN 'label' END,
        CASE WHEN standing_seconds IS NULL OR standing_seconds < 0
            OR standing_seconds > 0 AND is_standing = 'N' THEN 'seconds' END,
        CASE WHEN '' IN (trim(route_id, ' '), trim(board_stop_id, ' '), trim(alight_stop_id, ' '),
            trim(weather, ' ')) THEN 'blank' END
    ]) AS rule_name, file_date FROM roster)
WHERE rule_name IS NOT NULL
"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of seated and standing rides in the training data."""
    return roster_summary.compute_class_balance(_load_split_rows(spark, data_dir))


LABEL_BALANCE_SQL = f"""{_ROSTER_CTE}
SELECT y, count(*) AS row_count, count(*) / (SELECT count(*) FROM used) AS share,
    row_number() OVER (ORDER BY count(*) DESC, y)::INT AS class_rank,
    count(*) FILTER (is_standing NOT IN ('Y', 'N')) AS odd_labels
FROM used GROUP BY y
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, class prior, initial scores and majority baseline per temporal split."""
    return roster_summary.summarize_splits(_load_split_rows(spark, data_dir))


SPLIT_SUMMARY_SQL = f"""{_ROSTER_CTE}
SELECT split_name, count(*) AS rows_a, sum(y)::BIGINT AS standers, count(seconds_label) AS rows_b,
    avg(y) AS prior, CASE WHEN prior > 0 AND prior < 1 THEN ln(prior / (1 - prior)) END AS log_odds,
    greatest(prior, 1 - prior) AS majority_accuracy, avg(seconds_label) AS mean_seconds
FROM (SELECT * FROM used UNION ALL SELECT * REPLACE ('full' AS split_name) FROM used)
GROUP BY split_name
"""


def standing_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate standing rate and duration by route for the train and validation splits."""
    return roster_summary.aggregate_standing_stats(
        _load_split_rows(spark, data_dir), ["split_name", "route_id"]
    )


STANDING_BY_ROUTE_SQL = f"""{_ROSTER_CTE}
SELECT split_name, route_id, {_STANDING_AGG_EXPRS} FROM used GROUP BY ALL
"""


def standing_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate standing by each of stop, hour, weekday, holiday, weather, bus and rider type."""
    return roster_summary.aggregate_standing_by_feature(
        _load_split_rows(spark, data_dir)
    )


STANDING_BY_CONDITION_SQL = f"""{_ROSTER_CTE}
SELECT feature, category AS feature_value, {_STANDING_AGG_EXPRS}
FROM {_unpivot_features_sql("used", roster_summary.CONDITION_COLUMNS)} GROUP BY ALL
"""


def segment_standing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate standing by route, stop pair and hour, flagging groups with too few samples."""
    return roster_summary.aggregate_standing_by_segment(
        _load_split_rows(spark, data_dir)
    )


SEGMENT_STANDING_TABLE_SQL = f"""{_ROSTER_CTE}
SELECT route_id, board_stop_id, alight_stop_id, hour, {_STANDING_AGG_EXPRS},
    CASE WHEN count(*) < 10 THEN 'INSUFFICIENT_DATA' ELSE 'OK' END AS support_status
FROM used GROUP BY ALL
"""


def support_threshold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of validation rides that get a prediction at each minimum sample count."""
    return roster_summary.compute_support_coverage(_load_split_rows(spark, data_dir))


SUPPORT_THRESHOLD_COVERAGE_SQL = f"""{_ROSTER_CTE},
asked AS (
    SELECT coalesce(support, 0) AS support
    FROM used LEFT JOIN (
        SELECT route_id, board_stop_id, alight_stop_id, hour, count(*) AS support
        FROM used WHERE split_name = 'train' GROUP BY ALL
    ) USING (route_id, board_stop_id, alight_stop_id, hour)
    WHERE split_name = 'valid')
SELECT *, answered_rows / nullif(valid_rows, 0) AS answered_share
FROM (
    SELECT min_sample_count, (SELECT count(*) FROM asked) AS valid_rows,
        (SELECT count(*) FROM asked WHERE support >= min_sample_count) AS answered_rows
    FROM (SELECT unnest([1, 5, 10, 30, 100]) AS min_sample_count))
"""


def headway_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p1 and p99 headways, the thresholds for boundary cases."""
    complete_df = _load_complete_rows(spark, data_dir)
    row_count, values_by_pct = quantiles.exact_quantiles(
        complete_df, "headway_sec", golden.BOUNDARY_PCTS
    )
    return create_small_df(
        spark,
        (
            {"pct": pct, "row_count": row_count, "headway_sec": value}
            for pct, value in values_by_pct.items()
        ),
        "pct int, row_count bigint, headway_sec double",
    )


HEADWAY_QUANTILES_SQL = f"""{_ROSTER_CTE}
SELECT 1 AS pct, count(*) AS row_count, quantile_cont(headway_sec, 0.01) AS headway_sec
FROM complete
UNION ALL SELECT 99, count(*), quantile_cont(headway_sec, 0.99) FROM complete
"""


def headway_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p1, p50 and p99 headways per route, with a rank error below 0.1%."""
    complete_df = _load_complete_rows(spark, data_dir)
    return quantiles.approximate_quantiles(
        complete_df, ["route_id"], "headway_sec", [1, 50, 99]
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct and low-frequency values of each categorical feature, per model."""
    return categories.compute_cardinality(_load_split_rows(spark, data_dir))


CATEGORY_CARDINALITY_SQL = f"""{_ROSTER_CTE}
SELECT model_name, feature, count(category) AS categories,
    count(*) FILTER (size < 20) AS thin_categories
FROM (
    SELECT model_name, unnest({list(CANDIDATE_CATEGORICAL_FEATURES)}) AS feature
    FROM (SELECT unnest(['model_a', 'model_b']) AS model_name))
LEFT JOIN (
    SELECT model_name, feature, category, count(*) AS size
    FROM {_unpivot_features_sql("modelled", CANDIDATE_CATEGORICAL_FEATURES)} GROUP BY ALL
) USING (model_name, feature)
GROUP BY ALL
"""


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct trips, stops and segment-hours to size code and support tables."""
    return roster_summary.estimate_monthly_cardinality(
        _load_split_rows(spark, data_dir)
    )


def temporal_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features and labels for both models as train and validation sets."""
    roster = read_table(spark, data_dir, "roster")
    output_path = new_scratch_path(spark, "training-set")
    return datasets.write_training_set(roster, TemporalSplit(), output_path)


TEMPORAL_TRAINING_SET_SQL = f"""{_ROSTER_CTE}
SELECT row_id, split_name, route_id, board_stop_id, alight_stop_id, weekday, weather, hour,
    is_holiday, headway_sec, y, seconds_label
FROM used
"""


def stratified_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 split for both models, stratified by the standing label."""
    split_df = RandomSplit().assign(
        build_training_rows(read_table(spark, data_dir, "roster"))
    )
    return split_df.select(
        "row_id", "y", in_model_b().alias("in_model_b"), "split_name"
    )


def impute_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing headways with the median of the train split."""
    imputed_df = roster_quality.impute_headway(_load_split_rows(spark, data_dir))
    return imputed_df.select(
        "row_id", "split_name", "headway_filled", "headway_missing"
    )


IMPUTE_HEADWAY_SQL = f"""{_ROSTER_CTE}
SELECT row_id, split_name,
    coalesce(headway_sec, (SELECT median(headway_sec) FROM used WHERE split_name = 'train'), 0)
        AS headway_filled,
    headway_sec IS NULL AS headway_missing
FROM used
"""


def fit_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's category-to-integer mapping and export it to JSON."""
    roster = read_table(spark, data_dir, "roster")
    return datasets.export_category_codes(roster, new_scratch_path(spark, "codes"))


FIT_CATEGORY_CODES_SQL = f"""{_ROSTER_CTE}
SELECT DISTINCT model_name, feature, category,
    (dense_rank() OVER (PARTITION BY model_name, feature ORDER BY category) - 1)::INT
        AS category_code
FROM {_unpivot_features_sql("modelled")}
"""


def encode_with_served_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode rides with the serving backend's codes, flagging rides with unmapped categories."""
    roster, codes = read_tables(spark, data_dir, "roster", "served_codes")
    return datasets.encode_rides(roster, codes, new_scratch_path(spark, "encoded"))


ENCODE_WITH_SERVED_CODES_SQL = f"""{_ROSTER_CTE},
asked AS (SELECT *, unnest(['model_a', 'model_b']) AS model_name FROM complete)
SELECT *, count(first_unmapped) OVER (PARTITION BY row_id) > 0 AS is_skipped
FROM (
    SELECT row_id, model_name,
        max(category_code) FILTER (feature = 'route_id') AS route_code,
        max(category_code) FILTER (feature = 'board_stop_id') AS board_stop_code,
        max(category_code) FILTER (feature = 'alight_stop_id') AS alight_stop_code,
        max(category_code) FILTER (feature = 'weekday') AS weekday_code,
        max(category_code) FILTER (feature = 'weather') AS weather_code,
        arg_min(feature, list_position({list(CATEGORICAL_FEATURES)}, feature))
            FILTER (category_code IS NULL) AS first_unmapped
    FROM {_unpivot_features_sql("asked")} LEFT JOIN served_codes USING (model_name, feature, category)
    GROUP BY ALL)
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validation categories, such as routes or stops, absent from a model's train split."""
    return categories.find_unseen_categories(_load_split_rows(spark, data_dir))


UNSEEN_CATEGORIES_SQL = f"""{_ROSTER_CTE}, seen AS {_unpivot_features_sql("modelled")}
SELECT model_name, feature, category, count(*) AS valid_rows, min(board_datetime) AS first_seen
FROM (SELECT * FROM seen WHERE split_name = 'valid')
ANTI JOIN (SELECT * FROM seen WHERE split_name = 'train') USING (model_name, feature, category)
GROUP BY ALL
"""


def served_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped categories and unused codes in the serving backend's code tables."""
    codes = read_table(spark, data_dir, "served_codes")
    return categories.check_code_coverage(_load_split_rows(spark, data_dir), codes)


SERVED_CODE_COVERAGE_SQL = f"""{_ROSTER_CTE},
in_use AS (
    SELECT unnest(['model_a', 'model_b']) AS model_name, *
    FROM (SELECT feature, category, count(*) AS rides FROM {_unpivot_features_sql("used")} GROUP BY ALL))
SELECT model_name, feature, category, 'uncoded' AS code_status, rides, NULL::INT AS category_code
FROM in_use ANTI JOIN served_codes USING (model_name, feature, category)
UNION ALL
SELECT model_name, feature, category, 'unused', 0, category_code
FROM served_codes ANTI JOIN in_use USING (model_name, feature, category)
WHERE model_name IN ('model_a', 'model_b') AND feature IN {CATEGORICAL_FEATURES}
"""


def golden_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common, rare and boundary candidate pools for golden samples."""
    return golden.pool_members(_load_complete_rows(spark, data_dir)).select(
        "row_id",
        "sample_type",
        "hour",
        "headway_sec",
        "sample_count_route_segment_hour",
    )


GOLDEN_POOLS_SQL = f"""{_ROSTER_CTE}
SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN sample_count_route_segment_hour >= 100 THEN 'common' END,
        CASE WHEN sample_count_route_segment_hour BETWEEN 1 AND 9 THEN 'rare' END,
        CASE WHEN hour IN (0, 1, 23)
            OR headway_sec <= (SELECT quantile_cont(headway_sec, 0.01) FROM complete)
            OR headway_sec >= (SELECT quantile_cont(headway_sec, 0.99) FROM complete)
            THEN 'boundary' END
    ]) AS sample_type, hour, headway_sec, sample_count_route_segment_hour
    FROM complete)
WHERE sample_type IS NOT NULL
"""


def golden_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample and number common, rare and boundary rides from the full roster."""
    complete_df = _load_complete_rows(spark, data_dir).select(
        "row_id", "hour", "headway_sec", "sample_count_route_segment_hour"
    )
    sampled_df = golden.draw(complete_df, golden.pool_conditions(complete_df))
    return sampled_df.select("sample_id", "sample_type", "row_id")


def roster_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Audit the supplier's daily deliveries for missing files, date mismatches and duplicates."""
    return roster_quality.audit_daily_files(
        read_table(spark, data_dir, "roster"), start_date, end_date
    )


ROSTER_DELIVERY_AUDIT_SQL = """
WITH marked AS (
    SELECT file_date, board_datetime::DATE AS boarded,
        row_id NOT IN (
            SELECT first_id FROM (
                SELECT * EXCLUDE (row_id, file_date), min(row_id) AS first_id
                FROM roster GROUP BY ALL)
        ) AS is_repeat
    FROM roster),
days AS (
    SELECT DATE '2024-01-01' + range::INT AS calendar_date FROM range(366)
    UNION SELECT file_date FROM marked UNION SELECT boarded FROM marked)
SELECT calendar_date, count(file_date) > 0 AS has_file, count(file_date) AS file_rows,
    count(*) FILTER (boarded < file_date) AS boarded_earlier,
    count(*) FILTER (boarded > file_date) AS boarded_later,
    count(*) FILTER (is_repeat) AS repeated_rows,
    (SELECT count(*) FROM marked m WHERE m.boarded = calendar_date) AS boardings
FROM days LEFT JOIN marked ON file_date = calendar_date GROUP BY calendar_date
"""


def lookup_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline of mean labels by route, stop and hour on the validation split."""
    return evaluate_lookup_baseline(_load_split_rows(spark, data_dir))


def _train_means_sql(label: str) -> str:
    """Build a SQL list of the label's train means per grain, null for undersized groups."""
    train_label = f"(CASE WHEN split_name = 'train' THEN {label} END)"
    windows = [
        f"OVER (PARTITION BY {', '.join(keys)})" for keys in GRAINS.values() if keys
    ]
    mean_exprs = [
        f"if(count{train_label} {window} >= 10, avg{train_label} {window}, NULL)"
        for window in windows
    ]
    return f"[avg{train_label} OVER (), {', '.join(mean_exprs)}]"


LOOKUP_BASELINE_SQL = f"""{_ROSTER_CTE},
means AS (
    SELECT split_name, y, seconds_label, {_train_means_sql("y")} AS rates,
        {_train_means_sql("seconds_label")} AS waits
    FROM used),
grains AS (SELECT unnest({list(GRAINS)}) AS grain, unnest([1, 2, 3, 4]) AS level),
scored AS (
    SELECT grain, y, rates[level] IS NULL AND rates[1] IS NOT NULL AS falls_back,
        list_any_value(list_reverse(rates[:level])) AS proba,
        list_any_value(list_reverse(waits[:level])) - seconds_label AS error
    FROM grains LEFT JOIN means ON split_name = 'valid'),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY grain ORDER BY proba)
        + (count(*) OVER (PARTITION BY grain, proba) - 1) / 2 + 0 * proba AS place
    FROM scored)
SELECT grain, count(y) AS valid_rows, count(*) FILTER (falls_back) AS fallback_rows,
    (sum(y * place) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc,
    avg(((proba >= 0.5) = (y = 1))::INT) AS accuracy, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM ranked GROUP BY grain
"""

"""Parse the JSON records of training runs and compare results across runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    map_entries,
    map_keys,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
)

from straphanger.functions.documents import parse_json_strict
from straphanger.functions.rows import explode_non_null, unpivot_columns
from straphanger.operators.joins import join_lookup
from straphanger.operators.ordered_groups import OrderedGroups, apply_per_group
from straphanger.session import materialize
from straphanger.settings import MODEL_A, MODEL_B, MODEL_NAMES, TreeSettings
from straphanger.sources.run_folders import RUN_RECORD_FILE, filter_by_file_name

# Union of the fields from all versions of the record format. Every field is optional.
RUN_RECORD_SCHEMA = """struct<
    run_label: string, dataset_label: string, note: string, split_type: string,
    temporal_cutoff: string, sample_every_n_days: int, num_threads: int, n_estimators: int,
    features: array<string>, features_trimmed: boolean,
    feature_fraction: double, bagging_fraction: double, bagging_freq: int,
    learning_rate: double, num_leaves: int, min_child_samples: int,
    learning_rate_a: double, num_leaves_a: int, min_child_samples_a: int, reg_lambda_a: double,
    learning_rate_b: double, num_leaves_b: int, min_child_samples_b: int, reg_lambda_b: double,
    train_rows_a: bigint, train_rows_b: bigint,
    model_a: struct<
        auc: double, accuracy: double, fit_seconds: double, trees: int, actual_trees: int>,
    model_b: struct<mae: double, rmse: double, fit_seconds: double, trees: int, actual_trees: int>,
    feature_importance_a_gain: map<string, double>, feature_importance_b_gain: map<string, double>
>"""

# Runs are comparable when they match on these columns.
PEER_GROUP_KEYS = ("dataset_label", "split_type")

GAIN_KEYS = {MODEL_A: "feature_importance_a_gain", MODEL_B: "feature_importance_b_gain"}

_FIT_STAT_FIELDS = ("train_rows", "trees", "fit_seconds")


def _parse_record_json() -> Column:
    return parse_json_strict(col("file_text"), RUN_RECORD_SCHEMA)


def parse_records(run_files: DataFrame) -> DataFrame:
    """Return one row per parsable record, with ``run_ts`` and a column for each JSON field."""
    return (
        filter_by_file_name(run_files, RUN_RECORD_FILE)
        .select("run_ts", explode_non_null(_parse_record_json()).alias("record"))
        .select("run_ts", "record.*")
    )


def find_malformed_records(run_files: DataFrame) -> DataFrame:
    """Return the record files that are empty, truncated or otherwise not a single JSON object."""
    return (
        filter_by_file_name(run_files, RUN_RECORD_FILE)
        .filter(_parse_record_json().isNull())
        .drop("file_name")
    )


def find_runs_without_record(run_files: DataFrame) -> DataFrame:
    has_record = bool_or(col("file_name") == RUN_RECORD_FILE).alias("has_record")
    return (
        run_files.groupBy("run_ts")
        .agg(has_record)
        .filter(~col("has_record"))
        .select("run_ts")
    )


def flatten(records: DataFrame) -> DataFrame:
    """Flatten all record versions to one schema. Legacy hyperparameters apply to both models."""

    def per_model_columns(param: str) -> list[Column]:
        return [
            coalesce(f"{param}_{suffix}", param).alias(f"{param}_{suffix}")
            for suffix in "ab"
        ]

    return records.select(
        "run_ts",
        "run_label",
        *PEER_GROUP_KEYS,
        "sample_every_n_days",
        "n_estimators",
        array_size("features").alias("feature_count"),
        "feature_fraction",
        *per_model_columns("learning_rate"),
        *per_model_columns("num_leaves"),
        *per_model_columns("min_child_samples"),
        "reg_lambda_a",
        "reg_lambda_b",
        "train_rows_a",
        "train_rows_b",
        "model_a.auc",
        "model_a.accuracy",
        "model_b.mae",
        "model_b.rmse",
        coalesce("model_a.actual_trees", "model_a.trees").alias("trees_a"),
        coalesce("model_b.actual_trees", "model_b.trees").alias("trees_b"),
        col("model_a.fit_seconds").alias("fit_seconds_a"),
        col("model_b.fit_seconds").alias("fit_seconds_b"),
    )


def _filter_validated_runs(records: DataFrame) -> DataFrame:
    return flatten(records).filter(col("auc").isNotNull() & col("mae").isNotNull())


def leaderboard(records: DataFrame) -> DataFrame:
    """Rank validated runs within their peer group by AUC and by MAE. Ties share a rank."""
    runs = materialize(
        _filter_validated_runs(records).select(
            "run_ts", *PEER_GROUP_KEYS, "n_estimators", "auc", "mae"
        )
    )
    return apply_per_group(runs, PEER_GROUP_KEYS, _rank_within_peer_group)


def _rank_within_peer_group(runs: DataFrame, peers: OrderedGroups) -> DataFrame:
    ranked_runs = runs
    for metric, sort_key in (("auc", -col("auc")), ("mae", col("mae"))):
        value_counts = (
            runs.groupBy(*PEER_GROUP_KEYS, metric)
            .count()
            .withColumn("badness", sort_key)
        )
        rank = (col("as_good") - col("count") + 1).cast("int").alias(f"{metric}_rank")
        cumulative_counts = peers.running_total(
            value_counts, ["badness"], col("count"), "as_good"
        )
        join_keys = [*PEER_GROUP_KEYS, metric]
        ranked_runs = join_lookup(
            ranked_runs,
            cumulative_counts.select(*join_keys, rank),
            join_keys,
            null_safe=True,
        )
    best_auc = runs.groupBy(*PEER_GROUP_KEYS).agg(F.max("auc").alias("best_auc"))
    return (
        join_lookup(ranked_runs, best_auc, PEER_GROUP_KEYS, null_safe=True)
        .withColumn("auc_behind", col("best_auc") - col("auc"))
        .drop("best_auc")
    )


def compute_hyperparameter_gains(records: DataFrame) -> DataFrame:
    """Return the best metrics per tree and leaf count, with deltas from the next smaller value."""
    best_metrics = (
        _filter_validated_runs(records)
        .filter(col("n_estimators").isNotNull())
        .groupBy(
            *PEER_GROUP_KEYS,
            col("n_estimators").alias("trees"),
            coalesce("num_leaves_a", lit(TreeSettings.leaves)).alias("leaves"),
        )
        .agg(
            count("*").alias("runs"),
            F.max("auc").alias("best_auc"),
            F.min("mae").alias("best_mae"),
        )
    )
    # Each window partition has one row per hyperparameter value, regardless of the number of runs.
    for varied_param, fixed_param in (("trees", "leaves"), ("leaves", "trees")):
        window = Window.partitionBy(*PEER_GROUP_KEYS, fixed_param).orderBy(varied_param)
        for metric in ("auc", "mae"):
            value = col(f"best_{metric}")
            best_metrics = best_metrics.withColumn(
                f"{metric}_step_{varied_param}", value - lag(value).over(window)
            )
    return best_metrics


def rank_feature_importance(records: DataFrame) -> DataFrame:
    """Rank each recorded model's features by descending gain, using a per-row array sort."""
    gains_by_model = unpivot_columns(
        {m: col(key) for m, key in GAIN_KEYS.items()}, "model_name", "gains"
    )
    non_null_gains = F.filter(
        map_entries("gains"), lambda entry: entry["value"].isNotNull()
    )
    total_gain = aggregate(
        non_null_gains, lit(0.0), lambda acc, entry: acc + entry["value"]
    )
    sorted_gains = sort_array(
        transform(
            non_null_gains, lambda entry: struct(-entry["value"], entry.alias("entry"))
        )
    )
    model_keys = ["run_ts", "model_name"]
    return (
        records.select("run_ts", gains_by_model)
        .select(
            *model_keys,
            total_gain.alias("total"),
            posexplode(sorted_gains).alias("place", "ranked"),
        )
        .select(
            *model_keys,
            col("ranked.entry.key").alias("feature"),
            col("ranked.entry.value").alias("gain"),
            try_divide("ranked.entry.value", "total").alias("gain_share"),
            (col("place") + 1).alias("gain_rank"),
        )
    )


def compute_training_throughput(records: DataFrame) -> DataFrame:
    """Compute seconds per tree and throughput (rows x trees per second) by model and leaf count.

    Only fits with a positive row count, tree count and duration are included.
    """
    fit_stats = {
        model: struct(
            coalesce(f"num_leaves_{model[-1]}", lit(TreeSettings.leaves)).alias(
                "leaves"
            ),
            *(col(f"{key}_{model[-1]}").alias(key) for key in _FIT_STAT_FIELDS),
        )
        for model in MODEL_NAMES
    }
    total_seconds = F.sum("fit_seconds")
    row_trees = col("train_rows").cast("double") * col("trees")
    return (
        flatten(records)
        .select(unpivot_columns(fit_stats, "model_name", "fit"))
        .select("model_name", "fit.*")
        .dropna()
        .filter(least(*_FIT_STAT_FIELDS) > 0)
        .groupBy("model_name", "leaves")
        .agg(
            count("*").alias("fits"),
            (total_seconds / F.sum("trees")).alias("seconds_per_tree"),
            (F.sum(row_trees) / total_seconds).alias("row_trees_per_second"),
        )
    )


def find_zero_gain_features(records: DataFrame) -> DataFrame:
    """Count, per dataset and feature, the runs in which it had zero gain in both models.

    Single-tree runs are excluded: they are smoke tests and do not reflect feature importance.
    """
    gains_a, gains_b = map(col, GAIN_KEYS.values())
    feature = explode(array_union(map_keys(gains_a), map_keys(gains_b)))

    def has_zero_gain(gains: Column) -> Column:
        return coalesce(gains[col("feature")], lit(0.0)) == 0

    is_unused = has_zero_gain(gains_a) & has_zero_gain(gains_b)
    return (
        records.filter(col("n_estimators") > 1)
        .withColumn("feature", feature)
        .groupBy("dataset_label", "feature")
        .agg(
            count("*").alias("runs"),
            count_if(is_unused).alias("idle_runs"),
            bool_and(is_unused).alias("can_drop"),
        )
    )

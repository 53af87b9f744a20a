"""Queries that fit the models on the full roster, using few boosting rounds to run quickly.

Production runs use the same jobs with the round counts defined in ``settings``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from straphanger.models import reports
from straphanger.models.boosted import BoostedModel, TwoStageModel
from straphanger.models.examples import prepare_datasets
from straphanger.models.fitting import FitResult, fit, fit_models
from straphanger.operators import metrics
from straphanger.operators.splits import (
    NoHoldout,
    RandomSplit,
    Split,
    TemporalSplit,
    in_model_b,
    build_training_rows,
)
from straphanger.plans import (
    golden_samples,
    handover,
    intake,
    release,
    serving,
    training,
)
from straphanger.plans.experiments import Study, tree_sizes
from straphanger.session import new_scratch_path, create_small_df
from straphanger.settings import (
    DEPLOYMENT_SETTINGS,
    MODEL_A,
    MODEL_B,
    VALIDATION_SETTINGS,
    TrainingSettings,
)
from straphanger.sources.tables import read_table, table_path

QUICK_ROUNDS = 20
QUICK_VALIDATION_SETTINGS = VALIDATION_SETTINGS.for_both(rounds=QUICK_ROUNDS)
QUICK_DEPLOYMENT_SETTINGS = DEPLOYMENT_SETTINGS.for_both(rounds=QUICK_ROUNDS)

# Without early stopping, validation labels have no influence on a model.
_NO_EARLY_STOPPING_SETTINGS = QUICK_VALIDATION_SETTINGS.for_both(patience=None)


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_rows(read_table(spark, data_dir, "roster"))


def _load_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TemporalSplit().held_out(_load_training_rows(spark, data_dir))


def _fit_on_temporal_split(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = _NO_EARLY_STOPPING_SETTINGS,
) -> dict[str, FitResult]:
    return fit_models(
        prepare_datasets(TemporalSplit().assign(_load_training_rows(spark, data_dir))),
        settings,
    )


def _save_models(
    spark: SparkSession, fits: dict[str, FitResult]
) -> tuple[TwoStageModel, str]:
    models = TwoStageModel(fits[MODEL_A].model, fits[MODEL_B].model)
    model_dir = new_scratch_path(spark, "models")
    models.save(spark, model_dir)
    return models, model_dir


def _fit_single_model(spark: SparkSession, data_dir: str, name: str) -> BoostedModel:
    datasets = prepare_datasets(
        TemporalSplit().assign(_load_training_rows(spark, data_dir)), models=[name]
    )
    model = fit(datasets[name], _NO_EARLY_STOPPING_SETTINGS.trees(name)).model
    model.save(spark, new_scratch_path(spark, "model"))
    return model


def _run_training(
    spark: SparkSession, roster_path: str, split: Split, settings: TrainingSettings
) -> str:
    run_dir = training.new_run_path(new_scratch_path(spark, "runs"))
    training.train(spark, roster_path, run_dir, split, settings)
    return run_dir


def _run_validation(spark: SparkSession, roster_path: str, split: Split) -> DataFrame:
    record = training.read_run_record(
        spark, _run_training(spark, roster_path, split, QUICK_VALIDATION_SETTINGS)
    )
    schema = """
        split_type string, train_rows_a bigint, valid_rows_a bigint, train_rows_b bigint,
        valid_rows_b bigint, trees_a int, trees_b int, auc double, accuracy double, mae double,
        rmse double
    """
    return create_small_df(spark, [training.flatten_run_record(record)], schema)


def _create_study(
    spark: SparkSession,
    data_dir: str,
    settings: TrainingSettings = _NO_EARLY_STOPPING_SETTINGS,
) -> Study:
    return Study(
        spark,
        table_path(data_dir, "roster"),
        new_scratch_path(spark, "study"),
        settings,
    )


def train_deployment_models(spark: SparkSession, data_dir: str) -> str:
    """Fit the deployment models on the full roster and return the run directory."""
    return _run_training(
        spark, table_path(data_dir, "roster"), NoHoldout(), QUICK_DEPLOYMENT_SETTINGS
    )


def _train_deployment_with_codes(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    run_dir = train_deployment_models(spark, data_dir)
    codes_dir = new_scratch_path(spark, "codes")
    handover.export_codes(spark, run_dir, codes_dir)
    return run_dir, codes_dir


def train_validate_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and record a run on a temporal split, validating on the last month."""
    return _run_validation(spark, table_path(data_dir, "roster"), TemporalSplit())


def train_validate_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and record a run on a stratified random 80/20 split."""
    return _run_validation(spark, table_path(data_dir, "roster"), RandomSplit())


def train_validate_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run temporal validation on a roster built from raw card records, not the supplied one."""
    output = new_scratch_path(spark, "roster")
    intake.build_roster(spark, data_dir, output)
    return _run_validation(spark, f"{output}/roster", TemporalSplit())


def release_from_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full release pipeline from raw card records and summarize its output."""
    output = new_scratch_path(spark, "release")
    settings = release.ReleaseSettings(
        validation=QUICK_VALIDATION_SETTINGS, deployment=QUICK_DEPLOYMENT_SETTINGS
    )
    release.release_from_card_records(spark, data_dir, output, settings)
    return release.summary(spark, output, settings)


def train_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models on all data, save them for serving and summarize the run record."""
    record = training.read_run_record(spark, train_deployment_models(spark, data_dir))
    stat_names = ("train_rows", "label_mean", "train_loss")
    model_rows = [
        {**record, **record[name], "model_name": name}
        | {stat: record.get(f"{stat}_{name[-1]}") for stat in stat_names}
        for name in (MODEL_A, MODEL_B)
    ]
    schema = """
        model_name string, run_label string, split_type string, train_rows bigint,
        label_mean double, trees int, train_loss double
    """
    return create_small_df(spark, model_rows, schema)


def fit_standing_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and predict the standing probability of each validation ride."""
    scored = _fit_single_model(spark, data_dir, MODEL_A).predict(
        _load_validation_rows(spark, data_dir)
    )
    return scored.select(
        "row_id",
        "y",
        "proba",
        metrics.is_predicted_standing().cast("int").alias("predicted"),
    )


def fit_duration_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regressor and predict the standing duration of each standing validation ride."""
    standing_rides = _load_validation_rows(spark, data_dir).filter(in_model_b())
    scored = _fit_single_model(spark, data_dir, MODEL_B).predict(standing_rides)
    return scored.select("row_id", "standing_seconds", "predicted_seconds")


def score_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation rides with both saved models and assign risk levels."""
    _, model_dir = _save_models(spark, _fit_on_temporal_split(spark, data_dir))
    rides = _load_validation_rows(spark, data_dir)
    return serving.score_rides(
        rides, model_dir, new_scratch_path(spark, "scores"), keep=["row_id", "y"]
    )


def loss_history(
    spark: SparkSession, data_dir: str, rounds: int = 30, step: int = 5
) -> DataFrame:
    """Return the training and validation loss curves of both models."""
    fits = _fit_on_temporal_split(
        spark, data_dir, _NO_EARLY_STOPPING_SETTINGS.for_both(rounds=rounds)
    )
    return reports.loss_table(spark, fits, step)


def early_stopping(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Report each model's early stopping point and save the model at its best round."""
    fits = _fit_on_temporal_split(
        spark, data_dir, VALIDATION_SETTINGS.for_both(rounds=limit)
    )
    _save_models(spark, fits)
    return reports.stop_table(spark, fits)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of both fitted models by total gain, with their split counts."""
    fits = _fit_on_temporal_split(spark, data_dir)
    return reports.importance_table(spark, fits, _save_models(spark, fits)[1])


def reload_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of the in-memory and reloaded models on each validation ride."""
    models, model_dir = _save_models(spark, _fit_on_temporal_split(spark, data_dir))
    prediction_cols = [
        "proba_fitted",
        "proba_loaded",
        "seconds_fitted",
        "seconds_loaded",
    ]
    rides = reports.with_reload_parity(
        _load_validation_rows(spark, data_dir), models, model_dir
    )
    return rides.select("row_id", "y", *prediction_cols, "is_equal")


def build_golden_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample common, rare and boundary rides with encoded inputs and deployment model outputs."""
    artifact_dirs = _train_deployment_with_codes(spark, data_dir)
    roster_path = table_path(data_dir, "roster")
    return golden_samples.build_samples(
        spark, roster_path, *artifact_dirs, new_scratch_path(spark, "golden")
    )


def verify_golden_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the stored golden samples with the saved models. Any mismatch is an error."""
    artifact_dirs = _train_deployment_with_codes(spark, data_dir)
    samples_dir = new_scratch_path(spark, "golden")
    golden_samples.build_samples(
        spark, table_path(data_dir, "roster"), *artifact_dirs, samples_dir
    )
    return golden_samples.verify_samples(spark, *artifact_dirs, samples_dir)


def score_from_exported_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all complete rides as the backend does, alongside the models' direct predictions."""
    artifact_dirs = _train_deployment_with_codes(spark, data_dir)
    rides = read_table(spark, data_dir, "roster")
    return handover.score_from_export(
        rides, *artifact_dirs, new_scratch_path(spark, "scores")
    )


def tune_and_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three tree sizes and refit each model on the full year with its best size."""
    settings = replace(_NO_EARLY_STOPPING_SETTINGS, report_every=5)
    candidates = tree_sizes(settings, [31, 63, 127])
    return _create_study(spark, data_dir, settings).tune_and_deploy(
        candidates, QUICK_ROUNDS
    )


def tree_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics by tree count to find the point of diminishing returns."""
    return _create_study(spark, data_dir).tree_counts([5, 10, 20, 40])


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vary tree size, leaf size, feature sampling and learning rate one at a time."""
    return _create_study(
        spark, data_dir, _NO_EARLY_STOPPING_SETTINGS.for_both(rounds=10)
    ).parameters()


def leaf_penalty_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether an L2 penalty of 1.0 on leaf values improves the standing classifier."""
    return _create_study(spark, data_dir).leaf_penalties()


def trim_features_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics with all ten candidate features and without those neither model uses."""
    return _create_study(spark, data_dir).trimmed_features()


def split_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a random split inflates validation metrics relative to a temporal split."""
    return _create_study(spark, data_dir).split_strategies()


def training_volume_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained on one month, on every second day and on all training data."""
    return _create_study(spark, data_dir).training_volumes()

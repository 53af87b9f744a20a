"""Training job: fit both models on a merged roster and write the artifacts to a run directory.

The directory contains ``model_a``, ``model_b``, the run record and the training log. The record and
log use the run archive's format, so new runs can be ranked alongside historical ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from straphanger.models.boosted import FeatureImportance
from straphanger.models.examples import ModelDataset, prepare_datasets
from straphanger.models.fitting import FitResult, fit
from straphanger.operators.roster_quality import profile_nulls
from straphanger.operators.run_records import GAIN_KEYS
from straphanger.operators.run_texts import format_loss_line
from straphanger.operators.splits import (
    TRAIN,
    NoHoldout,
    Split,
    TemporalSplit,
    build_training_rows,
)
from straphanger.session import action_pool, run_concurrently
from straphanger.settings import CANDIDATE_FEATURES, MODEL_A, TrainingSettings
from straphanger.sources.run_folders import RUN_RECORD_FILE, TRAINING_LOG_FILE
from straphanger.sources.storage import Storage
from straphanger.sources.tables import read_merged_roster

log = logging.getLogger(__name__)

LABEL_SOURCE_COLUMNS = ("alight_stop_id", "is_standing", "standing_seconds")

Record = dict[str, Any]


class _ModelResult(NamedTuple):
    fit: FitResult
    importance: Mapping[str, FeatureImportance]


def new_run_path(runs_root: str) -> str:
    """Return a run directory path named after the current time, as yy.MM.dd.HH-mm-ss."""
    return f"{runs_root}/{datetime.now():%y.%m.%d.%H-%M-%S}"


def train(
    spark: SparkSession,
    merged_path: str,
    run_dir: str,
    split: Split,
    settings: TrainingSettings,
) -> Record:
    """Train both models and return the run record. ``run_dir`` is published atomically."""
    merged = read_merged_roster(
        spark, merged_path, needed=[*settings.features, *LABEL_SOURCE_COLUMNS]
    )
    if Storage(spark).exists(run_dir):
        raise FileExistsError(f"refusing to replace {run_dir}")
    with action_pool(spark, 1) as submit:
        profile_future = submit(_format_profile_lines, merged)
        datasets = prepare_datasets(
            split.assign(build_training_rows(merged)), settings.features
        )
        fit_fns = {
            name: partial(fit, dataset, settings.trees(name))
            for name, dataset in datasets.items()
        }
        return write_run(
            spark, run_dir, split, settings, fit_fns, profile_future.result
        )


def write_run(
    spark: SparkSession,
    run_dir: str,
    split: Split,
    settings: TrainingSettings,
    fit_fns: Mapping[str, Callable[[], FitResult]],
    get_log_header: Callable[[], list[str]] = list,
) -> Record:
    """Save and evaluate each model as its ``fit_fns`` callable returns, then record the run."""
    storage = Storage(spark)
    with storage.publishing(run_dir) as staging_path:
        jobs = [
            partial(_save_and_evaluate, get_fit, staging_path)
            for get_fit in fit_fns.values()
        ]
        results = dict(zip(fit_fns, run_concurrently(spark, jobs)))

        lines = [*get_log_header(), _format_class_counts(results[MODEL_A].fit.examples)]
        for result in results.values():
            lines += _format_model_lines(result, settings.report_every)
        record = _build_run_record(run_dir, split, settings, results)
        storage.write_text(
            f"{staging_path}/{TRAINING_LOG_FILE}", "\n".join(lines) + "\n"
        )
        storage.write_json(f"{staging_path}/{RUN_RECORD_FILE}", record)
    log.info("run written to %s\n%s", run_dir, "\n".join(lines))
    for name in record["untrained_models"]:
        log.warning(
            "%s of %s had no train rides and always gives one answer", name, run_dir
        )
    return record


def read_run_record(spark: SparkSession, run_dir: str) -> Record:
    storage = Storage(spark)
    storage.require(f"{run_dir}/{RUN_RECORD_FILE}", "the run record")
    return storage.read_json(f"{run_dir}/{RUN_RECORD_FILE}")


def _build_run_record(
    run_dir: str,
    split: Split,
    settings: TrainingSettings,
    results: Mapping[str, _ModelResult],
) -> Record:
    """Build the record of a run's parameters, row counts, metrics and feature importances."""
    record = {
        "run_ts": run_dir.rstrip("/").rpartition("/")[2],
        "run_label": settings.run_label,
        "dataset_label": settings.dataset_label,
        "sample_every_n_days": settings.day_step,
        "split_type": split.name,
        "temporal_cutoff": (
            str(split.cutoff) if isinstance(split, TemporalSplit) else None
        ),
        "features": list(settings.features),
        "features_trimmed": len(settings.features) < len(CANDIDATE_FEATURES),
        "num_threads": results[
            MODEL_A
        ].fit.examples.spark.sparkContext.defaultParallelism,
        "n_estimators": settings.model_a.rounds,
        "feature_fraction": settings.model_a.feature_share,
        "bagging_fraction": settings.model_a.row_share,
        "untrained_models": [],
        "losses_every": settings.report_every,
    }
    for name, result in results.items():
        suffix = name[-1]
        tree_params = settings.trees(name)
        dataset = result.fit.examples
        curves, step, importances = (
            result.fit.loss_curves,
            settings.report_every,
            result.importance,
        )
        if isinstance(split, NoHoldout):
            metrics = {"trees": result.fit.model.rounds}
        else:
            metrics = {**result.fit.quality, "actual_trees": result.fit.model.rounds}
            record[f"valid_rows_{suffix}"] = dataset.valid.rides
            record[f"valid_label_mean_{suffix}"] = dataset.valid.label_mean
        record |= {
            f"learning_rate_{suffix}": tree_params.learning_rate,
            f"num_leaves_{suffix}": tree_params.leaves,
            f"min_child_samples_{suffix}": tree_params.min_leaf_rows,
            f"reg_lambda_{suffix}": 0.0,
            f"train_rows_{suffix}": dataset.train.rides,
            f"label_mean_{suffix}": dataset.train.label_mean,
            name: {**metrics, "fit_seconds": result.fit.seconds},
            f"losses_{suffix}": {
                subset: curve[step - 1 :: step] for subset, curve in curves.items()
            },
            GAIN_KEYS[name]: {
                feature: gain for feature, (_, gain) in importances.items()
            },
            f"feature_importance_{suffix}_split": {
                feature: n for feature, (n, _) in importances.items()
            },
        }
        if TRAIN in curves:
            record[f"train_loss_{suffix}"] = curves[TRAIN][
                result.fit.stop.best_round - 1
            ]
        else:
            record["untrained_models"].append(name)
    return record


def flatten_run_record(record: Record) -> Record:
    """Return the record with both models' metrics and tree counts copied to the top level."""
    tree_counts = {
        f"trees_{suffix}": record[f"model_{suffix}"].get("actual_trees")
        for suffix in "ab"
    }
    return {**record, **record["model_a"], **record["model_b"], **tree_counts}


def _save_and_evaluate(get_fit: Callable[[], FitResult], folder: str) -> _ModelResult:
    fit_result = get_fit()
    spark = fit_result.examples.spark
    eval_jobs = [
        partial(getattr, fit_result, name) for name in ("quality", "loss_curves")
    ]
    run_concurrently(spark, [partial(fit_result.model.save, spark, folder), *eval_jobs])
    return _ModelResult(fit_result, fit_result.importance(folder))


def _format_profile_lines(merged: DataFrame) -> list[str]:
    """Format the table's shape and null counts. Collects only one row per stage and column."""
    profile = profile_nulls(merged).collect()
    shapes = {
        row.stage: f"{row.row_count} rows x {len(merged.columns)} columns"
        for row in profile
    }
    null_lines = [
        f"  nulls in {r.column_name}: {r.null_count}"
        for r in profile
        if r.stage == "loaded"
    ]
    return [
        f"loaded: {shapes['loaded']}",
        *null_lines,
        f"with an alighting stop: {shapes['cleaned']}",
    ]


def _format_class_counts(dataset: ModelDataset) -> str:
    subsets = (dataset.train, dataset.valid)
    standing_count = round(
        sum(subset.rides * (subset.label_mean or 0) for subset in subsets)
    )
    return f"seated: {sum(subset.rides for subset in subsets) - standing_count}, standing: {standing_count}"


def _format_model_lines(result: _ModelResult, report_every: int) -> list[str]:
    dataset = result.fit.examples
    stop = result.fit.stop
    name = dataset.model_name
    curves = result.fit.loss_curves
    lines = [
        "",
        f"{name}: {dataset.train.rides} train rows, {dataset.valid.rides} valid rows",
    ]
    if curves:
        report_rounds = range(report_every, stop.last_round, report_every)
        for round_no in sorted({*report_rounds, stop.best_round, stop.last_round}):
            lines.append(
                format_loss_line(
                    name, round_no, {k: v[round_no - 1] for k, v in curves.items()}
                )
            )
    elapsed = "" if result.fit.seconds is None else f", {result.fit.seconds:.1f} s"
    lines.append(f"kept {stop.best_round} of {stop.last_round} rounds{elapsed}")
    lines += [
        f"{key}: {value}"
        for key, value in result.fit.quality.items()
        if value is not None
    ]
    lines += [
        f"  {f}: {n} splits, gain {gain:.6g}"
        for f, (n, gain) in result.importance.items()
    ]
    return lines

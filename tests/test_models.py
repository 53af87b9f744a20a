import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, var_pop

from straphanger.models import encoding
from straphanger.models.boosted import (
    DurationRegressor,
    StandingClassifier,
    TwoStageModel,
)
from straphanger.models.examples import AggregatedSplit, ModelDataset, prepare_datasets
from straphanger.models.fitting import (
    apply_early_stopping,
    fit,
    fit_models,
    next_round_budget,
)
from straphanger.operators.categories import fit_codes
from straphanger.operators.splits import (
    TemporalSplit,
    in_model_b,
    is_train,
    build_training_rows,
)
from straphanger.settings import MODEL_A, MODEL_B, VALIDATION_SETTINGS, TreeSettings
from straphanger.sources.tables import read_table
from tests.builders import make_df, make_ride
from tests.support import assert_same_rows, pairwise_auc, records

MODEL_SETTINGS = VALIDATION_SETTINGS.for_both(rounds=4, leaves=7, patience=None)
DECEMBER_TIMESTAMP = datetime(2024, 12, 5, 8)


def split(roster_df):
    return TemporalSplit().assign(build_training_rows(roster_df))


@pytest.fixture(scope="module")
def rows(spark, learnable_tables):
    return split(read_table(spark, learnable_tables, "roster"))


@pytest.fixture(scope="module")
def examples(rows):
    return prepare_datasets(rows)


@pytest.fixture(scope="module")
def models(examples):
    return TwoStageModel(
        *(
            fit_result.model
            for fit_result in fit_models(examples, MODEL_SETTINGS).values()
        )
    )


@pytest.fixture(scope="module")
def saved(spark, models, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    models.save(spark, model_dir)
    return model_dir


def log_loss(scored_pdf):
    return -np.log(
        np.where(scored_pdf.y == 1, scored_pdf.proba, 1 - scored_pdf.proba)
    ).mean()


def errors(scored_pdf):
    return (scored_pdf.predicted_seconds - scored_pdf.seconds_label).dropna()


def test_aggregated_losses_match_row_level_losses(rows, examples, models):
    for rounds in (2, 4):
        truncated = TwoStageModel(*(model.first_rounds(rounds) for model in models))
        for split_name, scored_pdf in (
            truncated.predict(rows).toPandas().groupby("split_name")
        ):
            loss_a = models.standing.losses(getattr(examples[MODEL_A], split_name))[
                rounds - 1
            ]
            loss_b = models.duration.losses(getattr(examples[MODEL_B], split_name))[
                rounds - 1
            ]
            assert loss_a == pytest.approx(log_loss(scored_pdf))
            assert loss_b == pytest.approx((errors(scored_pdf) ** 2).mean())


def test_quality_metrics_match_holdout_predictions_and_meet_thresholds(
    rows, examples, models
):
    scored_pdf = models.predict(rows.where(~is_train())).toPandas()
    auc = pairwise_auc(scored_pdf.y, scored_pdf.proba)
    accuracy = ((scored_pdf.proba >= 0.5) == scored_pdf.y).mean()
    mae = errors(scored_pdf).abs().mean()
    rmse = (errors(scored_pdf) ** 2).mean() ** 0.5
    metrics = models.standing.quality(examples[MODEL_A]) | models.duration.quality(
        examples[MODEL_B]
    )
    assert metrics == pytest.approx(
        {"auc": auc, "accuracy": accuracy, "mae": mae, "rmse": rmse}
    )
    assert auc > 0.88 and mae < 15


def test_training_on_aggregated_rows_matches_row_level_training(spark, rows):
    aggregated = prepare_datasets(rows, ["alight_stop_id", "board_stop_id"], [MODEL_B])[
        MODEL_B
    ]
    standing_df = rows.where(is_train() & in_model_b())
    row_level_df = aggregated.encoder.encode(standing_df).select(
        aggregated.encoder.vector(col(encoding.ENCODED)),
        col("seconds_label").alias("label"),
        lit(1).alias("weight"),
    )
    assert (
        aggregated.train.table.count() * 10
        < aggregated.train.rides
        == row_level_df.count()
    )
    train_split = AggregatedSplit(row_level_df, aggregated.train.rides)
    unaggregated = ModelDataset(
        MODEL_B, aggregated.encoder, train_split, aggregated.valid, row_level_df
    )
    aggregated_model, row_level_model = (
        DurationRegressor.grow(dataset, MODEL_SETTINGS.model_b)
        for dataset in (aggregated, unaggregated)
    )
    assert_same_rows(
        records(aggregated_model.predict(standing_df)),
        records(row_level_model.predict(standing_df)),
    )


def test_scanning_aggregated_data_does_not_rebuild_feature_vectors(examples):
    for dataset in examples.values():
        for df in (dataset.fit_on, dataset.train.table, dataset.valid.table):
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            assert encoding.VECTOR in plan and encoding.ENCODED not in plan


def test_categories_are_unordered(rows):
    dataset = prepare_datasets(rows, ["board_stop_id"], [MODEL_A])[MODEL_A]
    stump = StandingClassifier.grow(dataset, TreeSettings(rounds=1, leaves=2))
    positive_stops_df = (
        stump.predict(rows).where("proba > 0.5").select("board_stop_id").distinct()
    )
    assert {stop for (stop,) in positive_stops_df.collect()} == {"S1", "S3", "S5", "S7"}


def test_model_category_codes_match_fit_codes(rows, models):
    assert_same_rows(
        records(models.code_table()), records(fit_codes(rows.where(is_train())))
    )


def test_rejects_features_above_cardinality_limit(rows, monkeypatch):
    monkeypatch.setattr(encoding, "MOST_CATEGORIES", 7)
    with pytest.raises(
        encoding.TooManyCategoriesError, match="board_stop_id has 8 values"
    ):
        prepare_datasets(rows)


def test_trees_split_on_singleton_category_and_one_second_headway_difference(spark):
    rides = [
        make_ride(n, headway_sec=600.0 + n % 2, is_standing="NY"[n % 2])
        for n in range(40)
    ]
    rides.append(make_ride(99, route_id="rare", headway_sec=600.0, is_standing="Y"))
    split_df = split(make_df(spark, "roster", rides))
    dataset = prepare_datasets(split_df, ["route_id", "headway_sec"], [MODEL_A])[
        MODEL_A
    ]
    model = StandingClassifier.grow(
        dataset, TreeSettings(rounds=1, leaves=4, min_leaf_rows=1)
    )
    assert all(
        (row["proba"] > 0.5) == row["y"] for row in records(model.predict(split_df))
    )


@pytest.mark.parametrize(
    "feature, unknown", [("route_id", "never seen"), ("weather", None)]
)
def test_unseen_category_scores_near_base_rate_not_most_frequent_category(
    spark, feature, unknown
):
    rng = random.Random(7)
    rates = {"common": 0.95, "a": 0.05, "b": 0.1, "c": 0.45, "d": 0.55}
    values = [*rates, "common"] * 500
    train_rides = [
        make_ride(
            n,
            hour=n % 24,
            headway_sec=float(n),
            is_standing="NY"[rng.random() < rates[value]],
        )
        | {feature: value}
        for n, value in enumerate(rng.sample(values, len(values)))
    ]
    holdout_rides = [
        make_ride(-n, DECEMBER_TIMESTAMP) | {feature: value}
        for n, value in enumerate([unknown, *rates], 1)
    ]
    split_df = split(make_df(spark, "roster", train_rides + holdout_rides))
    dataset = prepare_datasets(split_df, [feature, "headway_sec"], [MODEL_A])[MODEL_A]
    model = StandingClassifier.grow(
        dataset, TreeSettings(rounds=3, leaves=4, min_leaf_rows=200)
    )
    proba = dict(
        model.predict(split_df.where(~is_train())).select(feature, "proba").collect()
    )
    assert proba["common"] > 0.85
    assert proba[unknown] == pytest.approx(dataset.train.label_mean, abs=0.15)


def test_saved_models_match_fitted_models_on_edge_case_rows(
    spark, odd_tables, models, saved
):
    edge_case_df = read_table(spark, odd_tables, "roster")
    null_features_df = edge_case_df.limit(1).withColumns(
        {name: lit(None) for name in models.features}
    )
    predictions = records(models.predict(edge_case_df.union(null_features_df)))
    assert predictions == records(
        TwoStageModel.load(spark, saved).predict(edge_case_df.union(null_features_df))
    )
    assert len(predictions) == edge_case_df.count() + 1
    assert all(
        0 < row["proba"] < 1 and row["predicted_seconds"] is not None
        for row in predictions
    )


def test_predict_rejects_missing_feature_column(rows, models):
    with pytest.raises(ValueError, match="needs the features weather"):
        models.predict(rows.drop("weather"))


@pytest.mark.parametrize("share", ["row_share", "feature_share"])
def test_subsampling_is_deterministic_per_seed(examples, share):
    def compute_losses(seed):
        settings = TreeSettings(rounds=2, leaves=4, seed=seed, **{share: 0.4})
        return StandingClassifier.grow(examples[MODEL_A], settings).losses(
            examples[MODEL_A].valid
        )

    assert compute_losses(1) == compute_losses(1) != compute_losses(2)


def test_load_error_names_missing_or_incomplete_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="the saved model_a is missing"):
        StandingClassifier.load(spark, str(tmp_path))
    (tmp_path / MODEL_A).mkdir()
    with pytest.raises(
        FileNotFoundError, match="a part of the saved model_a is missing"
    ):
        StandingClassifier.load(spark, str(tmp_path))


def test_gains_sum_to_squared_error_reduction(rows, examples, models, saved):
    train = examples[MODEL_B].train
    importance = models.duration.importance(saved, train, models.duration.losses(train))
    variance = rows.where(is_train()).agg(var_pop("seconds_label")).first()[0]
    error_reduction = (variance - models.duration.losses(train)[-1]) * train.rides
    assert sum(gain for _, gain in importance.values()) == pytest.approx(
        error_reduction
    )
    assert sum(
        n for n, _ in importance.values()
    ) == models.duration.trees.toDebugString.count("If (")
    assert next(iter(importance)) == "alight_stop_id" and importance["weather"] == (
        0,
        0.0,
    )


def test_gains_sum_to_log_loss_reduction(rows, examples, models, saved):
    train = examples[MODEL_A].train
    train_df = rows.where(is_train())
    importance = models.standing.importance(saved, train, models.standing.losses(train))
    baseline = StandingClassifier.grow(
        examples[MODEL_A], TreeSettings(rounds=1, min_leaf_rows=9999)
    )
    baseline_loss, model_loss = (
        log_loss(model.predict(train_df).toPandas()) for model in (baseline, models[0])
    )
    assert sum(gain for _, gain in importance.values()) / train.rides == pytest.approx(
        baseline_loss - model_loss
    )


@pytest.mark.parametrize(
    "losses, expected",
    [
        ([5, 4, 3, 2], (4, 4, False)),
        ([5, 3, 3, 3, 1], (2, 4, True)),
        ([5, 6, 4, 6], (3, 4, False)),
        ([1, 2, 3], (1, 3, True)),
    ],
)
def test_early_stopping_respects_patience(losses, expected):
    assert apply_early_stopping(losses, patience=2) == expected


def test_next_round_budget_extrapolates_trial_loss_curve():
    def estimate_budget(loss_fn):
        return next_round_budget([loss_fn(n) for n in range(1, 61)], 1000, 30)

    assert (next_round_budget([], 1000, 30), next_round_budget([], 50, 30)) == (60, 50)
    assert (
        estimate_budget(lambda n: 1 - n / 1000)
        == estimate_budget(lambda n: n**-0.1)
        == 1000
    )
    assert estimate_budget(lambda n: 1 + abs(n - 50) / 1000) == 2 * 60 + 30
    assert 2 * 60 + 30 < estimate_budget(lambda n: 1 + 0.9**n) < 300


def test_early_stopping_saves_best_round_and_skips_remaining_rounds(spark, tmp_path):
    train_rides = [
        make_ride(n, hour=n % 2, is_standing="YN"[n % 2]) for n in range(100)
    ]
    flipped_label_rides = [
        make_ride(100 + n, DECEMBER_TIMESTAMP, hour=n, is_standing="NY"[n])
        for n in range(2)
    ]
    datasets = prepare_datasets(
        split(make_df(spark, "roster", train_rides + flipped_label_rides)),
        ["hour"],
        [MODEL_A],
    )
    fit_result = fit(datasets[MODEL_A], TreeSettings(rounds=1024, leaves=2, patience=2))
    assert fit_result.stop == (1, 3, True) and len(fit_result.valid_losses) == 3
    assert fit_result.grown.rounds == 4

    fit_result.model.save(spark, str(tmp_path))
    loaded = StandingClassifier.load(spark, str(tmp_path))
    assert loaded.losses(datasets[MODEL_A].valid) == pytest.approx(
        fit_result.valid_losses[:1]
    )


@pytest.mark.parametrize("train_rides", [0, 1, 60], ids=["none", "one", "all alike"])
def test_degenerate_training_data_yields_constant_model(spark, train_rides):
    rides = [make_ride(n) for n in range(train_rides)] + [
        make_ride(-1, DECEMBER_TIMESTAMP, route_id="NEW")
    ]
    split_df = split(make_df(spark, "roster", rides))
    datasets = prepare_datasets(split_df)
    models = TwoStageModel(
        *(fit(dataset, TreeSettings(rounds=2)).model for dataset in datasets.values())
    )
    predictions = {
        (row["proba"], row["predicted_seconds"])
        for row in records(models.predict(split_df))
    }
    ((proba, seconds),) = predictions
    assert proba < 0.5 and seconds == 0
    assert models.standing.quality(datasets[MODEL_A])["auc"] is None
    assert models.duration.quality(datasets[MODEL_B]) == {"mae": None, "rmse": None}


@pytest.mark.parametrize(
    "wrong", [{"rounds": 0}, {"learning_rate": 0}, {"feature_share": 1.5}]
)
def test_rejects_invalid_tree_settings(wrong):
    with pytest.raises(ValueError):
        TreeSettings(**wrong)

"""Tests for the built-in model training queries, using holdout metrics and round-trip checks."""

import math

import pytest

from straphanger.queries import models, requests, taps
from straphanger.session import action_pool
from straphanger.settings import CATEGORICAL_FEATURES, FEATURES, MODEL_NAMES
from tests.builders import make_learnable_roster, write_tables
from tests.support import pairwise_auc, collect_by_key, read_pandas, records, run_sql

MODEL_QUERY_CASES = [
    (models.train_validate_temporal, "medium_tables"),
    (models.train_validate_card_records, "medium_tables"),
    (models.train_validate_random, "odd_tables"),
    (models.train_deploy, "odd_tables"),
    (models.fit_standing_classifier, "learnable_tables"),
    (models.fit_standing_classifier, "relabelled_tables"),
    (models.fit_duration_regressor, "odd_tables"),
    (models.score_two_stage, "odd_tables"),
    (models.reload_parity, "odd_tables"),
    (models.loss_history, "odd_tables"),
    (models.early_stopping, "odd_tables"),
    (models.feature_importance, "learnable_tables"),
    (models.build_golden_samples, "odd_tables"),
    (models.verify_golden_samples, "odd_tables"),
    (models.score_from_exported_codes, "odd_tables"),
    (models.release_from_card_records, "odd_tables"),
    (requests.answer_scan_requests, "learnable_tables"),
]


@pytest.fixture(scope="module")
def result(spark, request):
    """Yield a result lookup for ``MODEL_QUERY_CASES``, run concurrently as each uses few cores."""
    with action_pool(spark, 4) as submit:
        futures = {
            case: submit(case[0], spark, request.getfixturevalue(case[1]))
            for case in MODEL_QUERY_CASES
        }
        yield lambda query, tables="odd_tables": futures[query, tables].result()


@pytest.fixture(scope="module")
def relabelled_tables(spark, tmp_path_factory):
    """Write the learnable roster in reverse order, with all validation rides labelled standing."""
    roster = [
        row | {"is_standing": "Y"} if row["board_datetime"].month == 12 else row
        for row in reversed(make_learnable_roster())
    ]
    return write_tables(tmp_path_factory.mktemp("relabelled"), {"roster": roster})


def load_model_rides(data_dir):
    rides_pdf = read_pandas(data_dir, "roster").dropna(subset="alight_stop_id")
    return rides_pdf.assign(
        y=rides_pdf.is_standing == "Y", future=rides_pdf.board_datetime >= "2024-12-01"
    )


def standers(rides_pdf):
    return rides_pdf[rides_pdf.y & rides_pdf.standing_seconds.notna()]


@pytest.fixture(scope="module")
def rides(odd_tables):
    return load_model_rides(odd_tables)


def test_both_models_beat_baselines_on_temporal_holdout(result, medium_tables):
    (metrics,) = records(result(models.train_validate_temporal, "medium_tables"))
    standing_pdf = standers(load_model_rides(medium_tables))
    y_train, y_valid = (
        standing_pdf.standing_seconds[mask]
        for mask in (~standing_pdf.future, standing_pdf.future)
    )
    assert (metrics["train_rows_b"], metrics["valid_rows_b"]) == (
        len(y_train),
        len(y_valid),
    )
    assert (
        metrics["auc"] > 0.85
        and metrics["mae"] < 0.85 * (y_valid - y_train.mean()).abs().mean()
    )


def test_classifier_learns_from_card_records_alone(result):
    (metrics,) = records(result(models.train_validate_card_records, "medium_tables"))
    assert metrics["valid_rows_a"] > 0 and metrics["auc"] > 0.6


def test_random_split_uses_every_ride_once(result, rides):
    (metrics,) = records(result(models.train_validate_random))
    assert metrics["train_rows_a"] == sum(
        size * 4 // 5 for size in rides.y.value_counts()
    )
    assert metrics["train_rows_a"] + metrics["valid_rows_a"] == len(rides)
    assert metrics["train_rows_b"] + metrics["valid_rows_b"] == len(standers(rides))
    assert metrics["auc"] > 0.8


def test_deployed_models_beat_mean_baseline(result, rides):
    metrics_a, metrics_b = records(result(models.train_deploy))
    rate = rides.y.mean()
    durations = standers(rides).standing_seconds
    assert (metrics_a["train_rows"], metrics_b["train_rows"]) == (
        len(rides),
        len(durations),
    )
    assert (metrics_a["label_mean"], metrics_b["label_mean"]) == pytest.approx(
        (rate, durations.mean())
    )
    assert (
        0
        < metrics_a["train_loss"]
        < -rate * math.log(rate) - (1 - rate) * math.log(1 - rate)
    )
    assert 0 < metrics_b["train_loss"] < durations.var(ddof=0)


def test_classifier_is_independent_of_validation_labels_and_row_order(result):
    original_pdf, relabelled_pdf = (
        result(models.fit_standing_classifier, tables)
        .toPandas()
        .set_index("row_id")
        .sort_index()
        for tables in ("learnable_tables", "relabelled_tables")
    )
    assert original_pdf.proba.equals(relabelled_pdf.proba)
    assert pairwise_auc(original_pdf.y, original_pdf.proba) > 0.88
    assert (original_pdf.predicted == (original_pdf.proba >= 0.5)).all()


def test_regressor_scores_every_standing_ride_in_holdout(result, rides):
    scored_pdf = result(models.fit_duration_regressor).toPandas()
    assert sorted(scored_pdf.row_id) == sorted(standers(rides[rides.future]).row_id)
    assert scored_pdf.predicted_seconds.corr(scored_pdf.standing_seconds) > 0.7


def test_two_stage_duration_is_zero_when_predicted_seated(result, rides):
    scored_pdf = result(models.score_two_stage).toPandas()
    assert sorted(scored_pdf.row_id) == sorted(rides[rides.future].row_id)
    assert (
        scored_pdf.predicted_seconds[scored_pdf.predicted_standing == "N"] == 0
    ).all()
    assert pairwise_auc(scored_pdf.y, scored_pdf.proba) > 0.8


def test_reloaded_models_match_on_every_holdout_ride(result, rides):
    parity_pdf = result(models.reload_parity).toPandas()
    assert len(parity_pdf) == rides.future.sum() and parity_pdf.is_equal.all()
    assert parity_pdf.notna().all(axis=None) and parity_pdf.proba_loaded.nunique() > 1


def test_train_loss_decreases_and_early_stopping_uses_validation_loss(result):
    history = collect_by_key(
        result(models.loss_history), "model_name", "split_name", "round_no"
    )
    assert len(history) == 24
    for name, summary in collect_by_key(
        result(models.early_stopping), "model_name"
    ).items():
        losses = summary["valid_losses"]
        assert history[name, "train", 30]["loss"] < history[name, "train", 5]["loss"]
        assert history[name, "valid", 25]["loss"] == pytest.approx(losses[24])
        assert (
            summary["kept_trees"]
            == summary["best_round"]
            == losses.index(summary["best_loss"]) + 1
        )
        assert (
            len(losses) == summary["last_round"] == min(50, summary["best_round"] + 30)
        )
        assert summary["stopped_early"] == (summary["best_round"] <= 20)


def test_feature_importance_ranks_predictive_features_first(result):
    importance_df = result(models.feature_importance, "learnable_tables")
    ranked = collect_by_key(importance_df, "model_name", "gain_rank")
    top_features = [ranked[name, 1]["feature"] for name in MODEL_NAMES]
    assert top_features == ["board_stop_id", "alight_stop_id"]
    assert len(ranked) == 16 and sum(
        r["gain_share"] for r in ranked.values()
    ) == pytest.approx(2)


def test_golden_samples_match_roster_rows_and_are_reproducible(result, rides):
    samples = collect_by_key(result(models.build_golden_samples), "sample_id")
    verified = collect_by_key(result(models.verify_golden_samples), "sample_id")
    assert len(samples) == len(verified) == 20
    for sample_id, sample in samples.items():
        inputs = list(rides.set_index("row_id").loc[sample["row_id"], list(FEATURES)])
        assert [sample[name] for name in FEATURES] == inputs
        assert sample["encoded_a"][5:] == sample["encoded_b"][5:] == inputs[5:]
        assert sample["proba"] == round(verified[sample_id]["actual_proba"], 6)


def test_exported_codes_reproduce_model_predictions(result, rides):
    scored = collect_by_key(result(models.score_from_exported_codes), "row_id")
    complete_pdf = rides.dropna(subset="headway_sec")
    assert sorted(scored) == sorted(complete_pdf.row_id)
    for suffix, train_pdf in (("a", rides), ("b", standers(rides))):
        codes = {
            f: {c: n for n, c in enumerate(sorted(set(train_pdf[f])))}
            for f in CATEGORICAL_FEATURES
        }
        for ride in complete_pdf.to_dict("records"):
            inputs = [
                codes[f].get(ride[f]) if f in codes else ride[f] for f in FEATURES
            ]
            assert scored[ride["row_id"]][f"encoded_{suffix}"] == (
                None if None in inputs else inputs
            )
    for row in scored.values():
        assert row["is_skipped"] == (row["encoded_b"] is None) == (row["proba"] is None)
        assert (row["proba"], row["predicted_seconds"]) == (
            row["raw_proba"],
            row["raw_seconds"],
        )


def test_release_from_card_records_uses_full_roster(result, odd_tables):
    roster_pdf = run_sql(taps.BUILD_ROSTER_SQL, odd_tables).to_pandas()
    eligible_pdf = roster_pdf.dropna(subset="alight_stop_id")
    report_rows = records(result(models.release_from_card_records))
    for row, model_pdf in zip(
        report_rows,
        (eligible_pdf, eligible_pdf[eligible_pdf.is_standing == "Y"]),
        strict=True,
    ):
        assert (row["merged_rows"], row["deploy_rows"]) == (
            len(roster_pdf),
            len(model_pdf),
        )
        assert row["train_rows"] == (model_pdf.board_datetime < "2024-12-01").sum()
        assert row["codes"] == model_pdf[list(CATEGORICAL_FEATURES)].nunique().sum()


def test_scan_requests_at_crowded_stops_get_higher_standing_probability(
    result, learnable_tables
):
    answers_pdf = result(requests.answer_scan_requests, "learnable_tables").toPandas()
    requests_pdf = read_pandas(learnable_tables, "scan_requests").drop_duplicates()
    scored_pdf = requests_pdf.merge(answers_pdf[answers_pdf.answer_status == "OK"])
    is_crowded = scored_pdf.board_stop_id.isin(["S1", "S3", "S5"]) & (
        scored_pdf.requested_at.dt.hour > 5
    )
    assert (
        len(answers_pdf) == len(requests_pdf)
        and pairwise_auc(is_crowded, scored_pdf.proba) > 0.95
    )

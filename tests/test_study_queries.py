"""Tests for the built-in study queries, using enough rides to assert on model quality."""

import pytest

from straphanger.queries import models
from straphanger.session import action_pool
from tests.support import collect_by_key, records

STUDY_QUERIES = [
    models.tune_and_deploy,
    models.tree_count_sweep,
    models.parameter_sweep,
    models.trim_features_refit,
    models.training_volume_comparison,
    models.split_strategy_comparison,
    models.leaf_penalty_trial,
]
MIN_AUC = 0.7


@pytest.fixture(scope="module")
def result(spark, medium_tables):
    """Yield a result getter for ``STUDY_QUERIES``, which run concurrently as each uses few cores."""
    with action_pool(spark, 3) as submit:
        futures = {
            query: submit(query, spark, medium_tables) for query in STUDY_QUERIES
        }
        yield lambda query: futures[query].result()


def test_each_model_is_deployed_with_its_best_leaf_count(result):
    runs = collect_by_key(result(models.tune_and_deploy), "model_name", "run_name")
    for model, select_best in (("model_a", max), ("model_b", min)):
        trials = [runs[model, f"leaves_{leaves}"] for leaves in (31, 63, 127)]
        best, final = (
            select_best(trials, key=lambda r: r["recorded_score"]),
            runs[model, "deploy_final"],
        )
        assert [run for run in (*trials, final) if run["is_winner"]] == [best]
        assert (
            final["leaves"] == best["leaves"]
            and final["train_rows"] > best["train_rows"]
        )
        assert (
            final["recorded_score"]
            is final["reloaded_score"]
            is final["valid_losses"]
            is None
        )
        for run in trials:
            assert run["reloaded_score"] == pytest.approx(
                run["recorded_score"], abs=1e-6
            )
            assert run["recorded_score"] > MIN_AUC and len(run["valid_losses"]) == 4
    for run in runs.values():
        assert run["train_losses"][3] < run["train_losses"][0]
        assert len(run["gains"]) == 8 and min(run["gains"]) >= 0


def test_more_trees_improve_auc(result):
    by_tree_count = collect_by_key(result(models.tree_count_sweep), "trees")
    assert list(by_tree_count) == [5, 10, 20, 40]
    assert by_tree_count[40]["auc"] > max(MIN_AUC, by_tree_count[5]["auc"])


def test_parameter_sweep_exceeds_min_auc_and_selects_one_best_trial_per_model(result):
    trials = records(result(models.parameter_sweep))
    assert len(trials) == 6 and all(trial["auc"] > MIN_AUC for trial in trials)
    assert [sum(trial[f"is_best_{suffix}"] for trial in trials) for suffix in "ab"] == [
        1,
        1,
    ]


def test_trimming_features_keeps_auc_within_tolerance(result):
    full, trimmed = records(result(models.trim_features_refit))
    assert full["auc"] > MIN_AUC and trimmed["auc"] == pytest.approx(
        full["auc"], abs=0.03
    )


def test_training_on_full_dataset_outperforms_one_month(result):
    by_scope = collect_by_key(
        result(models.training_volume_comparison), "training_scope"
    )
    assert by_scope["full"]["auc"] > max(MIN_AUC, by_scope["one_month"]["auc"])


def test_temporal_and_random_splits_exceed_min_auc(result):
    temporal, random = records(result(models.split_strategy_comparison))
    assert min(temporal["auc"], random["auc"]) > MIN_AUC


def test_leaf_penalty_of_one_has_small_effect_on_log_loss(result):
    baseline, regularised = records(result(models.leaf_penalty_trial))
    assert baseline["auc"] > MIN_AUC and 0 < abs(regularised["log_loss_change"]) < 0.01

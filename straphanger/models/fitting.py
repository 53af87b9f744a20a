"""Model fitting with optional early stopping."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from straphanger.models.boosted import MODEL_CLASSES, BoostedModel, FeatureImportance
from straphanger.models.examples import ModelDataset
from straphanger.models.memory import room_for
from straphanger.operators.splits import TRAIN, VALID
from straphanger.session import run_concurrently
from straphanger.settings import MODEL_A, TrainingSettings, TreeSettings

# The validation loss has plateaued when its relative improvement per round falls below this value.
PLATEAU_TOLERANCE = 1e-5


class EarlyStoppingResult(NamedTuple):
    """The best round, the last round evaluated, and whether early stopping was triggered."""

    best_round: int
    last_round: int
    is_early: bool


def apply_early_stopping(losses: Sequence[float], patience: int) -> EarlyStoppingResult:
    """Find the best round, stopping after ``patience`` rounds without improvement."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        if round_no - best_round >= patience:
            return EarlyStoppingResult(best_round, round_no, True)
    return EarlyStoppingResult(best_round, len(losses), False)


def next_round_budget(losses: Sequence[float], max_rounds: int, patience: int) -> int:
    """Return how many rounds to fit next, given the previous attempt's validation losses, if any.

    Spark's GBT has no patience setting or warm start, so the first attempt is a short trial. If its
    gains are decaying, the next attempt is sized by extrapolating to the plateau. If the loss is
    still falling steadily, or the budget would exceed half of ``max_rounds``, this returns
    ``max_rounds``. The budget never affects which round is selected.
    """
    if not losses:
        budget = max(2 * patience, 4)
    else:
        window_size = len(losses) // 4
        first, middle, last = losses[-1 - 2 * window_size :: window_size]
        prev_gain = first - middle
        recent_gain = middle - last
        threshold = PLATEAU_TOLERANCE * window_size * last
        if recent_gain <= threshold:
            remaining_windows = 0.0
        elif recent_gain >= prev_gain or not threshold:
            return max_rounds
        else:
            remaining_windows = math.log(threshold / recent_gain) / math.log(
                recent_gain / prev_gain
            )
        budget = (
            math.ceil(2 * (len(losses) + remaining_windows * window_size)) + patience
        )
    return budget if 2 * budget <= max_rounds else max_rounds


@dataclass(frozen=True)
class FitResult:
    """The result of a fit. ``model`` ends at the best round; ``grown`` keeps all fitted rounds.

    ``valid_losses`` holds the losses used for early stopping and is empty if it was not used.
    ``cut_from`` is the longer fit that this one was truncated from, if any.
    """

    examples: ModelDataset
    model: BoostedModel
    grown: BoostedModel
    stop: EarlyStoppingResult
    valid_losses: list[float]
    seconds: float | None
    cut_from: FitResult | None = None

    @cached_property
    def quality(self) -> dict[str, float | None]:
        return self.model.quality(self.examples)

    @cached_property
    def loss_curves(self) -> dict[str, list[float]]:
        """The per-round losses of each non-empty split, up to the last round evaluated."""
        if self.cut_from:
            full_curves = self.cut_from.loss_curves
            return {
                split: curve[: self.stop.last_round]
                for split, curve in full_curves.items()
            }
        curves = {
            TRAIN: self.grown.losses(self.examples.train)[: self.stop.last_round],
            VALID: self.valid_losses or self.grown.losses(self.examples.valid),
        }
        return {split: curve for split, curve in curves.items() if curve}

    def importance(self, folder: str) -> dict[str, FeatureImportance]:
        """Return the feature importances. The model must already be saved in ``folder``."""
        return self.model.importance(
            folder, self.examples.train, self.loss_curves.get(TRAIN, [])
        )

    def cut_to(self, num_rounds: int) -> FitResult:
        """Truncate this fit to ``num_rounds`` rounds. A truncated result has no training time."""
        if num_rounds >= self.model.rounds:
            return self
        model = self.model.first_rounds(num_rounds)
        return FitResult(
            self.examples,
            model,
            model,
            EarlyStoppingResult(num_rounds, num_rounds, False),
            [],
            None,
            self,
        )


def fit(examples: ModelDataset, settings: TreeSettings) -> FitResult:
    """Fit on the training split. The validation split is only used for early stopping, if set."""
    with room_for(examples.spark, examples.fit_cells):
        return _fit_model(examples, settings)


def _fit_model(examples: ModelDataset, settings: TreeSettings) -> FitResult:
    fit_trees = MODEL_CLASSES[examples.model_name].grow
    start_time = time.monotonic()
    if settings.patience is None or not examples.valid.rides:
        full_model = fit_trees(examples, settings)
        losses = []
        stop_result = EarlyStoppingResult(settings.rounds, settings.rounds, False)
    else:
        losses = []
        stop_result = EarlyStoppingResult(0, 0, False)
        while not stop_result.is_early and len(losses) < settings.rounds:
            num_rounds = next_round_budget(losses, settings.rounds, settings.patience)
            full_model = fit_trees(examples, replace(settings, rounds=num_rounds))
            losses = full_model.losses(examples.valid)
            stop_result = apply_early_stopping(losses, settings.patience)
        losses = losses[: stop_result.last_round]
    best_model = full_model.first_rounds(stop_result.best_round)
    return FitResult(
        examples,
        best_model,
        full_model,
        stop_result,
        losses,
        time.monotonic() - start_time,
    )


def fit_models(
    examples: Mapping[str, ModelDataset], settings: TrainingSettings
) -> dict[str, FitResult]:
    """Fit the models concurrently, so each uses the idle time between the other's Spark jobs."""
    jobs = [
        partial(fit, dataset, settings.trees(name))
        for name, dataset in examples.items()
    ]
    return dict(zip(examples, run_concurrently(examples[MODEL_A].spark, jobs)))

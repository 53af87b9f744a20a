"""Shared constants and job configuration."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# Model features, in the order in which the serving backend passes them.
CATEGORICAL_FEATURES = (
    "route_id",
    "board_stop_id",
    "alight_stop_id",
    "weekday",
    "weather",
)
FEATURES = (*CATEGORICAL_FEATURES, "hour", "is_holiday", "headway_sec")

# All features available to a training run, including optional ones.
CANDIDATE_CATEGORICAL_FEATURES = (*CATEGORICAL_FEATURES, "bus_type_code")
CANDIDATE_FEATURES = (*FEATURES, "bus_type_code", "seat_capacity")

# Grouping keys of a segment-hour, the grain at which a prediction's sample count is computed.
SEGMENT_KEYS = ("route_id", "board_stop_id", "alight_stop_id", "hour")

MODEL_A = "model_a"
MODEL_B = "model_b"
MODEL_NAMES = (MODEL_A, MODEL_B)

# Rider type codes of children, seniors and disabled riders.
VULNERABLE_RIDER_CODES = ("02", "04", "05")

# Seat capacity by bus type code: village buses, trunk buses and branch buses.
SEATS_BY_BUS_TYPE = {"105": 20, "151": 20, "115": 25, "120": 25, "121": 25, "122": 25}

VALIDATION_CUTOFF = datetime(2024, 12, 1)
SEED = 42
EARLY_STOPPING_PATIENCE = 30
MIN_LEAF_ROWS = 20
MIN_SAMPLE_COUNT = 10
STANDING_PROBA_THRESHOLD = 0.5


@dataclass(frozen=True)
class RiskThresholds:
    """Thresholds that map predictions to the risk level shown to a rider."""

    standing_proba: float = STANDING_PROBA_THRESHOLD
    medium_seconds: float = 300.0
    min_sample_count: int = MIN_SAMPLE_COUNT


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one boosted model. ``patience=None`` disables early stopping."""

    rounds: int = 1000
    learning_rate: float = 0.1
    leaves: int = 31
    min_leaf_rows: int = MIN_LEAF_ROWS
    feature_share: float = 1.0
    row_share: float = 1.0
    patience: int | None = EARLY_STOPPING_PATIENCE
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.rounds < 1 or self.leaves < 2 or self.min_leaf_rows < 1:
            raise ValueError(
                "a model needs at least one round, two leaves and one row per leaf"
            )
        if self.patience is not None and self.patience < 1:
            raise ValueError("patience must be at least one round, or None")
        for name in ("learning_rate", "feature_share", "row_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")

    @property
    def depth(self) -> int:
        """The minimum tree depth that allows ``leaves`` leaf nodes."""
        return (self.leaves - 1).bit_length()


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run, excluding its dataset and train/validation split.

    The last three fields are metadata for the run record and do not affect training.
    """

    model_a: TreeSettings = TreeSettings()
    model_b: TreeSettings = TreeSettings()
    features: tuple[str, ...] = FEATURES
    report_every: int = 50
    dataset_label: str = "roster"
    day_step: int | None = None
    run_label: str | None = None

    def __post_init__(self) -> None:
        unknown_features = [
            name for name in self.features if name not in CANDIDATE_FEATURES
        ]
        if unknown_features or not self.features:
            raise ValueError(
                f"features must be some of {CANDIDATE_FEATURES}, not {self.features}"
            )

    def trees(self, model_name: str) -> TreeSettings:
        return {MODEL_A: self.model_a, MODEL_B: self.model_b}[model_name]

    def for_both(self, **overrides) -> TrainingSettings:
        """Return a copy with the hyperparameter overrides applied to both models."""
        return replace(
            self,
            model_a=replace(self.model_a, **overrides),
            model_b=replace(self.model_b, **overrides),
        )


VALIDATION_SETTINGS = TrainingSettings()
DEPLOYMENT_SETTINGS = TrainingSettings(run_label="deploy_final").for_both(
    rounds=3000, leaves=127, patience=None
)

"""Column expressions that map the two models' predictions to rider-facing outputs."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from straphanger.settings import STANDING_PROBA_THRESHOLD, RiskThresholds

INSUFFICIENT_DATA = "INSUFFICIENT_DATA"


def to_yn_flag(condition: Column) -> Column:
    """Convert a boolean to 'Y' or 'N', preserving nulls."""
    return when(condition, "Y").when(~condition, "N")


def standing_flag(proba: Column, threshold: float = STANDING_PROBA_THRESHOLD) -> Column:
    return to_yn_flag(proba >= threshold)


def told_seconds(
    proba: Column, seconds: Column, threshold: float = STANDING_PROBA_THRESHOLD
) -> Column:
    """Return model B's seconds, clipped at zero, if model A predicts standing; otherwise 0."""
    clipped_seconds = when(seconds < 0, 0.0).otherwise(seconds)
    return when(proba >= threshold, clipped_seconds).when(proba < threshold, 0.0)


def classify_severity(
    is_standing: Column, seconds: Column, medium_seconds: Column | float
) -> Column:
    """Return 'LOW' if seated, 'MEDIUM' if standing for at most ``medium_seconds``, else 'HIGH'."""
    return (
        when(~is_standing, "LOW")
        .when(seconds <= medium_seconds, "MEDIUM")
        .otherwise("HIGH")
    )


def risk_level(
    proba: Column, seconds: Column, sample_count: Column, thresholds: RiskThresholds
) -> Column:
    """Return the predicted severity, unless the sample is too small or a prediction is missing."""
    reported_seconds = told_seconds(proba, seconds, thresholds.standing_proba)
    has_low_support = sample_count.isNull() | (
        sample_count < thresholds.min_sample_count
    )
    return (
        when(has_low_support, INSUFFICIENT_DATA)
        .when(reported_seconds.isNull(), "UNSCORED")
        .otherwise(
            classify_severity(
                proba >= thresholds.standing_proba,
                reported_seconds,
                thresholds.medium_seconds,
            )
        )
    )

"""Build the training rows and split them into 'train' and 'valid' sets."""

from __future__ import annotations

import functools
import math
import operator
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, shiftright, when

from straphanger.functions.clock import timestamp_ntz_literal
from straphanger.functions.rows import seeded_hash
from straphanger.settings import MODEL_A, MODEL_NAMES, SEED, VALIDATION_CUTOFF

TRAIN = "train"
VALID = "valid"


def standing_label() -> Column:
    """Return 1 if ``is_standing`` is exactly 'Y' and 0 otherwise, including for null."""
    return col("is_standing").eqNullSafe("Y").cast("int")


def build_training_rows(roster: DataFrame) -> DataFrame:
    """Filter to rides with a known alighting stop and add the labels for both models.

    ``y`` is model A's label. ``seconds_label`` is model B's, and null for rows that B does not use.
    """
    return roster.filter(col("alight_stop_id").isNotNull()).withColumns(
        {
            "is_holiday": col("is_holiday").cast("int"),
            "y": standing_label(),
            "seconds_label": when(
                standing_label() == 1, col("standing_seconds").cast("double")
            ),
        }
    )


def in_model_b() -> Column:
    return col("seconds_label").isNotNull()


def explode_by_model(df: DataFrame) -> DataFrame:
    """Explode each training row into one row per model that uses it, adding ``model_name``."""
    model_names = when(in_model_b(), lit(list(MODEL_NAMES))).otherwise(lit([MODEL_A]))
    return df.withColumn("model_name", explode(model_names))


def is_train() -> Column:
    return col("split_name") == TRAIN


def is_valid() -> Column:
    return col("split_name") == VALID


def _assign_split(df: DataFrame, train_condition: Column) -> DataFrame:
    return df.withColumn("split_name", when(train_condition, TRAIN).otherwise(VALID))


@dataclass(frozen=True)
class TemporalSplit:
    """Train on boardings before the cutoff and validate on the rest."""

    cutoff: datetime = VALIDATION_CUTOFF
    name: ClassVar[str] = "temporal"

    def assign(self, df: DataFrame) -> DataFrame:
        return _assign_split(
            df, col("board_datetime") < timestamp_ntz_literal(self.cutoff)
        )

    def held_out(self, df: DataFrame) -> DataFrame:
        """Return only the validation rows, using a predicate pushed down to the Parquet scan."""
        board_time = col("board_datetime")
        return df.filter(
            board_time.isNull() | (board_time >= timestamp_ntz_literal(self.cutoff))
        )


@dataclass(frozen=True)
class NoHoldout:
    """Train on all rows."""

    name: ClassVar[str] = "none_full_train"

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn("split_name", lit(TRAIN))


@dataclass(frozen=True)
class RandomSplit:
    """Stratified random split that trains on exactly ``train_share`` of each class, rounded down.

    Each row gets a seeded hash of its ``row_id``, and the lowest hashes in each class go to the
    training set. Once both class thresholds are known, the split is a column expression, so rows
    are neither sorted nor shuffled.
    """

    seed: int = SEED
    train_share: Fraction = Fraction(4, 5)
    name: ClassVar[str] = "random"

    def __post_init__(self) -> None:
        if not 0 < self.train_share < 1:
            raise ValueError("train_share must lie between 0 and 1")

    def assign(self, df: DataFrame) -> DataFrame:
        row_hash = seeded_hash(["row_id"], self.seed)
        thresholds = self._dividing_numbers(df.select("y", row_hash.alias("number")))
        return _assign_split(
            df, row_hash < when(col("y") == 1, thresholds[1]).otherwise(thresholds[0])
        )

    def _dividing_numbers(self, hashed_df: DataFrame) -> dict[int, int]:
        """Find, per class, a hash threshold with exactly the training quota of rows below it.

        Each pass builds a 4,096-bucket histogram of the candidate range and narrows the range to
        the bucket where the cumulative count exceeds the quota. Two passes handle a million rows,
        and four a trillion.
        """
        lower_bounds, range_width = {0: -(2**63), 1: -(2**63)}, 2**64
        remaining_quotas: dict[int, int | None] = {0: None, 1: None}
        for shift in (52, 40, 28, 16, 4, 0):
            range_filters = [
                (col("y") == y)
                & col("number").between(
                    lower_bounds[y], lower_bounds[y] + range_width - 1
                )
                for y in remaining_quotas
            ]
            histogram = (
                hashed_df.filter(functools.reduce(operator.or_, range_filters))
                .groupBy("y", shiftright("number", shift))
                .count()
                .collect()
            )
            for y, quota in remaining_quotas.items():
                buckets = sorted(
                    (bucket, size) for label, bucket, size in histogram if label == y
                )
                if quota is None:
                    quota = math.floor(
                        self.train_share * sum(size for _, size in buckets)
                    )
                for bucket, size in buckets:
                    if size > quota:
                        lower_bounds[y] = bucket << shift
                        break
                    quota -= size
                remaining_quotas[y] = quota
            remaining_quotas, range_width = {
                y: quota for y, quota in remaining_quotas.items() if quota
            }, 2**shift
            if not remaining_quotas:
                return lower_bounds
        raise ValueError(
            "an exact random split needs a row_id that is unique and never null"
        )


Split = TemporalSplit | RandomSplit | NoHoldout

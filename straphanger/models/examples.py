"""Pre-aggregated training data for the repeated passes that boosting makes.

Rides with identical features are aggregated into one weighted row, called a *cell*. A tree's splits
and leaf values depend only on the weights and label sums in its nodes, so training on cells is
equivalent to training on all rides. The cells of both models are built in one pass over the rides.

A tree also needs a default branch for unseen categories. To provide one, some cells get a
*synthetic row* in which categories are replaced by the unknown code. Synthetic rows have negligible
weight, so they change no split or leaf value. At each split, however, they route the unknown code
to the branch that best fits an average ride rather than any particular category.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    getbit,
    inline,
    lit,
    pmod,
    struct,
    var_pop,
    when,
    xxhash64,
)

from straphanger.models.encoding import (
    ENCODED,
    MISSING_NUMBER,
    FeatureEncoder,
    fit_encoders,
)
from straphanger.operators.splits import (
    TRAIN,
    VALID,
    in_model_b,
    is_train,
    is_valid,
    explode_by_model,
)
from straphanger.session import run_concurrently, materialize, create_small_df
from straphanger.settings import FEATURES, MODEL_A, MODEL_NAMES
from straphanger.sources.tables import stored

SYNTHETIC_ROW = "stand_in"
CELLS_PER_SYNTHETIC_ROW = 16
SYNTHETIC_ROW_WEIGHT = 1e-12

# Every level of every tree runs a Spark job, so tasks should be neither too small nor too large.
MIN_CELLS_PER_TASK = 25_000
MAX_CELLS_PER_TASK = 500_000
DEFAULT_NUM_TASKS = 8


@dataclass(frozen=True)
class AggregatedSplit:
    """One split's ``features``, ``label`` and ``weight`` columns, plus ride-level statistics.

    ``variance_within`` is the within-cell component of the label's ``variance``.
    """

    table: DataFrame
    rides: int = 0
    label_mean: float | None = None
    variance: float = 0.0
    variance_within: float = 0.0


@dataclass(frozen=True)
class ModelDataset:
    """The training and validation data for one model.

    ``fit_on`` holds the training cells and synthetic rows, about ``fit_cells`` rows in total.
    """

    model_name: str
    encoder: FeatureEncoder
    train: AggregatedSplit
    valid: AggregatedSplit
    fit_on: DataFrame
    fit_cells: int = 0

    @property
    def spark(self) -> SparkSession:
        return self.fit_on.sparkSession


def prepare_datasets(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    models: Sequence[str] = MODEL_NAMES,
) -> dict[str, ModelDataset]:
    """Build each model's dataset from training rows that have a ``split_name`` column."""
    # Labels can only be averaged under squared error, so also group by the class label and by the
    # exact validation seconds, on which absolute error is measured.
    seconds = col("seconds_label")
    extra_keys = in_model_b().alias("_in_b"), when(is_valid(), seconds).alias(
        "_exact_seconds"
    )
    cells = stored(
        df.groupBy("split_name", *features, "y", *extra_keys).agg(
            count("*").alias("weight"),
            avg(seconds).alias("seconds_label"),
            var_pop(seconds).alias("_variance"),
        )
    )
    jobs = [
        partial(fit_encoders, cells.filter(is_train()), features),
        partial(_compute_split_stats, cells),
    ]
    encoders, split_stats = run_concurrently(df.sparkSession, jobs)
    jobs = [
        partial(_build_dataset, cells, model, encoders[model], split_stats)
        for model in models
    ]
    return dict(zip(models, run_concurrently(df.sparkSession, jobs)))


def _label_column(model_name: Column) -> Column:
    return when(model_name == MODEL_A, col("y")).otherwise(col("seconds_label"))


def _compute_split_stats(cells: DataFrame) -> dict[tuple[str, str], Row]:
    """Compute cell counts, ride counts and label statistics per model and split."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("weight")) / F.sum("weight")

    label = _label_column(col("model_name"))
    variance_within = weighted_mean(
        when(col("model_name") == MODEL_A, 0.0).otherwise(col("_variance"))
    )
    stats_df = (
        explode_by_model(cells)
        .groupBy("model_name", "split_name")
        .agg(
            count("*").alias("cells"),
            F.sum("weight").alias("rides"),
            weighted_mean(label).alias("mean"),
            (
                variance_within
                + weighted_mean(label * label)
                - weighted_mean(label) ** 2
            ).alias("variance"),
            variance_within.alias("within"),
        )
    )
    return {(row.model_name, row.split_name): row for row in stats_df.collect()}


def _build_dataset(
    cells: DataFrame,
    model_name: str,
    encoder: FeatureEncoder,
    totals: dict[tuple[str, str], Row],
) -> ModelDataset:
    model_df = cells.withColumn("label", _label_column(lit(model_name))).dropna(
        subset="label"
    )
    model_df = encoder.encode(model_df).select("split_name", ENCODED, "label", "weight")
    model_df = _add_synthetic_rows(model_df, encoder)
    if train_stats := totals.get((model_name, TRAIN)):
        default_label = (
            round(train_stats.mean) if model_name == MODEL_A else train_stats.mean
        )
        model_df = model_df.unionByName(
            _create_blank_synthetic_row(cells.sparkSession, encoder, default_label)
        )
    num_train_cells = train_stats.cells if train_stats else 0
    prepared_df = _repartition_for_boosting(model_df, num_train_cells)
    # Materialize the vectors to avoid rebuilding them on every pass of every fit.
    prepared_df = materialize(
        prepared_df.select(
            "split_name", encoder.vector(col(ENCODED)), "label", "weight"
        )
    )

    def build_split(split_name: str) -> AggregatedSplit:
        stats = totals.get((model_name, split_name))
        ride_stats = (
            (stats.rides, stats.mean, stats.variance, stats.within) if stats else ()
        )
        return AggregatedSplit(
            prepared_df.filter(col("split_name") == split_name), *ride_stats
        )

    fit_df = prepared_df.filter(~is_valid())
    num_fit_cells = num_train_cells + num_train_cells // CELLS_PER_SYNTHETIC_ROW
    return ModelDataset(
        model_name,
        encoder,
        build_split(TRAIN),
        build_split(VALID),
        fit_df,
        num_fit_cells,
    )


def _add_synthetic_rows(cells: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Add synthetic rows. A cell's hash decides if it gets one and which categories are masked."""
    cell_hash = xxhash64(ENCODED)
    encoded = col(ENCODED)
    masked_features = [
        (
            when(getbit(cell_hash, lit(32 + idx)) == 1, encoder.sizes[name]).otherwise(
                encoded[idx]
            )
            if name in encoder.sizes
            else encoded[idx]
        )
        for idx, name in enumerate(encoder.features)
    ]
    original_row = struct(
        "split_name", ENCODED, col("weight").cast("double").alias("weight")
    )
    synthetic_row = struct(
        lit(SYNTHETIC_ROW).alias("split_name"),
        array(*masked_features).alias(ENCODED),
        (col("weight") * SYNTHETIC_ROW_WEIGHT).alias("weight"),
    )
    is_sampled = is_train() & (pmod(cell_hash, CELLS_PER_SYNTHETIC_ROW) == 0)
    output_rows = when(is_sampled, array(original_row, synthetic_row)).otherwise(
        array(original_row)
    )
    return cells.select("label", inline(output_rows))


def _create_blank_synthetic_row(
    spark: SparkSession, encoder: FeatureEncoder, label: float
) -> DataFrame:
    """Create an all-unknown row. Spark ML needs at least as many rows as a feature has values."""
    unknown_values = [
        encoder.sizes.get(name, MISSING_NUMBER) for name in encoder.features
    ]
    row = {
        "split_name": SYNTHETIC_ROW,
        ENCODED: unknown_values,
        "label": label,
        "weight": SYNTHETIC_ROW_WEIGHT,
    }
    schema = f"split_name string, {ENCODED} array<double>, label double, weight double"
    return create_small_df(spark, [row], schema)


def _repartition_for_boosting(cells: DataFrame, num_train_cells: int) -> DataFrame:
    """Repartition and sort the cells deterministically, based only on the training cells.

    Near ties between splits depend on floating-point summation order. Fixing that order makes the
    model independent of the input order, the validation data and the cluster size.
    """
    num_partitions = min(num_train_cells // MIN_CELLS_PER_TASK, DEFAULT_NUM_TASKS)
    num_partitions = max(
        1, num_partitions, math.ceil(num_train_cells / MAX_CELLS_PER_TASK)
    )
    row_hash = xxhash64(ENCODED, "label", "weight")
    return cells.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)

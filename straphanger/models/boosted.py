"""The two gradient-boosted tree models, each bundled with its feature encoder.

This module also converts between Spark ML's conventions and the standard ones. Spark's classifier
uses labels of -1 and 1 and reports twice the log loss. Its regressor fits trees to twice the
residual, so the learning rate is twice its step size. Both give the first tree full weight.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, NamedTuple, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from straphanger.models.encoding import ENCODED, VECTOR, FeatureEncoder
from straphanger.models.examples import AggregatedSplit, ModelDataset
from straphanger.operators import metrics
from straphanger.session import run_concurrently, get_shared_dir
from straphanger.settings import MODEL_A, MODEL_B, TreeSettings
from straphanger.sources.storage import Storage

# Lower bound for maxBins, which limits the candidate split points of a numeric feature.
NUMERIC_BINS = 256

# Number of boosting rounds between checkpoints of intermediate predictions to the shared directory.
CHECKPOINT_ROUNDS = 10

# Enough memory for the histograms of a whole tree level, so each level takes one pass over the data.
HISTOGRAM_MB = 1024

_MODEL_ARTIFACTS = (
    "encoder.json",
    "code_table",
    "trees/metadata",
    "trees/data",
    "trees/treesMetadata",
)


class FeatureImportance(NamedTuple):
    """The number of tree nodes that split on a feature, and their total loss reduction."""

    splits: int = 0
    gain: float = 0.0


@dataclass(frozen=True)
class BoostedModel(ABC):
    """A fitted tree ensemble and its encoder. Subclasses implement the loss-specific logic."""

    encoder: FeatureEncoder
    trees: GBTClassificationModel | GBTRegressionModel

    name: ClassVar[str]
    output: ClassVar[str]
    metric_names: ClassVar[tuple[str, str]]
    _estimator: ClassVar[type]
    _fitted: ClassVar[type]
    _step_per_rate: ClassVar[float]

    @abstractmethod
    def _prediction(self) -> Column:
        """Return the prediction expression, built from Spark ML's output columns."""

    @abstractmethod
    def _losses(self, split: AggregatedSplit) -> list[float]:
        """Return the mean loss per ride after each round."""

    @abstractmethod
    def _quality(self, scored_df: DataFrame) -> DataFrame:
        """Aggregate scored cells into a single row with the ``metric_names`` columns."""

    @staticmethod
    @abstractmethod
    def _loss_without_splits(train: AggregatedSplit) -> float:
        """Return the mean loss per ride of a first tree that has only a root node."""

    @classmethod
    def grow(cls, dataset: ModelDataset, settings: TreeSettings) -> Self:
        """Fit exactly ``settings.rounds`` trees. With no training rows, the model is a constant."""
        spark = dataset.spark
        encoder = dataset.encoder
        train = dataset.train
        get_shared_dir(spark)
        train_df = (
            dataset.fit_on
            if train.rides
            else _create_dummy_training_row(spark, len(encoder.features))
        )
        feature_fraction = float(settings.feature_share)
        estimator = cls._estimator(
            weightCol="weight",
            maxIter=settings.rounds,
            stepSize=settings.learning_rate * cls._step_per_rate,
            maxDepth=settings.depth if train.rides >= 2 * settings.min_leaf_rows else 0,
            minWeightFractionPerNode=(
                (settings.min_leaf_rows - 0.5)
                / max(train.rides, 2 * settings.min_leaf_rows)
            ),
            featureSubsetStrategy=(
                "all" if feature_fraction == 1 else str(feature_fraction)
            ),
            subsamplingRate=settings.row_share,
            maxBins=max([NUMERIC_BINS, *(size + 1 for size in encoder.sizes.values())]),
            maxMemoryInMB=HISTOGRAM_MB,
            checkpointInterval=CHECKPOINT_ROUNDS,
            seed=settings.seed,
        )
        return cls(encoder, estimator.fit(train_df))

    @property
    def rounds(self) -> int:
        return self.trees.getNumTrees

    def first_rounds(self, num_rounds: int) -> Self:
        """Return the model truncated to its first ``num_rounds`` rounds.

        PySpark has no API for this, but the JVM class can be constructed from trees and weights.
        """
        if num_rounds >= self.rounds:
            return self
        jvm = SparkSession.active()._jvm
        java_model = self.trees._java_obj
        truncated = getattr(jvm, java_model.getClass().getName())(
            java_model.uid(),
            java_model.trees()[:num_rounds],
            java_model.treeWeights()[:num_rounds],
        )
        return replace(self, trees=self.trees._copyValues(self._fitted(truncated)))

    def predict(self, df: DataFrame, output_col: str | None = None) -> DataFrame:
        """Add a prediction column, which is never null, to a DataFrame of raw features."""
        return self.predict_encoded(
            self.encoder.encode(df), col(ENCODED), output_col
        ).drop(ENCODED)

    def predict_encoded(
        self, df: DataFrame, encoded: Column, output_col: str | None = None
    ) -> DataFrame:
        """Add a prediction column from an array of encoded features; null if the array is null."""
        zeros = lit([0.0] * len(self.encoder.features))
        vector = self.encoder.vector(coalesce(encoded, zeros))
        scored_df = self.trees.transform(df.select("*", vector))
        prediction = when(encoded.isNotNull(), self._prediction())
        return scored_df.select(
            *df.columns, prediction.alias(output_col or self.output)
        )

    def losses(self, split: AggregatedSplit) -> list[float]:
        """Compute the mean loss per ride after each round in one pass; empty for an empty split."""
        return self._losses(split) if split.rides else []

    def quality(self, dataset: ModelDataset) -> dict[str, float | None]:
        """Compute the model's validation metrics. Undefined metrics are None."""
        if not (dataset.train.rides and dataset.valid.rides):
            return dict.fromkeys(self.metric_names)
        scored_df = self.trees.transform(dataset.valid.table)
        metrics_df = self._quality(
            scored_df.withColumn(self.output, self._prediction())
        )
        return metrics_df.select(*self.metric_names).first().asDict()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees and encoder to a new subdirectory of ``folder`` named after the model."""
        with Storage(spark).publishing(f"{folder}/{self.name}") as staging_dir:
            jobs = partial(self.trees.save, f"{staging_dir}/trees"), partial(
                self.encoder.save, staging_dir
            )
            run_concurrently(spark, jobs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        encoder = cls.load_encoder(spark, folder)
        return cls(encoder, cls._fitted.load(f"{folder}/{cls.name}/trees"))

    @classmethod
    def load_encoder(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        storage = Storage(spark)
        path = f"{folder}/{cls.name}"
        storage.require(path, f"the saved {cls.name}")
        for artifact in _MODEL_ARTIFACTS:
            storage.require(f"{path}/{artifact}", f"a part of the saved {cls.name}")
        return FeatureEncoder.load(spark, path)

    def importance(
        self, folder: str, train: AggregatedSplit, train_losses: Sequence[float]
    ) -> dict[str, FeatureImportance]:
        """Return the importance of every feature, sorted by descending gain and then by name.

        Each round's reduction in ``train_losses`` is allocated to the splits of its tree in
        proportion to the variance they explain. This reads the tree node table that ``save``
        wrote to ``folder`` and collects at most one row per tree and feature.
        """
        node = col("nodeData")
        split_stats = (
            train.table.sparkSession.read.parquet(f"{folder}/{self.name}/trees/data")
            .filter(node["leftChild"] >= 0)
            .groupBy("treeID", node["split"]["featureIndex"])
            .agg(F.count("*"), F.sum(node["gain"] * node["impurityStats"][0]))
            .collect()
        )
        explained_by_tree = Counter()
        splits = Counter()
        gains = Counter()
        for tree_id, _, _, explained in split_stats:
            explained_by_tree[tree_id] += explained
        for tree_id, feature_idx, count, explained in split_stats:
            prev_loss = (
                train_losses[tree_id - 1]
                if tree_id
                else self._loss_without_splits(train)
            )
            splits[feature_idx] += count
            gains[feature_idx] += (
                max(prev_loss - train_losses[tree_id], 0)
                * train.rides
                * explained
                / explained_by_tree[tree_id]
            )
        importances = {
            feature: FeatureImportance(splits[feature_idx], float(gains[feature_idx]))
            for feature_idx, feature in enumerate(self.encoder.features)
        }
        return dict(
            sorted(importances.items(), key=lambda item: (-item[1].gain, item[0]))
        )


class StandingClassifier(BoostedModel):
    """Model A: predicts the probability that a rider has to stand."""

    name, output, metric_names = MODEL_A, "proba", ("auc", "accuracy")
    _estimator, _fitted, _step_per_rate = GBTClassifier, GBTClassificationModel, 1.0

    def _prediction(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def _losses(self, split: AggregatedSplit) -> list[float]:
        return [loss / 2 for loss in self.trees.evaluateEachIteration(split.table)]

    def _quality(self, scored_df: DataFrame) -> DataFrame:
        scored_df = scored_df.withColumn("y", col("label").cast("int"))
        return metrics.compute_classification_metrics(
            scored_df, ["split_name"], col("weight")
        )

    @staticmethod
    def _loss_without_splits(train: AggregatedSplit) -> float:
        log_odds = 2 * (2 * train.label_mean - 1)
        return math.log1p(math.exp(log_odds)) - train.label_mean * log_odds


class DurationRegressor(BoostedModel):
    """Model B: predicts the seconds until a standing rider gets a seat or gets off."""

    name, output, metric_names = MODEL_B, "predicted_seconds", ("mae", "rmse")
    _estimator, _fitted, _step_per_rate = GBTRegressor, GBTRegressionModel, 0.5

    def _prediction(self) -> Column:
        return col("prediction")

    def _losses(self, split: AggregatedSplit) -> list[float]:
        cell_losses = self.trees.evaluateEachIteration(split.table, "squared")
        return [loss + split.variance_within for loss in cell_losses]

    def _quality(self, scored_df: DataFrame) -> DataFrame:
        error = col(self.output) - col("label")
        return scored_df.agg(*metrics.regression_metric_aggs(error, col("weight")))

    @staticmethod
    def _loss_without_splits(train: AggregatedSplit) -> float:
        return train.variance


MODEL_CLASSES = {MODEL_A: StandingClassifier, MODEL_B: DurationRegressor}


class TwoStageModel(NamedTuple):
    """The classifier and regressor from one training run."""

    standing: StandingClassifier
    duration: DurationRegressor

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TwoStageModel:
        jobs = [
            partial(model_cls.load, spark, folder)
            for model_cls in MODEL_CLASSES.values()
        ]
        return cls(*run_concurrently(spark, jobs))

    def save(self, spark: SparkSession, folder: str) -> None:
        run_concurrently(spark, [partial(model.save, spark, folder) for model in self])

    @property
    def features(self) -> list[str]:
        return list(self.standing.encoder.features)

    @property
    def categories(self) -> list[str]:
        return list(self.standing.encoder.sizes)

    def code_table(self) -> DataFrame:
        return self.standing.encoder.codes.union(self.duration.encoder.codes)

    def predict(
        self,
        df: DataFrame,
        proba_col: str | None = None,
        seconds_col: str | None = None,
    ) -> DataFrame:
        """Add both prediction columns. Model B scores every row, regardless of model A's output."""
        return self.duration.predict(self.standing.predict(df, proba_col), seconds_col)


def _create_dummy_training_row(spark: SparkSession, num_features: int) -> DataFrame:
    return spark.range(1, numPartitions=1).withColumns(
        {
            VECTOR: array_to_vector(lit([0.0] * num_features)),
            "label": lit(0.0),
            "weight": lit(1),
        }
    )

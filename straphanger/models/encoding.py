"""Encode a ride's raw features as the numeric array that the trees take as input.

The array is identical to the one a serving backend builds from the exported code tables: features
in order, with categories replaced by their codes and numeric values unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from straphanger.operators.categories import fit_codes
from straphanger.operators.joins import join_lookup
from straphanger.session import create_small_df
from straphanger.settings import CANDIDATE_CATEGORICAL_FEATURES, MODEL_NAMES
from straphanger.sources import schemas
from straphanger.sources.storage import Storage
from straphanger.sources.tables import read_with_schema, stored

ENCODED = "_encoded"
VECTOR = "features"

# Hours, flags, headways and seat counts are never negative, so the trees can isolate this sentinel.
MISSING_NUMBER = -1.0

# Cardinality limit: Spark ML keeps a histogram bin per category and tree node in every task.
MOST_CATEGORIES = 1_000_000


class TooManyCategoriesError(ValueError):
    """Raised when a categorical feature exceeds the cardinality limit."""


@dataclass(frozen=True)
class FeatureEncoder:
    """One model's code table and the cardinality of each of its categorical features.

    Every category in the training data has a unique code. Null and unseen categories are encoded
    as the first unused code, which never collides with a real category.
    """

    features: Sequence[str]
    sizes: Mapping[str, int]
    codes: DataFrame

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ``ENCODED`` column, a numeric array with no null elements."""
        if missing := [name for name in self.features if name not in rows.columns]:
            raise ValueError(f"the model needs the features {', '.join(missing)}")
        encoded_df, feature_cols = rows, []
        for name in self.features:
            if name in self.sizes:
                lookup_df = self.codes.filter(col("feature") == name).select(
                    "category", "category_code"
                )
                encoded_df = encoded_df.withColumn(
                    "_category", col(name).cast("string")
                )
                encoded_df = join_lookup(
                    encoded_df, lookup_df.toDF("_category", f"_{name}"), ["_category"]
                )
                feature_cols.append(
                    coalesce(f"_{name}", lit(self.sizes[name])).cast("double")
                )
            else:
                feature_cols.append(
                    coalesce(col(name).try_cast("double"), lit(MISSING_NUMBER))
                )
        return encoded_df.select(*rows.columns, array(*feature_cols).alias(ENCODED))

    def vector(self, encoded: Column) -> Column:
        """Convert an encoded array to the ``VECTOR`` column, marking categoricals as nominal."""
        attrs_by_type = {"nominal": [], "numeric": []}
        for idx, name in enumerate(self.features):
            if name in self.sizes:
                attrs_by_type["nominal"].append(
                    {"idx": idx, "num_vals": self.sizes[name] + 1}
                )
            else:
                attrs_by_type["numeric"].append({"idx": idx})
        attributes = {
            attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
        }
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(self.features)}}
        return array_to_vector(encoded).alias(VECTOR, metadata=metadata)

    def save(self, folder: str) -> None:
        self.codes.write.parquet(f"{folder}/code_table")
        config = {
            "features": list(self.features),
            "unknown_codes": dict(self.sizes),
            "missing_number": MISSING_NUMBER,
        }
        Storage(self.codes.sparkSession).write_json(f"{folder}/encoder.json", config)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        config = Storage(spark).read_json(f"{folder}/encoder.json")
        codes_df = read_with_schema(
            spark, f"{folder}/code_table", schemas.CATEGORY_CODES_SCHEMA
        )
        return cls(config["features"], config["unknown_codes"], codes_df)


def fit_encoders(
    train_rows: DataFrame, features: Sequence[str]
) -> dict[str, FeatureEncoder]:
    """Fit an encoder per model. Codes stay in a DataFrame; only their counts are collected."""
    categorical_features = [
        name for name in features if name in CANDIDATE_CATEGORICAL_FEATURES
    ]
    cardinalities = {
        model: dict.fromkeys(categorical_features, 0) for model in MODEL_NAMES
    }
    codes_df = create_small_df(
        train_rows.sparkSession, [], schemas.CATEGORY_CODES_SCHEMA
    )
    if categorical_features:
        codes_df = stored(fit_codes(train_rows, categorical_features))
        for model, feature, cardinality in (
            codes_df.groupBy("model_name", "feature").count().collect()
        ):
            if cardinality > MOST_CATEGORIES:
                raise TooManyCategoriesError(
                    f"{feature} has {cardinality} values and the trees take {MOST_CATEGORIES}; "
                    "group its values or leave it out"
                )
            cardinalities[model][feature] = cardinality
    return {
        model: FeatureEncoder(
            features, cardinalities[model], codes_df.filter(col("model_name") == model)
        )
        for model in MODEL_NAMES
    }

"""Categorical features and the lookup tables that map their values to integer codes.

A code table is a DataFrame of ``model_name``, ``feature``, ``category`` and ``category_code``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from straphanger.functions.rows import explode_literals, unpivot_columns
from straphanger.operators.joins import join_lookup
from straphanger.operators.ordered_groups import apply_per_group
from straphanger.operators.splits import is_train, explode_by_model
from straphanger.session import materialize, create_small_df
from straphanger.settings import (
    CANDIDATE_CATEGORICAL_FEATURES,
    CATEGORICAL_FEATURES,
    MIN_LEAF_ROWS,
    MODEL_NAMES,
)

CODE_KEY = ("model_name", "feature", "category")


def _unpivot_categories(features: Sequence[str]) -> Column:
    return unpivot_columns(
        {name: col(name) for name in features}, "feature", "category"
    )


def code_column_name(feature: str) -> str:
    return f"{feature.removesuffix('_id')}_code"


def count_categories(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute ``row_count`` per model, feature and category in one pass over the training rows."""
    return (
        explode_by_model(df)
        .select("model_name", _unpivot_categories(features))
        .groupBy(*CODE_KEY)
        .agg(count("*").alias("row_count"))
    )


def compute_cardinality(
    df: DataFrame,
    features: Sequence[str] = CANDIDATE_CATEGORICAL_FEATURES,
    min_rows: int = MIN_LEAF_ROWS,
) -> DataFrame:
    """Count distinct values, and those with fewer than ``min_rows`` rows, per model and feature."""
    all_features_df = create_small_df(
        df.sparkSession,
        (
            {"model_name": model, "feature": name}
            for model in MODEL_NAMES
            for name in features
        ),
        "model_name string, feature string",
    )
    return (
        count_categories(df, features)
        .unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("model_name", "feature")
        .agg(
            count("category").alias("categories"),
            count_if(col("row_count") < min_rows).alias("thin_categories"),
        )
    )


def fit_codes(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Build a code table that indexes categories from 0 in code point order, per model and feature."""
    indexed_df = apply_per_group(
        materialize(count_categories(df, features).dropna().select(*CODE_KEY)),
        ["model_name", "feature"],
        lambda subset_df, group_ops: group_ops.running_total(
            subset_df, ["category"], lit(1), "place"
        ),
    )
    return indexed_df.select(
        *CODE_KEY, (col("place") - 1).cast("int").alias("category_code")
    )


def codes_to_mappings(
    codes_df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Group a code table by ``key_cols`` into one category-to-code map column per feature.

    This is the format in which the serving backend loads a model's codes into memory.
    """

    def build_mapping(feature: str) -> Column:
        entry = when(col("feature") == feature, struct("category", "category_code"))
        return map_from_entries(sort_array(collect_list(entry))).alias(feature)

    return codes_df.groupBy(*key_cols).agg(*map(build_mapping, features))


def mappings_to_codes(
    mappings_df: DataFrame,
    key_cols: Sequence[str],
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Explode map columns back into a code table; the inverse of ``codes_to_mappings``."""
    return mappings_df.select(*key_cols, _unpivot_categories(features)).select(
        *key_cols, "feature", explode("category").alias("category", "category_code")
    )


def with_codes(
    df: DataFrame, codes_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Add a struct of codes named after each model, and an ``is_skipped`` flag for missing codes."""
    for feature in features:
        lookup_df = (
            codes_df.filter(col("feature") == feature)
            .groupBy(col("category").alias(feature))
            .agg(
                *(
                    F.max(when(col("model_name") == model, col("category_code"))).alias(
                        f"_{model}_{feature}"
                    )
                    for model in MODEL_NAMES
                )
            )
        )
        df = join_lookup(df, lookup_df, [feature])

    code_cols = [f"_{model}_{feature}" for model in MODEL_NAMES for feature in features]
    structs = {
        model: struct(
            *(col(f"_{model}_{feature}").alias(feature) for feature in features)
        )
        for model in MODEL_NAMES
    }
    is_skipped = array_contains(
        array(*(col(name).isNull() for name in code_cols)), True
    )
    return df.withColumns({**structs, "is_skipped": is_skipped}).drop(*code_cols)


def unpivot_codes_by_model(
    encoded_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Unpivot the output of ``with_codes`` to one row per ride and model."""
    model_codes = unpivot_columns(
        {model: col(model) for model in MODEL_NAMES}, "model_name", "codes"
    )
    codes = {feature: col("codes")[feature] for feature in features}
    first_unmapped = coalesce(
        *(when(code.isNull(), feature) for feature, code in codes.items())
    )
    return encoded_df.select("row_id", "is_skipped", model_codes).select(
        "row_id",
        "model_name",
        *(code.alias(code_column_name(feature)) for feature, code in codes.items()),
        first_unmapped.alias("first_unmapped"),
        "is_skipped",
    )


def find_uncoded_values(
    encoded_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return one row per skipped ride, model and unmapped value in the output of ``with_codes``."""
    unmapped_values = [
        when(
            col(model)[feature].isNull(),
            struct(
                lit(model).alias("model_name"),
                lit(feature).alias("feature"),
                col(feature).alias("category"),
            ),
        )
        for model in MODEL_NAMES
        for feature in features
    ]
    return encoded_df.filter("is_skipped").select(
        "row_id", inline(array_compact(array(*unmapped_values)))
    )


def find_unseen_categories(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return each model's categories that appear in validation but not in training."""
    return (
        explode_by_model(df)
        .select(
            "model_name", "split_name", "board_datetime", _unpivot_categories(features)
        )
        .groupBy(*CODE_KEY)
        .agg(
            bool_or(is_train()).alias("trained"),
            count("*").alias("valid_rows"),
            F.min("board_datetime").alias("first_seen"),
        )
        .filter(~col("trained"))
        .drop("trained")
    )


def check_code_coverage(
    df: DataFrame, codes_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return observed categories with no code ('uncoded') and codes that no ride uses ('unused')."""
    observed_df = (
        df.select(_unpivot_categories(features))
        .groupBy("feature", "category")
        .agg(count("*").alias("rides"))
        .withColumn("model_name", explode_literals(MODEL_NAMES))
    )
    served_codes_df = codes_df.filter(
        col("model_name").isin(*MODEL_NAMES) & col("feature").isin(*features)
    )
    is_unused = col("rides").isNull()
    is_uncoded = col("category_code").isNull()
    return (
        observed_df.join(served_codes_df, list(CODE_KEY), "full")
        .filter(is_unused | is_uncoded)
        .select(
            *CODE_KEY,
            when(is_unused, "unused").otherwise("uncoded").alias("code_status"),
            zeroifnull("rides").alias("rides"),
            "category_code",
        )
    )

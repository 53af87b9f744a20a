"""Jobs that validate an incoming roster and prepare it for training and serving."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from straphanger.operators import categories, roster_quality
from straphanger.operators.golden import complete_rows
from straphanger.operators.splits import (
    TRAIN,
    VALID,
    Split,
    in_model_b,
    build_training_rows,
)
from straphanger.settings import CATEGORICAL_FEATURES, FEATURES
from straphanger.sources import schemas
from straphanger.sources.storage import Storage
from straphanger.sources.tables import validate_schema, write_table

log = logging.getLogger(__name__)


def check_roster(
    roster: DataFrame, holidays: DataFrame, user_types: DataFrame, output_path: str
) -> DataFrame:
    """Validate a roster against its schema and data quality rules and return each row's violations.

    A schema mismatch fails the job. Invalid rows are written to ``output_path/quarantine``, and
    violation counts per file and rule to ``output_path/counts``.
    """
    validate_schema(roster, schemas.ROSTER_SCHEMA)
    invalid_rows = roster_quality.find_invalid_rows(roster, holidays, user_types)
    violations = roster_quality.explode_violations(
        write_table(invalid_rows, f"{output_path}/quarantine")
    )
    counts = violations.groupBy("file_date", "rule_name").agg(
        count("*").alias("row_count")
    )
    write_table(counts, f"{output_path}/counts")
    return violations


def write_training_set(roster: DataFrame, split: Split, output_path: str) -> DataFrame:
    """Write features and labels with a folder per split, and the set sizes to ``_counts.json``."""
    observation = Observation()
    count_exprs = [
        count_if((col("split_name") == split_name) & model_filter).alias(
            f"{split_name}_rows_{suffix}"
        )
        for split_name in (TRAIN, VALID)
        for suffix, model_filter in (("a", lit(True)), ("b", in_model_b()))
    ]
    df = split.assign(build_training_rows(roster))
    df = df.select("row_id", "split_name", *FEATURES, "y", "seconds_label")
    written_df = write_table(
        df.observe(observation, *count_exprs), output_path, divided_by=["split_name"]
    )
    Storage(roster.sparkSession).write_json(
        f"{output_path}/_counts.json", observation.get
    )
    log.info("training set written to %s: %s", output_path, observation.get)
    return written_df


def write_code_mappings(
    codes: DataFrame, partition_columns: list[str], output_path: str
) -> None:
    """Write one JSON document ``{feature: {category: code}}`` per partition."""
    categories.codes_to_mappings(codes, partition_columns).write.partitionBy(
        *partition_columns
    ).json(output_path)


def export_category_codes(roster: DataFrame, output_path: str) -> DataFrame:
    """Fit each model's category codes, write the mappings, and return the codes as read back."""
    write_code_mappings(
        categories.fit_codes(build_training_rows(roster)), ["model_name"], output_path
    )
    mapping_ddl = ", ".join(
        f"{feature} map<string, int>" for feature in CATEGORICAL_FEATURES
    )
    stored_mappings = roster.sparkSession.read.schema(
        f"{mapping_ddl}, model_name string"
    ).json(output_path)
    return categories.mappings_to_codes(stored_mappings, ["model_name"])


def encode_rides(roster: DataFrame, codes: DataFrame, output_path: str) -> DataFrame:
    """Encode complete rides for both models. Unmapped values go to ``output_path/skipped``."""
    encoded_df = categories.with_codes(
        complete_rows(roster).select("row_id", *CATEGORICAL_FEATURES), codes
    )
    encoded_df = write_table(encoded_df, f"{output_path}/encoded")
    write_table(categories.find_uncoded_values(encoded_df), f"{output_path}/skipped")
    return categories.unpivot_codes_by_model(encoded_df)

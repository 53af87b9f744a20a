"""Read training run directories into a DataFrame with one row per text file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, split

from straphanger.settings import MODEL_NAMES

# Artifact file names that a run directory may contain.
RUN_RECORD_FILE = "metrics.json"
TRAINING_LOG_FILE = "train_log.txt"
GOLDEN_SAMPLES_FILE = "golden_test_samples.json"
BACKEND_RESPONSES_FILE = "golden_backend.json"
TEXT_MODEL_FILES = tuple(f"{model}.txt" for model in MODEL_NAMES)


def read_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read known artifacts from the directories directly under ``root``, in the ``run_files`` schema."""
    file_names = ",".join(
        (
            RUN_RECORD_FILE,
            TRAINING_LOG_FILE,
            GOLDEN_SAMPLES_FILE,
            BACKEND_RESPONSES_FILE,
            *TEXT_MODEL_FILES,
        )
    )
    path_parts = split("path", "/")
    return (
        spark.read.format("binaryFile")
        .load(f"{root}/[^_.]*/{{{file_names}}}")
        .select(
            col("path").alias("file_path"),
            element_at(path_parts, -2).alias("run_ts"),
            element_at(path_parts, -1).alias("file_name"),
            col("content").cast("string").alias("file_text"),
        )
    )


def filter_by_file_name(run_files_df: DataFrame, *file_names: str) -> DataFrame:
    return run_files_df.filter(col("file_name").isin(*file_names))

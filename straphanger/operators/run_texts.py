"""Parse loss curves and category codes from the plain text files of past runs.

Every group comes from a single file, so group size is bounded by file size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    exists,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    shiftleft,
    struct,
    substring_index,
    try_element_at,
    when,
)

from straphanger.functions.documents import parse_json_strict
from straphanger.functions.rows import explode_non_null
from straphanger.functions.text import lines
from straphanger.operators.splits import TRAIN, VALID, is_valid
from straphanger.settings import (
    CATEGORICAL_FEATURES,
    MODEL_A,
    MODEL_B,
    EARLY_STOPPING_PATIENCE,
)
from straphanger.sources.run_folders import (
    TEXT_MODEL_FILES,
    TRAINING_LOG_FILE,
    filter_by_file_name,
)

# Name of each model's loss metric in the training log.
LOSS_NAMES = {MODEL_A: "binary_logloss", MODEL_B: "l2"}

# Patterns for a loss line, such as "[50]<tab>train's l2: 51234.5<tab>valid's l2: 53001.2".
_NUMBER_PATTERN = r"\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_LOSS_ENTRY_PATTERN = rf"\t(?:train|valid|valid_0)'s (?:{'|'.join(LOSS_NAMES.values())}): {_NUMBER_PATTERN}"
_LOSS_LINE_PATTERN = rf"\A\[\d+\](?:{_LOSS_ENTRY_PATTERN})++\z"


def format_loss_line(model_name: str, round_no: int, losses: dict[str, float]) -> str:
    """Format losses keyed by split name as a log line that ``parse_logged_losses`` can read."""
    entries = (
        f"{split}'s {LOSS_NAMES[model_name]}: {loss:.6g}"
        for split, loss in losses.items()
    )
    return "\t".join([f"[{round_no}]", *entries])


def parse_logged_losses(run_files: DataFrame) -> DataFrame:
    """Return the first logged loss for each run, model, split and round."""
    entry = col("entry")
    round_no = btrim(substring_index("line", "\t", 1), lit("[]")).try_cast("int")
    return (
        filter_by_file_name(run_files, TRAINING_LOG_FILE)
        .select("run_ts", posexplode(lines("file_text")).alias("line_no", "line"))
        .filter(col("line").rlike(_LOSS_LINE_PATTERN))
        .select("*", round_no.alias("round_no"))
        .select("*", posexplode(F.split("line", "\t")).alias("entry_no", "entry"))
        .filter((col("entry_no") > 0) & col("round_no").isNotNull())
        .groupBy(
            "run_ts",
            when(entry.contains(LOSS_NAMES[MODEL_A]), MODEL_A)
            .otherwise(MODEL_B)
            .alias("model_name"),
            when(entry.startswith(TRAIN), TRAIN).otherwise(VALID).alias("split_name"),
            "round_no",
        )
        .agg(
            min_by(
                substring_index(entry, " ", -1).cast("double"),
                shiftleft(col("line_no").cast("bigint"), 32) + col("entry_no"),
            ).alias("loss")
        )
    )


def simulate_early_stopping(
    losses: DataFrame, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Find where each logged fit would stop after ``patience`` rounds without improvement."""
    fit_keys = ["run_ts", "model_name"]
    window = Window.partitionBy(*fit_keys).orderBy("round_no")
    round_no = col("round_no")
    running_best = col("best")
    should_stop = round_no - running_best["round_no"] >= patience
    first_stop = F.min(when(should_stop, struct(round_no, running_best)))
    final_best = coalesce(first_stop["best"], F.min(running_best))
    return (
        losses.filter(is_valid())
        .withColumn("best", F.min(struct("loss", "round_no")).over(window))
        .groupBy(*fit_keys)
        .agg(
            final_best["round_no"].alias("best_round"),
            final_best["loss"].alias("best_loss"),
            first_stop["round_no"].alias("stop_round"),
            F.max(round_no).alias("last_round"),
        )
    )


def _parse_category_lists() -> Column:
    """Parse the five category lists on a text model's last non-blank line; null if malformed."""
    last_line = try_element_at(
        F.filter(lines("file_text"), lambda x: x.rlike(r"\S")), lit(-1)
    )
    category_lists = parse_json_strict(
        regexp_extract(last_line, r"(?s):(.*)", 1), "array<array<string>>"
    )
    valid_lists = F.filter(
        array(category_lists),
        lambda parsed: (array_size(parsed) == len(CATEGORICAL_FEATURES))
        & ~exists(parsed, isnull),
    )
    return get(valid_lists, 0)


def parse_category_codes(run_files: DataFrame) -> DataFrame:
    """Return each text model's category codes. A category's code is its last index in its list."""
    model_name = substring_index("file_name", ".", 1).alias("model_name")
    return (
        filter_by_file_name(run_files, *TEXT_MODEL_FILES)
        .select(
            "run_ts",
            model_name,
            explode_non_null(_parse_category_lists()).alias("lists"),
        )
        .select(
            "run_ts", "model_name", posexplode("lists").alias("feature_no", "values")
        )
        .select(
            "run_ts",
            "model_name",
            lit(list(CATEGORICAL_FEATURES))[col("feature_no")].alias("feature"),
            posexplode("values").alias("place", "category"),
        )
        .filter(col("category").isNotNull())
        .groupBy("run_ts", "model_name", "feature", "category")
        .agg(F.max("place").alias("category_code"))
    )


def find_malformed_models(run_files: DataFrame) -> DataFrame:
    """Return the text model files that do not end with valid category lists."""
    model_files = filter_by_file_name(run_files, *TEXT_MODEL_FILES)
    return model_files.filter(_parse_category_lists().isNull()).select(
        "run_ts", "file_path"
    )

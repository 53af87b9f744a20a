"""Jobs that load artifacts from past training runs and report malformed files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from straphanger.operators import golden, run_records, run_texts
from straphanger.plans.datasets import write_code_mappings
from straphanger.session import run_concurrently
from straphanger.sources.keyed_table import KeyedTable
from straphanger.sources.tables import write_table


def load_runs(run_files: DataFrame, output: str) -> DataFrame:
    """Upsert the run records into ``output/runs`` and return the full table.

    Each load writes malformed records to ``output/quarantine`` and runs without a record to
    ``output/unrecorded``, both partitioned by load number.
    """
    spark = run_files.sparkSession
    runs = run_records.flatten(run_records.parse_records(run_files))
    table = KeyedTable(spark, f"{output}/runs", runs.schema.toDDL(), ["run_ts"])
    table.upsert(runs)
    load_partition = f"load={table.version}"
    malformed_records = run_records.find_malformed_records(run_files)
    runs_without_record = run_records.find_runs_without_record(run_files)
    run_concurrently(
        spark,
        [
            lambda: write_table(
                malformed_records, f"{output}/quarantine/{load_partition}"
            ),
            lambda: write_table(
                runs_without_record, f"{output}/unrecorded/{load_partition}"
            ),
        ],
    )
    return table.read()


def extract_codes(run_files: DataFrame, output: str) -> DataFrame:
    """Extract and return the category codes from saved text-format models.

    Under ``output``, writes the ``codes`` table, one JSON document per run and model to
    ``mappings``, category counts per feature to ``counts``, and malformed models to ``unreadable``.
    """
    codes = write_table(run_texts.parse_category_codes(run_files), f"{output}/codes")
    model_keys = ["run_ts", "model_name"]
    counts = codes.groupBy(*model_keys, "feature").agg(count("*").alias("categories"))
    run_concurrently(
        run_files.sparkSession,
        [
            lambda: write_code_mappings(codes, model_keys, f"{output}/mappings"),
            lambda: write_table(counts, f"{output}/counts"),
            lambda: write_table(
                run_texts.find_malformed_models(run_files), f"{output}/unreadable"
            ),
        ],
    )
    return codes


def load_golden_samples(run_files: DataFrame, output: str) -> DataFrame:
    """Load the golden samples of all releases, listing malformed files in ``output/unreadable``."""
    write_table(golden.unreadable_sample_files(run_files), f"{output}/unreadable")
    return golden.stored_samples(run_files)


def compare_backend(run_files: DataFrame, output: str) -> DataFrame:
    """Validate backend responses; write results to ``output/samples`` and ``output/releases``."""
    comparison = write_table(
        golden.compare_with_backend(run_files), f"{output}/samples"
    )
    write_table(golden.release_verdicts(comparison), f"{output}/releases")
    return comparison

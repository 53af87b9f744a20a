"""Five-stage pipeline that turns raw documents into a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``: ``docs`` is the previous stage's output, and
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages but the last preserve their input columns. Handling of null, empty and duplicate rows is
documented on each stage's operator; empty input produces empty output.

When run with ``spark-submit corpus_pipeline.py --data DATA --output OUT``, the job checkpoints each
stage's output and can resume after an interruption.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from straphanger.llm import decontamination, lines, minhash, mixing, quality
from straphanger.llm.corpus import read_corpus_table
from straphanger.llm.queries import fit_balanced_mixture, train_quality_model
from straphanger.llm.workspace import Workspace, store
from straphanger.session import build_session
from straphanger.sources.storage import Storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are rejected by the compression classifier."""
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines (first wins), drop documents left empty, and recompute ``n_chars``."""
    return lines.drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 80% overlap in five-word shingles."""
    return minhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to balance sources and languages; adds ``copy_no``."""
    return mixing.resample(
        docs, fit_balanced_mixture(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's output to ``output/<stage name>`` and return row counts by stage name.

    Output is staged and renamed into place once complete; stages whose directory already exists are
    skipped. Fails if ``output`` was initialized from a different ``sf_dir``.
    """
    storage, row_counts = Storage(spark), {}
    docs = read_corpus_table(spark, sf_dir, "documents")
    storage.pin(output, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not storage.exists(stage_dir):
            with storage.publishing(stage_dir) as temp_dir:
                store(stage(spark, docs, sf_dir), temp_dir)
        docs = spark.read.parquet(stage_dir)
        row_counts[name] = docs.count()
    return row_counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="has documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="gets one table per stage")
    args = parser.parse_args(argv)
    for name, n_rows in write_stages(build_session(), args.data, args.output).items():
        print(f"{name}: {n_rows} rows")


if __name__ == "__main__":
    main()

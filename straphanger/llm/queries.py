"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    map_entries,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from straphanger.llm import (
    block_anchors,
    decontamination,
    lines,
    minhash,
    mixing,
    personal_data,
    quality,
    repeated_bytes,
    warc,
)
from straphanger.llm.capture_index import CaptureIndex
from straphanger.llm.corpus import read_corpus_table
from straphanger.session import new_scratch_path


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit the compression-based quality classifier, excluding held-out labels."""
    return quality.fit_quality_model(documents, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, along with its holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_corpus_table(spark, data_dir, "labels"))
    scores = quality.score_quality(documents, model)
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity of five-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return minhash.find_near_duplicate_groups(
        documents, minhash.MinHashSettings(min_percent=85)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that share at least 80% of their words with an earlier line."""
    deduplicated = lines.find_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = size("removed").cast("bigint").alias("n_removed")
    return deduplicated.select("doc_id", "n_lines", n_removed, "removed", "text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return removal counts and a digest of the output."""
    deduplicated = repeated_bytes.remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier texts; return counts and a digest of the output."""
    deduplicated = block_anchors.remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(documents, benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = personal_data.RULE_KINDS
    detections = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return detections.spans.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and return its record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    index = CaptureIndex.build(warc.write_archive(pages, archive_dir), archive_dir)
    captures = index.find_urls(pages.select(warc.target_uri().alias("url")))
    records = warc.read_records(captures, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def fit_balanced_mixture(documents: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Fit a mixture that weights sources and languages by the square root of their size.

    Languages are predicted because ``lang`` is only reliable for documents reviewed in ``labels``.
    """
    reviewed = documents.join(labels, "doc_id", "left_semi")
    domain_labels = reviewed.select("doc_id", col("lang").alias("domain"))
    return mixing.fit_mixture(
        documents, mixing.fit_domain_model(documents, domain_labels)
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and balanced-mixture sampling rate and copies."""
    documents = read_corpus_table(spark, data_dir, "documents")
    rates = fit_balanced_mixture(
        documents, read_corpus_table(spark, data_dir, "labels")
    ).rates
    entries = map_entries("posteriors")
    top_domain = array_max(transform(entries, lambda e: struct(e["value"], e["key"])))
    top_domain = top_domain.cast("struct<posterior: double, domain: string>")
    return rates.withColumn("best", top_domain).select(
        "doc_id",
        "source",
        "n_tokens",
        "best.domain",
        "best.posterior",
        "rate",
        "copies",
    )

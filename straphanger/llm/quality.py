"""Compression-based text quality classifier.

One Zstandard dictionary is trained on texts labelled good and one on texts labelled bad. A text
compresses better with the dictionary of the class it resembles, and logistic regression maps the
normalised difference between its two compressed sizes to the probability that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    when,
    xxhash64,
)

from straphanger.llm.corpus import join_annotations, deduplicate_by_id, select_texts
from straphanger.llm.workspace import Workspace

DEFAULT_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_BLOCK_BYTES = 2048
_SNIPPET_BYTES = 1024
_MIN_SNIPPETS = 16
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the logistic calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good, or 0 for a null or empty text."""
        dictionaries = self.dictionaries
        weights = np.array(self.weights)

        @arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _build_compressors(dictionaries)
            for texts in batches:
                features = _extract_features(
                    (text.as_py() for text in texts), compressors
                )
                yield pa.array(_sigmoid(features @ weights))

        text_bytes = coalesce(text, lit("")).cast("binary")
        return when(length(text_bytes) > 0, probability(text_bytes)).otherwise(0.0)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 2_000,
    sample_bytes: int = 4 << 20,
    dictionary_bytes: int = 110 << 10,
) -> QualityModel:
    """Train on the documents that ``labels`` (doc_id, quality) marks as 1 (good) or 0 (bad).

    Whole texts are sampled at random, up to ``sample_rows`` rows and ``sample_bytes`` bytes per
    class. Only this sample is collected to the driver. Empty texts, other label values and
    documents with conflicting labels are ignored. The calibration is fitted on out-of-fold
    features. If either class is empty, all texts get the same score: the smoothed fraction of good
    labels, or 0.5 if there are no labels.
    """
    texts = select_texts(deduplicate_by_id(documents))
    class_samples = _sample_texts_by_class(texts, labels, sample_rows, sample_bytes)
    if not all(class_samples):
        odds = (len(class_samples[1]) + 1) / (len(class_samples[0]) + 1)
        return QualityModel((b"", b""), (float(np.log(odds)), 0.0, 0.0))

    features, is_good = [], []
    for fold in range(_NUM_FOLDS):
        train_samples = [
            [text for i, text in enumerate(sample) if i % _NUM_FOLDS != fold]
            for sample in class_samples
        ]
        compressors = _build_compressors(
            _train_dictionary(sample, dictionary_bytes) for sample in train_samples
        )
        for label, sample in enumerate(class_samples):
            features.append(_extract_features(sample[fold::_NUM_FOLDS], compressors))
            is_good += [label] * len(features[-1])
    weights = _fit_platt_scaling(np.concatenate(features), np.array(is_good))
    bad_dictionary, good_dictionary = (
        _train_dictionary(sample, dictionary_bytes) for sample in class_samples
    )
    return QualityModel((bad_dictionary, good_dictionary), tuple(weights.tolist()))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    IDs follow the rules in :mod:`straphanger.llm.corpus`. Empty input gives empty output.
    """
    scored = deduplicate_by_id(documents).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, with all their columns."""
    return deduplicate_by_id(documents).filter(model.score("text") >= threshold)


def _sample_texts_by_class(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[list[bytes]]:
    """Collect a random sample of bad texts and one of good texts, each in sampling order."""
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
    )
    sizes = texts.select("doc_id", octet_length("text").alias("size"))
    eligible = join_annotations(
        sizes.filter(col("size").between(1, max_bytes)), consistent_labels, "inner"
    )
    random_order = xxhash64("doc_id"), "doc_id"
    with Workspace(texts.sparkSession) as workspace:
        eligible = workspace.store(eligible)
        bad_docs, good_docs = (
            eligible.filter(col("label") == label)
            .orderBy(*random_order)
            .limit(max_rows)
            for label in (0, 1)
        )
        label_window = Window.partitionBy("label").orderBy(*random_order)
        sampled_docs = bad_docs.union(good_docs).withColumn(
            "place", F.sum("size").over(label_window)
        )
        sampled_docs = broadcast(sampled_docs.filter(col("place") <= max_bytes))
        rows = (
            texts.join(sampled_docs, "doc_id")
            .select("label", "place", "text")
            .collect()
        )
    return [
        [row.text.encode() for row in sorted(rows) if row.label == label]
        for label in (0, 1)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary of up to ``size`` bytes, or use the raw texts if the sample is too small."""
    joined = b"\n".join(texts)
    if len(joined) <= max(size, _MIN_SNIPPETS * _SNIPPET_BYTES):
        return joined[:size]
    snippets = [
        joined[start : start + _SNIPPET_BYTES]
        for start in range(0, len(joined), _SNIPPET_BYTES)
    ]
    return zstandard.train_dictionary(
        size, snippets, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressors(dictionaries: Iterable[bytes]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
            write_dict_id=False,
            write_content_size=False,
        )
        for dictionary in dictionaries
    ]


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    """Split the text into evenly sized blocks, compress each separately and sum the sizes.

    In a single frame, a long text would mostly match against its own earlier content, so the
    trained dictionary would only affect the beginning.
    """
    n_blocks = max(math.ceil(len(text) / _BLOCK_BYTES), 1)
    bounds = (len(text) * i // n_blocks for i in range(n_blocks + 1))
    return sum(
        len(compressor.compress(text[start:end])) for start, end in pairwise(bounds)
    )


def _extract_features(
    texts: Iterable[bytes], compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return an intercept, the normalised size difference and the log compression ratio per text.

    A highly repetitive text compresses well with either dictionary, so its size difference is a
    weak signal. The compression ratio lets the model account for that.
    """
    sizes = [
        [len(text), *(_compressed_size(text, compressor) for compressor in compressors)]
        for text in texts
    ]
    raw_size, bad_size, good_size = np.array(sizes, dtype=float).reshape(-1, 3).T
    difference = (bad_size - good_size) / (bad_size + good_size)
    min_size = np.minimum(bad_size, good_size)
    ratio = min_size / np.maximum(raw_size, min_size)
    return np.column_stack([np.ones(len(raw_size)), difference, np.log(ratio)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights by logistic regression on smoothed 0/1 labels."""
    n_good = is_good.sum()
    targets = np.where(
        is_good, (n_good + 1) / (n_good + 2), 1 / (len(is_good) - n_good + 2)
    )
    penalty = np.diag(_RIDGE_PENALTY * features.var(axis=0) + 1e-9)
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + penalty @ weights
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + penalty
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    return weights

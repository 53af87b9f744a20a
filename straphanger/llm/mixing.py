"""Resample a corpus to match target weights for sources and predicted domains.

A naive Bayes classifier, trained on a labelled table, gives each document a probability for each
domain, and the document's tokens count towards all domains in those proportions. A single sampling
rate per domain therefore cannot meet the targets. Instead, projected gradient descent finds a
nonnegative rate for every document that minimises the squared error of the expected token totals.

All processing of the corpus uses built-in Spark functions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    equal_null,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from straphanger.llm.corpus import (
    join_annotations,
    deduplicate_by_id,
    quoted,
    select_texts,
    unique_column_name,
)
from straphanger.llm.workspace import Workspace, store
from straphanger.session import create_small_df

log = logging.getLogger(__name__)

MAX_DOMAINS = 64
MAX_SOURCES = 10_000
UNLABELLED = "unlabelled"

# One match per word. The classifier uses the capture group: the word's leading letters and digits.
_WORD_STEM_PATTERN = r"(?=\S)([\p{L}\p{N}]*+)\S*+"
_NUM_WORD_SLOTS = 1 << 16
_CHECKPOINT_INTERVAL = 8
_SAFE_STRIDE, _LONGEST_STRIDE = 0.5, 16.0

Weights = Mapping[str | None, float] | Callable[[Mapping[str | None, float]], Mapping]
"""Relative weights by name, or a function that derives them from available token counts by name.
Omitted names get a target of zero. Names with no available tokens are ignored."""


def temperature_weights(power: float) -> Weights:
    """Weight by token count raised to ``power``: 1 keeps the current mix, 0 makes it uniform."""
    return lambda token_counts: {
        name: tokens**power for name, tokens in token_counts.items()
    }


class DomainModel(NamedTuple):
    """Naive Bayes model. ``evidence`` holds per-domain log likelihoods by hashed word ``slot``."""

    domains: list[str]
    log_priors: list[float]
    evidence: DataFrame


@dataclass(frozen=True)
class MixSettings:
    """Mixing targets and optimiser settings.

    ``size`` is the target token count as a multiple of the available tokens. Sampling rates have
    no upper bound unless ``max_rate`` is set, which may make the targets infeasible.

    A target is met if its error is at most ``tolerance`` of all target tokens and at most
    ``own_tolerance`` of the target itself, which keeps small targets accurate. Optimisation stops
    when all targets are met, when the loss plateaus on infeasible targets, or after ``max_steps``.
    """

    domain_weights: Weights = temperature_weights(0.5)
    source_weights: Weights = temperature_weights(0.5)
    size: float = 1.0
    max_rate: float | None = None
    tolerance: float = 4e-4
    max_steps: int = 200
    seed: int = 0
    own_tolerance: float = 5e-3


class Mixture(NamedTuple):
    """Fitted sampling rates and the resulting token totals.

    ``rates`` has one row per document: ``doc_id``, ``source``, ``n_tokens``, ``posteriors`` by
    domain, ``rate`` and ``copies`` (the stochastically rounded rate). ``totals`` has one row per
    ``facet`` (domain or source) and ``name``, with the available (``supply``), ``target`` and
    ``expected`` token counts and an ``is_met`` flag.
    """

    rates: DataFrame
    totals: DataFrame


def fit_domain_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> DomainModel:
    """Train on at most ``sample_rows`` random rows of ``labels`` (``doc_id``, ``domain``).

    Rows with nulls, duplicate rows and rows for unknown documents are ignored. A document may have
    several domains. If no labelled rows remain, the model has a single domain, ``UNLABELLED``.
    """
    texts = select_texts(deduplicate_by_id(documents))
    valid_labels = (
        labels.select("doc_id", col("domain").cast("string")).dropna().distinct()
    )
    valid_labels = valid_labels.join(texts.select("doc_id"), "doc_id")
    with Workspace(documents.sparkSession) as workspace:
        random_order = xxhash64("doc_id", "domain")
        sample = workspace.store(valid_labels.orderBy(random_order).limit(sample_rows))
        doc_counts = dict(
            _collect_bounded(sample.groupBy("domain").count(), MAX_DOMAINS, "domains")
        )
        doc_counts = doc_counts or {UNLABELLED: 1}

        word_slots = _explode_word_slots(
            texts.join(broadcast(sample), "doc_id"), "domain"
        ).dropna()
        smoothed_counts = array(
            *(count_if(col("domain") == domain) + 1 for domain in doc_counts)
        )
        counts = workspace.store(
            word_slots.groupBy("slot").agg(smoothed_counts.alias("counts"))
        )
        totals = counts.agg(
            *(F.sum(col("counts")[k]) for k in range(len(doc_counts)))
        ).first()
        log_probs = array(
            *(F.log(col("counts")[k] / (n or 1)) for k, n in enumerate(totals))
        )
        log_likelihoods = store(counts.select("slot", log_probs.alias("evidence")))
    return DomainModel(
        list(doc_counts), np.log(list(doc_counts.values())).tolist(), log_likelihoods
    )


def fit_mixture(
    documents: DataFrame, model: DomainModel, settings: MixSettings = MixSettings()
) -> Mixture:
    """Fit a sampling rate per document. ``documents`` must have a nullable ``source`` column.

    Tokens are words. A text that is null or has no words gets the prior as its posteriors and a
    rate of 0. Infeasible targets are approximated as closely as possible, flagged in ``totals`` and
    logged as a warning. IDs follow the rules in :mod:`straphanger.llm.corpus`. Empty input gives
    empty output.
    """
    spark = documents.sparkSession
    with Workspace(spark) as workspace:
        doc_stats = workspace.store(
            _compute_posteriors(deduplicate_by_id(documents), model)
        )
        source_rows = _collect_bounded(
            doc_stats.select("source").distinct(), MAX_SOURCES, "sources"
        )
        sources = [row.source for row in source_rows]
        source_lookup = [
            {"name": name, "source_no": index} for index, name in enumerate(sources)
        ]
        source_lookup = broadcast(
            create_small_df(spark, source_lookup, "name string, source_no int")
        )
        initial_rate = (col("n_tokens") > 0).cast("double") * _initial_rate(settings)
        doc_stats = doc_stats.join(
            source_lookup, equal_null("source", "name")
        ).withColumn("rate", initial_rate)
        doc_stats, totals = _optimize_rates(
            doc_stats, model.domains, sources, settings, workspace
        )
        _warn_unmet_targets(totals)

        uniform_draw = (
            shiftrightunsigned(xxhash64("doc_id", lit(settings.seed)), 11) / 2.0**53
        )
        rates = doc_stats.select(
            "doc_id",
            "source",
            "n_tokens",
            map_from_arrays(lit(model.domains), "posteriors").alias("posteriors"),
            "rate",
            floor(col("rate") + uniform_draw).cast("int").alias("copies"),
        )
        metric_fields = "supply double, target double, expected double"
        schema = f"facet string, name string, {metric_fields}, is_met boolean"
        return Mixture(store(rates), create_small_df(spark, totals, schema))


def resample(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``copies`` rows per document, with all its columns and a 1-based ``copy_no``."""
    copies_col = unique_column_name(documents, "copies")
    copy_counts = mixture.rates.filter("copies > 0").select(
        "doc_id", col("copies").alias(copies_col)
    )
    columns = [quoted(name) for name in documents.columns if name.lower() != "copy_no"]
    copy_no = explode(sequence(lit(1), copies_col)).alias("copy_no")
    return join_annotations(deduplicate_by_id(documents), copy_counts, "inner").select(
        *columns, copy_no
    )


def _collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    rows = df.orderBy(*df.columns).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"cannot mix more than {max_rows} {description}; group them first"
        )
    return rows


def _explode_word_slots(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per word with its hashed ``slot``. A text without words gets one null slot."""
    stems = regexp_extract_all(lower("text"), lit(_WORD_STEM_PATTERN), 1)
    words = df.select(*keep_cols, explode_outer(stems).alias("word"))
    slot = when(col("word").isNotNull(), pmod(xxhash64("word"), _NUM_WORD_SLOTS))
    return words.select(*keep_cols, slot.alias("slot"))


def _compute_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Compute ``n_tokens`` and the array of domain ``posteriors`` for each document.

    Words in a text are strongly correlated, so the log likelihood is scaled to grow only with the
    square root of the word count. Plain naive Bayes would be overconfident on every long text.
    """
    texts = documents.select("doc_id", col("source").cast("string"), "text")
    domain_indices = range(len(model.domains))
    sums = array(*(zeroifnull(F.sum(col("evidence")[k])) for k in domain_indices))
    log_likelihoods = (
        _explode_word_slots(texts, "doc_id", "source")
        .join(broadcast(model.evidence), "slot", "left")
        .groupBy("doc_id", "source")
        .agg(count("slot").alias("n_tokens"), sums.alias("sums"))
    )
    scale = sqrt(greatest("n_tokens", lit(1)))
    logits = array(
        *(col("sums")[k] / scale + model.log_priors[k] for k in domain_indices)
    )
    odds = array(*(exp(col("logits")[k] - array_max("logits")) for k in domain_indices))
    posteriors = array(*(col("odds")[k] / col("all_odds") for k in domain_indices))
    return (
        log_likelihoods.withColumn("logits", logits)
        .withColumn("odds", odds)
        .withColumn("all_odds", sum(col("odds")[k] for k in domain_indices))
        .select("doc_id", "source", "n_tokens", posteriors.alias("posteriors"))
    )


def _compute_token_targets(
    weights: Weights, names: list, available: np.ndarray, size: float
) -> np.ndarray:
    weights = (
        weights(dict(zip(names, available.tolist()))) if callable(weights) else weights
    )
    shares = np.array([weights.get(name, 0.0) for name in names], float) * (
        available > 0
    )
    if available.any() and (shares.min() < 0 or not shares.any()):
        raise ValueError(
            "weights must not be negative, and some name at hand needs a positive one"
        )
    return shares / (shares.sum() or 1) * size * available.sum()


def _warn_unmet_targets(totals: list[dict]) -> None:
    if unmet := [total for total in totals if not total["is_met"]]:
        worst = max(unmet, key=lambda total: abs(total["expected"] - total["target"]))
        example = "{facet} {name} gets {expected:.0f} tokens for {target:.0f}".format(
            **worst
        )
        log.warning(
            "%d of %d mixing targets are not met; %s", len(unmet), len(totals), example
        )


def _effective_max_rate(settings: MixSettings) -> float:
    return np.inf if settings.max_rate is None else settings.max_rate


def _initial_rate(settings: MixSettings) -> float:
    return min(settings.size, _effective_max_rate(settings))


def _apply_rate_update(
    deltas: np.ndarray, n_domains: int, settings: MixSettings
) -> Column:
    """Subtract the document's domain and source deltas from ``rate`` and clip it to its bounds."""
    delta_array = lit(deltas)
    domain_delta = sum(col("posteriors")[k] * delta_array[k] for k in range(n_domains))
    rate = col("rate") - domain_delta - delta_array[col("source_no") + n_domains]
    upper_bound = when(col("n_tokens") > 0, _effective_max_rate(settings)).otherwise(
        0.0
    )
    return least(greatest(rate, lit(0.0)), upper_bound)


def _optimize_rates(
    doc_stats: DataFrame,
    domains: list,
    sources: list,
    settings: MixSettings,
    workspace: Workspace,
) -> tuple[DataFrame, list[dict]]:
    """Optimise ``rate`` by projected gradient descent, with one aggregation pass per step.

    Each squared residual is divided by the available tokens of its domain or source, and each
    document's update is weighted by its token count. The curvature is then at most 1 for each of
    the two facets, so a step size of 1/2 is always safe. That converges slowly once rates reach
    their bounds, so after a step that reduces the loss, the next step size comes from the observed
    curvature (Barzilai-Borwein). Steps that increase the loss are rejected; otherwise the descent
    would oscillate around infeasible targets.
    """

    def sum_expected_tokens(df: DataFrame) -> np.ndarray:
        """Return the expected token totals per domain, followed by those per source."""
        tokens = col("rate") * col("n_tokens")
        sums = [F.sum(tokens * col("posteriors")[k]) for k in range(len(domains))]
        crosstab = np.zeros((len(sources), len(domains)))
        for source_no, *domain_totals in df.groupBy("source_no").agg(*sums).collect():
            crosstab[source_no] = domain_totals
        return np.append(crosstab.sum(axis=0), crosstab.sum(axis=1))

    available = sum_expected_tokens(doc_stats.withColumn("rate", lit(1.0)))
    targets = np.append(
        _compute_token_targets(
            settings.domain_weights, domains, available[: len(domains)], settings.size
        ),
        _compute_token_targets(
            settings.source_weights, sources, available[len(domains) :], settings.size
        ),
    )
    scale = np.where(available > 0, available, 1)
    tolerances = np.minimum(
        settings.tolerance * targets[: len(domains)].sum(),
        np.where(targets > 0, settings.own_tolerance * targets, np.inf),
    )
    expected = available * _initial_rate(settings)
    step_size = _SAFE_STRIDE
    for step in range(1, settings.max_steps + 1):
        residuals = expected - targets
        if (abs(residuals) <= tolerances).all():
            break
        gradient = residuals / scale
        candidate = doc_stats.withColumn(
            "rate", _apply_rate_update(step_size * gradient, len(domains), settings)
        )
        old_totals = expected
        new_totals = sum_expected_tokens(candidate)
        loss_ratio = (new_totals - targets) ** 2 @ (1 / scale) / (residuals @ gradient)
        if loss_ratio < 1:
            doc_stats, expected = candidate, new_totals
        if step % _CHECKPOINT_INTERVAL == 0:
            doc_stats = workspace.store(doc_stats)

        if loss_ratio < 0.999:
            curvature = (
                (old_totals - expected) @ gradient / (step_size * residuals @ gradient)
            )
            step_size = float(np.clip(1 / curvature, _SAFE_STRIDE, _LONGEST_STRIDE))
        elif step_size > _SAFE_STRIDE:
            step_size = _SAFE_STRIDE
        else:
            break

    keys = [("domain", name) for name in domains] + [
        ("source", name) for name in sources
    ]
    is_met = abs(expected - targets) <= tolerances
    metrics = zip(
        available.tolist(), targets.tolist(), expected.tolist(), is_met.tolist()
    )
    fields = "facet", "name", "supply", "target", "expected", "is_met"
    return doc_stats, [
        dict(zip(fields, (*key, *values))) for key, values in zip(keys, metrics)
    ]

"""Detect personal data (PII) with regex rules, then bootstrap from the contexts of their matches.

Every identifier-like string in the corpus is an *instance*, and the adjacent words form its
*patterns*: the previous word, the previous two words and the next two words. Rule matches are the
seeds, and confidence propagates iteratively over the bipartite graph of patterns and instances. A
pattern is trusted if enough of its instances are known PII, and its other instances then count as
PII too. For example, "reach me at", learnt from phone numbers, finds chat handles no rule matches.

A final pass applies the trusted patterns to every token of every text, which finds letters-only
handles and short numbers. Such a token may be an ordinary word elsewhere, so it is flagged only
where it matches a trusted pattern and is not used to learn further patterns.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expm1,
    inline,
    lit,
    log1p,
    lower,
    pmod,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from straphanger.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    split_batches,
    concat_ranges,
    hash_windows,
)
from straphanger.llm.corpus import (
    join_annotations,
    join_skewed,
    deduplicate_by_id,
    select_texts,
)
from straphanger.llm.workspace import Workspace, store
from straphanger.operators.joins import join_lookup

RULE_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Detection rules. To keep matching linear on long runs, the email regex also consumes runs with no
# domain (its validator rejects them), and the IP regex never starts in the middle of a number.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Match a token containing a digit, an at sign or an underscore, plus any trailing digit groups.
_IDENTIFIER_MARKER_PATTERN = "[0-9@_]"
_IDENTIFIER_PATTERN = re.compile(
    rf"(?<![\w@.+/-])(?=[\w.+/-]*?{_IDENTIFIER_MARKER_PATTERN})[\w@.+/-]+(?:(?<=\d) \d[\d-]*)*+"
)
_MIN_IDENTIFIER_LENGTH = 5
_TOKEN_PATTERN = re.compile(r"[\w@]++(?:[.+/-]++[\w@]++)*+")

_CONTEXT_CHARS = 100
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)
_FILTER_SLOTS = 1 << 22
_SPAN_COLUMNS = ("doc_id", "kind", "start", "end")
_MENTION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "patterns": pa.list_(
            pa.struct({"pattern": pa.string(), "context": pa.int64()})
        ),
    }
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a pattern.

    A pattern needs at least ``min_support`` known instances, and their summed confidence must reach
    ``min_confidence`` as a fraction of all its instances. Its words must also be adjacent to an
    identifier in at least ``min_specificity`` of their occurrences in the corpus, which excludes
    generic contexts such as "of the".
    """

    min_support: int = 3
    min_confidence: float = 0.3
    min_specificity: float = 0.2


class PersonalDataFindings(NamedTuple):
    """Detected PII spans and the patterns learnt while finding them.

    ``spans`` has ``doc_id`` and ``spans``, an array of (kind, start, end) sorted by kind and start.
    Offsets are in code points and the end is exclusive. ``patterns`` has each trusted ``pattern``
    with its ``support`` and ``confidence``.
    """

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> PersonalDataFindings:
    """Find the spans of rule matches and discovered identifiers in each document.

    ``seeds`` may supply additional known identifiers in an ``instance`` column. Spans from
    different rules may overlap; discovered spans never overlap another span. Support counts
    distinct instances, so duplicate texts do not increase it. A null or empty text has no spans.
    Memory use scales with the longest text. IDs follow the rules in :mod:`straphanger.llm.corpus`.
    Empty input gives empty output.
    """
    texts = select_texts(deduplicate_by_id(documents))
    with Workspace(texts.sparkSession) as workspace:
        candidate_texts = texts.where(col("text").rlike(_IDENTIFIER_MARKER_PATTERN))
        mentions = workspace.store(
            candidate_texts.mapInArrow(
                _extract_mentions, from_arrow_schema(_MENTION_SCHEMA)
            )
        )
        known_instances = mentions.where(col("kind") != DISCOVERED_KIND).select(
            "instance"
        )
        if seeds is not None:
            known_instances = known_instances.union(seeds.select(lower("instance")))
        graph = workspace.store(
            _build_pattern_graph(mentions, texts, settings, workspace)
        )
        known_instances, patterns = _bootstrap_patterns(
            graph, known_instances, settings, workspace
        )

        known_lookup = known_instances.select("instance", lit(True).alias("is_known"))
        kind_order = array_position(
            lit([*RULE_KINDS, DISCOVERED_KIND]), col("kind")
        ).alias("order")
        sorted_spans = sort_array(
            collect_list(struct(kind_order, "kind", "start", "end"))
        )
        detections = (
            join_skewed(mentions.drop("patterns"), known_lookup, "instance")
            .select(*_SPAN_COLUMNS)
            .union(_match_trusted_patterns(texts, patterns))
            .groupBy("doc_id")
            .agg(
                transform(sorted_spans, lambda span: span.dropFields("order")).alias(
                    "spans"
                )
            )
        )
        detections, patterns = store(detections), store(patterns.drop("context"))
    spans = join_annotations(texts.select("doc_id"), detections)
    return PersonalDataFindings(
        spans.withColumn("spans", coalesce("spans", array())), patterns
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``, merging overlapping spans."""

    def mask_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @arrow_udf("string")
    def mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and mask_text(text, row_spans or []) for text, row_spans in rows],
            pa.string(),
        )

    return mask(text, spans)


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _find_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the rule matches, then the identifier-like strings that do not overlap them."""
    rules = (
        ("@", _EMAIL_PATTERN, lambda value: "@" in value),
        (".", _IP_PATTERN, _is_ip),
        ("", _CARD_PATTERN, _is_card),
        ("+", _PHONE_PATTERN, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    )
    matched_mask = bytearray(len(text))
    for kind, (required_char, regex, is_valid) in zip(RULE_KINDS, rules):
        for match in regex.finditer(text) if required_char in text else ():
            if is_valid(match[0]):
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield kind, *match.span()
    for match in _IDENTIFIER_PATTERN.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip(".+/-"))
        if (
            end - start >= _MIN_IDENTIFIER_LENGTH
            and matched_mask.find(1, start, end) < 0
        ):
            yield DISCOVERED_KIND, start, end


def _extract_context_patterns(text: str, start: int, end: int) -> dict[str, str]:
    """Map each pattern of a span, with ``_`` as the span's placeholder, to its context words."""
    before, after = (
        [
            word.decode()
            for word in side.encode().translate(_NORMALIZATION_TABLE).split()
        ]
        for side in (
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + _CONTEXT_CHARS],
        )
    )
    contexts = ("{} _", before[-1:]), ("{} _", before[-2:]), ("_ {}", after[:2])
    return {
        template.format(" ".join(words)): " ".join(words)
        for template, words in contexts
        if words
    }


def _hash_contexts(contexts: list[str]) -> list[int]:
    """Hash each unigram or bigram context the same way as :func:`_count_contexts`."""
    words = TokenizedTexts(pa.array(contexts, pa.string()))
    word_hashes = words.hashes()
    starts = words.offsets[:-1]
    context_hashes = np.where(
        words.counts == 1, word_hashes[starts], hash_windows(word_hashes, 2)[starts]
    )
    return context_hashes.view(np.int64).tolist()


def _spans_to_mentions(
    spans: Iterator[tuple[int, str, str, int, int]],
) -> Iterator[pa.RecordBatch]:
    mentions = [
        (
            doc_id,
            kind,
            start,
            end,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for doc_id, text, kind, start, end in spans
    ]
    if mentions:
        *columns, pattern_maps = zip(*mentions)
        hashes = iter(
            _hash_contexts(
                [
                    words
                    for pattern_map in pattern_maps
                    for words in pattern_map.values()
                ]
            )
        )
        patterns = [
            [(pattern, next(hashes)) for pattern in pattern_map]
            for pattern_map in pattern_maps
        ]
        yield pa.record_batch([*columns, patterns], schema=_MENTION_SCHEMA)


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        spans = (
            (doc_id, text, *span) for doc_id, text in rows for span in _find_spans(text)
        )
        yield from _spans_to_mentions(spans)


def _build_context_filter(contexts: DataFrame) -> np.ndarray:
    """Build a fixed-size, bit-packed filter of ``context`` hashes. False positives are possible."""
    slots = (
        contexts.select(pmod("context", _FILTER_SLOTS).alias("slot"))
        .distinct()
        .toArrow()
    )
    slot_mask = np.zeros(_FILTER_SLOTS, bool)
    slot_mask[slots["slot"].to_numpy()] = True
    return np.packbits(slot_mask)


def _tokenize_normalized(batch: pa.RecordBatch) -> TokenizedTexts:
    encoded_texts = batch["text"].cast(pa.binary()).to_pylist()
    return TokenizedTexts(
        pa.array([text.translate(_NORMALIZATION_TABLE) for text in encoded_texts])
    )


def _find_tokens_at_contexts(
    batch: pa.RecordBatch, context_filter: np.ndarray
) -> Iterator[tuple[int, str, str, int, int]]:
    """Yield tokens adjacent to a unigram or bigram in ``context_filter``, excluding rule matches."""
    words = _tokenize_normalized(batch)
    hashes = words.hashes()
    unigram_hits, bigram_hits = (
        np.flatnonzero(
            context_filter[ngram_hashes.view(np.int64) & (_FILTER_SLOTS - 1)]
        )
        for ngram_hashes in (hashes, hash_windows(hashes, 2)[:-1])
    )
    byte_starts = words.starts[np.union1d(unigram_hits, bigram_hits)]
    byte_ends = words.ends[np.union1d(unigram_hits, bigram_hits + 1)]
    start_offsets, end_offsets = (
        np.searchsorted(bounds, words.text_starts)
        for bounds in (byte_starts, byte_ends)
    )
    byte_to_char = sizes_to_offsets(words.data & 0xC0 != 0x80)
    for row in np.flatnonzero(np.diff(start_offsets + end_offsets)):
        doc_id = batch["doc_id"][row].as_py()
        text = batch["text"][row].as_py()
        text_start = byte_to_char[words.text_starts[row]]
        context_starts = (
            byte_to_char[byte_starts[start_offsets[row] : start_offsets[row + 1]]]
            - text_start
        )
        context_ends = (
            byte_to_char[byte_ends[end_offsets[row] : end_offsets[row + 1]]]
            - text_start
        )
        tokens = np.array(_find_tokens_outside_rules(text), int).reshape(-1, 2)
        preceding = np.searchsorted(tokens[:, 1], context_starts, "right") - 1
        adjacent = np.union1d(preceding, np.searchsorted(tokens[:, 0], context_ends))
        for start, end in tokens[
            adjacent[(adjacent >= 0) & (adjacent < len(tokens))]
        ].tolist():
            yield doc_id, text, DISCOVERED_KIND, start, end


def _find_tokens_outside_rules(text: str) -> list[tuple[int, int]]:
    """Return the sorted spans of identifier-like strings and other tokens that match no rule."""
    tokens, cursor = [], 0
    for kind, start, end in sorted(_find_spans(text), key=lambda span: span[1]):
        tokens += [
            match.span() for match in _TOKEN_PATTERN.finditer(text, cursor, start)
        ]
        tokens += [(start, end)] * (kind == DISCOVERED_KIND)
        cursor = max(cursor, end)
    return tokens + [match.span() for match in _TOKEN_PATTERN.finditer(text, cursor)]


def _match_trusted_patterns(texts: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    """Return the spans of all tokens, identifier-like or not, that match a trusted pattern."""
    packed_filter = _build_context_filter(trusted_patterns)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        context_filter = np.unpackbits(packed_filter).view(bool)
        for batch in split_batches(batches):
            yield from _spans_to_mentions(
                _find_tokens_at_contexts(batch, context_filter)
            )

    tokens = texts.where(lit(bool(packed_filter.any()))).mapInArrow(
        extract_candidates, from_arrow_schema(_MENTION_SCHEMA)
    )
    edges = tokens.select(*_SPAN_COLUMNS, explode("patterns.pattern").alias("pattern"))
    return (
        join_lookup(edges, trusted_patterns, ["pattern"], "inner")
        .select(*_SPAN_COLUMNS)
        .distinct()
    )


def _count_contexts(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each given ``context`` across all texts.

    Tasks apply a fixed-size filter to avoid emitting every bigram in the corpus, so the result may
    also include a few false positives.
    """
    packed_filter = _build_context_filter(contexts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context_filter = np.unpackbits(packed_filter).view(bool)
        for batch in split_batches(batches):
            words = _tokenize_normalized(batch)
            unigram_hashes = words.hashes()
            bigram_starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - 1, 0)
            )
            hashes = np.append(
                unigram_hashes, hash_windows(unigram_hashes, 2)[bigram_starts]
            ).view(np.int64)
            hash_counts = np.unique(
                hashes[context_filter[hashes & (_FILTER_SLOTS - 1)]], return_counts=True
            )
            yield pa.record_batch(list(hash_counts), ["context", "n"])

    counts = texts.where(lit(bool(packed_filter.any()))).mapInArrow(
        count_ngrams, "context bigint, n bigint"
    )
    return counts.groupBy("context").agg(F.sum("n").alias("occurrences"))


def _build_pattern_graph(
    mentions: DataFrame,
    texts: DataFrame,
    settings: BootstrapSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the (pattern, instance) edges of patterns frequent and specific enough to qualify."""
    edges = workspace.store(
        mentions.select("instance", inline("patterns"))
        .groupBy("pattern", "context", "instance")
        .agg(count("*").alias("n_mentions"))
    )
    patterns = (
        edges.groupBy("pattern", "context")
        .agg(count("*").alias("n_instances"), F.sum("n_mentions").alias("n_mentions"))
        .where(col("n_instances") > settings.min_support)
    )
    specific_patterns = patterns.join(
        _count_contexts(texts, patterns), "context"
    ).where(col("n_mentions") >= settings.min_specificity * col("occurrences"))
    edges = edges.select("pattern", "instance")
    return join_skewed(
        edges, specific_patterns.select("pattern", "context", "n_instances"), "pattern"
    )


def _bootstrap_patterns(
    graph: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the known instances and trusted patterns, iterating until neither set grows.

    Seeds have confidence 1. Other instances get the noisy-OR of their trusted patterns' confidence.
    """

    def find_trusted_patterns(known_instances: DataFrame) -> DataFrame:
        confidence = F.sum("confidence") / (F.max("n_instances") + 1)
        return (
            join_skewed(graph, known_instances, "instance")
            .groupBy("pattern", "context")
            .agg(count("*").alias("support"), confidence.alias("confidence"))
            .where(col("support") >= settings.min_support)
            .where(col("confidence") >= settings.min_confidence)
        )

    known_instances = seeds = workspace.store(
        seeds.distinct().withColumn("confidence", lit(1.0))
    )
    trusted_patterns = workspace.store(find_trusted_patterns(known_instances))
    while True:
        inferred = (
            join_skewed(graph, trusted_patterns.drop("context"), "pattern")
            .groupBy("instance")
            .agg((-expm1(F.sum(log1p(-col("confidence"))))).alias("confidence"))
        )
        merged = (
            seeds.union(inferred)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
        previous_count = known_instances.count() + trusted_patterns.count()
        known_instances = workspace.store(merged)
        trusted_patterns = workspace.store(find_trusted_patterns(known_instances))
        if known_instances.count() + trusted_patterns.count() <= previous_count:
            return known_instances, trusted_patterns

"""Exact substring deduplication using a suffix array.

A byte-level suffix array is many times larger than the corpus, so the array is built over a
coarser alphabet instead, without missing any duplicates:

1. Each *window* (a substring of the minimum length) selects a content-defined anchor near its
   start (a minimiser). The anchors split each text into *phrases*. Identical windows contain the
   same phrases, so any window containing a phrase that is unique in the corpus is pruned.
2. The suffixes of the remaining phrase sequences are sorted by :mod:`straphanger.llm.suffix_array`.
3. The windows that share an anchor form a *tile*. Identical windows belong to tiles whose suffixes
   have a long common prefix and are therefore adjacent in the array. Adjacent tiles that match on
   every byte are confirmed duplicates. Those that share only the prefix mark the start or end of
   a duplicate, so their windows are checked individually to find the exact byte boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    size,
    struct,
    when,
)

from straphanger.llm.arrays import (
    HASH_MULTIPLIERS,
    ValueRuns,
    sliding_uint64_view,
    hash128,
    merge_spans,
    split_batches,
    concat_ranges,
)
from straphanger.llm.corpus import (
    join_annotations,
    deduplicate_by_id,
    select_texts,
    total,
)
from straphanger.llm.occurrences import (
    SPANS,
    SPANS_TYPE,
    Occurrences,
    mark_occurrences,
    occurs_twice,
    spans_to_lists,
)
from straphanger.llm.suffix_array import compute_suffix_ranks
from straphanger.llm.workspace import Workspace, store

_PREFIX_PHRASES = 9
_NEIGHBOURHOOD_RANKS = 4096
_SUFFIX_COLUMNS = [
    "doc_id",
    "position",
    "symbol",
    "prefix",
    "tile",
    "start",
    "end",
    "sure_end",
]


@dataclass(frozen=True)
class _PhraseParser:
    """Splits texts into phrases so that every ``length``-byte window contains complete phrases."""

    length: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions at the start of a window."""
        return max(1, self.length * 3 // 10)

    @property
    def gram(self) -> int:
        """The size in bytes of the n-gram hashed at each position."""
        return min(8, max(1, self.length // 4))

    @property
    def reach(self) -> int:
        """The last offset in a window whose anchor selection reads only bytes of that window."""
        return self.length - self.choices - self.gram + 1

    @property
    def sure_bytes(self) -> int:
        """The minimum number of bytes covered by the complete phrases in a window."""
        return self.reach - self.choices + 1

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor offsets and the bounds of the run of positions that selects each."""
        ngrams = sliding_uint64_view(text)[: len(text) - self.gram + 1] << (
            64 - 8 * self.gram
        )
        minimisers = (ngrams * HASH_MULTIPLIERS[0] >> 32 << 32) | np.arange(
            len(ngrams), dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            width = width + step
        runs = ValueRuns(minimisers)
        return minimisers[runs.starts].astype(np.int32), runs.offsets


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never span documents. Returns one row per document with ``doc_id``, ``n_bytes``,
    ``n_removed``, the maximal removed ``spans`` (end exclusive) and the remaining bytes as
    ``kept``, which is binary because a span boundary may split a multi-byte character.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Memory usage
    scales with the longest text. IDs follow the rules in :mod:`straphanger.llm.corpus`. Empty
    input produces an empty result.
    """
    if min_bytes < 2:
        raise ValueError("repeats must be at least two bytes long")
    parser = _PhraseParser(min_bytes)
    texts = select_texts(deduplicate_by_id(documents)).withColumn(
        "text", col("text").cast("binary")
    )
    long_texts = texts.filter(F.length("text") >= min_bytes)
    with Workspace(texts.sparkSession) as workspace:
        shared_phrases = workspace.store(_find_shared_phrases(long_texts, parser))
        suffixes = workspace.store(
            join_annotations(long_texts, shared_phrases, "inner").mapInArrow(
                partial(_build_suffix_batches, parser=parser),
                ", ".join(f"{name} bigint" for name in _SUFFIX_COLUMNS),
            )
        )
        ranks = compute_suffix_ranks(suffixes, _PREFIX_PHRASES, workspace)
        tiles = workspace.store(_compare_adjacent_suffixes(suffixes, ranks))

        edges = tiles.select("doc_id", "edges").filter(size("edges") > 0)
        n_windows = total(edges.select(inline("edges")), expr("end - start"))
        extract_windows = partial(_extract_edge_windows, length=min_bytes)
        edge_texts = join_annotations(long_texts, edges, "inner")
        edge_duplicates = mark_occurrences(
            edge_texts, extract_windows, occurs_twice, n_windows
        )
        runs = concat("repeats", coalesce("runs", array())).alias("runs")
        duplicates = store(
            join_annotations(tiles, edge_duplicates).select("doc_id", runs)
        )
    return join_annotations(texts, duplicates).mapInArrow(
        partial(_remove_marked_spans, length=min_bytes),
        f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS}, kept binary",
    )


def _find_shared_phrases(texts: DataFrame, parser: _PhraseParser) -> DataFrame:
    """Return the ``runs`` of non-unique phrases that are long enough to fill a window."""
    n_phrases = 3 * total(texts, F.length("text")) // (parser.choices + 1)
    shared_phrases = mark_occurrences(
        texts,
        partial(_extract_phrase_occurrences, parser=parser),
        occurs_twice,
        n_phrases,
    )
    min_phrases = parser.sure_bytes / parser.choices
    long_runs = F.filter("runs", lambda run: run["end"] - run["start"] >= min_phrases)
    return shared_phrases.withColumn("runs", long_runs).filter(size("runs") > 0)


def _slice_text(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _extract_phrase_occurrences(
    piece: pa.RecordBatch, parser: _PhraseParser
) -> Occurrences:
    phrases, counts = [], []
    for text in piece["text"].to_pylist():
        anchors, _ = parser.anchors(text)
        phrases += _slice_text(text, anchors[:-1], anchors[1:])
        counts.append(len(anchors) - 1)
    doc_ids = np.repeat(piece["doc_id"].to_numpy(), counts)
    return Occurrences(*hash128(phrases), doc_ids, concat_ranges(0, np.array(counts)))


def _build_suffix_batches(
    batches: Iterator[pa.RecordBatch], parser: _PhraseParser
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rows = zip(
            batch["doc_id"].to_pylist(),
            batch["text"].to_pylist(),
            spans_to_lists(batch["runs"]),
        )
        columns = np.hstack([_build_text_suffixes(*row, parser) for row in rows])
        yield pa.record_batch(list(columns), _SUFFIX_COLUMNS)


def _build_text_suffixes(
    doc_id: int, text: bytes, shared_runs: list[tuple[int, int]], parser: _PhraseParser
) -> np.ndarray:
    """Build the ``_SUFFIX_COLUMNS`` for one text, restricted to the phrases in ``shared_runs``.

    A tile covers the windows from ``start`` to ``end``. ``tile`` is the hash of all their bytes,
    and ``prefix`` is the hash of the phrases that every one of them is guaranteed to contain.
    Consecutive identical tiles, as in periodic text, are collapsed into the first, and the windows
    up to ``sure_end`` are known duplicates.
    """
    anchors, bounds = parser.anchors(text)
    run_starts, run_ends = np.array(shared_runs).T
    candidates = concat_ranges(run_starts, run_ends - run_starts)
    ends = np.minimum(
        bounds[candidates + 1],
        np.repeat(bounds[run_ends + 1] - parser.reach, run_ends - run_starts),
    )
    candidates, ends = (
        candidates[bounds[candidates] < ends],
        ends[bounds[candidates] < ends],
    )
    if not len(candidates):
        return np.empty((len(_SUFFIX_COLUMNS), 0), np.int64)

    tile_hashes, _ = hash128(
        _slice_text(text, bounds[candidates], ends + parser.length - 1)
    )
    tile_hashes = tile_hashes.astype(np.int64)
    is_new_run = (tile_hashes[1:] != tile_hashes[:-1]) | (
        bounds[candidates[1:]] != ends[:-1]
    )
    tile_runs = ValueRuns(np.cumsum(np.append(False, is_new_run)))
    duplicate_ends = np.where(tile_runs.sizes > 1, ends[tile_runs.offsets[1:] - 1], 0)
    candidates = candidates[tile_runs.starts]
    ends = ends[tile_runs.starts]
    tile_hashes = tile_hashes[tile_runs.starts]

    prefix_ends = np.searchsorted(anchors, anchors[candidates] + parser.sure_bytes)
    prefix_sizes = np.minimum(prefix_ends - candidates, _PREFIX_PHRASES)
    phrase_indices = np.unique(concat_ranges(candidates, prefix_sizes))
    symbols, _ = hash128(
        _slice_text(text, anchors[phrase_indices], anchors[phrase_indices + 1])
    )
    symbols = (symbols >> 1).astype(np.int64)
    cumsums = np.cumsum(np.append(0, symbols))
    positions = np.searchsorted(phrase_indices, candidates)

    columns = np.zeros((len(_SUFFIX_COLUMNS), len(phrase_indices)), np.int64)
    columns[0], columns[1], columns[2] = doc_id, np.arange(len(phrase_indices)), symbols
    columns[3:, positions] = (
        cumsums[positions + prefix_sizes] - cumsums[positions],
        tile_hashes,
        bounds[candidates],
        ends,
        duplicate_ends,
    )
    return columns


def _compare_adjacent_suffixes(suffixes: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each document's duplicate (``repeats``) and unverified (``edges``) window starts.

    The suffix array is partitioned by rank range. The first and last tile of a partition each have
    a neighbour outside it that cannot be compared, so they are treated as edges.
    """
    rank_window = Window.partitionBy(expr(f"rank div {_NEIGHBOURHOOD_RANKS}"))
    rank_window = rank_window.orderBy("rank", "doc_id", "position")
    is_repeat = col("sure_end") > 0
    is_edge = lit(False)
    for offset_fn in (lag, lead):
        same_tile = offset_fn("tile").over(rank_window) == col("tile")
        same_prefix = offset_fn("prefix").over(rank_window) == col("prefix")
        is_repeat |= same_prefix & same_tile
        is_edge |= coalesce(same_prefix & ~same_tile, lit(True))

    def collect_spans(flag_col: str, end: Column) -> Column:
        span = struct(col("start"), end.alias("end"))
        return collect_list(when(col(flag_col), span)).cast(SPANS)

    return (
        suffixes.filter("start < end")
        .join(ranks, ["doc_id", "position"])
        .withColumns({"is_repeat": is_repeat, "is_edge": is_edge})
        .filter("is_repeat OR is_edge")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            collect_spans("is_repeat", greatest("end", "sure_end")).alias("repeats"),
            collect_spans("is_edge", col("end")).alias("edges"),
        )
    )


def _extract_edge_windows(piece: pa.RecordBatch, length: int) -> Occurrences:
    edges = (np.array(spans).T for spans in spans_to_lists(piece["edges"]))
    window_starts = [
        concat_ranges(span_starts, span_ends - span_starts)
        for span_starts, span_ends in edges
    ]
    rows = zip(piece["text"].to_pylist(), window_starts)
    hashes = hash128(
        text[start : start + length]
        for text, starts in rows
        for start in starts.tolist()
    )
    doc_ids = np.repeat(
        piece["doc_id"].to_numpy(), [len(starts) for starts in window_starts]
    )
    return Occurrences(*hashes, doc_ids, np.concatenate(window_starts))


def _remove_marked_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, spans, cleaned_texts = batch["text"].to_pylist(), [], []
        for text, runs in zip(texts, spans_to_lists(batch["runs"])):
            spans.append(merge_spans((start, end + length - 1) for start, end in runs))
            bounds = [0, *(offset for span in spans[-1] for offset in span), len(text)]
            cleaned_texts.append(
                b"".join(text[a:b] for a, b in zip(bounds[0::2], bounds[1::2]))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(cleaned)
                    for text, cleaned in zip(texts, cleaned_texts)
                ],
                "spans": pa.array(spans, SPANS_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )

"""Substring deduplication using fixed-block anchors.

Removes any passage of ``window`` words that also occurs in an earlier document. Each document is
indexed by non-overlapping blocks of ``ceil(window / 2)`` words, since every window fully contains
at least one such block. Block-length sliding windows from all documents probe this index. Full
windows are compared only around the hits, and matches are merged into maximal duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, octet_length

from straphanger.llm.arrays import (
    ValueRuns,
    TokenizedTexts,
    as_lists,
    mix_hash64,
    split_batches,
    concat_ranges,
    hash_windows,
)
from straphanger.llm.corpus import (
    join_annotations,
    deduplicate_by_id,
    select_texts,
    total,
)
from straphanger.llm.occurrences import (
    SPANS,
    Occurrences,
    flatten_spans,
    mark_occurrences,
)
from straphanger.llm.workspace import Workspace, store

_BYTES_PER_WORD = 6
_MAX_PENDING_PROBES = 4


def remove_duplicate_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and windows are matched
    against the original input. Repeats within a single document are kept. Returns one row per
    document with ``doc_id``, ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based
    word indices, end exclusive) and the remaining ``text`` with its original formatting.

    Nothing is removed from texts that are null, empty or shorter than a window. Memory use scales
    with the longest text. Ids follow the rules in :mod:`straphanger.llm.corpus`; empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(deduplicate_by_id(documents))
    block = (window + 1) // 2
    with Workspace(texts.sparkSession) as workspace:
        n_words = total(texts, octet_length("text")) // _BYTES_PER_WORD
        build_probes = partial(_build_probes, block=block)
        mark_hits = partial(_mark_block_hits, block=block)
        hits = workspace.store(
            mark_occurrences(texts, build_probes, mark_hits, n_words, key_bytes=4)
        )

        n_windows = total(
            hits.select(inline("runs")), expr("end - start") + window - block
        )
        expand_hits = partial(_expand_hits_to_windows, block=block, window=window)
        hit_texts = join_annotations(texts, hits, "inner")
        duplicates = store(
            mark_occurrences(hit_texts, expand_hits, _mark_duplicate_windows, n_windows)
        )
    return join_annotations(texts, duplicates).mapInArrow(
        partial(_remove_marked_spans, window=window),
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS}, text string",
    )


def _build_probes(piece: pa.RecordBatch, block: int) -> Occurrences:
    """Build a probe for every ``block``-word n-gram. Block-aligned probes also form the index."""
    words = TokenizedTexts(piece["text"])
    counts = np.maximum(words.counts - block + 1, 0)
    hashes = hash_windows(words.hashes(), block)[
        concat_ranges(words.offsets[:-1], counts)
    ]
    doc_ids = np.repeat(piece["doc_id"].to_numpy(), counts)
    return Occurrences(
        hashes, hashes.astype(np.uint32), doc_ids, concat_ranges(0, counts)
    )


def _mark_block_hits(
    records: np.ndarray, groups: ValueRuns, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Mark indexed blocks and the probes that match them, keeping one copy of each block indexed.

    Groups of more than ``_MAX_PENDING_PROBES`` equal probes are marked unconditionally. The false
    positives are harmless, and this keeps groups small.
    """
    is_first_block = groups.first_where(records["position"] % block == 0)
    is_hot_key = np.repeat(groups.sizes > _MAX_PENDING_PROBES, groups.sizes)
    is_hit = is_hot_key | groups.spread(np.logical_or, is_first_block)
    return is_hit, ~is_hit | is_first_block


def _expand_hits_to_windows(
    piece: pa.RecordBatch, block: int, window: int
) -> Occurrences:
    """Return every full window that contains a block hit."""
    words = TokenizedTexts(piece["text"])
    rows, hit_starts, hit_ends = flatten_spans(piece["runs"])
    range_starts = np.maximum(hit_starts - (window - block), 0)
    counts = np.maximum(
        np.minimum(hit_ends, words.counts[rows] - window + 1) - range_starts, 0
    )
    is_candidate = np.zeros(len(words.starts), bool)
    is_candidate[concat_ranges(words.offsets[rows] + range_starts, counts)] = True

    hashes = words.hashes()
    partition_hash, key = (
        hash_windows(hashes, window, variant)[is_candidate] for variant in (0, 1)
    )
    doc_ids = np.repeat(piece["doc_id"].to_numpy(), words.counts)
    return Occurrences(
        partition_hash,
        key,
        doc_ids[is_candidate],
        concat_ranges(0, words.counts)[is_candidate],
    )


def _mark_duplicate_windows(
    records: np.ndarray, groups: ValueRuns
) -> tuple[np.ndarray, np.ndarray]:
    """Mark occurrences outside a window's first document, and keep one representative from it."""
    is_duplicate = records["doc_id"] > groups.spread(np.minimum, records["doc_id"])
    return is_duplicate, groups.first_where(~is_duplicate)


def _find_spans_to_remove(
    words: TokenizedTexts, runs: pa.Array, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start and end of each maximal word span covered by marked windows.

    A window identical to a marked window in the same text is also treated as marked.
    """
    rows, starts, ends = flatten_spans(runs)
    word_to_row = np.repeat(np.arange(len(runs)), words.counts)
    keys = hash_windows(words.hashes(), window) ^ mix_hash64(
        word_to_row.astype(np.uint64)
    )
    marked_keys = keys[concat_ranges(words.offsets[rows] + starts, ends - starts)]
    rows = np.unique(rows)
    window_starts = concat_ranges(words.offsets[rows], words.counts[rows] - window + 1)
    window_starts = window_starts[
        pc.is_in(keys[window_starts], pa.array(marked_keys)).to_numpy(
            zero_copy_only=False
        )
    ]
    has_gap = np.diff(window_starts, prepend=0) > window
    span_groups = ValueRuns(np.cumsum(has_gap) + word_to_row[window_starts])
    span_starts = window_starts[span_groups.starts]
    return (
        word_to_row[span_starts],
        span_starts,
        window_starts[span_groups.offsets[1:] - 1] + window,
    )


def _remove_marked_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words = TokenizedTexts(chunk["text"])
        rows, starts, ends = _find_spans_to_remove(words, chunk["runs"], window)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        byte_spans = np.column_stack([words.starts[starts], words.ends[ends - 1]])
        data, cleaned_texts = words.data.tobytes(), []
        for row, row_spans in enumerate(np.split(byte_spans, offsets[1:-1])):
            boundaries = [
                words.text_starts[row],
                *row_spans.flat,
                words.text_starts[row + 1] - 1,
            ]
            cleaned_texts.append(
                b"".join(data[a:b] for a, b in zip(boundaries[0::2], boundaries[1::2]))
            )
        span_bounds = [
            (bound - words.offsets[rows]).astype(np.int32) for bound in (starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": np.bincount(rows, ends - starts, len(chunk)).astype(
                    np.int64
                ),
                "spans": as_lists(
                    pa.StructArray.from_arrays(span_bounds, ["start", "end"]), offsets
                ),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )

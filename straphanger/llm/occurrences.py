"""Group-by-key for records that are too numerous and too small to store as Spark rows.

A corpus has about as many word windows as words, and a Spark row costs several times the few bytes
that describe a window. Each task therefore hash-partitions its records into buckets and packs each
bucket into one binary value. Spark shuffles these values, and tasks process one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from straphanger.llm.arrays import (
    ValueRuns,
    to_binary_array,
    as_lists,
    flatten,
    mix_hash64,
    split_batches,
)

PACKED_SCHEMA = "bucket int, records binary"
SPANS = "array<struct<start: int, end: int>>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
RECORDS_PER_BUCKET = 500_000

_LOCATION_FIELDS = [("position", "<i4"), ("doc_id", "<i8")]


class Occurrences(NamedTuple):
    """Locations of values. ``route`` (the partitioning hash) and ``key`` are independent hashes."""

    route: np.ndarray
    key: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray


MarkingRule = Callable[[np.ndarray, ValueRuns], tuple[np.ndarray, np.ndarray]]
"""Takes records (doc_id, position) in groups of two or more with the same value. Returns two masks:
the records to mark, and those to forward for comparison with other occurrences of that value."""


def occurs_twice(
    records: np.ndarray, groups: ValueRuns
) -> tuple[np.ndarray, np.ndarray]:
    """Mark every occurrence of a duplicated value and forward the first record of each group."""
    return np.ones(len(records), bool), groups.is_first


def bucket_count(
    spark: SparkSession, n_records: int, records_per_bucket: int = RECORDS_PER_BUCKET
) -> int:
    """Return a bucket count that keeps buckets small and is at least the shuffle partition count."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-n_records // records_per_bucket),
    )


def pack_by_bucket(
    records: np.ndarray, partition_hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition ``records`` and return one ``PACKED_SCHEMA`` row per non-empty bucket."""
    buckets = ((partition_hashes >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    groups = ValueRuns(buckets[order])
    bucket_ids = buckets[order[groups.starts]].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "records": to_binary_array(records.take(order), groups.offsets),
        }
    )


def mark_occurrences(
    df: DataFrame,
    find_occurrences: Callable[[pa.RecordBatch], Occurrences],
    rule: MarkingRule,
    n_records: int,
    *,
    key_bytes: int = 8,
) -> DataFrame:
    """Return the ``runs`` of consecutive positions marked by ``rule``, per document that has any.

    ``find_occurrences`` extracts the occurrences from one batch of ``df``; ``n_records`` estimates
    their total count. The rule runs on each batch before the shuffle and incrementally on each
    bucket after it, so a hot key uses no more memory than a rare one.

    With 8-byte keys, fewer than one hash collision is expected among 10^13 occurrences. Use 4-byte
    keys to generate candidates that are verified afterwards.
    """
    record_dtype = np.dtype([("key", f"<u{key_bytes}"), *_LOCATION_FIELDS])
    n_buckets = bucket_count(df.sparkSession, n_records)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            occurrences = find_occurrences(batch)
            records = np.empty(len(occurrences.key), record_dtype)
            for name in record_dtype.names:
                records[name] = getattr(occurrences, name)
            marked, forwarded = _apply_rule(rule, records, occurrences.route)
            # Records that are already marked go to separate buckets, partitioned by document.
            yield _with_marked_flag(
                pack_by_bucket(
                    records[forwarded], occurrences.route[forwarded], n_buckets
                ),
                False,
            )
            yield _with_marked_flag(_pack_by_document(records[marked], n_buckets), True)

    def reduce_bucket(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if group_key[1].as_py():
            yield from (batch.drop_columns("is_marked") for batch in batches)
            return
        pending = np.empty(0, record_dtype)
        for chunk in _unpack_in_chunks(batches, record_dtype):
            pending = np.concatenate([pending, chunk])
            marked, forwarded = _apply_rule(rule, pending, pending["key"])
            yield _pack_by_document(pending[marked], n_buckets)
            pending = pending[forwarded]

    # A record's bucket depends on its batch, so sort to get the same batches when a task is retried.
    packed = df.sortWithinPartitions("doc_id").mapInArrow(
        map_partition, f"{PACKED_SCHEMA}, is_marked boolean"
    )
    marks = packed.groupBy("bucket", "is_marked").applyInArrow(
        reduce_bucket, PACKED_SCHEMA
    )
    return marks.groupBy("bucket").applyInArrow(
        _marks_to_runs, f"doc_id bigint, runs {SPANS}"
    )


def spans_to_lists(column: pa.Array) -> list[list[tuple[int, int]]]:
    """Convert a ``SPANS`` column to lists of (start, end) pairs. Nulls become empty lists."""
    return [
        [(span["start"], span["end"]) for span in row or ()]
        for row in column.to_pylist()
    ]


def flatten_spans(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, start and end of every span in a ``SPANS`` column."""
    arrays = pc.list_parent_indices(column), *column.flatten().flatten()
    return tuple(array.to_numpy() for array in arrays)


def _apply_rule(
    rule: MarkingRule, records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(np.ascontiguousarray(keys))
    group_sizes = ValueRuns(keys[order]).sizes
    duplicate_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    marked = np.zeros(len(keys), bool)
    forwarded = np.ones(len(keys), bool)
    marked[duplicate_idx], forwarded[duplicate_idx] = rule(
        records.take(duplicate_idx), ValueRuns(keys[duplicate_idx])
    )
    return marked, forwarded


def _with_marked_flag(packed: pa.RecordBatch, is_marked: bool) -> pa.RecordBatch:
    return packed.append_column("is_marked", pa.repeat(is_marked, len(packed)))


def _unpack_in_chunks(
    batches: Iterator[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(flatten(batch["records"], record_dtype)[0])
        if sum(map(len, buffer)) > 2 * RECORDS_PER_BUCKET:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _pack_by_document(records: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    locations = records[["position", "doc_id"]].astype(_LOCATION_FIELDS)
    return pack_by_bucket(
        locations, mix_hash64(locations["doc_id"].astype(np.uint64)), n_buckets
    )


def _marks_to_runs(marks: pa.Table) -> pa.Table:
    locations, _ = flatten(marks["records"], _LOCATION_FIELDS)
    doc_ids, doc_indices = np.unique(locations["doc_id"], return_inverse=True)
    sorted_keys = np.sort(doc_indices << 32 | locations["position"])
    sorted_keys = sorted_keys[ValueRuns(sorted_keys).starts]
    runs = ValueRuns(sorted_keys - np.arange(len(sorted_keys)))
    start_keys = sorted_keys[runs.starts]
    starts = start_keys.astype(np.int32)
    ends = (start_keys + runs.sizes).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            "doc_id": doc_ids,
            "runs": as_lists(spans, ValueRuns(start_keys >> 32).offsets),
        }
    )

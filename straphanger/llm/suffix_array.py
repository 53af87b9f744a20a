"""Suffix array construction on Spark using the DC3 algorithm (Kärkkäinen and Sanders).

DC3 sorts suffixes using the difference cover {1, 2} modulo 3. Strings are represented as tables of
(doc_id, position, symbol), with zero-based positions and non-negative symbols. Positions are not
renumbered during recursion: at ``stride`` s, the strings to sort are the strided subsequences of a
document, each made up of the positions that are congruent modulo s.

Every sort uses range partitioning with (doc_id, position) as the final tie-breaker, so identical
suffixes can be spread across tasks instead of skewing a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    when,
)

from straphanger.llm.workspace import Workspace

_SUFFIX_KEY = ["doc_id", "position"]
_TRIPLE_COLUMNS = ["first", "second", "third"]
_END_SENTINEL = -1


def compute_suffix_ranks(
    symbols: DataFrame, depth: int, workspace: Workspace
) -> DataFrame:
    """Compute the inverse suffix array across all strings, as (doc_id, position, rank).

    Ordering is only guaranteed on the first ``depth`` symbols of each suffix. If no string is
    longer than ``depth``, the ranks 0, 1, 2, ... give the full order, with ties broken by ID. The
    result reads from ``workspace``, so it is only valid while the workspace is open.
    """
    partial_ranks = _compute_partial_ranks(
        symbols.select(*_SUFFIX_KEY, "symbol"), depth, 1, workspace
    )
    return partial_ranks.groupBy(*_SUFFIX_KEY).agg(F.sum("rank").alias("rank"))


def _compute_partial_ranks(
    symbols: DataFrame, depth: int, stride: int, workspace: Workspace
) -> DataFrame:
    """Return one or two rows per strided suffix, whose ``rank`` values sum to its rank."""
    residue = expr(f"int(position div {stride} % 3)")
    stride_window = Window.partitionBy("doc_id", col("position") % stride).orderBy(
        "position"
    )

    def lookahead(column: str, offset: int) -> Column:
        return lead(column, offset, _END_SENTINEL).over(stride_window)

    triples = symbols.select(
        *_SUFFIX_KEY,
        col("symbol").alias("first"),
        lookahead("symbol", 1).alias("second"),
        lookahead("symbol", 2).alias("third"),
    )
    sample = _sort_with_index(triples.filter(residue != 0), _TRIPLE_COLUMNS, workspace)
    if 3 * stride >= depth or sample.n_counted == sample.n_rows:
        sample_ranks = sample.rows.select(*_SUFFIX_KEY, col("place").alias("rank"))
    else:
        reduced_symbols = sample.rows.select(
            *_SUFFIX_KEY, col("counted").alias("symbol")
        )
        sample_ranks = _compute_partial_ranks(
            reduced_symbols, depth, 3 * stride, workspace
        )

    suffixes = (
        symbols.unionByName(sample_ranks, allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy(*_SUFFIX_KEY)
        .agg(F.max("symbol").alias("symbol"), F.sum("rank").alias("rank"))
        .select(
            "*",
            residue.alias("residue"),
            lookahead("symbol", 1).alias("next_symbol"),
            lookahead("rank", 1).alias("next_rank"),
            lookahead("rank", 2).alias("rank_after_next"),
        )
    )
    return _merge_suffixes(
        suffixes, sample.rows.filter(residue == 1).count(), workspace
    )


def _merge_suffixes(
    suffixes: DataFrame, n_residue_one: int, workspace: Workspace
) -> DataFrame:
    """Merge the residue-0 suffixes with the ranked sample (residues 1 and 2).

    When comparing with residue 1, advancing one position puts both suffixes in the sample; with
    residue 2, it takes two. No single sort key covers both cases, so residue-0 suffixes are sorted
    into two consecutive lists, and a suffix's rank is the number of smaller suffixes across them.
    """
    is_residue_zero = col("residue") == 0
    in_first_list = col("list") == 1
    list_ids = when(is_residue_zero, array(lit(1), lit(2))).otherwise(array("residue"))
    entries = suffixes.withColumn("list", explode(list_ids)).select(
        *_SUFFIX_KEY,
        "rank",
        "list",
        is_residue_zero.alias("is_rest"),
        col("symbol").alias("first"),
        when(in_first_list, col("next_rank"))
        .otherwise(col("next_symbol"))
        .alias("second"),
        when(in_first_list, 0).otherwise(col("rank_after_next")).alias("third"),
    )
    merged = _sort_with_index(
        entries, ["list", *_TRIPLE_COLUMNS], workspace, count="is_rest"
    )
    n_residue_zero = merged.n_counted // 2
    row_index = col("place")
    running_count = col("counted")
    partial_rank = (
        when(col("is_rest") & in_first_list, row_index)
        .when(col("is_rest"), row_index - (running_count - 1) - n_residue_one)
        .when(in_first_list, col("rank") + running_count)
        .otherwise(col("rank") + running_count - n_residue_zero)
    )
    return merged.rows.select(*_SUFFIX_KEY, partial_rank.alias("rank"))


class _SortResult(NamedTuple):
    rows: DataFrame
    n_rows: int
    n_counted: int


def _sort_with_index(
    df: DataFrame, keys: Sequence[str], workspace: Workspace, count: str | None = None
) -> _SortResult:
    """Sort by ``keys``, adding a zero-based row index ``place`` and a running count ``counted``.

    ``counted`` counts the rows where the ``count`` column is true or, if ``count`` is omitted, the
    distinct keys (a dense rank). Each task indexes its own partition, and one summary row per
    partition is then collected to compute the global offsets.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        n_counted = 0
        prev_keys = np.full((len(keys), 1), _END_SENTINEL)
        for batch in filter(len, batches):
            if count:
                increments = batch[count].to_numpy(zero_copy_only=False)
            else:
                values = np.stack([batch[key].to_numpy() for key in keys])
                increments = np.diff(values, prepend=prev_keys).any(axis=0)
                prev_keys = values[:, -1:]
            indices = n_rows + np.arange(len(batch))
            running_counts = n_counted + np.cumsum(increments)
            n_rows = indices[-1] + 1
            n_counted = running_counts[-1]
            yield batch.append_column("place", indices).append_column(
                "counted", running_counts
            )

    sort_cols = [*keys, *_SUFFIX_KEY]
    indexed = workspace.store(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            index_partition, f"{df.schema.toDDL()}, place bigint, counted bigint"
        )
        .withColumn("part", spark_partition_id())
    )
    summary = indexed.groupBy("part").agg(
        F.count("*").alias("n_rows"),
        F.max("counted").alias("n_counted"),
        array(*(min_by(key, "place") for key in keys)).alias("first_keys"),
        array(*(max_by(key, "place") for key in keys)).alias("last_keys"),
    )
    partition_stats = sorted(summary.collect())
    partition_offsets = np.zeros(
        (2, partition_stats[-1].part + 1 if partition_stats else 1), np.int64
    )
    n_rows, n_counted, prev_keys = 0, 0, None
    for stats in partition_stats:
        if not count and stats.first_keys == prev_keys:
            n_counted -= 1
        partition_offsets[:, stats.part] = n_rows, n_counted
        n_rows, n_counted = n_rows + stats.n_rows, n_counted + stats.n_counted
        prev_keys = stats.last_keys
    global_cols = {
        name: col(name) + get(lit(offsets), "part")
        for name, offsets in zip(("place", "counted"), partition_offsets)
    }
    return _SortResult(indexed.withColumns(global_cols), n_rows, n_counted)

"""Skew-tolerant running totals and other ordered operations over groups.

A window processes each group in a single task, which fails when one trip or stop holds a large
share of a table. ``apply_per_group`` detects these skewed groups so they can be range-partitioned
into slices of consecutive rows. Their windows run per slice, with a small carry-over aggregate
supplying the state from preceding slices. All other groups use a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lag,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from straphanger.operators.joins import estimate_size_bytes, join_lookup
from straphanger.session import materialize, create_small_df

SLICE_COL = "_slice"

# Minimum rows per slice; above this, slice size is derived from the shuffle partition count.
MIN_SLICE_ROWS_CONF_KEY = "spark.straphanger.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 32_768
SLICES_PER_PARTITION = 4
SAMPLED_ROWS_PER_SLICE = 32

# Target rows per task when repartitioning non-skewed groups.
ROWS_PER_TASK_CONF_KEY = "spark.straphanger.taskRows"
DEFAULT_ROWS_PER_TASK = 200_000

# Rough size bounds: the minimum per compressed row and the maximum carry-over per slice.
BYTES_PER_ROW = 8
CARRY_BYTES_PER_SLICE = 256


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to the non-skewed and skewed groups and union the results.

    ``transform`` must process each group independently. Skew detection requires a scan, so ``df``
    should ideally have no upstream shuffle.
    """
    keys = tuple(keys)
    skewed_groups, num_slices, unskewed_row_count = _find_skewed_groups(df, keys)
    unsliced_groups = OrderedGroups(
        keys, tasks=_estimate_num_partitions(df.sparkSession, unskewed_row_count)
    )
    if not skewed_groups:
        return transform(df, unsliced_groups)
    skewed_keys_df = create_small_df(
        df.sparkSession, skewed_groups, df.select(*keys).schema.toDDL()
    )
    unskewed_df = join_lookup(df, skewed_keys_df, keys, "anti", null_safe=True)
    skewed_df = join_lookup(df, skewed_keys_df, keys, "semi", null_safe=True)
    return transform(unskewed_df, unsliced_groups).unionByName(
        transform(skewed_df, OrderedGroups(keys, num_slices))
    )


def _estimate_num_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count that keeps per-task memory low, or None if one partition suffices.

    By default, Spark caps the task count at the number of shuffle partitions and sizes tasks by
    compressed bytes, which greatly underestimates the memory used by sorts and aggregations.
    """
    num_partitions = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[list[dict], int, float]:
    """Return the groups larger than one slice, their total slice count and the remaining row count.

    Sizes are estimated from a sample. They only affect partitioning; results are exact either way.
    There cannot be more skewed groups than slices, so the shuffle partition count bounds the list.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_SLICE_ROWS_CONF_KEY, str(DEFAULT_MIN_SLICE_ROWS)))
    if estimate_size_bytes(df) <= min_rows * BYTES_PER_ROW:
        return [], 0, 0

    max_slices = SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / min_rows)
    group_sizes = (
        df.sample(sample_fraction, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg(count("*").alias("_size"), grouping_id().alias("_is_total"))
        .orderBy(desc("_is_total"), desc("_size"))
        .take(1 + max_slices)
    )
    if not group_sizes:
        return [], 0, 0
    total, *largest_groups = group_sizes
    slice_size = max(total["_size"] / max_slices, min_rows * sample_fraction)
    skewed_groups = [
        group.asDict() for group in largest_groups if group["_size"] > slice_size
    ]
    skewed_size = sum(group["_size"] for group in skewed_groups)
    return (
        skewed_groups,
        math.ceil(skewed_size / slice_size),
        (total["_size"] - skewed_size) / sample_fraction,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered operations over rows grouped by ``keys``, optionally split into ``slices`` slices in total.

    ``tasks`` is the partition count ``distinct`` uses for unsliced groups; None lets Spark decide.
    """

    keys: tuple[str, ...]
    slices: int | None = None
    tasks: int | None = None

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows. For unsliced groups, later per-group operations reuse this shuffle."""
        if self.slices:
            return df.distinct()
        if self.tasks:
            return df.repartition(self.tasks, *self.keys).distinct()
        return df.repartition(*self.keys).distinct()

    def cut(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add a slice ID that increases with ``order_by``.

        The IDs depend on sampled range boundaries, so sliced rows are materialized to keep them
        stable across downstream reads and task retries.
        """
        if not self.slices:
            return df.withColumn(SLICE_COL, lit(0))
        partitioned_df = df.repartitionByRange(self.slices, *self.keys, *order_by)
        return materialize(partitioned_df.withColumn(SLICE_COL, spark_partition_id()))

    def within_slice(self, order_by: Sequence[str | Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COL).orderBy(*order_by)

    @property
    def across_slices(self) -> WindowSpec:
        """Window spec for aggregates with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE_COL)

    def running_total(
        self, df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, including the current row.

        Nulls are treated as 0.
        """
        value = zeroifnull(value)
        df = self._with_carry(df, order_by, F.sum, value)
        running_window = self.within_slice(order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        total = F.sum(value).over(running_window) + zeroifnull("_carry")
        return df.withColumn(output_col, total).drop(SLICE_COL, "_carry")

    def previous(
        self, df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the lag of the first ``order_by`` column; null for the first row of each group."""
        df = self._with_carry(df, order_by, F.max, col(order_by[0]))
        previous_value = coalesce(
            lag(order_by[0]).over(self.within_slice(order_by)), "_carry"
        )
        return df.withColumn(output_col, previous_value).drop(SLICE_COL, "_carry")

    def _with_carry(
        self, df: DataFrame, order_by: Sequence[str], agg_func: Callable, value: Column
    ) -> DataFrame:
        """Assign slices and add ``_carry``: ``value`` aggregated over the group's preceding slices."""
        df = self.cut(df, order_by)
        if not self.slices:
            return df.withColumn("_carry", lit(None))
        preceding_window = self.across_slices.rowsBetween(Window.unboundedPreceding, -1)
        carry_df = (
            df.groupBy(*self.keys, SLICE_COL)
            .agg(agg_func(value).alias("_carry"))
            .withColumn("_carry", agg_func("_carry").over(preceding_window))
        )
        carry_bytes = self.slices * CARRY_BYTES_PER_SLICE
        return join_lookup(
            df,
            carry_df,
            [*self.keys, SLICE_COL],
            null_safe=True,
            lookup_bytes=carry_bytes,
        )

    def kth_largest_before(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        value_col: str,
        k_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add the k-th largest bigint ``value_col`` among the preceding rows in each row's slice.

        ``df`` must already have slice IDs from ``cut``. The result is null where ``k_col`` is null
        or exceeds the number of preceding rows. A window function would have to collect every
        row's predecessors, so this makes one vectorized pass over the sorted partitions, holding
        one Arrow batch at a time.
        """
        slice_window = self.within_slice(order_by)
        unbounded_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def compute_kth_largest(batches):
            carried_top_k = np.empty(0, np.int64)
            for batch in filter(len, batches):
                preceding_counts = batch["_earlier"].to_numpy()
                k_values = batch[k_col].fill_null(0).to_numpy()
                k_values = np.where(k_values <= preceding_counts, k_values, 0)
                values = np.concatenate([carried_top_k, batch[value_col].to_numpy()])
                slice_ids = np.concatenate(
                    [np.zeros_like(carried_top_k), np.cumsum(preceding_counts == 0)]
                )

                # Offset each slice's ranks above all preceding slices so the running maximum needs
                # no reset. Each iteration removes the largest remaining value from every prefix.
                unique_values, ranks = np.unique(values, return_inverse=True)
                remaining_ranks = ranks + slice_ids * len(unique_values)
                kth_ranks = np.zeros(len(batch), np.int64)
                for k in range(1, k_values.max() + 1):
                    prefix_max = np.concatenate(
                        [[-1], np.maximum.accumulate(remaining_ranks)[:-1]]
                    )
                    np.copyto(
                        kth_ranks, prefix_max[len(carried_top_k) :], where=k_values == k
                    )
                    remaining_ranks = np.minimum(remaining_ranks, prefix_max)

                max_k = batch["_depth"][-1].as_py() or 0
                carried_top_k = np.sort(values[slice_ids == slice_ids[-1]])[::-1][
                    :max_k
                ]
                result = pa.array(
                    unique_values[kth_ranks % len(unique_values)], mask=k_values < 1
                )
                yield batch.drop_columns(["_earlier", "_depth"]).append_column(
                    output_col, result
                )

        return (
            df.withColumns(
                {
                    "_earlier": row_number().over(slice_window) - 1,
                    "_depth": F.max(k_col).over(unbounded_window),
                }
            )
            .sortWithinPartitions(*self.keys, SLICE_COL, *order_by)
            .mapInArrow(
                compute_kth_largest,
                StructType([*df.schema, StructField(output_col, LongType())]),
            )
        )

"""Skew-tolerant lookup join used by all enrichment steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, equal_null, xxhash64

BROADCAST_BYTES_SETTING = "spark.straphanger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def should_broadcast(lookup_df: DataFrame, lookup_bytes: int | None = None) -> bool:
    """Return whether the lookup is small enough for ``join_lookup`` to broadcast, avoiding a shuffle."""
    threshold = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        estimate_size_bytes(lookup_df) if lookup_bytes is None else lookup_bytes
    ) <= threshold


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on any key, to a lookup table with few rows per key.

    A lookup within the broadcast threshold is broadcast. A larger one uses a shuffle join with the
    key's hash as an extra join key. This stops Spark from reusing the partitioning of an aggregate
    on the lookup side: adaptive query execution (AQE) only splits a skewed partition when both
    sides of the join come directly from a shuffle.

    ``where`` is an additional join condition; with ``null_safe``, null keys match each other.
    ``lookup_bytes`` overrides the size estimate when the caller knows a bound the optimizer cannot
    infer.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in on if left_types[key] != right_types[key]]:
        raise TypeError(f"join keys differ in type: {', '.join(mismatched_keys)}")

    aliases = {key: f"_lookup_{key}" for key in on}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    keys_equal = (
        equal_null if null_safe else lambda left, right: col(left) == col(right)
    )
    conditions = [keys_equal(key, alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)

    if should_broadcast(lookup_df, lookup_bytes):
        lookup_df = broadcast(lookup_df)
    else:
        conditions.insert(0, xxhash64(*aliases) == xxhash64(*aliases.values()))
    return df.join(lookup_df, conditions, how).drop(*aliases.values())

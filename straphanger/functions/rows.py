"""Expressions for exploding rows and for deterministic pseudo-random ordering."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)


def explode_literals(values: Iterable) -> Column:
    """Generate one row per literal value."""
    return explode(lit(list(values)))


def unpivot_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Generate one row per entry, with its key in ``name_col`` and its value in ``value_col``."""
    entries = [
        struct(lit(k).alias(name_col), v.alias(value_col)) for k, v in columns.items()
    ]
    return inline(array(*entries))


def seeded_hash(key_cols: Iterable[str], seed: int | str) -> Column:
    """Return a uniform 64-bit hash that depends only on the key columns and the seed.

    Unlike ``rand``, it is deterministic across row order, partitioning and task retries.
    """
    return xxhash64(lit(str(seed)), *key_cols)


def explode_non_null(value: Column) -> Column:
    """Emit the value, or no row if it is null. Unlike a filter, this evaluates it only once."""
    return explode(array_compact(array(value)))

"""Memory-based admission control for concurrent model fits.

Boosting caches its cells (aggregated training rows) and their intermediate predictions, and scans
them for every level of every tree. Concurrent fits that together exceed the cache evict each
other's blocks to disk on every pass, which is far slower than running them sequentially.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Approximate cached size of one cell: its bins, its label and three rounds of predictions.
BYTES_PER_CELL = 240

# Fraction of the cache available to fits. The rest is left for other jobs' sorts and aggregations.
SHARE_FOR_FITS = 0.7

_memory_condition = threading.Condition()
_active_reservations: list[int] = []


def cache_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the executors' total storage memory, in bytes.

    Spark lists the driver among the executors, so the largest entry is dropped if there are several.
    """
    status_iter = spark._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    sizes = []
    while status_iter.hasNext():
        sizes.append(status_iter.next()._1())
    return sum(sorted(sizes)[:-1] or sizes)


@contextmanager
def room_for(spark: SparkSession, cells: int) -> Iterator[None]:
    """Reserve cache for ``cells`` rows, blocking until enough is free or no other fit is running."""
    with _memory_condition:
        while _active_reservations and (
            (sum(_active_reservations) + cells) * BYTES_PER_CELL
            > SHARE_FOR_FITS * cache_bytes(spark)
        ):
            _memory_condition.wait()
        _active_reservations.append(cells)
    try:
        yield
    finally:
        with _memory_condition:
            _active_reservations.remove(cells)
            _memory_condition.notify_all()

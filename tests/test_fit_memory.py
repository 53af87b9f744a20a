import threading
import time
from functools import partial

import pytest

from straphanger.models import memory
from straphanger.models.boosted import StandingClassifier
from straphanger.models.examples import prepare_datasets
from straphanger.models.fitting import fit
from straphanger.operators.splits import NoHoldout, build_training_rows
from straphanger.session import run_concurrently
from straphanger.settings import MODEL_A, TreeSettings
from tests.builders import make_df, make_ride

CELLS = 12


@pytest.fixture(scope="module")
def examples(spark):
    rides = [
        make_ride(n, hour=n % CELLS, is_standing="NY"[n % 2]) for n in range(5 * CELLS)
    ]
    training_df = NoHoldout().assign(
        build_training_rows(make_df(spark, "roster", rides))
    )
    return prepare_datasets(training_df, ["hour"], [MODEL_A])[MODEL_A]


@pytest.fixture(scope="module")
def stump(examples):
    return StandingClassifier.grow(examples, TreeSettings(rounds=1, leaves=2))


@pytest.mark.parametrize("room, at_once", [(0.5, 1), (1.5, 1), (2.5, 2), (4.5, 4)])
def test_fit_concurrency_is_limited_by_cache_size(
    spark, examples, stump, monkeypatch, room, at_once
):
    active_fits = []
    active_counts = []
    barrier = threading.Barrier(at_once, timeout=60)

    def fake_grow(_, settings):
        active_fits.append(settings)
        barrier.wait()
        active_counts.append(len(active_fits))
        time.sleep(0.2)
        active_fits.remove(settings)
        return stump

    cache_bytes = room * CELLS * memory.BYTES_PER_CELL / memory.SHARE_FOR_FITS
    monkeypatch.setattr(memory, "cache_bytes", lambda _: cache_bytes)
    monkeypatch.setattr(StandingClassifier, "grow", fake_grow)
    run_concurrently(
        spark, [partial(fit, examples, TreeSettings(seed=seed)) for seed in range(4)]
    )
    assert (len(active_counts), max(active_counts)) == (4, at_once)


def test_failed_fit_releases_memory_reservation(spark):
    def reserve_memory():
        with memory.room_for(spark, 1):
            pass

    with pytest.raises(RuntimeError), memory.room_for(spark, memory.cache_bytes(spark)):
        raise RuntimeError
    thread = threading.Thread(target=reserve_memory, daemon=True)
    thread.start()
    thread.join(60)
    assert not thread.is_alive()


def test_cache_size_exceeds_half_of_heap_in_local_mode(spark):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 2 < memory.cache_bytes(spark) < heap_bytes

"""Test that task size stays bounded as trips increase, regardless of the shuffle partition count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from straphanger.operators.ordered_groups import (
    MIN_SLICE_ROWS_CONF_KEY,
    ROWS_PER_TASK_CONF_KEY,
    OrderedGroups,
)
from straphanger.queries import taps as queries
from tests.builders import make_lookup_tables, make_tap, write_tables
from tests.support import assert_matches_sql, session_settings

TASK_ROWS = 100


@pytest.fixture(scope="module")
def many_trips(tmp_path_factory):
    taps = [
        make_tap(n, n % 7, None if n % 11 == 0 else 3 + n % 13, vehicle_id=f"V{n // 6}")
        for n in range(1200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("trips"), {**make_lookup_tables(), "card_taps": taps}
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    size_conf = {ROWS_PER_TASK_CONF_KEY: str(TASK_ROWS), MIN_SLICE_ROWS_CONF_KEY: "32"}
    with session_settings(spark, {**size_conf, "spark.sql.shuffle.partitions": "2"}):
        yield


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_onboard_counts_are_computed_in_bounded_partitions_without_a_union(
    spark, many_trips
):
    counts_df = queries.onboard_counts(spark, many_trips)
    assert "Union" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert get_max_partition_rows(counts_df) <= 4 * TASK_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "onboard_counts",
        "open_ride_sensitivity",
        "vulnerable_standing_exposure",
        "stop_load_profile",
    ],
)
def test_repartitioning_trips_bounds_task_size_and_preserves_results(
    spark, many_trips, monkeypatch, name
):
    captured_outputs = []
    original_distinct = OrderedGroups.distinct
    monkeypatch.setattr(
        OrderedGroups,
        "distinct",
        lambda *args: captured_outputs.append(original_distinct(*args))
        or captured_outputs[-1],
    )
    result_df = getattr(queries, name)(spark, many_trips)
    assert_matches_sql(result_df, getattr(queries, f"{name.upper()}_SQL"), many_trips)
    (rides_df,) = captured_outputs
    assert get_max_partition_rows(rides_df) <= 2 * TASK_ROWS


def test_rides_are_shuffled_once_for_both_open_ride_scenarios(
    spark, many_trips, monkeypatch
):
    captured_inputs = []
    original_distinct = OrderedGroups.distinct
    monkeypatch.setattr(
        OrderedGroups,
        "distinct",
        lambda self, df: captured_inputs.append(df) or original_distinct(self, df),
    )
    routes_df = queries.open_ride_sensitivity(spark, many_trips)
    plan = routes_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(trip_round_id") == 1
    ride_count = sum(
        route.open_rides + route.closed_rides for route in routes_df.collect()
    )
    assert sum(df.count() for df in captured_inputs) == ride_count == 1200

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from straphanger.operators.ordered_groups import (
    SLICE_COL,
    OrderedGroups,
    apply_per_group,
)
from straphanger.session import create_small_df
from tests.support import collect_by_key, records, session_settings


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a third with a hot key, a third with a null key, the rest in small groups."""
    rng = random.Random(0)
    return [
        {
            "key": ("hot", None, f"small {rng.randrange(90)}")[position % 3],
            "at": position,
            "value": rng.randrange(-20, 20),
            "k": rng.choice([None, 1, 3, 12]),
        }
        for position in rng.sample(range(900), 900)
    ]


@pytest.fixture
def table(spark, rows):
    return create_small_df(spark, rows, "key string, at bigint, value bigint, k int")


def with_predecessors(rows):
    preceding_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["at"]):
        yield row, list(preceding_by_key[row["key"]])
        preceding_by_key[row["key"]].append(row)


def test_only_large_groups_are_split_into_balanced_slices(table, as_if_large):
    sliced_df = apply_per_group(
        table, ["key"], lambda df, groups: groups.cut(df, ["at"])
    )
    slice_sizes = Counter((row["key"], row[SLICE_COL]) for row in records(sliced_df))
    assert {key for key, slice_no in slice_sizes if slice_no} == {"hot", None}
    assert sum(slice_sizes.values()) == 900
    assert max(slice_sizes.values()) < 60


def test_running_total(table, rows, either_size):
    totals_df = apply_per_group(
        table,
        ["key"],
        lambda df, groups: groups.running_total(df, ["at"], col("value"), "total"),
    )
    assert {
        position: row["total"]
        for position, row in collect_by_key(totals_df, "at").items()
    } == {
        row["at"]: sum(other["value"] for other in [*preceding, row])
        for row, preceding in with_predecessors(rows)
    }


def test_previous_returns_lagged_value_within_group(table, rows, either_size):
    lagged_df = apply_per_group(
        table, ["key"], lambda df, groups: groups.previous(df, ["at"], "before")
    )
    assert {
        position: row["before"]
        for position, row in collect_by_key(lagged_df, "at").items()
    } == {
        row["at"]: preceding[-1]["at"] if preceding else None
        for row, preceding in with_predecessors(rows)
    }


@pytest.mark.parametrize("batch_rows", ["1", "5", "10000"])
def test_kth_largest_is_independent_of_arrow_batch_size(spark, table, rows, batch_rows):
    groups = OrderedGroups(("key",))
    sliced_df = groups.cut(table, ["at"])
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = collect_by_key(
            groups.kth_largest_before(sliced_df, ["at"], "value", "k", "kth"), "at"
        )
    for row, preceding in with_predecessors(rows):
        values = sorted(other["value"] for other in preceding)
        expected = values[-row["k"]] if row["k"] and row["k"] <= len(values) else None
        assert actual[row["at"]]["kth"] == expected

import random
from datetime import date, timedelta

import pytest

from straphanger.operators import trips
from straphanger.plans.incremental import HeadwayTable, LabelTable, SupportTable
from straphanger.session import create_small_df
from straphanger.sources import keyed_table
from straphanger.sources.keyed_table import KeyedTable, AppendOnlyTable
from tests.builders import DEPARTURE, make_ride_records, make_tap
from tests.support import (
    assert_same_rows,
    collect_by_key,
    records,
    session_settings,
    count_shuffled_rows,
)

SCHEMA = "key int, day date, value string"
MAY, JUNE = date(2024, 5, 31), date(2024, 6, 1)
DAY = 86_400


def rows(spark, *row_tuples):
    return create_small_df(
        spark, [dict(zip(("key", "day", "value"), row)) for row in row_tuples], SCHEMA
    )


def values(df):
    return {key: row["value"] for key, row in collect_by_key(df, "key").items()}


@pytest.fixture
def merging_often(monkeypatch):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_MERGE", 2)


def test_upsert_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, merging_often
):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], "day")
    assert values(table.read()) == {}
    table.upsert(rows(spark, (1, MAY, "a"), (2, JUNE, "b")))
    table.upsert(rows(spark, (1, MAY, None)))
    table.upsert(rows(spark))
    table.upsert(rows(spark, (2, JUNE, "c"), (3, JUNE, "d")))
    table.upsert(rows(spark, (3, JUNE, "e")), version=7)
    assert values(table.read()) == {1: None, 2: "c", 3: "e"}
    assert (
        values(table.read([JUNE])) == values(table.changed_after(3)) == {2: "c", 3: "e"}
    )
    assert values(table.read(as_of=1)) == {1: "a", 2: "b"}
    assert values(table.read(as_of=3)) == {1: None, 2: "b"}
    version_dirs = {
        path.split("/table/")[1].split("/month")[0]
        for path in table.read().inputFiles()
    }
    assert version_dirs == {"_merged/version=4", "version=7"}


def test_append_only_table_deduplicates_keys_on_write(spark, tmp_path, merging_often):
    table = AppendOnlyTable(spark, str(tmp_path / "ledger"), SCHEMA, ["key"], "day")
    table.add(rows(spark, (1, MAY, "a"), (1, MAY, "a")))
    table.add(rows(spark, (1, MAY, "a"), (2, JUNE, "b")))
    assert values(table.changed_after(1)) == {2: "b"}
    assert (
        values(spark.read.parquet(table.path))
        == values(table.read())
        == {1: "a", 2: "b"}
    )


@pytest.mark.parametrize("kind", [LabelTable, SupportTable, HeadwayTable])
def test_small_batch_does_not_shuffle_stored_history(spark, tmp_path, kind):
    def measure_shuffled_rows(history_size):
        taps = [
            make_tap(n, 0, 9, DEPARTURE - timedelta(days=n % 40), vehicle_id=f"V{n}")
            | {"board_stop_id": f"S{n // 80}", "alight_stop_id": f"S{n}"}
            for n in range(history_size)
        ]
        table = kind(spark, str(tmp_path / str(history_size)))
        table.add(make_ride_records(spark, taps))
        batch_df = make_ride_records(spark, [taps[0], taps[0] | {"tap_id": -1}])
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return count_shuffled_rows(spark, lambda: table.add(batch_df))

    assert 0 < measure_shuffled_rows(8000) <= 1.2 * measure_shuffled_rows(80)


def test_late_rides_upsert_only_changed_labels_idempotently(spark, tmp_path):
    other_trip = [make_tap(n, 0, 50, vehicle_id="V2") for n in (7, 8, 9)]
    table = LabelTable(spark, str(tmp_path))
    initial_version = table.add(
        make_ride_records(spark, [make_tap(1, 0, 90), make_tap(3, 20, 80), *other_trip])
    )
    late_df = make_ride_records(spark, [make_tap(2, 10, 50)])
    late_version = table.add(late_df)
    replay_version = table.add(late_df)

    written_rows = (
        spark.read.parquet(table.labels.path).select("version", "tap_id").collect()
    )
    assert {tap_id for version, tap_id in written_rows if version == late_version} == {
        2,
        3,
    }
    assert replay_version not in {version for version, _ in written_rows}
    changes = collect_by_key(table.changes_since(initial_version), "tap_id")
    assert [changes[n]["change_kind"] for n in (1, 2, 3)] == [
        "unchanged",
        "inserted",
        "updated",
    ]
    assert (changes[3]["previous_seconds"], changes[3]["standing_seconds"]) == (0, 30)


def test_late_data_updates_next_headway_across_months(spark, tmp_path):
    def make_arrival(tap_id, day, board_offset_sec=0):
        return make_tap(tap_id, board_offset_sec, None, DEPARTURE + timedelta(days=day))

    def get_headway_days():
        arrivals = sorted(records(table.read()), key=lambda row: row["arrived_at"])
        return [row["headway_sec"] and row["headway_sec"] // DAY for row in arrivals]

    table = HeadwayTable(spark, str(tmp_path))
    table.add(
        make_ride_records(
            spark,
            [
                make_arrival(1, 0),
                make_arrival(2, 100),
                make_arrival(3, 10, 150 * DAY),
                make_arrival(4, 200),
            ],
        )
    )
    table.add(make_ride_records(spark, [make_arrival(5, 40)]))
    assert get_headway_days() == [None, 40, 60, 60, 40]
    table.add(make_ride_records(spark, [make_arrival(6, 10)]))
    assert get_headway_days() == [None, 10, 30, 60, 100]


def test_incremental_headways_match_full_recompute_for_overlapping_long_trips(
    spark, tmp_path
):
    rng = random.Random(4)
    taps = [
        make_tap(
            tap_id,
            rng.randrange(-2, 9) * DAY,
            None,
            DEPARTURE + timedelta(days=rng.randrange(8) * 3),
            board_stop_id=f"S{rng.randrange(60)}",
        )
        for tap_id in range(900)
    ]
    table = HeadwayTable(spark, str(tmp_path))
    for start, end in ((0, 600), (600, 700), (700, 800), (800, 900)):
        table.add(make_ride_records(spark, taps[start:end]))
    assert_same_rows(
        records(table.read()), records(trips.headways(make_ride_records(spark, taps)))
    )

from datetime import timedelta

import pytest

from straphanger.plans import refresh
from straphanger.plans.refresh import FIRST_VALUES, StoredRoster
from straphanger.queries.taps import BUILD_ROSTER_SQL
from straphanger.sources.tables import read_merged_roster
from tests.builders import (
    DEPARTURE,
    make_skewed_taps,
    make_df,
    make_lookup_tables,
    make_tap,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    get_file_mtimes,
    count_shuffled_rows,
)


def test_incremental_batches_match_full_build_after_interruption(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    subway_tap = make_tap(
        -999, 0, 5, DEPARTURE + timedelta(days=1), bus_type_code="201"
    )
    taps = [subway_tap, *make_skewed_taps(12, count=200)]
    data_dir = write_tables(tmp_path, {**make_lookup_tables(), "card_taps": taps})
    first_batch_df = make_df(spark, "card_taps", taps[:120])
    second_batch_df = make_df(spark, "card_taps", taps[100:])
    roster = StoredRoster(spark, str(tmp_path / "stored"))
    assert roster.add(first_batch_df, data_dir) == 119
    initial_rows = collect_by_key(roster.read(), "tap_id")

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "with_service_figures", raise_interrupt)
        roster.add(second_batch_df, data_dir)
    assert collect_by_key(roster.read(), "tap_id") == initial_rows

    assert roster.add(second_batch_df, data_dir) == 81
    assert_matches_sql(
        roster.read().drop("delivery_no", *FIRST_VALUES), BUILD_ROSTER_SQL, data_dir
    )
    final_rows = collect_by_key(roster.read(), "tap_id")
    for tap_id, row in final_rows.items():
        assert row["delivery_no"] == (1 if tap_id in initial_rows else 2)
        assert all(
            row[first_col] == initial_rows.get(tap_id, row)[source_col]
            for first_col, source_col in FIRST_VALUES.items()
        )
    assert any(
        row["first_seconds"] != row["standing_seconds"] for row in final_rows.values()
    )

    mtimes_before = get_file_mtimes(tmp_path / "stored" / "roster")
    assert roster.add(first_batch_df, data_dir) == 0
    assert get_file_mtimes(tmp_path / "stored" / "roster") == mtimes_before
    assert list(collect_by_key(roster.rejected.read(), "tap_id")) == [-999]
    assert (
        read_merged_roster(spark, roster.path, ["row_id", "file_date"]).count() == 200
    )


def test_late_data_updates_next_day_headways_without_shuffling_other_days(
    spark, tmp_path
):
    stored_taps = [
        make_tap(n, n % 9, 30, DEPARTURE + timedelta(days=2 * (n % 20)))
        for n in range(1000)
    ]
    late_taps = [make_tap(-1, 0, 30, DEPARTURE + timedelta(days=1), vehicle_id="V2")]
    data_dir = write_tables(
        tmp_path, {**make_lookup_tables(), "card_taps": stored_taps + late_taps}
    )
    roster = StoredRoster(spark, str(tmp_path / "stored"))
    roster.add(make_df(spark, "card_taps", stored_taps), data_dir)

    shuffled_rows = count_shuffled_rows(
        spark, lambda: roster.add(make_df(spark, "card_taps", late_taps), data_dir)
    )
    assert shuffled_rows < len(stored_taps) / 2
    assert_matches_sql(
        roster.read().drop("delivery_no", *FIRST_VALUES), BUILD_ROSTER_SQL, data_dir
    )
    assert roster.read().filter("headway_sec <> first_headway").count() == 50

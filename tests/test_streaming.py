import os

import pytest

from straphanger.plans.incremental import HeadwayTable, LabelTable, SupportTable
from straphanger.queries import taps as batch
from straphanger.sources import schemas
from straphanger.sources.tables import read_table
from straphanger.streaming import taps
from straphanger.streaming.files import Pace
from tests.builders import write_rows
from tests.support import assert_matches_sql, collect_by_key, records


def read_ride_table(spark, output_path):
    return taps.get_ride_table(spark, output_path).read().drop("board_date")


@pytest.fixture
def stream_taps(spark, odd_tables, tmp_path):
    """Run a streaming job on two overlapping files, then restart it after adding a backdated file."""
    card_taps = records(read_table(spark, odd_tables, "card_taps"))
    bus_types = read_table(spark, odd_tables, "bus_types")
    input_dir = tmp_path / "inbox"
    output_path = str(tmp_path / "output")
    input_dir.mkdir()

    def run_stream(job):
        write_rows(input_dir / "1.parquet", card_taps[300:], schemas.CARD_TAPS_SCHEMA)
        write_rows(
            input_dir / "2.parquet", card_taps[100:320], schemas.CARD_TAPS_SCHEMA
        )
        job(
            str(input_dir), bus_types, output_path, Pace(files_per_batch=1)
        ).awaitTermination()
        write_rows(input_dir / "3.parquet", card_taps[:120], schemas.CARD_TAPS_SCHEMA)
        os.utime(input_dir / "3.parquet", (10**9, 10**9))
        job(str(input_dir), bus_types, output_path).awaitTermination()
        return output_path

    return run_stream


def test_each_tap_is_written_exactly_once_as_a_ride_or_reject(
    spark, odd_tables, stream_taps
):
    output_path = stream_taps(taps.collect_rides)
    assert_matches_sql(
        read_ride_table(spark, output_path), batch.SELECT_BUS_RIDES_SQL, odd_tables
    )
    rides = collect_by_key(read_ride_table(spark, output_path), "tap_id")
    rejects = collect_by_key(
        taps.get_rejected_table(spark, output_path).read(), "tap_id"
    )
    tap_ids = {
        row["tap_id"] for row in records(read_table(spark, odd_tables, "card_taps"))
    }
    assert sorted([*rides, *rejects]) == sorted(tap_ids)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        pytest.param(
            taps.count_segments, SupportTable, batch.SEGMENT_SUPPORT_SQL, id="support"
        ),
        pytest.param(
            taps.track_headways, HeadwayTable, batch.VEHICLE_HEADWAYS_SQL, id="headways"
        ),
        pytest.param(
            taps.label_rides, LabelTable, batch.STANDING_LABELS_SQL, id="labels"
        ),
    ],
)
def test_streaming_output_matches_batch_result(
    spark, odd_tables, stream_taps, job, table, sql
):
    assert_matches_sql(table(spark, stream_taps(job)).read(), sql, odd_tables)

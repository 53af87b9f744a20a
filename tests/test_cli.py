"""End-to-end smoke tests for the CLI commands that are not run as part of a release."""

import json

import pytest

from straphanger.cli import main
from straphanger.plans.incremental import SupportTable
from straphanger.sources import schemas
from straphanger.sources.tables import table_path
from tests import builders
from tests.builders import (
    make_lookup_tables,
    make_ride,
    make_tap,
    write_daily_files,
    write_rows,
    write_tables,
)

TAPS = [make_tap(n, n, 60) for n in range(4)] + [make_tap(9, 0, 5, route_id="~")]


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(command.split())
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def data(spark, tmp_path):
    return write_tables(tmp_path, {**make_lookup_tables(), "card_taps": TAPS})


def test_trains_on_roster_built_from_card_taps(run, data, tmp_path):
    assert json.loads(run(f"build-roster --data {data} --output {tmp_path}")) == {
        "rides": 4
    }
    stdout = run(
        f"train --merged {tmp_path}/roster --runs {tmp_path}/runs --split random --rounds 1"
        " --features hour weather --leaves-b 5 --dataset-label town"
    )
    record = json.loads(stdout)
    assert (record["train_rows_a"], record["valid_rows_b"], record["num_leaves_b"]) == (
        2,
        1,
        5,
    )
    assert (tmp_path / "runs" / record["run_ts"] / "model_a" / "encoder.json").exists()


def test_deploy_reports_untrained_model_without_standing_riders(run, tmp_path):
    roster_path = table_path(
        write_tables(tmp_path, {"roster": [make_ride(1), make_ride(2)]}), "roster"
    )
    record = json.loads(
        run(f"deploy --merged {roster_path} --runs {tmp_path}/runs --rounds 1")
    )
    assert record["untrained_models"] == ["model_b"]


@pytest.mark.parametrize(
    "features", ["hour headway_sec", "seat_capacity bus_type_code"]
)
def test_golden_samples_use_model_features(run, odd_tables, tmp_path, features):
    roster_path = table_path(odd_tables, "roster")
    run(
        f"deploy --merged {roster_path} --runs {tmp_path}/runs --rounds 1 --features {features}"
    )
    (models_dir,) = (tmp_path / "runs").iterdir()
    run(f"export-codes --models {models_dir} --output {tmp_path}/codes")
    model_args = f"--models {models_dir} --codes {tmp_path}/codes"
    run(f"golden --merged {roster_path} {model_args} --output {tmp_path}/golden")
    assert "golden_020" in run(
        f"verify-golden {model_args} --samples {tmp_path}/golden"
    )
    samples = json.loads(
        (tmp_path / "golden" / "golden_test_samples.json").read_bytes()
    )
    assert list(samples[0]["raw_input"]) == features.split()


def test_card_tap_commands(run, data, tmp_path):
    assert json.loads(run(f"select-rides --data {data} --output {tmp_path}/a")) == {
        "rides": 4
    }
    assert json.loads(run(f"update-labels --data {data} --output {tmp_path}/b")) == {
        "version": 1
    }
    assert (
        json.loads(run(f"refresh-roster --data {data} --output {tmp_path}/d"))[
            "new_rides"
        ]
        == 4
    )
    assert "no_route" in run(
        f"query tap_intake_report --data {data} --output {tmp_path}/c"
    )


def test_roster_commands(spark, run, data, tmp_path):
    rides = [make_ride(1), make_ride(2, seat_capacity=999)]
    write_tables(tmp_path, {"roster": rides})
    roster_path = table_path(data, "roster")
    daily_dir = write_daily_files(tmp_path / "daily", rides)
    assert "seats" in run(
        f"check-roster --roster {roster_path} --data {data} --output {tmp_path}/a"
    )
    summary = json.loads(
        run(f"merge --daily {daily_dir} --output {tmp_path}/b --day-step 3")
    )
    assert (summary["files"], summary["rows"], summary["misfits"]) == (
        1,
        2,
        {"seat_capacity": 1},
    )
    run(f"stream-rosters --daily {daily_dir} --output {tmp_path}/c")
    assert spark.read.parquet(f"{tmp_path}/c").count() == 2
    study_command = f"study tree-counts --merged {summary['table']} --output {tmp_path}/d --tree-counts 1 2"
    assert "auc_change" in run(study_command)


def test_stream_command(spark, run, data, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_rows(tmp_path / "inbox" / "taps.parquet", TAPS, schemas.CARD_TAPS_SCHEMA)
    run(
        f"stream-taps support --inbox {tmp_path}/inbox --data {data} --output {tmp_path}/out"
    )
    assert SupportTable(spark, f"{tmp_path}/out").read().first().sample_count == 4


def test_run_archive_commands(run, tmp_path):
    for file in builders.odd_tables()["run_files"]:
        path = tmp_path / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    runs_arg = f"--runs {tmp_path}/runs"
    assert json.loads(run(f"load-runs {runs_arg} --output {tmp_path}/a")) == {"runs": 8}
    assert json.loads(run(f"extract-codes {runs_arg} --output {tmp_path}/b")) == {
        "codes": 14
    }
    assert "no_reply" in run(f"compare-backend {runs_arg} --output {tmp_path}/c")
    assert "auc_rank" in run(f"leaderboard {runs_arg}")

"""Tests for the outputs that batch jobs write in addition to the DataFrame they return."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from straphanger.operators.splits import TemporalSplit
from straphanger.plans import datasets, run_archive
from straphanger.sources.storage import Storage
from straphanger.sources.tables import SchemaError, read_table, read_tables, write_table
from tests.builders import make_df, make_ride, make_run_file, write_tables
from tests.support import collect_by_key, records


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def run_files(spark, odd_tables):
    return read_table(spark, odd_tables, "run_files")


def test_invalid_rows_are_quarantined_and_counted(spark, odd_tables, tmp_path, stored):
    roster = make_df(
        spark,
        "roster",
        [make_ride(1), make_ride(2, hour=24, weather=" "), make_ride(3, hour=9)],
    )
    lookups = read_tables(spark, odd_tables, "holidays", "user_types")
    datasets.check_roster(roster, *lookups, str(tmp_path))
    violations = {
        row["row_id"]: row["broken_rules"] for row in records(stored("quarantine"))
    }
    assert violations == {2: ["hour", "blank"], 3: ["hour"]}
    counts = {row["rule_name"]: row["row_count"] for row in records(stored("counts"))}
    assert counts == {"hour": 2, "blank": 1}


def test_roster_with_invalid_schema_is_rejected(spark, odd_tables, tmp_path):
    roster, *lookups = read_tables(
        spark, odd_tables, "roster", "holidays", "user_types"
    )
    invalid_df = roster.withColumn("hour", col("hour").cast("string")).drop("weather")
    with pytest.raises(
        SchemaError, match="hour should be bigint but is string.*weather.*absent"
    ):
        datasets.check_roster(invalid_df, *lookups, str(tmp_path))


def test_training_set_splits_can_be_read_independently(
    spark, odd_tables, tmp_path, stored
):
    roster = read_table(spark, odd_tables, "roster")
    datasets.write_training_set(roster, TemporalSplit(), str(tmp_path / "set"))
    counts = json.loads((tmp_path / "set" / "_counts.json").read_text())
    for split in ("train", "valid"):
        split_df = stored(f"set/split_name={split}")
        assert split_df.count() == counts[f"{split}_rows_a"] > 0
        assert (
            split_df.dropna(subset="seconds_label").count()
            == counts[f"{split}_rows_b"]
            > 0
        )


def test_category_codes_are_exported_as_one_utf8_json_file_per_model(spark, tmp_path):
    rides = [
        make_ride(1, route_id="b"),
        make_ride(2, route_id="B", is_standing="Y"),
        make_ride(3, route_id=""),
    ]
    datasets.export_category_codes(
        make_df(spark, "roster", rides), str(tmp_path / "codes")
    )
    for model, route_codes in (
        ("model_a", {"": 0, "B": 1, "b": 2}),
        ("model_b", {"B": 0}),
    ):
        (path,) = (tmp_path / "codes" / f"model_name={model}").glob("*.json")
        assert json.loads(path.read_bytes())["route_id"] == route_codes
        assert "맑음".encode() in path.read_bytes()


def test_skipped_rides_are_reported_with_the_unmapped_category(
    spark, odd_tables, tmp_path, stored
):
    rides = [
        make_ride(i, board_stop_id=stop, alight_stop_id="S1")
        for i, stop in enumerate(["S1", "S3"])
    ]
    codes = read_table(spark, odd_tables, "served_codes")
    datasets.encode_rides(make_df(spark, "roster", rides), codes, str(tmp_path))
    assert records(stored("skipped")) == [
        {
            "row_id": 1,
            "model_name": "model_b",
            "feature": "board_stop_id",
            "category": "S3",
        }
    ]


def test_reloading_a_run_upserts_it(spark, run_files, tmp_path, stored):
    initial_runs = collect_by_key(
        run_archive.load_runs(run_files, str(tmp_path)), "run_ts"
    )
    assert set(collect_by_key(stored("quarantine"), "run_ts")) == {
        f"r{n}" for n in range(8, 15)
    }
    assert set(collect_by_key(stored("unrecorded"), "run_ts")) == {"no record"}

    updates_df = make_df(
        spark, "run_files", [make_run_file("r0", "metrics.json", {"n_estimators": 7})]
    )
    updated_runs = collect_by_key(
        run_archive.load_runs(updates_df, str(tmp_path)), "run_ts"
    )
    assert set(updated_runs) == set(initial_runs)
    assert (initial_runs["r0"]["n_estimators"], updated_runs["r0"]["n_estimators"]) == (
        100,
        7,
    )


def test_extract_codes_writes_mappings_and_reports_unreadable_files(
    run_files, tmp_path, stored
):
    run_archive.extract_codes(run_files, str(tmp_path))
    (path,) = (tmp_path / "mappings" / "run_ts=r6" / "model_name=model_b").glob(
        "*.json"
    )
    assert json.loads(path.read_bytes()) == {
        "route_id": {"7": 1, "R1": 2},
        "board_stop_id": {" 007": 0, "a:b": 1},
        "alight_stop_id": {},
        "weekday": {"Mon": 0},
        "weather": {"비": 0, "맑음": 1},
    }
    unreadable_runs = sorted(row["run_ts"] for row in records(stored("unreadable")))
    assert unreadable_runs == ["r7", "r7", "r8", "r8"]
    assert sum(row["categories"] for row in records(stored("counts"))) == 14


def test_golden_files_are_validated_per_release(run_files, tmp_path, stored):
    run_archive.load_golden_samples(run_files, str(tmp_path))
    run_archive.compare_backend(run_files, str(tmp_path))
    assert set(collect_by_key(stored("unreadable"), "run_ts")) == {"r7", "r8"}
    all_match_by_run = {
        row["run_ts"]: row["all_match"] for row in records(stored("releases"))
    }
    assert all_match_by_run == {"r6": False, "r7": False, "r9": True}


def test_writing_to_an_existing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError), Storage(spark).publishing(str(tmp_path)):
        pass

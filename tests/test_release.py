"""End-to-end tests for a release built through the CLI and the jobs that consume its artifacts."""

import json
import shutil
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel

from straphanger.cli import build_parser, main
from straphanger.plans import serving
from straphanger.queries import requests as request_queries
from straphanger.queries import roster as roster_queries
from straphanger.settings import (
    DEPLOYMENT_SETTINGS,
    FEATURES,
    MODEL_NAMES,
    VALIDATION_SETTINGS,
)
from straphanger.sources import schemas
from straphanger.sources.tables import read_table
from straphanger.streaming.requests import get_answer_table
from tests.builders import make_learnable_roster, write_daily_files, write_rows
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    records,
    run_sql,
)

# CLI arguments and the equivalent settings they should parse to.
QUICK_CLI_ARGS = "--rounds 3 --deploy-rounds 3 --leaves-a 7 --leaves-b 7 --deploy-leaves 7 --report-every 2"
SMALL_TREE_PARAMS = {"rounds": 3, "leaves": 7}
QUICK_RUN_OPTIONS = {"report_every": 2, "dataset_label": "town"}


def run(command):
    main(command.split())


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Run a release through its validation stage, resume it, and return the output directory."""
    root = tmp_path_factory.mktemp("release")
    daily_dir = write_daily_files(root / "daily", make_learnable_roster())
    command = f"release --daily {daily_dir} --output {root}/output --dataset-label town {QUICK_CLI_ARGS}"
    run(f"{command} --until validate")
    mtimes_before = get_file_mtimes(root)
    run(command)
    assert mtimes_before.items() < get_file_mtimes(root).items()
    return root / "output"


@pytest.fixture(scope="module")
def samples(output):
    return json.loads((output / "golden" / "golden_test_samples.json").read_bytes())


def load_category_mapping(output, model_name):
    return json.loads(
        (output / "codes" / f"category_code_mapping_{model_name}.json").read_bytes()
    )


def test_exported_category_codes_match_reference_sql(output, learnable_tables):
    exported = [
        {
            "model_name": model_name,
            "feature": feature,
            "category": category,
            "category_code": code,
        }
        for model_name in MODEL_NAMES
        for feature, codes in load_category_mapping(output, model_name).items()
        for category, code in codes.items()
    ]
    expected = run_sql(roster_queries.FIT_CATEGORY_CODES_SQL, learnable_tables)
    assert_same_rows(exported, expected.to_pylist())


def test_golden_samples_are_encoded_with_exported_codes(output, samples):
    assert [sample["sample_id"] for sample in samples] == [
        f"golden_{n:03d}" for n in range(1, 21)
    ]
    for model_name in MODEL_NAMES:
        codes = load_category_mapping(output, model_name)
        for sample in samples:
            raw = sample["raw_input"]
            encoded = [
                (f, codes[f][raw[f]] if f in codes else raw[f]) for f in FEATURES
            ]
            assert list(sample[f"encoded_input_{model_name}"].items()) == encoded


def test_saved_gbt_models_reproduce_golden_outputs_from_encoded_inputs(output, samples):
    classifier = GBTClassificationModel.load(
        str(output / "deploy" / "model_a" / "trees")
    )
    regressor = GBTRegressionModel.load(str(output / "deploy" / "model_b" / "trees"))
    for sample in samples:
        features_a, features_b = (
            Vectors.dense(*sample[f"encoded_input_{name}"].values())
            for name in MODEL_NAMES
        )
        expected = sample["expected_output"]
        assert (
            round(classifier.predictProbability(features_a)[1], 6)
            == expected["model_a_proba_standing"]
        )
        assert (
            round(regressor.predict(features_b), 2)
            == expected["model_b_predicted_standing_seconds"]
        )
    counts = json.loads((output / "golden" / "sample_counts.json").read_bytes())
    assert counts == {"common": 10, "rare": 5, "boundary": 5}


def make_corrupted_codes(output, folder, feature, corrupt_fn):
    """Copy the exported codes, corrupt one feature of model A, and return CLI arguments for the copy."""
    shutil.copytree(output / "codes", folder, ignore=shutil.ignore_patterns("*.crc"))
    codes = load_category_mapping(output, "model_a")
    codes[feature] |= corrupt_fn(codes[feature])
    (folder / "category_code_mapping_model_a.json").write_text(json.dumps(codes))
    return f"--models {output}/deploy --codes {folder}"


@pytest.fixture(scope="module")
def answers(spark, output, learnable_tables, tmp_path_factory):
    table_path = str(tmp_path_factory.mktemp("answers") / "table")
    return serving.answer_requests(
        spark, learnable_tables, str(output / "deploy"), table_path
    )


def test_only_valid_requests_with_enough_samples_get_predictions(
    spark, answers, learnable_tables
):
    feature_rows = run_sql(
        request_queries.REQUEST_FEATURES_SQL, learnable_tables
    ).to_pylist()
    sample_counts = {row["request_id"]: row["sample_count"] for row in feature_rows}
    answers_by_id = collect_by_key(answers, "request_id")
    for request in records(read_table(spark, learnable_tables, "scan_requests")):
        answer, count = (
            answers_by_id[request["request_id"]],
            sample_counts[request["request_id"]],
        )
        is_valid = (
            request["route_id"]
            and request["board_stop_id"]
            and request["alight_stop_id"]
        )
        status = (
            ("OK" if count >= 10 else "INSUFFICIENT_DATA") if is_valid else "INVALID"
        )
        assert (answer["answer_status"], answer["sample_count"]) == (status, count)
        for prediction_col in ("proba", "predicted_seconds", "risk_level"):
            assert (answer[prediction_col] is not None) == (status == "OK")
    assert len({answer["answer_status"] for answer in answers_by_id.values()}) == 3


def test_streaming_answers_match_batch_answers(
    spark, output, answers, learnable_tables, tmp_path
):
    requests = records(read_table(spark, learnable_tables, "scan_requests"))
    (tmp_path / "inbox").mkdir()
    for batch_id, batch in enumerate((requests[80:], requests[:100])):
        write_rows(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            batch,
            schemas.SCAN_REQUESTS_SCHEMA,
        )
        run(
            f"stream-answers --inbox {tmp_path}/inbox --data {learnable_tables}"
            f" --models {output}/deploy --output {tmp_path}/stream"
        )
    streamed_df = (
        get_answer_table(spark, f"{tmp_path}/stream").read().drop("request_date")
    )
    assert_same_rows(records(streamed_df), records(answers))


@pytest.mark.parametrize("job", ["train", "deploy"])
def test_training_raises_when_merged_roster_is_missing(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="the merged roster is missing"):
        run(f"{job} --merged {tmp_path}/nothing --runs {tmp_path}/runs")


def test_cli_help_lists_jobs():
    assert {"build-roster", "release", "stream-taps"} <= set(
        build_parser().format_help().split()
    )

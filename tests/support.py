"""Helpers for building test tables and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql.pandas.types import from_arrow_schema

from straphanger.sources.schemas import INPUT_TABLE_SCHEMAS
from straphanger.sources.tables import table_path


@contextmanager
def session_settings(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, *key_cols):
    """Collect rows into a dict keyed by ``key_cols``, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {
        tuple(row[k] for k in key_cols) if key_cols[1:] else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_pandas(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def pairwise_auc(labels, scores):
    """Compute ROC AUC as the fraction of correctly ranked positive/negative pairs (ties count half)."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else None


def run_sql(sql, data_dir):
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLE_SCHEMAS:
            path = table_path(str(data_dir), name)
            if os.path.exists(path):
                conn.read_parquet(path).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two lists of records are equal, ignoring row order and floating-point rounding."""

    def sort_key(row):
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [value for value in row.values() if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} instead of {list(expected_row)}"
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        df.schema.simpleString() == schema
    ), f"{df.schema.simpleString()} is not {schema}"
    assert_same_rows(records(df), expected.to_pylist())


def count_shuffled_rows(spark, action):
    """Run an action and return the total shuffle write records across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counting shuffled rows")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }

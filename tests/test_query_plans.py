"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql.functions import col, when, xxhash64

from straphanger.operators.joins import join_lookup
from straphanger.queries import holdout, requests, roster, runs, taps
from tests.support import session_settings


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_labelling_shuffles_rides_once(spark, small_tables):
    assert get_shuffle_keys(taps.standing_labels(spark, small_tables)) == [
        "trip_round_id"
    ]


def test_weather_lookup_uses_broadcast_join(spark, small_tables):
    plan = get_physical_plan(taps.weather_at_boarding(spark, small_tables))
    assert set(re.findall(r"\w+Join|CartesianProduct", plan)) == {"BroadcastHashJoin"}


def test_random_split_does_not_shuffle(spark, small_tables):
    assert "Exchange" not in get_physical_plan(
        roster.stratified_random_split(spark, small_tables)
    )


@pytest.mark.parametrize(
    "query, unread",
    [
        (taps.standing_labels, "usertype_code"),
        (taps.calendar_features, "route_id"),
        (roster.standing_by_route, "weather"),
        (holdout.holdout_auc, "predicted_seconds"),
        (requests.request_features, "client_info"),
    ],
)
def test_unused_columns_are_pruned(spark, small_tables, query, unread):
    assert unread not in " ".join(
        re.findall(r"ReadSchema: (.*)", get_physical_plan(query(spark, small_tables)))
    )


@pytest.mark.parametrize(
    "query, pushed",
    [
        (roster.label_balance, "IsNotNull(alight_stop_id)"),
        (holdout.holdout_duration_metrics, "EqualTo(is_standing,Y)"),
        (runs.logged_loss_history, "EqualTo(file_name,train_log.txt)"),
    ],
)
def test_filters_are_pushed_down(spark, small_tables, query, pushed):
    assert pushed in get_physical_plan(query(spark, small_tables))


def test_lookup_too_large_to_broadcast_uses_aqe_skew_join(spark, as_if_large):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        join_lookup(
            spark.range(1), spark.range(1).select(col("id").cast("int")), ["id"]
        )

"""Check approximate and randomized queries against exact computations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rand

from straphanger.operators import metrics
from straphanger.operators.splits import RandomSplit, build_training_rows
from straphanger.queries import holdout, roster
from straphanger.session import create_small_df
from straphanger.settings import SEGMENT_KEYS
from straphanger.sources.tables import read_table
from tests.support import pairwise_auc, collect_by_key, read_pandas, run_sql


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approx_headway_quantiles_are_observed_values_within_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    complete_rides = read_pandas(data_dir, "roster").dropna(
        subset=["alight_stop_id", "headway_sec"]
    )
    headways_by_route = {
        route: rides.headway_sec.to_numpy()
        for route, rides in complete_rides.groupby("route_id")
    }
    actual = collect_by_key(
        roster.headway_quantiles_approx(spark, data_dir), "route_id", "pct"
    )
    assert set(actual) == {
        (route, pct) for route in headways_by_route for pct in (1, 50, 99)
    }
    for (route, pct), row in actual.items():
        values = headways_by_route[route]
        estimate = row["headway_sec"]
        assert row["row_count"] == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * len(values) - 1


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rides = read_pandas(data_dir, "roster").dropna(subset="alight_stop_id")
    rides_by_month = rides.groupby(
        rides.board_datetime.dt.to_period("M").dt.start_time.dt.date
    )
    actual = collect_by_key(
        roster.category_cardinality_approx(spark, data_dir), "month_start"
    )
    assert {
        month: row["row_count"] for month, row in actual.items()
    } == rides_by_month.size().to_dict()
    keys = {
        "trips": "trip_round_id",
        "board_stops": "board_stop_id",
        "segment_hours": SEGMENT_KEYS,
    }
    for month, month_rides in rides_by_month:
        for name, key in keys.items():
            exact = len(month_rides.drop_duplicates(key))
            assert actual[month][name] == pytest.approx(exact, rel=0.05, abs=2)


def test_exact_and_approx_auc_match_pairwise_reference(spark, either_size):
    rng = np.random.default_rng(3)
    y = (rng.random(6000) < 0.2).astype(int)
    base_scores = rng.random(6000) * 0.7 + 0.3 * y
    cases = {
        "spread": (y, base_scores),
        "crowded": (y, 0.5 + base_scores * 1e-9),
        "few scores": (y, base_scores.round(1)),
        "a third tied": (y, np.where(rng.random(6000) < 0.33, 0.5, base_scores)),
        "three rows": (np.array([1, 0, 0]), np.array([0.5, 0.5, 0.1])),
        "one class": (np.zeros(5, int), base_scores[:5]),
    }
    rows = (
        {"case": name, "y": int(label), "proba": float(proba)}
        for name, columns in cases.items()
        for label, proba in zip(*columns)
    )
    scored_df = create_small_df(
        spark, rows, "case string, y int, proba double"
    ).repartition(5)
    exact = collect_by_key(metrics.compute_exact_auc(scored_df, ["case"]), "case")
    approximate = collect_by_key(
        metrics.compute_approximate_auc(scored_df, ["case"]), "case"
    )
    for name, (labels, scores) in cases.items():
        expected_auc = pairwise_auc(labels, scores)
        class_counts = (sum(labels), sum(1 - labels))
        assert exact[name]["auc"] == pytest.approx(expected_auc, abs=1e-12)
        assert approximate[name]["auc"] == pytest.approx(expected_auc, abs=0.002)
        assert (
            approximate[name]["positives"],
            approximate[name]["negatives"],
        ) == class_counts


def test_approx_holdout_auc_matches_exact_sql(spark, medium_tables):
    exact = run_sql(holdout.HOLDOUT_AUC_SQL, medium_tables).to_pylist()
    actual = collect_by_key(
        holdout.holdout_auc_approx(spark, medium_tables), "model_version"
    )
    assert {version: row["auc"] for version, row in actual.items()} == pytest.approx(
        {row["model_version"]: row["auc"] for row in exact}, abs=0.002
    )


@pytest.mark.parametrize("seated, standing", [(0, 0), (1, 0), (4, 9), (50_001, 9_999)])
def test_random_split_has_exact_train_count_per_class(spark, seated, standing):
    df = spark.range(seated + standing).select(
        col("id").alias("row_id"), (col("id") < standing).cast("int").alias("y")
    )
    train_counts_df = (
        RandomSplit().assign(df).where("split_name = 'train'").groupBy("y").count()
    )
    expected_counts = Counter({0: seated * 4 // 5, 1: standing * 4 // 5})
    assert Counter(dict(train_counts_df.collect())) == expected_counts


def test_random_split_depends_only_on_rows_and_seed(spark, small_tables):
    df = build_training_rows(read_table(spark, small_tables, "roster"))

    def get_holdout_ids(split, df):
        return {
            row.row_id
            for row in split.assign(df).where("split_name = 'valid'").collect()
        }

    shuffled_df = df.repartition(7).sortWithinPartitions(rand(1))
    assert get_holdout_ids(RandomSplit(), df) == get_holdout_ids(
        RandomSplit(), shuffled_df
    )
    assert get_holdout_ids(RandomSplit(), df) != get_holdout_ids(
        RandomSplit(seed=1), df
    )
    assert get_holdout_ids(RandomSplit(), df) < get_holdout_ids(
        RandomSplit(train_share=Fraction(1, 2)), df
    )


def test_random_split_is_uniform_across_months(spark, medium_tables):
    split_df = roster.stratified_random_split(spark, medium_tables)
    holdout_shares_df = (
        split_df.join(read_table(spark, medium_tables, "roster"), "row_id")
        .groupBy(F.month("file_date"))
        .agg(avg((col("split_name") == "valid").cast("int")))
    )
    assert all(0.16 < share < 0.24 for _, share in holdout_shares_df.collect())


def test_golden_selection_samples_from_expected_pools_in_order(spark, odd_tables):
    pools = defaultdict(set)
    for row in run_sql(roster.GOLDEN_POOLS_SQL, odd_tables).to_pylist():
        pools[row["sample_type"]].add(row["row_id"])
    samples = collect_by_key(roster.golden_selection(spark, odd_tables), "sample_id")
    sample_types = [
        samples[f"golden_{i:03d}"]["sample_type"] for i in range(1, len(samples) + 1)
    ]
    assert sample_types == ["common"] * 10 + ["rare"] * 5 + ["boundary"] * 5
    assert all(row["row_id"] in pools[row["sample_type"]] for row in samples.values())
    assert len({(row["sample_type"], row["row_id"]) for row in samples.values()}) == 20

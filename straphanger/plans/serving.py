"""Inference with saved models: batch scoring of rides and responses to scan requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, to_date, when

from straphanger.functions import risk
from straphanger.models.boosted import TwoStageModel
from straphanger.operators.requests import ID_FIELDS, RequestContext, is_missing
from straphanger.settings import RiskThresholds
from straphanger.sources.tables import read_table, read_tables, write_table

ANSWERS_SCHEMA = """
    request_id bigint, sample_count bigint, answer_status string, proba double,
    predicted_seconds double, risk_level string
"""


def score_rides(
    rides: DataFrame,
    model_dir: str,
    output: str,
    thresholds: RiskThresholds = RiskThresholds(),
    keep: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Write and return each ride's predicted standing flag, standing duration and risk level."""
    proba = col("proba")
    seconds = col("predicted_seconds")
    sample_count = col("sample_count_route_segment_hour")
    is_supported = coalesce(sample_count >= thresholds.min_sample_count, lit(False))
    scored = (
        TwoStageModel.load(rides.sparkSession, model_dir)
        .predict(rides)
        .select(
            *keep,
            is_supported.alias("is_supported"),
            proba,
            risk.standing_flag(proba, thresholds.standing_proba).alias(
                "predicted_standing"
            ),
            risk.told_seconds(proba, seconds, thresholds.standing_proba).alias(
                "predicted_seconds"
            ),
            risk.risk_level(proba, seconds, sample_count, thresholds).alias(
                "risk_level"
            ),
        )
    )
    return write_table(scored, output)


def load_request_context(spark: SparkSession, data_dir: str) -> RequestContext:
    table_names = ("roster", "holidays", "bus_stops", "weather_reports")
    return RequestContext.of(*read_tables(spark, data_dir, *table_names))


def score_requests(
    requests: DataFrame,
    context: RequestContext,
    models: TwoStageModel,
    thresholds: RiskThresholds,
) -> DataFrame:
    """Return one response per request, with ``request_date``. Only 'OK' rows have predictions."""
    proba = col("proba")
    seconds = col("predicted_seconds")
    sample_count = col("sample_count")
    status = (
        when(greatest(*map(is_missing, ID_FIELDS)), "INVALID")
        .when(sample_count < thresholds.min_sample_count, risk.INSUFFICIENT_DATA)
        .otherwise("OK")
    )
    predictions = {
        "proba": proba,
        "predicted_seconds": risk.told_seconds(
            proba, seconds, thresholds.standing_proba
        ),
        "risk_level": risk.risk_level(proba, seconds, sample_count, thresholds),
    }
    return models.predict(context.complete(requests)).select(
        "request_id",
        sample_count,
        status.alias("answer_status"),
        *(
            when(status == "OK", value).alias(name)
            for name, value in predictions.items()
        ),
        to_date("requested_at").alias("request_date"),
    )


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output: str,
    thresholds: RiskThresholds = RiskThresholds(),
) -> DataFrame:
    """Score all scan requests in ``data_dir``, then write and return the responses."""
    requests = read_table(spark, data_dir, "scan_requests")
    models = TwoStageModel.load(spark, model_dir)
    responses = score_requests(
        requests, load_request_context(spark, data_dir), models, thresholds
    )
    return write_table(responses, output).drop("request_date")

"""Score riders' scan requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from straphanger.models.boosted import TwoStageModel
from straphanger.operators.requests import deduplicate_requests
from straphanger.plans import serving
from straphanger.settings import RiskThresholds
from straphanger.sources import schemas
from straphanger.sources.keyed_table import AppendOnlyTable
from straphanger.sources.storage import Storage
from straphanger.sources.tables import read_table, table_path
from straphanger.streaming.files import Pace


def get_answer_table(spark: SparkSession, output: str) -> AppendOnlyTable:
    schema = f"{serving.ANSWERS_SCHEMA}, request_date date"
    return AppendOnlyTable(
        spark, f"{output}/answers", schema, ["request_id"], "request_date"
    )


def start_answer_stream(
    spark: SparkSession,
    request_dir: str,
    data_dir: str,
    model_dir: str,
    output: str,
    thresholds: RiskThresholds = RiskThresholds(),
    trigger_config: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that appends exactly one answer per request to the answer table.

    The saved models are loaded and the roster is aggregated once, at startup. Weather reports are
    reindexed whenever their files change. Retried requests are deduplicated before scoring.
    """
    models = TwoStageModel.load(spark, model_dir)
    storage, weather_path = Storage(spark), table_path(data_dir, "weather_reports")
    indexed_snapshot, context = storage.state(
        weather_path
    ), serving.load_request_context(spark, data_dir)
    answer_table = get_answer_table(spark, output)

    def process_batch(requests_df: DataFrame) -> None:
        nonlocal indexed_snapshot, context
        if (current_snapshot := storage.state(weather_path)) != indexed_snapshot:
            context = context.with_reports(
                read_table(spark, data_dir, "weather_reports")
            )
            indexed_snapshot = current_snapshot
        requests_df = deduplicate_requests(requests_df).withColumn(
            "request_date", to_date("requested_at")
        )
        answer_table.upsert(
            serving.score_requests(
                answer_table.unseen(requests_df), context, models, thresholds
            )
        )

    return trigger_config.each_batch(
        trigger_config.watch(spark, request_dir, schemas.SCAN_REQUESTS_SCHEMA),
        output,
        process_batch,
    )

"""Queries on the prediction requests that riders send by scanning the code at a stop."""

from pyspark.sql import DataFrame, SparkSession

from straphanger.operators import requests
from straphanger.plans import serving
from straphanger.queries.models import train_deployment_models
from straphanger.session import new_scratch_path
from straphanger.sources.tables import read_table, read_tables


def request_id_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the route and stop IDs sent by the front end against the reference tables."""
    tables = read_tables(spark, data_dir, "scan_requests", "bus_routes", "bus_stops")
    return requests.count_id_matches(*tables)


REQUEST_ID_MATCH_SQL = """
WITH asked AS (SELECT DISTINCT * FROM scan_requests),
sent AS (
    SELECT 'route_id' AS field_name, route_id AS id,
        route_id IN (SELECT route_id FROM bus_routes) AS is_listed FROM asked
    UNION ALL SELECT 'board_stop_id', board_stop_id,
        board_stop_id IN (SELECT stop_id FROM bus_stops) FROM asked
    UNION ALL SELECT 'alight_stop_id', alight_stop_id,
        alight_stop_id IN (SELECT stop_id FROM bus_stops) FROM asked)
SELECT field_name,
    CASE WHEN id IS NULL OR id = '' THEN 'missing' WHEN is_listed THEN 'known' ELSE 'unknown' END
        AS id_status,
    count(*) AS requests, count(DISTINCT id) AS distinct_ids,
    count(*) / (SELECT count(*) FROM asked) AS share
FROM sent GROUP BY field_name, id_status
"""


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the features requests lack: calendar, weather, mean headway and sample count."""
    scan_requests = read_table(spark, data_dir, "scan_requests")
    enriched = serving.load_request_context(spark, data_dir).complete(scan_requests)
    return enriched.select(
        "request_id",
        "weekday",
        "hour",
        "is_holiday",
        "weather",
        "headway_sec",
        "sample_count",
    )


REQUEST_FEATURES_SQL = """
SELECT request_id, strftime(requested_at, '%a') AS weekday, q.hour,
    (requested_at::DATE IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
    weather, headway_sec, coalesce(sample_count, 0) AS sample_count
FROM (SELECT DISTINCT *, hour(requested_at)::INT AS hour FROM scan_requests) q
LEFT JOIN (
    SELECT route_id, board_stop_id, hour, avg(headway_sec) AS headway_sec FROM roster GROUP BY ALL
) USING (route_id, board_stop_id, hour)
LEFT JOIN (
    SELECT route_id, board_stop_id, alight_stop_id, hour,
        max(sample_count_route_segment_hour) AS sample_count
    FROM roster GROUP BY ALL
) USING (route_id, board_stop_id, alight_stop_id, hour)
LEFT JOIN bus_stops s ON s.stop_id = q.board_stop_id
ASOF LEFT JOIN (
    SELECT station_id, observed_at, min(weather) AS weather
    FROM weather_reports WHERE weather IS NOT NULL GROUP BY ALL
) w ON w.station_id = s.station_id AND w.observed_at <= q.requested_at
"""


def answer_scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's probability, duration and risk level with the deployment models."""
    run_dir = train_deployment_models(spark, data_dir)
    output = new_scratch_path(spark, "answers")
    return serving.answer_requests(spark, data_dir, run_dir, output)

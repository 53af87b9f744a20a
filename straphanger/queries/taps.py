"""Queries on raw fare card taps: ingestion, enrichment, trips, seating and the roster build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from straphanger.operators import conditions, seating, taps, trips
from straphanger.plans import intake
from straphanger.plans.incremental import LabelTable
from straphanger.session import new_scratch_path
from straphanger.sources.tables import read_table, read_tables


def _load_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return taps.get_ride_records(
        *read_tables(spark, data_dir, "card_taps", "bus_types")
    )


_CLEAN_FIELDS = ", ".join(
    f"nullif(nullif(nullif(trim({name}, ' '), ''), '~'), 'NULL') AS {name}"
    for name in taps.TEXT_FIELDS
)

_WITH_RIDES = f"""
WITH taps AS (SELECT DISTINCT * REPLACE ({_CLEAN_FIELDS}) FROM card_taps),
rides AS (
    SELECT *,
        vehicle_id || '_' || strftime(depart_datetime, '%Y%m%d%H%M%S') AS trip_round_id,
        alight_datetime IS NULL OR alight_datetime < board_datetime AS is_open,
        settled_at > board_datetime + INTERVAL 24 HOUR AS is_late
    FROM taps JOIN bus_types USING (agency_id, bus_type_code)
    WHERE is_used AND seat_capacity IS NOT NULL AND vehicle_id IS NOT NULL
        AND depart_datetime IS NOT NULL AND route_id IS NOT NULL AND board_stop_id IS NOT NULL
)"""


def _rides_with_end_time_sql(condition: str = "true") -> str:
    """Build a subquery that adds an end time to each ride matching ``condition``."""
    return f"""(
    SELECT *, CASE WHEN is_open
        THEN max(greatest(board_datetime, alight_datetime)) OVER (PARTITION BY trip_round_id)
        ELSE alight_datetime END AS ends
    FROM rides WHERE {condition})"""


def _labels_sql(condition: str = "true") -> str:
    """Build a subquery that labels the rides matching ``condition`` using a self-join per trip."""
    return f"""(
    SELECT tap_id, trip_round_id, seat_capacity, riders_ahead,
        CASE WHEN riders_ahead >= seat_capacity THEN 'Y' ELSE 'N' END AS is_standing,
        CASE WHEN riders_ahead >= seat_capacity THEN date_diff('second', board_datetime,
            least(ends, ends_ahead[riders_ahead - seat_capacity + 1])) ELSE 0
        END AS standing_seconds
    FROM (
        SELECT p.tap_id, p.trip_round_id, p.seat_capacity, p.board_datetime, p.ends,
            count(q.tap_id) AS riders_ahead, list_sort(list(q.ends)) AS ends_ahead
        FROM {_rides_with_end_time_sql(condition)} p LEFT JOIN {_rides_with_end_time_sql(condition)} q
            ON q.trip_round_id = p.trip_round_id AND q.ends > p.board_datetime
            AND (q.board_datetime, q.tap_id) < (p.board_datetime, p.tap_id)
        GROUP BY ALL))"""


def unify_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each tap's text fields and normalize missing-value placeholders to null."""
    cleaned_df = taps.normalize_text_fields(read_table(spark, data_dir, "card_taps"))
    missing_count = taps.missing_fields().alias("missing_fields")
    return cleaned_df.select("tap_id", *taps.TEXT_FIELDS, missing_count)


UNIFY_MISSING_VALUES_SQL = f"""
SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in taps.TEXT_FIELDS)} AS missing_fields
FROM (SELECT tap_id, {_CLEAN_FIELDS} FROM card_taps)
"""


def select_bus_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rides on bus types used for training, partitioned by boarding date."""
    return intake.store_bus_rides(spark, data_dir, new_scratch_path(spark, "rides"))


SELECT_BUS_RIDES_SQL = f"""{_WITH_RIDES}
SELECT tap_id, trip_round_id, route_id, board_stop_id, alight_stop_id, board_datetime,
    alight_datetime, bus_type_code, bus_type_name, seat_capacity, usertype_code
FROM rides
"""


def tap_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taps by boarding date and ingestion outcome, so none are dropped silently."""
    return taps.build_ingestion_report(
        *read_tables(spark, data_dir, "card_taps", "bus_types")
    )


TAP_INTAKE_REPORT_SQL = f"""
SELECT board_datetime::DATE AS board_date,
    CASE WHEN is_used IS NULL THEN 'unknown_type'
        WHEN NOT is_used OR seat_capacity IS NULL THEN 'unused_type'
        WHEN vehicle_id IS NULL OR depart_datetime IS NULL THEN 'no_trip'
        WHEN route_id IS NULL THEN 'no_route'
        WHEN board_stop_id IS NULL THEN 'no_stop' ELSE 'kept' END AS outcome,
    count(DISTINCT tap_id) AS taps, count(*) - count(DISTINCT tap_id) AS copies,
    count(DISTINCT tap_id) FILTER (settled_at > board_datetime + INTERVAL 24 HOUR) AS late_taps
FROM (SELECT * REPLACE ({_CLEAN_FIELDS}) FROM card_taps)
LEFT JOIN bus_types USING (agency_id, bus_type_code)
GROUP BY ALL
"""


def decode_rider_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tap with its rider type name, bus type name and a vulnerable rider flag."""
    return taps.decode_types(
        *read_tables(spark, data_dir, "card_taps", "user_types", "bus_types")
    )


DECODE_RIDER_TYPES_SQL = f"""{_WITH_RIDES}
SELECT tap_id, usertype_code, usertype_name,
    coalesce(usertype_code IN ('02', '04', '05'), false) AS is_vulnerable,
    bus_type_code, bus_type_name
FROM taps LEFT JOIN user_types USING (usertype_code)
LEFT JOIN bus_types USING (agency_id, bus_type_code)
"""


def match_route_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the (agency, route) pairs found in taps against the route registry."""
    return taps.match_routes(*read_tables(spark, data_dir, "card_taps", "bus_routes"))


MATCH_ROUTE_REGISTRY_SQL = f"""{_WITH_RIDES}
SELECT agency_id, route_id, match_status, route_name, count(*) AS taps
FROM (
    SELECT t.agency_id, t.route_id, r.route_name,
        CASE WHEN t.agency_id IS NULL OR t.route_id IS NULL THEN 'missing'
            WHEN r.route_id IS NOT NULL THEN 'matched'
            WHEN t.route_id IN (SELECT route_id FROM bus_routes) THEN 'other_agency'
            ELSE 'unknown' END AS match_status
    FROM taps t LEFT JOIN bus_routes r ON r.agency_id = t.agency_id AND r.route_id = t.route_id)
GROUP BY ALL
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date, weekday, hour and holiday flag of each boarding."""
    card_taps, holidays = read_tables(spark, data_dir, "card_taps", "holidays")
    boardings = taps.deduplicate_taps(card_taps, "board_datetime")
    return conditions.with_calendar(boardings, holidays, "board_datetime").select(
        "tap_id",
        to_date("board_datetime").alias("board_date"),
        "weekday",
        "hour",
        "is_holiday",
    )


CALENDAR_FEATURES_SQL = """
SELECT DISTINCT tap_id, board_datetime::DATE AS board_date,
    strftime(board_datetime, '%a') AS weekday, hour(board_datetime)::INT AS hour,
    board_datetime::DATE IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM card_taps
"""


def weather_at_boarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each boarding to the latest report from its stop's weather station."""
    cleaned_df = taps.normalize_text_fields(read_table(spark, data_dir, "card_taps"))
    boardings = taps.deduplicate_taps(cleaned_df, "board_stop_id", "board_datetime")
    stops, weather_reports = read_tables(
        spark, data_dir, "bus_stops", "weather_reports"
    )
    return conditions.with_weather(
        boardings, stops, weather_reports, "board_datetime"
    ).select("tap_id", "station_id", "observed_at", "weather")


WEATHER_AT_BOARDING_SQL = f"""{_WITH_RIDES}
SELECT t.tap_id, s.station_id, w.observed_at, w.weather
FROM taps t LEFT JOIN bus_stops s ON s.stop_id = t.board_stop_id
ASOF LEFT JOIN (
    SELECT station_id, observed_at, min(weather) AS weather
    FROM weather_reports WHERE weather IS NOT NULL GROUP BY ALL
) w ON w.station_id = s.station_id AND w.observed_at <= t.board_datetime
"""


def vehicle_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between consecutive buses of a route at each stop."""
    return trips.headways(_load_ride_records(spark, data_dir))


VEHICLE_HEADWAYS_SQL = f"""{_WITH_RIDES}
SELECT *, date_diff('second', lag(arrived_at) OVER (
    PARTITION BY route_id, board_stop_id ORDER BY arrived_at, trip_round_id), arrived_at
) AS headway_sec
FROM (
    SELECT route_id, board_stop_id, trip_round_id, min(board_datetime) AS arrived_at
    FROM rides GROUP BY ALL)
"""


def segment_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by route, stop pair and hour, flagging groups with enough samples to predict."""
    return trips.compute_segment_support(_load_ride_records(spark, data_dir))


SEGMENT_SUPPORT_SQL = f"""{_WITH_RIDES}
SELECT route_id, board_stop_id, alight_stop_id, hour(board_datetime)::INT AS hour,
    count(*) AS sample_count, count(*) >= 10 AS is_sufficient
FROM rides WHERE alight_stop_id IS NOT NULL GROUP BY ALL
"""


def trip_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips, numbering them sequentially per vehicle and day."""
    return trips.summarize_trips(_load_ride_records(spark, data_dir))


TRIP_ROUNDS_SQL = f"""{_WITH_RIDES}
SELECT trip_round_id, vehicle_id, depart_datetime,
    row_number() OVER (
        PARTITION BY vehicle_id, depart_datetime::DATE ORDER BY depart_datetime)::INT AS round_no,
    first(route_id ORDER BY route_rides DESC, route_id) AS route_id,
    count(*) AS rides, count(*) FILTER (is_open) AS open_rides,
    min(board_datetime) AS first_boarding,
    max(greatest(board_datetime, alight_datetime)) AS trip_end
FROM (SELECT *, count(*) OVER (PARTITION BY trip_round_id, route_id) AS route_rides FROM rides)
GROUP BY trip_round_id, vehicle_id, depart_datetime
"""


def onboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the riders on each bus after every boarding and alighting."""
    return seating.onboard_counts(_load_ride_records(spark, data_dir))


ONBOARD_COUNTS_SQL = f"""{_WITH_RIDES}, ended AS {_rides_with_end_time_sql()}
SELECT trip_round_id, event_time,
    count(*) FILTER (board_datetime = event_time) AS boardings,
    count(*) FILTER (ends = event_time) AS alightings,
    count(*) FILTER (board_datetime <= event_time AND ends > event_time) AS onboard
FROM (
    SELECT trip_round_id, board_datetime AS event_time FROM ended
    UNION SELECT trip_round_id, ends FROM ended)
JOIN ended USING (trip_round_id)
GROUP BY ALL
"""


def standing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ride with a standing flag and duration, assigning seats in boarding order."""
    return seating.label_standing(_load_ride_records(spark, data_dir))


STANDING_LABELS_SQL = f"{_WITH_RIDES} SELECT * FROM {_labels_sql()}"


def relabel_late_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving taps into a label table and return each row with its change type."""
    card_taps, bus_types = read_tables(spark, data_dir, "card_taps", "bus_types")
    label_table = LabelTable(spark, new_scratch_path(spark, "labels"))
    on_time_version = label_table.add(
        taps.get_ride_records(card_taps.filter(~taps.is_late()), bus_types)
    )
    label_table.add(taps.get_ride_records(card_taps.filter(taps.is_late()), bus_types))
    return label_table.changes_since(on_time_version)


RELABEL_LATE_TAPS_SQL = f"""{_WITH_RIDES}
SELECT a.tap_id, a.trip_round_id, a.is_standing, a.standing_seconds,
    CASE WHEN b.tap_id IS NULL THEN 'inserted'
        WHEN a.is_standing <> b.is_standing OR a.standing_seconds <> b.standing_seconds
        THEN 'updated' ELSE 'unchanged' END AS change_kind,
    b.standing_seconds AS previous_seconds
FROM {_labels_sql()} a LEFT JOIN {_labels_sql("NOT is_late")} b ON a.tap_id = b.tap_id
"""


def open_ride_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's standing totals with and without open rides (no valid tap-off)."""
    return seating.open_ride_effect(_load_ride_records(spark, data_dir))


OPEN_RIDE_SENSITIVITY_SQL = f"""{_WITH_RIDES}
SELECT route_id, count(*) FILTER (is_open) AS open_rides,
    count(*) FILTER (NOT is_open) AS closed_rides,
    count(*) FILTER (NOT is_open AND k.is_standing = 'Y') AS standers_kept,
    count(*) FILTER (d.is_standing = 'Y') AS standers_dropped,
    coalesce(sum(k.standing_seconds) FILTER (NOT is_open), 0)::BIGINT AS seconds_kept,
    coalesce(sum(d.standing_seconds), 0)::BIGINT AS seconds_dropped
FROM rides JOIN {_labels_sql()} k USING (tap_id)
LEFT JOIN {_labels_sql("NOT is_open")} d USING (tap_id)
GROUP BY ALL
"""


def stop_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate passenger load at departure by route, stop and hour."""
    return seating.stop_loads(_load_ride_records(spark, data_dir))


STOP_LOAD_PROFILE_SQL = f"""{_WITH_RIDES}
SELECT route_id, board_stop_id, hour(leaves_at)::INT AS hour, count(*) AS departures,
    avg(riders) AS mean_load, max(riders) AS max_load, count(*) FILTER (riders > seats) AS overfull
FROM (
    SELECT d.*, count(*) FILTER (r.board_datetime <= leaves_at AND r.ends > leaves_at) AS riders
    FROM (
        SELECT trip_round_id, route_id, board_stop_id, max(board_datetime) AS leaves_at,
            max(seat_capacity) AS seats
        FROM rides GROUP BY ALL) d
    JOIN {_rides_with_end_time_sql()} r USING (trip_round_id) GROUP BY ALL)
GROUP BY ALL
"""


def vulnerable_standing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate standing stats for children, seniors and disabled riders by route and hour."""
    user_types = read_table(spark, data_dir, "user_types")
    return seating.vulnerable_exposure(_load_ride_records(spark, data_dir), user_types)


VULNERABLE_STANDING_EXPOSURE_SQL = f"""{_WITH_RIDES}
SELECT route_id, hour(board_datetime)::INT AS hour, usertype_code, usertype_name,
    count(*) AS rides, count(*) FILTER (is_standing = 'Y') AS standers,
    avg((is_standing = 'Y')::INT) AS standing_rate,
    avg(standing_seconds) FILTER (is_standing = 'Y') AS mean_seconds,
    max(standing_seconds) FILTER (is_standing = 'Y') AS max_seconds
FROM rides JOIN {_labels_sql()} USING (tap_id) LEFT JOIN user_types USING (usertype_code)
WHERE usertype_code IN ('02', '04', '05')
GROUP BY ALL
"""


def build_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training roster from raw taps, partitioned by boarding date."""
    return intake.build_roster(spark, data_dir, new_scratch_path(spark, "roster"))


BUILD_ROSTER_SQL = f"""
SELECT tap_id, r.trip_round_id, r.route_id, r.board_stop_id, alight_stop_id, board_datetime,
    weekday, hour, is_holiday, weather, headway_sec, bus_type_code, bus_type_name, r.seat_capacity,
    usertype_code, usertype_name, is_standing, standing_seconds,
    count(alight_stop_id) OVER (PARTITION BY r.route_id, r.board_stop_id, alight_stop_id, hour)
        AS sample_count_route_segment_hour
FROM ({SELECT_BUS_RIDES_SQL}) r
JOIN ({VEHICLE_HEADWAYS_SQL}) USING (route_id, board_stop_id, trip_round_id)
JOIN ({CALENDAR_FEATURES_SQL}) USING (tap_id)
JOIN ({WEATHER_AT_BOARDING_SQL}) USING (tap_id)
JOIN ({STANDING_LABELS_SQL}) USING (tap_id)
LEFT JOIN user_types USING (usertype_code)
"""

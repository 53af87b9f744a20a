"""DDL schemas for the input tables and the intermediate tables shared between jobs."""

CARD_TAPS_SCHEMA = """
    tap_id bigint, agency_id string, bus_type_code string, route_id string, vehicle_id string,
    depart_datetime timestamp_ntz, board_stop_id string, board_datetime timestamp_ntz,
    alight_stop_id string, alight_datetime timestamp_ntz, usertype_code string,
    settled_at timestamp_ntz
"""

ROSTER_SCHEMA = """
    row_id bigint, file_date date, trip_round_id string, route_id string, board_stop_id string,
    alight_stop_id string, board_datetime timestamp_ntz, weekday string, hour bigint,
    is_holiday boolean, weather string, headway_sec double, bus_type_code string,
    bus_type_name string, seat_capacity bigint, usertype_code string, usertype_name string,
    is_standing string, standing_seconds double, sample_count_route_segment_hour bigint
"""

MERGED_ROSTER_SCHEMA = """
    row_id bigint, file_date date, route_id string, board_stop_id string, alight_stop_id string,
    weekday string, weather string, bus_type_code string, hour tinyint, is_holiday tinyint,
    headway_sec float, seat_capacity tinyint, board_datetime timestamp_ntz, is_standing string,
    standing_seconds float, sample_count_route_segment_hour int
"""

HOLDOUT_SCORES_SCHEMA = """
    ride_no bigint, model_version string, route_id string, hour int, usertype_code string,
    sample_count bigint, is_standing string, standing_seconds double, proba double,
    predicted_seconds double
"""

SCAN_REQUESTS_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, route_id string, board_stop_id string,
    alight_stop_id string, client_info string
"""

BUS_TYPES_SCHEMA = """
    bus_type_code string, agency_id string, bus_type_name string, seat_capacity int,
    is_used boolean
"""

CATEGORY_CODES_SCHEMA = (
    "model_name string, feature string, category string, category_code int"
)

INPUT_TABLE_SCHEMAS = {
    "card_taps": CARD_TAPS_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "scan_requests": SCAN_REQUESTS_SCHEMA,
    "run_files": "file_path string, run_ts string, file_name string, file_text string",
    "weather_reports": "station_id string, observed_at timestamp_ntz, weather string",
    "bus_stops": "stop_id string, stop_name string, station_id string",
    "bus_routes": "route_id string, agency_id string, route_name string",
    "bus_types": BUS_TYPES_SCHEMA,
    "user_types": "usertype_code string, usertype_name string",
    "holidays": "holiday_date date, holiday_name string",
    "served_codes": CATEGORY_CODES_SCHEMA,
}

REJECTED_TAPS_SCHEMA = f"{CARD_TAPS_SCHEMA}, reason string, board_date date"

BUS_RIDES_SCHEMA = """
    tap_id bigint, trip_round_id string, route_id string, board_stop_id string,
    alight_stop_id string, board_datetime timestamp_ntz, alight_datetime timestamp_ntz,
    bus_type_code string, bus_type_name string, seat_capacity int, usertype_code string
"""

BUILT_ROSTER_SCHEMA = """
    tap_id bigint, trip_round_id string, route_id string, board_stop_id string,
    alight_stop_id string, board_datetime timestamp_ntz, weekday string, hour int,
    is_holiday boolean, weather string, headway_sec bigint, bus_type_code string,
    bus_type_name string, seat_capacity int, usertype_code string, usertype_name string,
    is_standing string, standing_seconds bigint, sample_count_route_segment_hour bigint
"""

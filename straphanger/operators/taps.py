"""Clean raw fare card records, classify them as rides or rejects, and decode their type codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    to_date,
    when,
)

from straphanger.functions.clock import (
    SECONDS_PER_DAY,
    format_compact_timestamp,
    seconds_between,
)
from straphanger.functions.text import null_if_missing
from straphanger.operators.joins import join_lookup
from straphanger.settings import VULNERABLE_RIDER_CODES

TEXT_FIELDS = (
    "agency_id",
    "bus_type_code",
    "route_id",
    "vehicle_id",
    "board_stop_id",
    "alight_stop_id",
    "usertype_code",
)
OUTCOME_KEPT = "kept"

# Bus type codes are specific to the settling agency, so the join key needs both columns.
_BUS_TYPE_KEYS = ("agency_id", "bus_type_code")


def normalize_text_fields(taps: DataFrame) -> DataFrame:
    """Trim every text field and normalize missing values to null."""
    return taps.withColumns({name: null_if_missing(name) for name in TEXT_FIELDS})


def missing_fields() -> Column:
    """Count the null text fields of a normalized tap."""
    return sum(col(name).isNull().cast("int") for name in TEXT_FIELDS)


def deduplicate_taps(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``tap_id`` and ``columns`` and drop resent records, which are exact duplicates.

    Each task deduplicates map-side, so even heavily duplicated records add little to the shuffle.
    """
    return records.select(*dict.fromkeys(["tap_id", *columns])).distinct()


def is_late() -> Column:
    """Return whether a record was settled more than a day after boarding."""
    return seconds_between("board_datetime", "settled_at") > SECONDS_PER_DAY


def is_vulnerable(codes: Sequence[str] = VULNERABLE_RIDER_CODES) -> Column:
    return coalesce(col("usertype_code").isin(*codes), lit(False))


def classify_taps(taps: DataFrame, bus_types: DataFrame) -> DataFrame:
    """Normalize records and add their bus type and ingestion ``outcome``, keeping duplicates.

    The outcome is 'kept' for a valid bus ride, and otherwise the first matching rejection reason.
    """
    outcome = (
        when(col("is_used").isNull(), "unknown_type")
        .when(~col("is_used") | col("seat_capacity").isNull(), "unused_type")
        .when(col("vehicle_id").isNull() | col("depart_datetime").isNull(), "no_trip")
        .when(col("route_id").isNull(), "no_route")
        .when(col("board_stop_id").isNull(), "no_stop")
        .otherwise(OUTCOME_KEPT)
    )
    enriched_taps = join_lookup(normalize_text_fields(taps), bus_types, _BUS_TYPE_KEYS)
    return enriched_taps.withColumns(
        {"outcome": outcome, "board_date": to_date("board_datetime")}
    )


def get_ride_records(taps: DataFrame, bus_types: DataFrame) -> DataFrame:
    """Return valid bus ride records with their trip key, including duplicates."""
    trip_id = concat_ws("_", "vehicle_id", format_compact_timestamp("depart_datetime"))
    return (
        classify_taps(taps, bus_types)
        .filter(col("outcome") == OUTCOME_KEPT)
        .withColumns(
            {"trip_round_id": trip_id, "trip_date": to_date("depart_datetime")}
        )
        .drop("outcome", "is_used")
    )


def get_rejected_records(taps: DataFrame, bus_types: DataFrame) -> DataFrame:
    """Return rejected records with their rejection ``reason``, including duplicates."""
    rejected = classify_taps(taps, bus_types).filter(col("outcome") != OUTCOME_KEPT)
    return rejected.select(*taps.columns, col("outcome").alias("reason"), "board_date")


def build_ingestion_report(taps: DataFrame, bus_types: DataFrame) -> DataFrame:
    """Count taps, duplicates and late taps per boarding date and outcome."""
    return (
        classify_taps(taps, bus_types)
        .groupBy("tap_id", "board_date", "outcome", is_late().alias("is_late"))
        .agg(count("*").alias("records"))
        .groupBy("board_date", "outcome")
        .agg(
            count("*").alias("taps"),
            F.sum(col("records") - 1).alias("copies"),
            count_if("is_late").alias("late_taps"),
        )
    )


def with_rider_type(df: DataFrame, user_types: DataFrame) -> DataFrame:
    """Add ``usertype_name``, which is null for codes missing from the lookup table."""
    return join_lookup(df, user_types, ["usertype_code"])


def decode_types(
    taps: DataFrame,
    user_types: DataFrame,
    bus_types: DataFrame,
    vulnerable_codes: Sequence[str] = VULNERABLE_RIDER_CODES,
) -> DataFrame:
    """Deduplicate taps and add the rider type name, bus type name and a vulnerability flag."""
    tap_codes = deduplicate_taps(
        normalize_text_fields(taps), *_BUS_TYPE_KEYS, "usertype_code"
    )
    return with_rider_type(
        join_lookup(tap_codes, bus_types, _BUS_TYPE_KEYS), user_types
    ).select(
        "tap_id",
        "usertype_code",
        "usertype_name",
        is_vulnerable(vulnerable_codes).alias("is_vulnerable"),
        "bus_type_code",
        "bus_type_name",
    )


def match_routes(taps: DataFrame, bus_routes: DataFrame) -> DataFrame:
    """Count taps per settling agency and route, with each pair's match status in ``bus_routes``."""
    route_keys = ["agency_id", "route_id"]
    counts = (
        deduplicate_taps(normalize_text_fields(taps), *route_keys)
        .groupBy(*route_keys)
        .agg(count("*").alias("taps"))
    )
    known_routes = (
        bus_routes.select("route_id").distinct().withColumn("route_listed", lit(True))
    )
    counts = join_lookup(
        counts, bus_routes.withColumn("pair_listed", lit(True)), route_keys
    )
    status = (
        when(col("agency_id").isNull() | col("route_id").isNull(), "missing")
        .when(col("pair_listed"), "matched")
        .when(col("route_listed"), "other_agency")
        .otherwise("unknown")
    )
    return join_lookup(counts, known_routes, ["route_id"]).select(
        *route_keys, status.alias("match_status"), "route_name", "taps"
    )

"""Incrementally maintained tables of labels, support counts and headways.

Card records may arrive out of order, duplicated or arbitrarily late. Each ``add`` recomputes only
what the batch can affect and upserts only changed rows. ``add`` is idempotent: rerunning it after a
completed or interrupted call produces the same table.
"""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trunc, when, zeroifnull

from straphanger.operators import trips
from straphanger.operators.joins import join_lookup
from straphanger.operators.ordered_groups import apply_per_group
from straphanger.operators.seating import label_standing
from straphanger.operators.trips import STOP_VISIT_KEYS, STOP_KEYS, TRIP_KEY
from straphanger.session import materialize
from straphanger.settings import MIN_SAMPLE_COUNT, SEGMENT_KEYS
from straphanger.sources.keyed_table import (
    KeyedTable,
    AppendOnlyTable,
    BatchKeys,
    collect_distinct_dates,
)


class LabelTable:
    """Standing labels keyed by ``tap_id``. A new ride relabels only the trip it belongs to."""

    RIDES = """
        tap_id bigint, trip_round_id string, board_datetime timestamp_ntz,
        alight_datetime timestamp_ntz, seat_capacity int, trip_date date
    """
    LABELS = """
        tap_id bigint, trip_round_id string, seat_capacity int, riders_ahead bigint,
        is_standing string, standing_seconds bigint, trip_date date
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rides = AppendOnlyTable(
            spark, f"{folder}/rides", self.RIDES, ["tap_id"], "trip_date"
        )
        self.labels = KeyedTable(
            spark, f"{folder}/labels", self.LABELS, ["tap_id"], "trip_date"
        )

    def add(self, records: DataFrame) -> int:
        """Ingest ride records and return the label version that includes them.

        Labels are committed with the version of the latest rides they include, so rides stored
        just before an interruption are picked up by the next call.
        """
        rides_version = self.rides.add(records)
        labels_version = self.labels.version
        new_rides = self.rides.changed_after(labels_version)
        if not labels_version:
            changed_labels = label_standing(new_rides, keep=["trip_date"])
        else:
            affected_trips = BatchKeys.by(new_rides, [TRIP_KEY], "trip_date")
            trip_rides = self.rides.read(touched=affected_trips)
            existing_labels = self.labels.read(touched=affected_trips)
            changed_labels = label_standing(trip_rides, keep=["trip_date"]).join(
                existing_labels, ["tap_id", "riders_ahead", "standing_seconds"], "anti"
            )
        self.labels.upsert(changed_labels, rides_version)
        return rides_version

    def read(self) -> DataFrame:
        return self.labels.read().drop("trip_date")

    def changes_since(self, version: int) -> DataFrame:
        """Return all labels, marked 'inserted', 'updated' or 'unchanged' since ``version``."""
        previous_labels = self.labels.read(as_of=version).select(
            "tap_id",
            col("is_standing").alias("previous_standing"),
            col("standing_seconds").alias("previous_seconds"),
        )
        change_kind = (
            when(col("previous_standing").isNull(), "inserted")
            .when(col("previous_standing") != col("is_standing"), "updated")
            .when(col("previous_seconds") != col("standing_seconds"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .join(previous_labels, "tap_id", "left")
            .withColumn("change_kind", change_kind)
            .select(
                "tap_id",
                TRIP_KEY,
                "is_standing",
                "standing_seconds",
                "change_kind",
                "previous_seconds",
            )
        )


class SupportTable:
    """Ride counts per route, stop pair and hour. Each ride is counted exactly once."""

    RIDES = """
        tap_id bigint, route_id string, board_stop_id string, alight_stop_id string,
        board_datetime timestamp_ntz, board_date date
    """
    COUNTS = """
        route_id string, board_stop_id string, alight_stop_id string, hour int, sample_count bigint
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rides = AppendOnlyTable(
            spark, f"{folder}/rides", self.RIDES, ["tap_id"], "board_date"
        )
        self.counts = KeyedTable(spark, f"{folder}/counts", self.COUNTS, SEGMENT_KEYS)

    def add(self, records: DataFrame) -> None:
        """Ingest ride records. Counts are committed with the latest rides version they include."""
        rides_version = self.rides.add(records)
        new_counts = trips.count_rides_by_segment(
            self.rides.changed_after(self.counts.version)
        )
        existing_counts = self.counts.read(
            touched=BatchKeys.by(new_counts, SEGMENT_KEYS)
        )
        existing_counts = existing_counts.withColumnRenamed("sample_count", "before")
        total = col("sample_count") + zeroifnull("before")
        updated_counts = new_counts.join(
            existing_counts, list(SEGMENT_KEYS), "left"
        ).withColumn("sample_count", total)
        self.counts.upsert(updated_counts, rides_version)

    def read(self, min_sample_count: int = MIN_SAMPLE_COUNT) -> DataFrame:
        return trips.with_sufficiency_flag(self.counts.read(), min_sample_count)


class HeadwayTable:
    """The arrival time and headway of each trip at each stop.

    A late-arriving record also changes the headway of the next bus, which may be arbitrarily far
    ahead in time. To find adjacent arrivals without a full scan, index tables store the earliest
    and latest arrival ever reported at each stop per service month and per service day. For the
    stops in a batch, the monthly index prunes the days to read and the daily index the arrivals.
    """

    HEADWAYS = """
        route_id string, board_stop_id string, trip_round_id string, arrived_at timestamp_ntz,
        headway_sec bigint, trip_date date
    """
    SPANS = """
        route_id string, board_stop_id string, trip_date date, first_at timestamp_ntz,
        last_at timestamp_ntz
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.headways = KeyedTable(
            spark, f"{folder}/headways", self.HEADWAYS, STOP_VISIT_KEYS, "trip_date"
        )
        span_keys = [*STOP_KEYS, "trip_date"]
        self.months = KeyedTable(spark, f"{folder}/months", self.SPANS, span_keys)
        self.days = KeyedTable(
            spark, f"{folder}/days", self.SPANS, span_keys, "trip_date"
        )

    def add(self, records: DataFrame) -> None:
        """Ingest ride records. Only the earliest boardings matter, so rides are not stored."""
        batch_arrivals = materialize(trips.compute_stop_arrivals(records, "trip_date"))
        affected_stops = BatchKeys.by(batch_arrivals, STOP_KEYS)
        arrivals_by_month = batch_arrivals.withColumn(
            "trip_date", trunc("trip_date", "month")
        )
        month_spans = materialize(
            _find_affected_spans(
                arrivals_by_month, self.months.read(touched=affected_stops)
            )
        )
        month_starts = collect_distinct_dates(month_spans, "trip_date")
        candidate_dates = [
            m.replace(day=n + 1)
            for m in month_starts
            for n in range(monthrange(m.year, m.month)[1])
        ]
        day_spans = materialize(
            _find_affected_spans(
                batch_arrivals, self.days.read(candidate_dates, touched=affected_stops)
            )
        )
        self.months.upsert(month_spans.filter("is_reported"))
        self.days.upsert(day_spans.filter("is_reported"))

        existing_headways = self.headways.read(
            collect_distinct_dates(day_spans, "trip_date"), touched=affected_stops
        ).withColumn("stored", struct("arrived_at", "headway_sec"))
        arrivals = (
            existing_headways.unionByName(batch_arrivals, allowMissingColumns=True)
            .groupBy(*STOP_VISIT_KEYS, "trip_date")
            .agg(
                F.min("arrived_at").alias("arrived_at"), F.max("stored").alias("stored")
            )
        )
        in_read_range = col("arrived_at").between(col("read_from"), col("read_until"))
        arrivals_in_range = join_lookup(
            arrivals, day_spans, [*STOP_KEYS, "trip_date"], "inner", where=in_read_range
        )
        arrivals_in_range = materialize(
            arrivals_in_range.select(*arrivals.columns, "changed_from")
        )
        self.headways.upsert(
            apply_per_group(arrivals_in_range, STOP_KEYS, trips.with_headway)
            .filter(col("arrived_at") >= col("changed_from"))
            .filter(~struct("arrived_at", "headway_sec").eqNullSafe(col("stored")))
        )

    def read(self) -> DataFrame:
        return self.headways.read().drop("trip_date")


def _find_affected_spans(
    batch_arrivals: DataFrame, existing_spans: DataFrame
) -> DataFrame:
    """Return each stop's time spans that contain a changed arrival or one adjacent to it.

    All changes at a stop fall within the spans that the batch touches. A span's ``first_at`` is
    never stale, so the nearest one on either side bounds the adjacent arrivals. Each window
    partition has one row per service day or month.
    """
    arrived_at = col("arrived_at")
    spans = (
        batch_arrivals.withColumns(
            {"first_at": arrived_at, "last_at": arrived_at, "is_reported": lit(True)}
        )
        .unionByName(existing_spans, allowMissingColumns=True)
        .groupBy(*STOP_KEYS, "trip_date")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("is_reported").alias("is_reported"),
        )
    )
    stop_window = Window.partitionBy(*STOP_KEYS)
    first_at = col("first_at")
    last_at = col("last_at")
    changed_from = col("changed_from")
    changed_until = col("changed_until")
    return (
        spans.withColumns(
            {
                "changed_from": F.min(when(col("is_reported"), first_at)).over(
                    stop_window
                ),
                "changed_until": F.max(when(col("is_reported"), last_at)).over(
                    stop_window
                ),
            }
        )
        .withColumns(
            {
                "read_from": coalesce(
                    F.max(when(first_at < changed_from, first_at)).over(stop_window),
                    changed_from,
                ),
                "read_until": coalesce(
                    F.min(when(first_at > changed_until, first_at)).over(stop_window),
                    F.max(last_at).over(stop_window),
                ),
            }
        )
        .filter((last_at >= col("read_from")) & (first_at <= col("read_until")))
    )

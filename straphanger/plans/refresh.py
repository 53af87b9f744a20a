"""A versioned roster table, updated incrementally from batches of card records.

One late-arriving ride changes the sample count of its segment on every day of the year, so an
update touches nearly all partitions. Each update therefore atomically publishes a full snapshot to
``version=N``, partitioned by boarding date. An interrupted update does not affect earlier versions.
Old versions are retained for existing readers; cleaning them up is the owner's responsibility.

Only new rides go through all the joins. Existing rides are updated from tables of changed values,
and partitions without such changes are rewritten with new sample counts, without a shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when
from pyspark.sql.types import StructType

from straphanger.operators.joins import should_broadcast, join_lookup
from straphanger.operators.seating import label_standing
from straphanger.operators.taps import (
    deduplicate_taps,
    get_rejected_records,
    get_ride_records,
)
from straphanger.operators.trips import STOP_VISIT_KEYS, TRIP_KEY
from straphanger.plans.intake import (
    RIDE_DETAILS,
    ServiceFigures,
    with_circumstances,
    with_service_figures,
    with_support,
)
from straphanger.session import run_concurrently, create_small_df
from straphanger.sources import schemas
from straphanger.sources.keyed_table import AppendOnlyTable, collect_distinct_dates
from straphanger.sources.storage import Storage
from straphanger.sources.tables import read_with_schema, read_table, stored

# Columns that preserve a ride's values at insert time. Later batches never update them.
FIRST_VALUES = {
    "first_seconds": "standing_seconds",
    "first_headway": "headway_sec",
    "first_sample_count": "sample_count_route_segment_hour",
}
_HISTORY = ", ".join(f"{name} bigint" for name in FIRST_VALUES)
_STORED = f"""
    {schemas.BUILT_ROSTER_SCHEMA}, delivery_no int, {_HISTORY}, alight_datetime timestamp_ntz,
    board_date date
"""


class StoredRoster:
    """The roster in ``folder``, always equivalent to a full rebuild from all ingested records.

    Taps that are not valid rides go to ``rejected``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._path = f"{folder}/roster"
        self.rejected = AppendOnlyTable(
            spark,
            f"{folder}/rejected",
            schemas.REJECTED_TAPS_SCHEMA,
            ["tap_id"],
            "board_date",
        )

    @property
    def version(self) -> int:
        """The latest version number, or 0 before the first update."""
        return max(self._storage.numbers(self._path, "version="), default=0)

    @property
    def path(self) -> str:
        """The path of the latest snapshot, usable as input to the training and release jobs."""
        return f"{self._path}/version={self.version}"

    def read(self) -> DataFrame:
        return self._read().drop("alight_datetime", "board_date")

    def add(
        self, card_taps: DataFrame, lookup_dir: str, delivery_no: int | None = None
    ) -> int:
        """Ingest one batch and return the number of new rides. If 0, no version is written.

        New rides are tagged with ``delivery_no``, which defaults to the new version number.
        """
        bus_types = read_table(self._spark, lookup_dir, "bus_types")
        version = self.version + 1
        self.rejected.add(get_rejected_records(card_taps, bus_types))

        before = self._read()
        columns = StructType.fromDDL(schemas.BUS_RIDES_SCHEMA).names
        batch = stored(
            deduplicate_taps(get_ride_records(card_taps, bus_types), *columns)
        )
        existing_ids = join_lookup(
            before.select("tap_id"), batch.select("tap_id"), ["tap_id"], "semi"
        )
        new = stored(join_lookup(batch, stored(existing_ids), ["tap_id"], "anti"))
        if not (new_count := new.count()):
            return 0

        rides = before.unionByName(new, allowMissingColumns=True)
        jobs = partial(_relabel_affected_trips, new, before), partial(
            ServiceFigures.of, rides
        )
        labelled, service_stats = run_concurrently(self._spark, jobs)
        inserts = with_service_figures(labelled.filter("_is_new"), service_stats)
        inserts = with_circumstances(inserts, lookup_dir).withColumns(
            {"delivery_no": lit(version if delivery_no is None else delivery_no)}
            | {
                first_col: col(source_col)
                for first_col, source_col in FIRST_VALUES.items()
            }
        )
        roster = _upsert_rides(
            before, inserts.select(*before.columns), labelled, service_stats
        )
        with self._storage.publishing(
            f"{self._path}/version={version}"
        ) as staging_path:
            roster.write.partitionBy("board_date").parquet(staging_path)
        return new_count

    def _read(self) -> DataFrame:
        if not self.version:
            return create_small_df(self._spark, [], _STORED)
        return read_with_schema(self._spark, self.path, _STORED)


def _relabel_affected_trips(new: DataFrame, before: DataFrame) -> DataFrame:
    """Label the ``new`` rides, flagged by ``_is_new``, and the existing rides on the same trips."""
    existing_trips, new_trips = (
        rides.select(TRIP_KEY).distinct() for rides in (before, new)
    )
    affected_trips = stored(join_lookup(existing_trips, new_trips, [TRIP_KEY], "semi"))
    affected_rides = join_lookup(
        before.select(*new.columns), affected_trips, [TRIP_KEY], "semi"
    )
    rides = new.withColumn("_is_new", lit(True)).unionByName(
        affected_rides.withColumn("_is_new", lit(False))
    )
    labelled = label_standing(rides, keep=[*RIDE_DETAILS, "alight_datetime", "_is_new"])
    return stored(labelled).withColumn("board_date", to_date("board_datetime"))


def _upsert_rides(
    before: DataFrame,
    inserts: DataFrame,
    labelled: DataFrame,
    service_stats: ServiceFigures,
) -> DataFrame:
    """Update existing rides and append ``inserts``, keeping each date in few Spark partitions."""
    labels = labelled.filter(~col("_is_new")).select(
        "tap_id", "is_standing", "standing_seconds"
    )
    jobs = [
        partial(stored, df)
        for df in (labels, _find_changed_headways(before, service_stats.gaps))
    ]
    labels, headways = run_concurrently(before.sparkSession, jobs)

    dates = collect_distinct_dates(
        labelled.select("board_date").union(headways.select("board_date")), "board_date"
    )
    is_changed = coalesce(col("board_date").isin(dates), lit(True))
    changed = _apply_updates(before.filter(is_changed), labels, ["tap_id"])
    changed = _apply_updates(changed, headways, [*STOP_VISIT_KEYS, "board_date"])
    changed, unchanged = (
        with_support(rides, service_stats.counts).select(*before.columns)
        for rides in (changed, before.filter(~is_changed))
    )
    if not should_broadcast(service_stats.counts):
        unchanged = unchanged.hint("rebalance", "board_date")
    return (
        changed.unionByName(inserts)
        .hint("rebalance", "board_date")
        .unionByName(unchanged)
    )


def _find_changed_headways(before: DataFrame, headways: DataFrame) -> DataFrame:
    """Return the ``headways`` that differ from the stored value, for each affected date."""
    stop_visits = before.select(
        *STOP_VISIT_KEYS, "board_date", col("headway_sec").alias("_stored")
    ).distinct()
    return (
        join_lookup(stop_visits, headways, STOP_VISIT_KEYS)
        .filter("NOT headway_sec <=> _stored")
        .drop("_stored")
    )


def _apply_updates(rides: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Overwrite ``rides`` with the values in ``updates``, including nulls, matching on ``key``."""
    value_cols = [name for name in updates.columns if name not in key]
    update = col("_change")
    rides = join_lookup(
        rides, updates.select(*key, struct(*value_cols).alias("_change")), key
    )
    return rides.withColumns(
        {
            name: when(update.isNull(), col(name)).otherwise(update[name])
            for name in value_cols
        }
    ).drop("_change")

"""Deduplicate the valid trips in a validated stream and maintain live aggregates over them.

Invalid rows are dropped before deduplication, so unlike in batch staging, an invalid duplicate
never displaces a valid record and arrival order doesn't matter.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions import wallclock
from meterhouse.operators.duplicates import keep_first_per_key
from meterhouse.operators.frames import repartition_for_write, summarize
from meterhouse.operators.intervals import merge_sessions
from meterhouse.operators.lookups import prefilter_by_keys, semi_join
from meterhouse.plans import gold, silver
from meterhouse.plans.star import REVENUE
from meterhouse.schemas import LOADED_AT, PERIOD
from meterhouse.streaming.job import (
    PICKUP_PARTITION_COLUMNS,
    PickupPartitionedTable,
    StreamJob,
    held,
)


class FactAppendJob(StreamJob):
    """Appends fact rows to the ``trips`` table, skipping trips that already exist.

    Replaying a completed batch adds nothing; replaying an interrupted one adds only missing trips.
    """

    def __init__(self, spark: SparkSession, folder: str, by_day: bool = True):
        super().__init__(spark, folder)
        self.trips = PickupPartitionedTable(spark, f"{folder}/trips", by_day)

    def prepare(self, stream: DataFrame) -> DataFrame:
        fact_df = gold.fct_trips(silver.valid_trips(stream)).drop(PERIOD, LOADED_AT)
        return self.trips.with_place(fact_df)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch) as incoming_df:
            self.take_in(incoming_df, self.trips.days_of(incoming_df))

    def take_in(self, incoming_df: DataFrame, days: Collection[date]) -> None:
        """Append new trips. A small batch shuffles only the existing IDs that it also contains."""
        self.trips.create(incoming_df.schema)
        existing_df = prefilter_by_keys(
            self.trips.read_days(days), incoming_df, ["trip_id"]
        )
        deduplicated_df = keep_first_per_key(
            incoming_df, ["trip_id"], order=["trip_id"]
        )
        self.trips.add(
            deduplicated_df.join(existing_df.select("trip_id"), "trip_id", "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the stored fact rows."""
        return self.trips.read().drop(*PICKUP_PARTITION_COLUMNS)


class TripSummaryJob(FactAppendJob):
    """Maintains aggregates of deduplicated trips per zone and time window in the ``summary`` table.

    Windows affected by a batch are recomputed from the stored trips, which is idempotent, unlike
    incrementing stored counts. They are upserted by appending: a window's trip count never
    decreases, so its row with the highest count is the current one. No other window is rewritten.

    Attributes:
        window: SQL expression for a trip's time window. Windows must not span midnight.
        trip_columns: The fact columns required by the measures.
        measures: Aggregates in addition to the ``trips`` count.
    """

    window: str
    trip_columns: tuple[str, ...] = ()
    measures: dict[str, str]

    _KEY = ("pickup_day", "pickup_location_key", "time_window")

    def __init__(self, spark: SparkSession, folder: str, by_day: bool = True):
        super().__init__(spark, folder, by_day)
        self.summary = PickupPartitionedTable(spark, f"{folder}/summary", by_day)

    def prepare(self, stream: DataFrame) -> DataFrame:
        required_columns = [
            "trip_id",
            "pickup_datetime",
            "pickup_location_key",
            *self.trip_columns,
        ]
        return (
            super().prepare(stream).select(*required_columns, *PICKUP_PARTITION_COLUMNS)
        )

    def take_in(self, incoming_df: DataFrame, days: Collection[date]) -> None:
        super().take_in(incoming_df, days)
        stored_df = self._windowed(self.trips.read_days(days))
        batch_df = self._windowed(incoming_df)
        # Reduce both sides to one row per window first, so the join doesn't grow with trip count.
        affected_windows_df = batch_df.select(*self._KEY).distinct()
        self.summary.add(
            semi_join(self._count(stored_df), affected_windows_df, self._KEY)
        )

    def compact(self, partitions: Collection[str]) -> None:
        """Compact ``partitions`` to one row per window. Call only while the job is stopped."""
        summary_df = self._count(self._windowed(self.trips.read(partitions)))
        repartitioned_df = repartition_for_write(
            summary_df, self.summary.partition_column
        )
        self.summary.replace_partitions(repartitioned_df, partitions)

    def windows(self) -> DataFrame:
        """Return the current row for each window."""
        return keep_first_per_key(self.summary.read(), self._KEY, order=["trips DESC"])

    def _windowed(self, trips_df: DataFrame) -> DataFrame:
        return trips_df.selectExpr("*", f"{self.window} AS time_window")

    def _count(self, trips_df: DataFrame) -> DataFrame:
        group_keys = [*self._KEY, self.summary.partition_column]
        return summarize(trips_df, group_keys, trips="count(*)", **self.measures)


class ZoneHourlyDemand(TripSummaryJob):
    """Aggregates pickups and revenue per zone and wall-clock hour. A late trip updates its hour."""

    window = wallclock.hour_start("pickup_datetime")
    trip_columns = ("is_fare_reliable", "total_amount")
    measures = {"revenue": REVENUE}

    def read(self) -> DataFrame:
        """Return the hourly windows that have at least one trip."""
        output_columns = (
            "time_window AS window_start",
            "pickup_location_key",
            "trips",
            "revenue",
        )
        return self.windows().selectExpr(*output_columns)


class ZoneActivitySessions(TripSummaryJob):
    """Groups each zone's pickups into sessions with gaps of at most ``max_gap_minutes``.

    A late trip may merge two sessions. The window size equals the maximum gap, so all trips in a
    window belong to the same session.
    """

    measures = {"first_at": "min(pickup_datetime)", "last_at": "max(pickup_datetime)"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        by_day: bool = True,
        max_gap_minutes: int = 15,
    ):
        super().__init__(spark, folder, by_day)
        self.max_gap_seconds = 60 * max_gap_minutes
        self.window = f"{wallclock.wall_clock_seconds('pickup_datetime')} DIV {self.max_gap_seconds}"

    def read(self) -> DataFrame:
        """Return sessions by merging consecutive windows whose trips are within the maximum gap."""
        windows_df = self.windows().withColumnRenamed("trips", "events")
        sessions_df = merge_sessions(
            windows_df, ["pickup_location_key"], self.max_gap_seconds
        )
        return sessions_df.toDF(
            "pickup_location_key", "first_pickup", "last_pickup", "trips"
        )

"""Validate incoming rows and monitor the rejection rate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions import wallclock
from meterhouse.operators.frames import summarize
from meterhouse.plans import bronze, silver
from meterhouse.schemas import PERIOD
from meterhouse.session import run_concurrently, with_isolated_session
from meterhouse.settings import Limits
from meterhouse.sources.tables import Table
from meterhouse.streaming.job import BatchPartitionedTable, StreamJob

STATE_PARTITIONS = 4


def validate(
    landing_df: DataFrame, catalogs: silver.Catalogs, limits: Limits = Limits()
) -> DataFrame:
    """Conform batch or streaming landing rows and tag each with the first row-level rule it fails.

    Duplicates are not checked, so this needs no state and no shuffle. The result is the input for
    jobs that expect validated rows.
    """
    conformed_df = silver.conform(
        silver.with_trip_key(bronze.bronze_trips(landing_df)), catalogs
    )
    return silver.with_rejection_reason(
        conformed_df, silver.build_validation_rules(limits)
    )


class TripRouter(StreamJob):
    """Routes valid rows to the ``accepted`` table and rejects, with a reason, to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = BatchPartitionedTable(spark, f"{folder}/accepted")
        self.quarantine = BatchPartitionedTable(spark, f"{folder}/quarantine")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        writes = [
            partial(self.accepted.put, silver.valid_trips(batch), batch_id),
            partial(self.quarantine.put, silver.rejected_trips(batch), batch_id),
        ]
        run_concurrently(self.spark, writes)

    def outcomes(self) -> DataFrame:
        """Return the row count and billed total per period and outcome across both tables."""
        accepted_df = self.accepted.read().selectExpr(
            PERIOD, "'accepted' AS outcome", "total_amount"
        )
        rejected_df = self.quarantine.read().selectExpr(
            PERIOD, "rejection_reason AS outcome", "total_amount"
        )
        return summarize(
            accepted_df.unionByName(rejected_df),
            [PERIOD, "outcome"],
            n_rows="count(*)",
            total_amount="sum(total_amount)",
        )


class RejectAlerts(StreamJob):
    """Tracks each vendor's rejection rate over sliding windows in the ``windows`` table.

    The streaming state is two counters per vendor and pickup day, which is small enough to retain
    indefinitely, so late rows are always counted. A window starts at every midnight and is
    aggregated from the daily counts.

    Args:
        spark: The Spark session.
        folder: Directory for the checkpoint and output table.
        window_days: Window length in days.
        min_rows: Minimum number of rows a window needs to raise an alert.
        max_invalid_percent: Percentage of invalid rows above which an alert is raised.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = 7,
        min_rows: int = 20,
        max_invalid_percent: int = 10,
    ):
        super().__init__(spark, folder)
        self.windows = Table(spark, f"{folder}/windows")
        self.window_days = window_days
        exceeds_threshold = f"100 * invalid_rows > {max_invalid_percent} * n_rows"
        self._alert = f"n_rows >= {min_rows} AND {exceeds_threshold}"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        # A query opens one state store per shuffle partition and reads this setting at startup.
        shuffle_conf = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        return super().start(with_isolated_session(stream, shuffle_conf), interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return summarize(
            stream.filter("pickup_datetime IS NOT NULL"),
            [f"{wallclock.day_of('pickup_datetime')} AS day", "vendor_id"],
            n_rows="count(*)",
            invalid_rows="count(rejection_reason)",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        windows_df = summarize(
            batch.selectExpr(
                "*", f"explode(sequence(0, {self.window_days - 1})) AS days_before"
            ),
            [
                "cast(date_sub(day, days_before) AS timestamp_ntz) AS window_start",
                "vendor_id",
            ],
            n_rows="sum(n_rows)",
            invalid_rows="sum(invalid_rows)",
        )
        self.windows.replace_all(windows_df.selectExpr("*", f"{self._alert} AS alert"))

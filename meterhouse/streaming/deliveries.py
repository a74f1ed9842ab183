"""Incrementally update the staging and fact tables from a stream of file deliveries.

A delivery is one version of a source file: Parquet data with the landing schema, in any number of
part files. The stream carries only a small notification for each completed delivery, so a
micro-batch never reads a partial file.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.frames import create_literal_df, summarize
from meterhouse.plans import bronze, gold, silver
from meterhouse.plans.star import REVENUE
from meterhouse.schemas import LANDING_COLUMNS, SOURCE_FILE, to_ddl
from meterhouse.settings import Limits
from meterhouse.sources import filesystem, splits
from meterhouse.sources.tables import PartitionedTable
from meterhouse.streaming.job import (
    BatchPartitionedTable,
    StreamJob,
    file_stream_reader,
)

STATUS_COLUMNS = {
    SOURCE_FILE: "string",
    "deliveries": "bigint",
    "valid": "bigint",
    "rejected": "bigint",
    "revenue": "decimal(20,2)",
}


@dataclass(frozen=True)
class DeliveryNotification:
    """Notification that a delivery is complete.

    Attributes:
        sequence: Sequence number across all deliveries. The highest per file takes precedence.
        source_file: The ``_source_file`` that the delivery replaces.
        path: Location of the delivered data.
    """

    sequence: int
    source_file: str
    path: str


def publish_notification(
    spark: SparkSession, inbox_dir: str, notification: DeliveryNotification
) -> None:
    """Write a notification to the inbox. Call this once the delivery's data is fully written."""
    payload = json.dumps(asdict(notification))
    filesystem.write_text_atomic(
        spark, f"{inbox_dir}/{notification.sequence:012d}.json", payload
    )


def read_notification_stream(
    spark: SparkSession, inbox_dir: str, deliveries_per_batch: int = 24
) -> DataFrame:
    """Stream delivery notifications from the inbox."""
    schema = "sequence bigint, source_file string, path string"
    return (
        file_stream_reader(spark, schema, deliveries_per_batch)
        .option("mode", "FAILFAST")
        .json(inbox_dir)
    )


class DeliveryIngestJob(StreamJob):
    """Stages each delivery independently and overwrites its partition in ``staged`` and ``fact``.

    Each batch writes a snapshot with one row per file to ``tallies`` by merging its notifications
    with the previous batch's snapshot. Older snapshots are never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogs: silver.Catalogs,
        limits: Limits = Limits(),
    ):
        super().__init__(spark, folder)
        self.catalogs = catalogs
        self.limits = limits
        self.tallies = BatchPartitionedTable(spark, f"{folder}/tallies")
        self.staged = PartitionedTable(spark, f"{folder}/staged", SOURCE_FILE)
        self.fact = PartitionedTable(spark, f"{folder}/fact", SOURCE_FILE)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        last_delivery_expr = f"struct(sequence, {batch_id}L AS batch, path) AS last"
        deliveries_df = batch.selectExpr(
            "source_file", "1L AS deliveries", last_delivery_expr
        )
        if self.tallies.exists():
            deliveries_df = deliveries_df.unionByName(self._tally(batch_id - 1))
        snapshot_df = summarize(
            deliveries_df,
            ["source_file"],
            deliveries="sum(deliveries)",
            last="max(last)",
        )
        self.tallies.put(snapshot_df, batch_id)
        updated_files_df = self._tally(batch_id).filter(f"last.batch = {batch_id}")
        paths = dict(updated_files_df.select("source_file", "last.path").collect())
        if not paths:
            return
        landing_df = splits.scan(
            self.spark,
            lambda session: session.read.schema(to_ddl(LANDING_COLUMNS)).parquet(
                *paths.values()
            ),
        )
        bronze_df = bronze.bronze_trips(landing_df)
        staged_df = silver.stage_for_write(
            bronze_df,
            self.catalogs,
            self.limits,
            within=[SOURCE_FILE],
            partition_column=SOURCE_FILE,
        )
        self.staged.replace_partitions(staged_df, paths)
        valid_df = silver.valid_trips(self.staged.read(paths))
        self.fact.replace_partitions(gold.fct_trips(valid_df, silver.LINEAGE), paths)

    def _tally(self, batch_id: int) -> DataFrame:
        return self.tallies.read([str(batch_id)]).drop("batch_id")

    def status(self) -> DataFrame:
        """Return each file's delivery count and its latest delivery's row counts and revenue."""
        if not self.fact.exists():
            return create_literal_df(self.spark, STATUS_COLUMNS, [])
        snapshot_df = self._tally(max(map(int, self.tallies.editions())))
        deliveries_df = snapshot_df.selectExpr(
            f"source_file AS {SOURCE_FILE}", "deliveries"
        )
        row_counts_df = summarize(
            self.staged.read(),
            [SOURCE_FILE],
            valid="count_if(rejection_reason IS NULL)",
            rejected="count(rejection_reason)",
        )
        revenue_df = summarize(self.fact.read(), [SOURCE_FILE], revenue=REVENUE)
        return (
            deliveries_df.join(row_counts_df, SOURCE_FILE, "left")
            .join(revenue_df, SOURCE_FILE, "left")
            .fillna(0, ["valid", "rejected"])
        )

"""Ingest monthly files into the landing table as they arrive in a watched directory."""

from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse.operators.frames import create_literal_df
from meterhouse.plans.bronze import parse_period
from meterhouse.schemas import SOURCE_FILE
from meterhouse.sources.landing import init_landing, land_files
from meterhouse.sources.monthly_files import file_name, with_source_file
from meterhouse.sources.tables import PartitionedTable
from meterhouse.streaming.job import (
    BatchPartitionedTable,
    StreamJob,
    file_stream_reader,
)

LOAD_COLUMNS = {
    "period": "string",
    "status": "string",
    "rows_loaded": "bigint",
    "reason": "string",
}

_PERIOD_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"


def read_file_arrival_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``_source_file`` of each new monthly file or part file, without opening it."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = file_stream_reader(spark, schema, files_per_batch).format("binaryFile")
    files_df = reader.load(f"{source_dir}/{file_name(_PERIOD_GLOB)}")
    return with_source_file(files_df).select(SOURCE_FILE)


class FolderIngestJob(StreamJob):
    """Aligns each new file to the landing schema and loads it into the landing table.

    Each file has its own partition, so replaying a batch creates no duplicates. A file that is
    corrupt or has invalid values does not block the others. Each file's load result is recorded in
    the ``loads`` table.
    """

    def __init__(self, landing: PartitionedTable, source_dir: str, folder: str):
        super().__init__(landing.spark, folder)
        self.landing = landing
        self.source_dir = source_dir
        self.loads = BatchPartitionedTable(self.spark, f"{folder}/loads")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        periods = sorted(
            parse_period(row[SOURCE_FILE]) for row in batch.distinct().collect()
        )
        results = land_files(self.landing, self.source_dir, periods, datetime.now(UTC))
        self.loads.put(
            create_literal_df(self.spark, LOAD_COLUMNS, map(astuple, results)), batch_id
        )


def watch_folder(
    landing: PartitionedTable,
    source_dir: str,
    folder: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each monthly file that arrives in ``source_dir`` into a landing table, exactly once.

    A file republished under the same name is not detected; load it with
    `meterhouse.sources.landing.backfill` while the stream is stopped.

    Args:
        landing: The landing table; created if absent.
        source_dir: The watched directory. Files must be moved into it only once fully written.
        folder: Directory for the `FolderIngestJob` checkpoint and ``loads`` table.
        files_per_batch: Maximum number of Parquet files per micro-batch.
        interval: Trigger interval, such as ``1 hour``. If omitted, the query stops once caught up.
    """
    init_landing(landing)
    file_stream = read_file_arrival_stream(landing.spark, source_dir, files_per_batch)
    return FolderIngestJob(landing, source_dir, folder).start(file_stream, interval)

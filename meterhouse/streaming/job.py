"""Shared base class, readers and tables for the streaming jobs."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from meterhouse.functions import wallclock
from meterhouse.operators.frames import repartition_for_write
from meterhouse.schemas import LANDING_COLUMNS, to_ddl
from meterhouse.sources.splits import read_with_small_splits
from meterhouse.sources.tables import PartitionedTable

# The partition key and pickup date columns of a `PickupPartitionedTable`.
PICKUP_PARTITION_COLUMNS = ("pickup_part", "pickup_day")


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their age.

    A file keeps its modification time when it is moved into a directory, and by default Spark
    silently skips files more than a week older than the newest one.
    """
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def read_landing_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows with the landing schema from Parquet files arriving in a directory."""
    return read_with_small_splits(
        spark,
        lambda session: file_stream_reader(
            session, to_ddl(LANDING_COLUMNS), files_per_batch
        ).parquet(source_dir),
    )


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse within the context. Caching also provides size statistics."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class StreamJob:
    """Base class for jobs that write each micro-batch to tables under ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.progress = f"{folder}/progress"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        Without a trigger ``interval`` such as ``1 minute``, the query stops once caught up.
        """
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        writer = writer.foreachBatch(self.apply).option(
            "checkpointLocation", self.progress
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to `apply`."""
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""
        raise NotImplementedError


class BatchPartitionedTable(PartitionedTable):
    """A table partitioned by micro-batch ID, so a replayed batch overwrites its own output."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "batch_id")

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        batch_df = df.withColumn("batch_id", lit(str(batch_id)))
        self.create(batch_df.schema)
        self.write_files(batch_df)


class PickupPartitionedTable(PartitionedTable):
    """An append-only table that is read by the date of ``pickup_datetime``.

    A trip's duplicates and reversals share its pickup time, so they always fall on the same day.
    Partitions are daily by default. Low-volume feeds can use monthly partitions to write fewer
    files; other days are then skipped using Parquet statistics.
    """

    def __init__(self, spark: SparkSession, path: str, by_day: bool = True):
        super().__init__(spark, path, "pickup_part")
        self._part_length = len("YYYY-MM-DD" if by_day else "YYYY-MM")

    def with_place(self, df: DataFrame) -> DataFrame:
        """Add the `PICKUP_PARTITION_COLUMNS` to ``df``."""
        day_expr = wallclock.day_of("pickup_datetime")
        partition_expr = f"left(cast({day_expr} AS string), {self._part_length})"
        return df.selectExpr(
            "*", f"{partition_expr} AS pickup_part", f"{day_expr} AS pickup_day"
        )

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return the distinct pickup days in a DataFrame produced by `with_place`."""
        return [row.pickup_day for row in df.select("pickup_day").distinct().collect()]

    def read_days(self, days: Collection[date | None]) -> DataFrame:
        """Read the rows for the given pickup days."""
        df = self.read({day and day.isoformat()[: self._part_length] for day in days})
        date_literals = ", ".join(f"DATE '{day}'" for day in days if day) or "NULL"
        null_clause = " OR pickup_day IS NULL" if None in days else ""
        return df.filter(f"pickup_day IN ({date_literals}){null_clause}")

    def add(self, df: DataFrame) -> None:
        """Append rows from `with_place`, repartitioned to limit file count and sorted by day."""
        sorted_df = repartition_for_write(
            df, self.partition_column
        ).sortWithinPartitions(*PICKUP_PARTITION_COLUMNS)
        self.append(sorted_df, are_clustered=True)

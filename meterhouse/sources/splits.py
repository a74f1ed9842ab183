"""Read trips in splits that fit in a task's memory, regardless of table size.

A trip takes about 25 bytes in Parquet and ten times that once it is sorted or cached. Spark's
default 128 MB split would therefore give one task over a gigabyte of rows.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterhouse.operators.frames import (
    repartition_for_write,
    estimated_bytes,
    summarize,
)
from meterhouse.session import copy_session, transfer_to_session, with_isolated_session

SPLIT_BYTES = 16 * 1024 * 1024
# A task that writes to this many partitions falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32
# If such a task would have more rows than this, the data is repartitioned first.
MAX_SORTED_ROWS = 1_000_000

# Spark's size estimate for a source without statistics exceeds this value.
_UNKNOWN_BYTES = 2**56

# Reads files, as a batch or a stream, using the given session.
SourceReader = Callable[[SparkSession], DataFrame]


def read_with_small_splits(spark: SparkSession, open_files: SourceReader) -> DataFrame:
    """Read files in splits of at most `SPLIT_BYTES`, or of one row group if that is larger.

    Split size comes from the session that opened the files. A copy of ``spark`` is used, so other
    scans in the original session are unaffected.
    """
    if spark._jconf.filesMaxPartitionBytes() <= SPLIT_BYTES:
        return open_files(spark)
    read_session = copy_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
    )
    return transfer_to_session(open_files(read_session), spark)


def scan(spark: SparkSession, open_files: SourceReader) -> DataFrame:
    """Read a batch via `read_with_small_splits`, skipping the session copy if it fits one split."""
    df = open_files(spark)
    return (
        df
        if estimated_bytes(df) <= SPLIT_BYTES
        else read_with_small_splits(spark, open_files)
    )


def count_splits(rows: DataFrame) -> int:
    """Estimate the number of input splits, ignoring sources of unknown size."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return ceil(sum(size for size in sizes if size < _UNKNOWN_BYTES) / SPLIT_BYTES)


def partitioned_writer(rows: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer whose tasks keep a file open per partition to avoid buffering and sorting.

    Concurrent writers are skipped for a single split, which is small enough to sort, and for a
    cached DataFrame, which would lose its cache when moved to another session.
    """
    if count_splits(rows) > 1 and not (
        rows.storageLevel.useMemory or rows.storageLevel.useDisk
    ):
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        rows = with_isolated_session(rows, writer_conf)
    return rows.write.partitionBy(partition_column)


def exceeds_sort_limit(rows: DataFrame, partition_column: str) -> bool:
    """Return whether `partitioned_writer` would make a task sort more than `MAX_SORTED_ROWS` rows.

    This only happens when a large row group spans many partitions. For multi-split input, the
    check eagerly runs a job that reads only the partition column.
    """
    if count_splits(rows) <= 1 or rows.count() <= MAX_SORTED_ROWS:
        return False
    tagged_df = rows.selectExpr("spark_partition_id() AS _task", partition_column)
    file_stats = summarize(tagged_df, ["_task", partition_column], _rows="count(*)")
    task_stats = summarize(file_stats, ["_task"], files="count(*)", n="sum(_rows)")
    return not task_stats.filter(
        f"files >= {MAX_OPEN_FILES} AND n > {MAX_SORTED_ROWS}"
    ).isEmpty()


def repartition_if_needed(rows: DataFrame, partition_column: str) -> DataFrame:
    """Repartition by the partition column only if a task would otherwise exceed the sort limit."""
    return (
        repartition_for_write(rows, partition_column)
        if exceeds_sort_limit(rows, partition_column)
        else rows
    )

"""Utilities for running Python kernels on size-bounded batch slices inside Spark tasks."""

import io
import os
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm.columns import get_shuffle_partitions, with_struct_fields
from meterhouse.sources import filesystem
from meterhouse.sources.scratch import create_temp_dir

# Target input size per kernel call, since kernels allocate arrays many times larger than their input.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_GROUPS_PER_BATCH = 64

_shipped_sessions = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to executors once per context, so they don't need it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # If the package isn't a directory, it is in an archive that was submitted with the application.
    if context in _shipped_sessions or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_temp_dir(spark, 'code')}/{package_dir.name}-source.zip"
    filesystem.write_bytes_atomic(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _shipped_sessions.add(context)


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a URI or from the driver's local filesystem."""
    return (
        filesystem.read_bytes(spark, path)
        if urlparse(path).scheme
        else Path(path).read_bytes()
    )


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return f"{directory.rstrip('/')}/{file_name}"


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of weight at most ``limit``, excluding their first item."""
    if len(weights):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(weights)])


def slice_batch(
    columns: Sequence[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Slice a batch by the size of the strings or lists in its first column. No row is split."""
    is_list = pa.types.is_nested(columns[0].type)
    sizes = (pc.list_value_length if is_list else pc.binary_length)(columns[0])
    for start, end in split_by_weight(
        sizes.fill_null(0).to_numpy() + _ROW_BYTES, limit
    ):
        yield [column.slice(start, end - start) for column in columns]


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns given as lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    kernel: Callable[..., Sequence],
) -> DataFrame:
    """Add columns computed by a row-wise kernel. Only ``inputs`` are serialized out of the JVM.

    Args:
        df: The input DataFrame.
        inputs: Columns passed to the kernel. Put the largest first, as it determines slice sizes.
        schema: Names and types of the new columns, as a DDL string.
        kernel: Takes a slice of each input as an Arrow array; returns one column per schema field.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(batch.flatten()):
                yield to_record_batch(
                    kernel(*batch_slice), arrow_schema
                ).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(df, arrow_udf(compute, spark_schema)(input_struct))


def map_partitions(
    df: DataFrame,
    schema: str | StructType,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Map each partition with a kernel that takes record batches and yields lists of columns."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        spark_schema,
    )


def map_rows(
    df: DataFrame,
    schema: str | StructType,
    kernel: Callable[[Iterator[tuple]], Iterable[tuple]],
) -> DataFrame:
    """Map each partition with a kernel that takes and yields rows as tuples."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffered_rows, buffered_bytes = [], 0
        for row in kernel(iter_row_tuples(batches)):
            buffered_rows.append(row)
            buffered_bytes += _ROW_BYTES + sum(
                len(value) for value in row if isinstance(value, str)
            )
            if buffered_bytes > SLICE_BYTES:
                yield list(zip(*buffered_rows))
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield list(zip(*buffered_rows))

    return map_partitions(df, schema, apply_kernel)


def map_groups(
    df: DataFrame,
    key_col: str,
    schema: str | StructType,
    kernel: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Group by ``key_col`` and apply a kernel to each group. Groups must be of bounded size.

    Unlike ``applyInArrow``, this packs many small groups into each input and output batch, and
    partitions aren't coalesced by byte size, which is a poor estimate of their compute cost.
    """

    def iter_group_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_hashes = batch["_group"].to_numpy()
            data = batch.drop_columns("_group")
            boundaries = np.flatnonzero(key_hashes[1:] != key_hashes[:-1]) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(key_hashes)]):
                yield key_hashes[start], data.slice(start, end - start)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        groups = groupby(iter_group_slices(batches), key=lambda item: item[0])
        results = (
            kernel(pa.Table.from_batches(batch for _, batch in group))
            for _, group in groups
        )
        non_empty_results = filter(len, results)
        while tables := list(islice(non_empty_results, _GROUPS_PER_BATCH)):
            yield [
                column.combine_chunks() for column in pa.concat_tables(tables).columns
            ]

    sorted_df = df.repartition(
        get_shuffle_partitions(df), key_col
    ).sortWithinPartitions(key_col)
    return map_partitions(
        sorted_df.withColumn("_group", xxhash64(key_col)), schema, apply_kernel
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and bytes. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

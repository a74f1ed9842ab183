"""Helpers for reading input columns, building row keys and preparing joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from meterhouse.operators.lookups import broadcast_if_small
from meterhouse.sources.scratch import materialize

# Narrow rows take about ten times their on-disk size in a hash table.
MAX_BROADCAST_BYTES = 8 << 20


def named(column: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(named(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def content_hash(text: Column) -> Column:
    """Return a 128-bit hash of the text, since 64 bits would collide among billions of texts."""
    return struct(
        xxhash64(lit(1), text).alias("high"), xxhash64(lit(2), text).alias("low")
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that identifies and orders documents, even with duplicate or null ids.

    Keys sort by ``id`` with nulls last, then by a hash of the text. Rows with the same id and text
    have the same key. The key is never null, so it is safe to use as a join key.
    """
    return struct(
        named(id_col).isNull().alias("lacks_id"),
        named(id_col).alias("id"),
        xxhash64(named(text_col).cast("string")).alias("content"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column, replacing any column of the same name in place.

    The struct is passed through a generator so that it is evaluated once per row. With a plain
    projection, the optimizer would inline the expression into every downstream filter on a field.
    """
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def as_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join to determine its size, and broadcast it if small.

    Broadcasting avoids shuffling the other side. Otherwise, adaptive query execution handles skew.
    """
    return broadcast_if_small(materialize(df), MAX_BROADCAST_BYTES)


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Enable skew join optimization for a join on the grouping key, leaving the rows unchanged.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A generator hides the existing partitioning, which forces a small extra shuffle.
    """
    return aggregated_df.select(inline(array(struct("*"))))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

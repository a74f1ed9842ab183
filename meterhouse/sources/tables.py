"""Tables stored as plain Parquet directories, written with Spark's built-in writers.

Each table supports one writer at a time and rejects a directory that contains unrelated files. Any
engine can read the directories.
"""

import hashlib
import json
import re
import secrets
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from meterhouse.functions.text import quoted_name
from meterhouse.sources import filesystem, splits
from meterhouse.sources.errors import SPARK_ERRORS

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SPARK_OUTPUT = r"part-.*\.parquet|_SUCCESS|_temporary"
# Hex IDs make up most of a stored trip. Snappy can't compress them, while Zstandard halves them.
COMPRESSION = "zstd"

_STATE_FILE_FORMAT = "{:010d}.json"
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_IN_PATHS = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

# Maps each partition to a version token that changes whenever its files do.
PartitionVersions = Mapping[str | None, str]


class IncompleteWriteError(RuntimeError):
    """Raised when reading data whose overwrite has not completed."""


class Table:
    """A small table that is fully overwritten on every write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return filesystem.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table."""
        return self.spark.read.parquet(self.path)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        names = filesystem.list_names(self.spark, self.path)
        if not all(re.fullmatch(SPARK_OUTPUT, name) for name in names):
            raise FileExistsError(f"{self.path} holds something other than this table")
        df.write.mode("overwrite").parquet(self.path)
        return self.spark.read.schema(df.schema).parquet(self.path)


@dataclass(frozen=True)
class TableState:
    """Metadata stored alongside a partitioned table's data.

    Attributes:
        schema: All columns ever written, as Spark's schema JSON.
        unfinished: Partitions whose overwrite started but was not recorded as complete.
        is_rebuilding: Whether a full overwrite started but was not recorded as complete.
        needs_rebuild: Whether the next update must be a full refresh.
        made_from: The source and target versions of each partition when it was last up to date.
    """

    schema: dict
    unfinished: list[str | None] = field(default_factory=list)
    is_rebuilding: bool = False
    needs_rebuild: bool = False
    made_from: dict[str, str] = field(default_factory=dict)


class PartitionedTable:
    """A large table whose partitions are replaced individually using dynamic partition overwrite.

    Spark stages the new files and commits them only after every task has succeeded, so a failed
    job keeps the old rows. The commit itself is not atomic, though. A state file in ``_state``
    therefore marks the partitions as incomplete before the write, and the mark is cleared
    afterwards. Readers reject marked partitions, and writers know which ones to rewrite. The state
    also stores the schema, so an empty table has columns and adding a column does not require
    merging Parquet footers.
    """

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self.spark = spark
        self.path = path
        self.partition_column = partition_column

    def state(self) -> TableState | None:
        """Return the latest table state, or None if the table does not exist yet."""
        count = self._count_notes()
        if not count:
            return None
        state_json = filesystem.read_text(self.spark, self._note_path(count - 1))
        return TableState(**json.loads(state_json))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return filesystem.exists(self.spark, self._note_path(0))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._note(TableState(schema.jsonValue()))

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the table. Columns missing from a partition's files are null.

        Passing ``partitions`` reads only those, without listing the others. Raises
        `IncompleteWriteError` rather than returning a partially written partition.
        """
        state = self._existing_state()
        incomplete = [
            str(p) for p in state.unfinished if partitions is None or p in partitions
        ]
        if incomplete or state.is_rebuilding:
            affected = "all" if state.is_rebuilding else ", ".join(sorted(incomplete))
            raise IncompleteWriteError(
                f"a write to {affected} of {self.path} hasn't ended; run it again"
            )
        return self._scan(state, partitions)

    def read_as_is(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read like `read`, but without checking for incomplete writes. Intended for recovery."""
        return self._scan(self._existing_state(), partitions)

    def editions(self) -> PartitionVersions:
        """Return the version of each partition, including emptied ones, without opening data files.

        A version is a hash of the partition's file names, which Spark makes unique per write job.
        """
        versions = {}
        pattern = f"{self.partition_column}=*"
        for folder, names in filesystem.list_subfolders(
            self.spark, self.path, pattern
        ).items():
            escaped = folder.partition("=")[2]
            value = None if escaped == NULL_PARTITION else unquote(escaped)
            versions[value] = hashlib.sha256(" ".join(names).encode()).hexdigest()[:16]
        return versions

    def note_source(self, source_versions: PartitionVersions) -> None:
        """Record that the table is up to date with the given source partition versions."""
        state = self._existing_state()
        version_pairs = {
            p: pair for p, pair in self._pairs(source_versions).items() if p is not None
        }
        if version_pairs != state.made_from:
            self._note(replace(state, made_from=version_pairs))

    def partitions_behind(self, source_versions: PartitionVersions) -> set[str | None]:
        """Return partitions whose files changed in this table or its source since `note_source`."""
        recorded_pairs = self._existing_state().made_from
        return {
            p
            for p, pair in self._pairs(source_versions).items()
            if recorded_pairs.get(p) != pair
        }

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str | None]
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Every row must belong to one of them.

        A listed partition that receives no rows is emptied. Other partitions are unchanged. New
        columns are added to the table schema, and existing columns are never dropped.
        """
        targets = set(partitions)
        state = self._widened_state(df.schema)
        other_incomplete = [value for value in state.unfinished if value not in targets]
        self._overwrite(
            df, targets, state, replace(state, unfinished=[*other_incomplete, *targets])
        )
        self._note(replace(state, unfinished=other_incomplete))

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the data as read back."""
        rebuilt_state = TableState(df.schema.jsonValue())
        state = self.state() or replace(
            rebuilt_state, is_rebuilding=True, needs_rebuild=True
        )
        self._overwrite(
            df, None, state, replace(state, is_rebuilding=True, needs_rebuild=True)
        )
        self._note(rebuilt_state)
        return self._scan(rebuilt_state, None)

    def append(self, df: DataFrame, are_clustered: bool = False) -> None:
        """Append rows that match the table's schema.

        Set ``are_clustered`` if they are already clustered by partition, to skip the repartition
        check.
        """
        self.create(df.schema)
        if not are_clustered:
            df = splits.repartition_if_needed(df, self.partition_column)
        # By default, appends share a staging directory and would commit files left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").parquet(self.path)

    def add_columns(self, schema: StructType) -> None:
        """Add any missing columns to the table schema. They are null for existing rows."""
        merged_state = self._widened_state(schema)
        if len(merged_state.schema["fields"]) > len(self.state().schema["fields"]):
            self._note(merged_state)

    def request_rebuild(self) -> None:
        """Mark the table, if it exists, as stale until the next full refresh."""
        if state := self.state():
            self._note(replace(state, needs_rebuild=True))

    def write_files(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` without tracking incomplete writes.

        This is sufficient for a stream, which automatically replays an incomplete batch.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _overwrite(
        self,
        df: DataFrame,
        targets: Collection[str | None] | None,
        rollback_state: TableState,
        in_progress_state: TableState,
    ) -> None:
        old_versions = self.editions()
        self._note(in_progress_state)
        try:
            self.write_files(df)
        except SPARK_ERRORS:
            if self.editions() == old_versions:
                self._note(rollback_state)
            raise
        # A partition whose version is unchanged received no rows.
        new_versions = self.editions()
        empty_df = df.drop(self.partition_column).limit(0)
        for value in old_versions if targets is None else targets:
            if new_versions.get(value) == old_versions.get(value):
                empty_df.write.mode("overwrite").parquet(
                    f"{self.path}/{self._folder_name(value)}"
                )

    def _pairs(self, source_versions: PartitionVersions) -> dict[str | None, str]:
        versions = self.editions()
        return {
            p: f"{source_versions.get(p)} {versions.get(p)}"
            for p in {*source_versions, *versions}
        }

    def _folder_name(self, value: str | None) -> str:
        escaped = re.sub(
            _ESCAPED_IN_PATHS, lambda match: f"%{ord(match[0]):02X}", value or ""
        )
        return f"{self.partition_column}={escaped or NULL_PARTITION}"

    def _scan(
        self, state: TableState, partitions: Collection[str | None] | None
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        if partitions is None:
            paths, options = [self.path], {}
        else:
            folders = sorted(
                {f"{self.path}/{self._folder_name(value)}" for value in partitions}
            )
            paths = [
                folder for folder in folders if filesystem.exists(self.spark, folder)
            ]
            options = {"basePath": self.path}
        df = splits.scan(
            self.spark,
            lambda session: session.read.schema(schema)
            .options(**options)
            .parquet(*paths),
        )
        return df.selectExpr(*map(quoted_name, schema.names))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that caps row groups at the read split size, as they can't be split."""
        writer = splits.partitioned_writer(df, self.partition_column)
        writer = writer.option("compression", COMPRESSION)
        return writer.option("parquet.block.size", splits.SPLIT_BYTES)

    def _existing_state(self) -> TableState:
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return state

    def _widened_state(self, incoming_schema: StructType) -> TableState:
        state = self.state() or TableState(incoming_schema.jsonValue())
        types = {
            column.name: column.dataType for column in StructType.fromJson(state.schema)
        }
        for column in incoming_schema:
            if types.setdefault(column.name, column.dataType) != column.dataType:
                raise ValueError(
                    f"{column.name} of {self.path} changed type; do a full refresh"
                )
        merged_schema = StructType(
            [StructField(name, sql_type) for name, sql_type in types.items()]
        )
        return replace(state, schema=merged_schema.jsonValue())

    def _count_notes(self) -> int:
        return filesystem.count_sequential_files(
            self.spark, f"{self.path}/_state", _STATE_FILE_FORMAT
        )

    def _note_path(self, sequence_number: int) -> str:
        return f"{self.path}/_state/{_STATE_FILE_FORMAT.format(sequence_number)}"

    def _note(self, state: TableState) -> None:
        """Write the next numbered state file. Files are immutable, so reads are never partial."""
        count = self._count_notes()
        if not count and set(filesystem.list_names(self.spark, self.path)) - {"_state"}:
            raise FileExistsError(f"{self.path} holds something other than this table")
        filesystem.write_text_atomic(
            self.spark, self._note_path(count), json.dumps(asdict(state))
        )

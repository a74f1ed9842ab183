"""Scratch storage that is shared by all executors and survives executor loss.

It uses the shared directory set by ``spark.checkpoint.dir``. Only a local session may leave that
unset, in which case the system temp directory is used.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Directories created by `materialize` during the current step of `apply_materialized_steps`.
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to the temp directory in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    return tempfile.gettempdir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named directory that is deleted when the application exits."""
    temp_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/meterhouse-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Use this for results read by several branches or iterations. Unlike caching, it survives
    executor loss, truncates the lineage, and gives the optimizer accurate sizes and column pruning.
    """
    temp_dir = create_temp_dir(rows.sparkSession, "result")
    _step_folders.get([]).append(temp_dir)
    path = f"{temp_dir}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def apply_materialized_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps in order, passing each one the materialized result of the previous step.

    Once a result is written, everything the previous step materialized is deleted, so a chain of
    any length needs storage for only two steps.
    """
    previous_dirs: list[str] = []
    for step in steps:
        current_dirs: list[str] = []
        token = _step_folders.set(current_dirs)
        try:
            rows = materialize(step(rows))
        finally:
            _step_folders.reset(token)
        for temp_dir in previous_dirs:
            fs, hadoop_path = filesystem.resolve(rows.sparkSession, temp_dir)
            fs.delete(hadoop_path, True)
        previous_dirs = current_dirs
    return rows

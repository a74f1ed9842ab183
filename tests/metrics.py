"""Test helpers for collecting Spark stage and task metrics."""

import uuid
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def measure_execution_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return peak execution memory (sorts, joins, aggregations) in bytes, summed over all stages."""
    return sum(
        stage.peakExecutionMemory() for stage in collect_stage_metrics(spark, action)
    )


def measure_shuffle_stage_memory(
    spark: SparkSession, action: Callable[[], object], min_rows: int
) -> int:
    """Return peak execution memory in bytes for the only stage shuffling at least `min_rows` rows."""
    (stage,) = (
        s
        for s in collect_stage_metrics(spark, action)
        if s.shuffleWriteRecords() >= min_rows
    )
    return stage.peakExecutionMemory()


def count_rows_written_per_task(output_dir: str | Path) -> list[int]:
    """Return per-task row counts for a single write, identifying tasks by part file number."""
    row_counts = Counter()
    for path in Path(output_dir).rglob("part-*.parquet"):
        row_counts[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    return list(row_counts.values())


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session, Spark evicts skipped stages early. They ran no tasks, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    assert stage_ids
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]

"""Helpers for creating Spark sessions and running independent jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Avoid recompilation: one build generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it.

    Results don't depend on the session's time zone, locale or ANSI mode, so any other session
    works as well.
    """
    builder = SparkSession.builder.appName("meterhouse").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(config or {})).getOrCreate()


def copy_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    """Create a new session with the settings of ``spark``, overridden by ``config``."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **config,
    }.items() - session.conf.getAll.items():
        # Copy non-Spark options too (e.g. file system credentials); isModifiable is false for them.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def transfer_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a batch or streaming DataFrame to another session in the same application."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


def with_isolated_session(df: DataFrame, config: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a copy of its session with config overrides.

    Changing the shared session, however briefly, would affect jobs that other threads are planning.
    """
    return transfer_to_session(df, copy_session(df.sparkSession, config))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that large jobs don't block small ones.

    Results are returned in the order of ``actions``. If any fail, the first failure is raised after
    all have finished. The jobs inherit the caller's job group and are cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

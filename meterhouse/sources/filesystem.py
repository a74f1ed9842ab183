"""Directory listing and small-file I/O on any Hadoop file system available to the session."""

import uuid
from bisect import bisect_left

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SEPARATOR = "\0\0"


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Resolve a path or URI to its Hadoop ``FileSystem`` and ``Path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def _as_paths(spark: SparkSession, statuses: JavaObject) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)


def _get_visible_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Return a listing's sorted, non-hidden paths, fetched from the JVM in a single batch."""
    path_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray(
        _as_paths(spark, statuses)
    )
    paths = path_seq.mkString(_SEPARATOR).split(_SEPARATOR)
    return sorted(
        path for path in paths if path and not path.rpartition("/")[2].startswith(".")
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _get_visible_paths(spark, fs.listStatus(hadoop_path))
    ]


def list_subfolders(
    spark: SparkSession, directory: str, pattern: str
) -> dict[str, list[str]]:
    """Map each non-empty subdirectory matching a glob pattern to its sorted entry names."""
    fs, hadoop_path = resolve(spark, directory)
    names_by_subdir = {}
    if fs.exists(hadoop_path):
        glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        subdirs = _as_paths(spark, fs.listStatus(hadoop_path, glob_filter))
        for path in _get_visible_paths(spark, fs.listStatus(subdirs)):
            _, subdir, name = path.rsplit("/", 2)
            names_by_subdir.setdefault(subdir, []).append(name)
    return names_by_subdir


def count_sequential_files(
    spark: SparkSession, directory: str, name_format: str
) -> int:
    """Count files numbered consecutively from 0, using binary search instead of a listing."""
    fs, hadoop_path = resolve(spark, directory)

    def is_missing(index: int) -> bool:
        return not fs.exists(hadoop_path.suffix("/" + name_format.format(index)))

    limit = 1
    while not is_missing(limit - 1):
        limit *= 2
    return bisect_left(range(limit), True, limit // 2, limit - 1, key=is_missing)


def first_entry_name(spark: SparkSession, directory: str) -> str | None:
    """Return the name of a directory's first entry, if any, without fetching the full listing."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return None
    statuses = fs.listStatusIterator(hadoop_path)
    return statuses.next().getPath().getName() if statuses.hasNext() else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Fails if the path already exists."""
    fs, hadoop_path = resolve(spark, path)
    _, temp_path = resolve(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_text_atomic(spark: SparkSession, path: str, content: str) -> None:
    """Write UTF-8 text using `write_bytes_atomic`."""
    write_bytes_atomic(spark, path, content.encode())

"""Helpers for distinguishing file read failures from other Spark errors."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def describe_read_failure(error: Exception) -> str | None:
    """Return Spark's ``FAILED_READ_FILE`` message, or None for any other error."""
    match = re.search(r"\[FAILED_READ_FILE.*", str(error))
    return match[0] if match else None


def describe_error(error: Exception) -> str:
    """Return the first line of a Spark error message."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0]

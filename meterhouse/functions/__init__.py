"""Scalar expressions built entirely from Spark built-in functions.

Each function takes and returns Spark SQL expression strings, so the results can be nested and
passed to ``selectExpr``, ``where``, ``expr`` or ``spark.sql``. A wide projection written this way
needs a single JVM call instead of one call per operator.
"""

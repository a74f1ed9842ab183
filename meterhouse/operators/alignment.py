"""Handle schema drift by aligning rows to a target schema, given as ``name: SQL type``.

Columns are matched by name, regardless of case or position. Missing columns are filled with null,
and extra columns are dropped.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql.types import StructType

from meterhouse.functions.text import quoted_name

# The only accepted numeric string format: ASCII digits, with an optional minus sign and fraction.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_SAFE_CASTS = {
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float"),
    "timestamp_ntz": ("timestamp", "date"),
}


def align_schema(schema: StructType, columns: Mapping[str, str]) -> list[str]:
    """Return ``selectExpr`` expressions casting ``schema`` to ``columns``. Bad values become null."""
    cast_exprs = {
        name: f"cast(NULL AS {sql_type})" for name, sql_type in columns.items()
    }
    for name, source_col, source_type in _match_columns(schema, columns):
        cast_exprs[name] = _convert(source_col, source_type, columns[name])
    return [f"{expr} AS {name}" for name, expr in cast_exprs.items()]


def has_bad_value(schema: StructType, columns: Mapping[str, str]) -> str | None:
    """Return a SQL predicate matching rows with a value that `align_schema` would turn into null.

    Only columns whose conversion can fail are checked. Returns None if there are none.
    """
    conditions = [
        f"({source_col} IS NOT NULL AND {_convert(source_col, source_type, columns[name])} IS NULL)"
        for name, source_col, source_type in _match_columns(schema, columns)
        if source_type not in (columns[name], *_SAFE_CASTS.get(columns[name], ()))
    ]
    return " OR ".join(conditions) or None


def _match_columns(
    schema: StructType, columns: Mapping[str, str]
) -> Iterator[tuple[str, str, str]]:
    for field in schema:
        if field.name.lower() in columns:
            yield field.name.lower(), quoted_name(
                field.name
            ), field.dataType.simpleString()


def _convert(expr: str, source_type: str, target_type: str) -> str:
    is_numeric = source_type in (
        *_INTEGER_TYPES,
        "float",
        "double",
    ) or source_type.startswith("decimal")
    match source_type, target_type:
        case _ if source_type == target_type:
            return expr
        case "string", "bigint" | "double":
            number = f"if({expr} RLIKE r'{NUMBER_PATTERN}', try_cast({expr} AS double), NULL)"
            return _convert(number, "double", target_type)
        case _, "bigint" if is_numeric:
            return f"try_cast(round({expr}) AS bigint)"
        case _, "double" if is_numeric:
            return f"cast({expr} AS double)"
        case "timestamp", "timestamp_ntz":
            # Writers without a timezone-naive type store wall-clock time as if it were UTC.
            return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({expr}) * INTERVAL 1 MICROSECOND"
        case ("string" | "date", "timestamp_ntz") | (_, "string"):
            return f"try_cast({expr} AS {target_type})"
    return f"cast(NULL AS {target_type})"

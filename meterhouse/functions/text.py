"""Normalizing codes, flags and labels."""


def normalize_code(text: str) -> str:
    """Trim and uppercase a code. The root collation makes this independent of the JVM locale."""
    return f"cast(upper(trim({text}) COLLATE UNICODE) AS string)"


def blank_to_null(text: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({text}, '')"


def flag_to_boolean(flag: str) -> str:
    """Map ``Y`` to true, ``N`` to false and anything else to null."""
    return f"if({flag} IN ('Y', 'N'), {flag} = 'Y', NULL)"


def label_or_unknown(text: str) -> str:
    """Return the trimmed text, or ``Unknown`` if it is null, empty or exactly ``N/A``."""
    return f"if(trim({text}) NOT IN ('', 'N/A'), trim({text}), 'Unknown')"


def quoted_name(column: str) -> str:
    """Quote an arbitrary column name as an SQL identifier."""
    return "`" + column.replace("`", "``") + "`"

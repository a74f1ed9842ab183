"""Label rows with failed validation rules, given in priority order as ``name: SQL condition``.

A row fails a rule when the condition is true. A null result does not count as a failure.
"""

from collections.abc import Mapping


def first_failed_rule(rules: Mapping[str, str]) -> str:
    """Return SQL for the name of the first failed rule, or null if all rules pass."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return f"CASE {branches} END"


def all_failed_rules(rules: Mapping[str, str]) -> str:
    """Return SQL for an array of all failed rule names, in priority order."""
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return f"array_compact(array({names}))"

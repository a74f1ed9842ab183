"""Row fingerprints and surrogate keys for rows without a natural key."""

from collections.abc import Sequence

from meterhouse.functions.codegen import without_whole_stage_codegen


def fingerprint(columns: Sequence[str]) -> list[str]:
    """Return a 128-bit hash of the columns as two bigints, stable across runs and time zones.

    A single 64-bit hash would collide among billions of rows. Both hashes read the binary values,
    so no string is built per row. Spark's hash functions skip nulls, so the null pattern is hashed
    as well to distinguish (null, 1) from (1, null).
    """
    null_pattern = f"xxhash64({', '.join(f'isnull({column})' for column in columns)})"
    values = ", ".join([without_whole_stage_codegen(columns[0]), *columns[1:]])
    return [f"xxhash64({seed}, {null_pattern}, {values})" for seed in (1, 2)]


def surrogate_key(hashes: Sequence[str]) -> str:
    """Format a fingerprint as 32 hex digits. Padding is slow, and only 1 hash in 16 needs it."""
    return " || ".join(
        f"if(shiftright({hash_expr}, 60) = 0, lpad(hex({hash_expr}), 16, '0'), hex({hash_expr}))"
        for hash_expr in hashes
    )


def split_surrogate_key(key: str) -> list[str]:
    """Split a key back into its two bigint hashes. This is the inverse of `surrogate_key`."""
    return [
        f"bigint(conv(substring({key}, {start}, 16), 16, -10))" for start in (1, 17)
    ]

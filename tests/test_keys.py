"""Tests for formatting fingerprints as hexadecimal surrogate keys."""

from meterhouse.functions.keys import surrogate_key
from tests.city import values
from tests.test_update_costs import get_optimized_plan


def test_surrogate_key_pads_only_short_hex_values(spark):
    hashes = [0, 1, -1, 2**60 - 1, 2**60, -(2**60), 2**63 - 1, -(2**63)]
    df = spark.createDataFrame(
        [(value, ~value) for value in hashes], "high bigint, low bigint"
    )
    key_expr = surrogate_key(["high", "low"])
    expected = {value: f"{value % 2**64:016X}{~value % 2**64:016X}" for value in hashes}
    assert dict(values(df, "high", key_expr)) == expected
    assert get_optimized_plan(df.selectExpr(key_expr)).count('expressions.If"') == 2

"""Tests for excluding a projection from whole-stage codegen."""

from meterhouse.functions.codegen import without_whole_stage_codegen
from tests.city import values


def test_projection_skips_whole_stage_codegen_and_preserves_values(spark, capsys):
    df = spark.range(3).selectExpr(f"{without_whole_stage_codegen('id')} AS id")
    df.explain()
    assert "\nProject [if (" in capsys.readouterr().out
    assert values(df, "id") == [0, 1, 2]
    assert set(values(df, without_whole_stage_codegen("nullif(id, 1)"))) == {0, 2, None}

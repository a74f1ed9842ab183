"""Storage initialization, exposed as a query over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources import landing, scratch
from meterhouse.sources.dataset import read_table


def init_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a landing table from ``raw_trips`` and return each column's non-null count.

    Initialization runs both before and after the append, since every later load will rerun it.
    """
    table = landing.landing_table(spark, scratch.create_temp_dir(spark, "landing"))
    landing.init_landing(table)
    initial_row_count = table.read().count()
    table.append(read_table(spark, data_dir, "raw_trips"))
    landing.init_landing(table)

    df = table.read()
    stack_args = ", ".join(
        f"'{name}', {position}, '{data_type}', {initial_row_count}L, {name}"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(
        *(f"count({name}) AS {name}" for name in df.columns)
    ).selectExpr(
        f"stack({len(df.columns)}, {stack_args})"
        " AS (column_name, position, data_type, rows_when_new, filled_rows)"
    )

"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.operators.frames import summarize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping all rows of smaller strata.

    Adds ``draw`` (1-based), ``stratum_rows`` and ``weight``, the number of input rows that each
    sampled row represents. The sample depends only on the row values and the seed.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected.
    Duplicate rows hash to the same value, so they are counted and the earliest times for n copies
    are generated directly: the i-th inter-arrival time is exponential with rate n - i + 1
    (Renyi, 1953). A row with a billion duplicates therefore costs no more than ``size`` rows.

    Counting needs one shuffle, or none if the input was just shuffled on one of its columns. The
    sample and the stratum sizes both reuse that shuffle, and nothing is materialized.
    """
    counts_df = summarize(df, df.columns, _copies="count(*)")
    hash_inputs = ", ".join(f"isnull({column}), {column}" for column in df.columns)
    uniform = "(shiftrightunsigned(xxhash64(_row_hash, i), 12) + 0.5D) / pow(2, 52)"
    gap = f"-ln({uniform}) / (_copies - i + 1)"
    arrivals_df = counts_df.selectExpr(
        "*",
        f"xxhash64({seed}L, {hash_inputs}) AS _row_hash",
        f"explode(sequence(1, least(_copies, {size}))) AS _copy",
    ).selectExpr(
        "*", f"aggregate(sequence(1, _copy), 0D, (time, i) -> time + {gap}) AS _time"
    )
    rank = f"row_number() OVER (PARTITION BY {', '.join(strata)} ORDER BY _time, _row_hash)"
    sample_df = arrivals_df.selectExpr(*df.columns, f"{rank} AS draw").filter(
        f"draw <= {size}"
    )

    # Use a struct as the join key: structs compare nulls as equal, so null strata also match.
    stratum_key = f"struct({', '.join(strata)})"
    sizes_df = summarize(counts_df, strata, stratum_rows="sum(_copies)").selectExpr(
        f"{stratum_key} AS _stratum",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {size}) AS weight",
    )
    return sample_df.join(sizes_df, expr(f"{stratum_key} = _stratum")).drop("_stratum")

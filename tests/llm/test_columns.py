"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pytest

from meterhouse.llm.columns import allow_skew_join
from meterhouse.llm.kernels import split_by_weight, map_groups
from tests.llm.corpus import get_physical_plan


@pytest.fixture
def session(spark):
    """Return an isolated session whose configuration a test can safely change."""
    return spark.newSession()


def test_skew_join_splits_hot_key_when_joining_own_aggregate(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id < 99, id, 0) AS key"
    )
    joined_df = skewed_df.join(
        allow_skew_join(skewed_df.groupBy("key").count()), "key", "left"
    )
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_map_groups_preserves_groups_across_arrow_batches(session):
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(900).selectExpr("bigint(sqrt(id)) AS key")
    sizes_df = map_groups(
        df, "key", "size bigint", lambda group: pa.table({"size": [len(group)]})
    )
    assert sorted(row.size for row in sizes_df.collect()) == list(range(1, 60, 2))


def test_split_by_weight_covers_all_items_and_respects_limit():
    weights = np.array([3, 0, 50, 1, 4, 4, 4, 9, 0])
    ranges = list(split_by_weight(weights, 10))
    assert [i for start, end in ranges for i in range(start, end)] == list(
        range(len(weights))
    )
    assert all(weights[start + 1 : end].sum() <= 10 for start, end in ranges)

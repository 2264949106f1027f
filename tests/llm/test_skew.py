"""A skewed join key that accounts for a third of the rows is split across tasks."""

import pytest

from cardsignal.llm.skew import join_skewed

# Scale down AQE thresholds so kilobyte-sized partitions act like a large table's multi-MB ones.
SCALED_DOWN_AQE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def rows(strained_spark):
    for name, value in SCALED_DOWN_AQE_CONF.items():
        strained_spark.conf.set(name, value)
    ids_df = strained_spark.range(90_000, numPartitions=8)
    yield ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload")
    for name in SCALED_DOWN_AQE_CONF:
        strained_spark.conf.unset(name)


def has_skew_join(joined_df):
    assert joined_df.toArrow().num_rows == 90_000
    return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_skewed_with_aggregate_triggers_aqe_skew_join_unlike_plain_join(rows, how):
    counts_df = rows.groupBy("key").count()
    assert has_skew_join(join_skewed(rows, counts_df, "key", how))
    assert not has_skew_join(rows.join(counts_df, "key", how))

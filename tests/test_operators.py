"""The skew-resistant operators return the same rows as their built-in Spark equivalents."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, ntile, row_number, spark_partition_id

from cardsignal.operators import folds, ordering, small, snapshots
from cardsignal.operators.joins import join_hot_keys, join_lookup
from cardsignal.sources.tables import Tables
from tests.comparison import assert_tables_equal


@pytest.fixture
def skewed(strained_spark):
    """Return a DataFrame where half of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 != 0 THEN id % 97 END AS key"
    range_df = strained_spark.range(0, 6_000, numPartitions=12)
    return range_df.selectExpr(key_expr, "hash(id) AS value", "id")


@pytest.mark.parametrize("join", [join_hot_keys, join_lookup])
def test_lookup_joins_match_left_join(skewed, join):
    lookup_df = skewed.groupBy("key").agg(
        count("*").alias("n"), F.max("id").alias("last")
    )
    lookup_df = lookup_df.filter("key IS DISTINCT FROM 50")
    expected_df = skewed.join(lookup_df, "key", "left")
    assert_tables_equal(
        join(skewed, lookup_df, ["key"], "n").toArrow(), expected_df.toArrow()
    )


def test_duplicate_hot_key_rows_stay_spread_across_partitions(skewed):
    keys_df = skewed.select("key")
    joined_df = join_hot_keys(keys_df, keys_df.groupBy("key").count(), ["key"], "count")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows if row.key == 0).values()) <= 1_000


def test_positions_match_row_number(skewed):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window.orderBy(*order_by)).cast("bigint") - 1,
            "total": count("*").over(window),
        }
    )
    assert_tables_equal(
        ordering.with_position(skewed, ["key"], order_by).toArrow(),
        expected_df.toArrow(),
    )


def test_range_partitioning_splits_hot_key(skewed):
    rows = ordering.with_range_id(skewed, ["key"], ["value"]).collect()
    assert max(Counter(row[ordering.RANGE_ID] for row in rows).values()) < len(rows) / 5


@pytest.mark.parametrize("groups", [1, 7, 40])
def test_even_groups_match_ntile(skewed, groups):
    tile = ntile(groups).over(Window.partitionBy("key").orderBy("id")) - 1
    size = count("*").over(Window.partitionBy("key", "group_no"))
    expected_df = skewed.withColumn("group_no", tile).withColumn("group_size", size)
    actual_df = ordering.with_even_groups(
        ordering.with_position(skewed, ["key"], ["id"]), groups
    )
    assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())


def test_batched_snapshots_match_individual_snapshots(spark, awkward_data):
    log_df = Tables(spark, awkward_data).log
    shifts = [0, -1, -3]
    timeline_df = snapshots.build_timeline(
        log_df, snapshots.find_new_merchant_purchases(log_df, shifts)
    )
    batched_df = snapshots.expand_snapshots(timeline_df, shifts)
    for shift in shifts:
        snapshot_df = batched_df.filter(f"shift = {shift}").drop("shift")
        assert Counter(snapshot_df.collect()) == Counter(
            snapshots.build_snapshot(log_df, shift).collect()
        )


def test_collecting_large_table_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(small, "SMALL_TABLE_ROWS", 3)
    assert small.collect_distinct_values(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="at most 3"):
        small.collect_distinct_values(spark.range(4), "id")


def dealt(cards_df, **options):
    return {
        row.card_id: row
        for row in folds.assign_stratified_folds(
            cards_df, "stratum", **options
        ).collect()
    }


@pytest.fixture
def cards(strained_spark):
    return strained_spark.range(503).selectExpr(
        "lpad(id, 3, '0') AS card_id", "id < 3 AS stratum"
    )


def test_folds_are_balanced_within_each_stratum(cards):
    sizes = Counter((row.stratum, row.fold) for row in dealt(cards).values())
    assert [sizes[False, fold] for fold in range(5)] == [100] * 5
    assert sorted(sizes[True, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


def test_folds_depend_on_seed_not_partitioning(cards):
    baseline = dealt(cards)
    assert dealt(cards.repartition(7).sortWithinPartitions(desc("card_id"))) == baseline
    reseeded = dealt(cards, seed=43)
    assert (
        60 < sum(baseline[card_id] == reseeded[card_id] for card_id in baseline) < 140
    )
    ordered_folds = [baseline[card_id].fold for card_id in sorted(baseline)]
    assert len(set(zip(ordered_folds, ordered_folds[1:]))) == 25


@pytest.mark.parametrize(("lookback", "horizon"), [(None, 2), (1, 1), (4, 3)])
def test_new_merchant_purchases_with_custom_windows(
    spark, awkward_data, lookback, horizon
):
    log_df = Tables(spark, awkward_data).log.select(
        "card_id", "merchant_id", "month_lag"
    )
    rows, shifts = log_df.collect(), [-9, -3, -2]
    expected = Counter()
    for shift in shifts:
        start = -100 if lookback is None else shift - lookback
        known_pairs = {row[:2] for row in rows if start < row.month_lag <= shift}
        horizon_rows = [row for row in rows if shift < row.month_lag <= shift + horizon]
        expected.update(
            (shift, *row) for row in horizon_rows if row[:2] not in known_pairs
        )
    actual = snapshots.find_new_merchant_purchases(
        log_df, shifts, lookback, horizon
    ).collect()
    assert Counter(map(tuple, actual)) == expected


def test_build_snapshot_rejects_positive_shift(spark, empty_data):
    with pytest.raises(ValueError, match="0 or negative"):
        snapshots.build_snapshot(Tables(spark, empty_data).log, 1)

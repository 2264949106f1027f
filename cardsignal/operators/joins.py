"""Many-to-one lookup joins that tolerate skewed join keys.

Spark's automatic skew join optimization applies only when both sides come directly from a shuffle,
which is not the case when one side is an aggregate. These joins do not rely on it.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    spark_partition_id,
    struct,
    when,
)

BROADCAST_ROWS = 100_000

# Broadcast at most HOT_KEYS keys, each of which must have at least HOT_KEY_ROWS rows.
HOT_KEYS = 10_000
HOT_KEY_ROWS = 1_000

# Sorting this many rows with a few hundred features takes about 100 MB.
WIDE_TASK_ROWS = 40_000


def get_card_keys(rows: DataFrame) -> list[str]:
    """Return the card key columns: ``card_id``, plus ``shift`` for multi-snapshot tables.

    The ID comes first because a sort must fetch and compare whole rows when its first key ties.
    """
    return [name for name in ("card_id", "shift") if name in rows.columns]


def join_on_card(cards: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames that have at most one row per card and therefore cannot be skewed."""
    return reduce(
        lambda left, right: left.join(right, get_card_keys(right), "left"), dfs, cards
    )


def estimate_wide_partitions(rows: float) -> int:
    """Estimate the partition count needed to sort this many wide rows without spilling."""
    return math.ceil(rows / WIDE_TASK_ROWS)


def repartition_for_join(
    wide: DataFrame, keys: Sequence[str], rows: float
) -> DataFrame:
    """Repartition a wide DataFrame, if needed, so that a sort-merge join does not spill.

    ``rows`` is the estimated row count. Spark coalesces shuffle partitions that are too small, but
    does not add partitions when all of them are too large.
    """
    num_partitions = estimate_wide_partitions(rows)
    if num_partitions <= int(
        wide.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return wide
    return wide.repartition(num_partitions, *keys)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``BROADCAST_ROWS``."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Left-join a ``lookup`` of any size with one row per key, handling hot keys separately.

    The lookup's ``weight`` column holds the row count for each key. The hottest keys use a
    broadcast join of bounded size, and the rest use a shuffle join. Rows already matched by the
    broadcast are shuffled on a salt hashed from their content and input partition ID instead of
    their key. This keeps even exact duplicates spread out and is deterministic across task retries.
    """
    first_key, *other_keys = keys
    # Spark would infer this filter for only one of the two joins and then compute the lookup twice.
    lookup = lookup.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    values = struct(*[name for name in lookup.columns if name not in keys])
    top_keys = (
        lookup.filter(col(weight) >= HOT_KEY_ROWS).orderBy(desc(weight)).limit(HOT_KEYS)
    )
    hot_lookup = top_keys.select(*keys, values.alias("_hot"))
    cold_lookup = lookup.select(
        col(first_key).alias("_route"), *other_keys, values.alias("_cold")
    )

    salt = F.hash(spark_partition_id(), *rows.columns).cast(
        rows.schema[first_key].dataType
    )
    return (
        rows.join(broadcast(hot_lookup), list(keys), "left")
        .withColumn("_route", when(isnull("_hot"), col(first_key)).otherwise(salt))
        .join(cold_lookup, ["_route", *other_keys], "left")
        .select(*rows.columns, coalesce("_hot", "_cold").alias("_values"))
        .select(*rows.columns, "_values.*")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    at_most: int | None = None,
) -> DataFrame:
    """Left-join a typically small ``lookup``, broadcasting it when possible to avoid a shuffle.

    The lookup is counted unless ``at_most`` gives an upper bound on its row count. Falls back to
    ``join_hot_keys`` if the lookup is too large to broadcast.
    """
    if (lookup.count() if at_most is None else at_most) <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), "left")
    return join_hot_keys(rows, lookup, keys, weight)

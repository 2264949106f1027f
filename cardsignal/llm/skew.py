"""Join, partitioning and salting helpers for skewed data."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup of any size and width with one row per key.

    AQE splits a skewed partition across tasks and replicates the matching lookup rows, but only if
    both sides come directly from a shuffle. A lookup that was just aggregated by the join key would
    skip that shuffle, so its key is wrapped in a no-op expression that hides its partitioning.
    """
    return df.join(
        lookup_df.withColumn(join_key, greatest(join_key, join_key)), join_key, how
    )


def get_num_tasks(df: DataFrame, num_parts: int) -> int:
    """Return ``num_parts`` clamped between 1 and the session's shuffle partition count."""
    return max(
        1, min(num_parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )


def group_round_robin(df: DataFrame, number: Column, num_groups: int) -> GroupedData:
    """Group by ``number``, an index below ``num_groups``, and assign groups to tasks round-robin.

    Intended for small but compute-heavy groups. Hash partitioning would put some of them in the
    same partition, and AQE would then coalesce the small partitions.
    """
    num_tasks = get_num_tasks(df, num_groups)
    assigned_df = df.withColumns(
        {"_group": number, "_task": (number % num_tasks).cast("int")}
    )
    return assigned_df.repartitionById(num_tasks, "_task").groupBy("_task", "_group")


def count_parts(row_count: Column | str, part_size: int) -> Column:
    """Return the number of parts of ``part_size`` rows needed to hold ``row_count`` rows."""
    return ceil(try_divide(row_count, lit(part_size))).cast("int")


def hash_salt(num_salts: Column | int, *columns: Column | str) -> Column:
    """Return a salt from 0 to ``num_salts - 1``, derived from a hash of the columns."""
    return pmod(xxhash64(*columns), lit(num_salts)).cast("int")


def explode_salts(num_salts: Column | int) -> Column:
    """Replicate the row for each salt from 0 to ``num_salts - 1``. Requires ``num_salts >= 1``."""
    return explode(sequence(lit(0), lit(num_salts) - 1))

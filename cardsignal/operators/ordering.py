"""Ranks and running totals over groups that are too large for one task.

A regular window sorts an entire group on one executor. These operators first range-partition the
rows into balanced ranges of the sort order. Each range is processed independently, and the
cross-range step uses only one summary row per range and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cardsignal.operators.joins import broadcast_if_small
from cardsignal.operators.wide import project
from cardsignal.session import cut_lineage

RANGE_ID = "_range"


def with_range_id(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by group and sort order, and add the partition ID as ``RANGE_ID``.

    Every query resamples the range boundaries, so use the result only once or materialize it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        RANGE_ID, spark_partition_id()
    )


def partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply ``with_range_id`` and repartition so Spark knows each range has its own partition.

    Otherwise, a window over the ranges would hash-partition them and put several in one task.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_range_id(df, group_cols, order_by).repartitionById(
        num_partitions, RANGE_ID
    )


def sum_preceding_ranges(value_col: str, group_cols: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding ranges. Expects one row per group and range."""
    return F.sum(value_col).over(
        Window.partitionBy(*group_cols).orderBy(RANGE_ID)
    ) - col(value_col)


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the group's row count as ``total``."""
    sorted_df = with_range_id(df, group_cols, order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    indexed_df = cut_lineage(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )

    range_key = struct(*group_cols, RANGE_ID).alias("_stretch")
    range_stats = indexed_df.groupBy(*group_cols, RANGE_ID).agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    offsets = range_stats.select(
        range_key,
        (sum_preceding_ranges("size", group_cols) - col("first")).alias("_offset"),
        F.sum("size").over(Window.partitionBy(*group_cols)).alias("total"),
    )
    return (
        indexed_df.select("*", range_key)
        .join(broadcast_if_small(offsets), "_stretch")
        .selectExpr(*df.columns, "_serial + _offset AS position", "total")
    )


def with_even_groups(df: DataFrame, num_groups: int | str) -> DataFrame:
    """Split the output of ``with_position`` into contiguous groups of near-equal size.

    Adds a 0-based ``group_no`` and ``group_size``, with larger groups first. ``num_groups`` can be
    an integer or a SQL expression.
    """
    base_size = f"(total div ({num_groups}))"
    remainder = f"(total % ({num_groups}))"
    in_large_group = f"position < {remainder} * ({base_size} + 1)"
    group_no = f"IF({in_large_group}, position div ({base_size} + 1), (position - {remainder}) div {base_size})"
    columns = {
        "group_no": f"int({group_no})",
        "group_size": f"{base_size} + int({in_large_group})",
    }
    return project(df, ["*"], columns).drop("position", "total")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each map task before the shuffle, so the reducer for a skewed group
    receives at most ``n`` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)

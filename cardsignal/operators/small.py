"""Helpers for small tables that do not grow with the data: runs, folds, coefficients and scores."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_TABLE_ROWS = 100_000


def collect_small(rows: DataFrame, order_by: Sequence[str]) -> list[Row]:
    """Collect a small DataFrame in sorted order. Raises rather than truncating if too large."""
    collected = rows.orderBy(*order_by).limit(SMALL_TABLE_ROWS + 1).collect()
    _check_size(len(collected), rows.columns)
    return collected


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted, distinct, non-null values of a low-cardinality column."""
    values = rows.select(column).dropna().distinct()
    return [row[column] for row in collect_small(values, [column])]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, validating that it is small enough to broadcast.

    Uses Arrow to avoid starting Python workers on the executors.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    _check_size(len(records), spark_schema.names)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def _check_size(count: int, columns: Sequence[str]) -> None:
    if count > SMALL_TABLE_ROWS:
        raise ValueError(f"Expected at most {SMALL_TABLE_ROWS} rows of {columns}.")

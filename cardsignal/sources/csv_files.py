"""Readers and writers for CSV files with a header, configured for lossless round trips."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cardsignal.schemas import to_ddl
from cardsignal.sources.files import Files

CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark reads both an empty field and a quoted empty string as null unless nullValue is set. This
# sentinel never appears in a file; it only keeps nulls and empty strings distinct.
UNUSED_NULL_TOKEN = "\ufdd0null"


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves whitespace and omits fractional seconds when zero."""
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(timestamp_casts).write.format("csv")
    return writer.options(
        **CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_empty_partitions(
    df: DataFrame, export_dir: str, partition_col: str, values: Iterable[int]
) -> None:
    """Write a header-only file for each partition value missing from an export of ``df``."""
    fs = Files(df.sparkSession, export_dir)
    for path in (f"{export_dir}/{partition_col}={value}" for value in values):
        if not fs.exists(path):
            csv_writer(df.drop(partition_col).filter("false")).save(path)


def read_exported_csv(
    spark: SparkSession, export_dir: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by ``csv_writer``."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS,
        lineSep="\n",
        multiLine=True,
        nullValue=UNUSED_NULL_TOKEN,
        mode="FAILFAST",
    )
    return reader.csv(export_dir)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    stream_reader: DataStreamReader | None = None,
) -> DataFrame:
    """Read the declared columns from CSV files with one record per line, as a batch or a stream.

    Columns are matched by header name, so order does not matter and extra columns are ignored. A
    value that does not match its type fails the job; use ``deliveries`` for malformed files.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing_columns = [name for name in columns if name not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {missing_columns}.")
    schema = to_ddl({name: columns.get(name, "string") for name in header})
    reader = (stream_reader or spark.read).schema(schema)
    return reader.csv(path, **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST").select(
        *columns
    )

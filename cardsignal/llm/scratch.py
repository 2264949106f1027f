"""Temporary storage that lets an operator call's intermediate tables survive executor loss."""

from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardsignal.session import get_shared_folder


class Scratch:
    """A temporary directory under ``spark.checkpoint.dir``, deleted when the ``with`` block exits.

    Unlike checkpoints, its tables support column pruning and give the planner accurate size
    statistics. Call ``cut_lineage`` inside the block on any result that is used after it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_shared_folder(spark)}/scratch-{uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

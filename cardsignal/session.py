"""SparkSession setup, the shared checkpoint directory, and helpers for concurrent jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One feature matrix needs over 200 generated classes. The codegen cache holds 100 by default,
    # so Spark would recompile them and repeat JIT warm-up for every shift.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every sort and aggregate allocates at least one memory page, up to 64 MB by default, and the
    # feature plans run a dozen of them in one task.
    "spark.buffer.pageSize": "2m",
}

MAX_CONCURRENT_JOBS = 8

ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
UNLIMITED_BYTES = str(2**31 - 1)
_SETTING_LOCK = Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to that of the submit environment."""
    builder = SparkSession.builder.appName("cardsignal")
    if master:
        builder = builder.master(master)
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which survives executor loss.

    Local mode falls back to a temporary directory. On a cluster the setting is required, because
    a temporary directory would not be shared across executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardsignal-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints, unless a checkpoint directory is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, freezing their partitioning and order."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's Arrow batches by row count only.

    With a byte limit, Spark recomputes the size of every column after each row. For narrow rows
    this costs more than the conversion itself. If contexts overlap, the first restores the limit.
    """
    with _SETTING_LOCK:
        previous_limit = spark.conf.get(ARROW_BYTES_SETTING, None)
        spark.conf.set(ARROW_BYTES_SETTING, UNLIMITED_BYTES)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if spark.conf.get(ARROW_BYTES_SETTING, None) == UNLIMITED_BYTES:
                if previous_limit is None:
                    spark.conf.unset(ARROW_BYTES_SETTING)
                else:
                    spark.conf.set(ARROW_BYTES_SETTING, previous_limit)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item, submitting Spark jobs concurrently; results keep input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

"""Deterministic, size-bounded sampling for model fitting.

Sampling takes two steps. ``downsample`` filters each partition locally, so that no single task has
to gather the top rows of every partition. ``collect_sample`` then enforces the size limit.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from cardsignal.operators.small import collect_small, create_small_df

HASH_RANGE = 1 << 53


def downsample(
    df: DataFrame, key: str, sample_size: int, strata: str | None = None
) -> DataFrame:
    """Sample about ``sample_size`` rows, or all rows if there are fewer.

    Adds ``lot``, a hash of the key scaled to [0, 1). If ``strata`` names a low-cardinality string
    column, the sample size is split equally across its values.
    """
    scaled_hash = pmod(xxhash64(lit("lot"), key), lit(HASH_RANGE)) / HASH_RANGE
    hashed_df = df.withColumn("lot", scaled_hash)
    if strata is None:
        return hashed_df.filter(col("lot") < sample_size / max(df.count(), 1))
    stratum_sizes = collect_small(df.groupBy(strata).count(), [strata])
    rates = [
        (stratum, sample_size / len(stratum_sizes) / size)
        for stratum, size in stratum_sizes
    ]
    rates_df = create_small_df(df.sparkSession, rates, f"{strata} string, rate double")
    return hashed_df.join(broadcast(rates_df), strata).filter("lot < rate").drop("rate")


def collect_sample(sampled_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the lowest ``lot``, in a partition-independent order."""
    tiebreak_columns = [name for name in sampled_df.columns if name != "lot"]
    return (
        sampled_df.orderBy("lot", *tiebreak_columns)
        .limit(max_rows)
        .toArrow()
        .combine_chunks()
    )

"""Vectorized operations on feature array columns, using Arrow UDFs.

Spark interprets higher-order array functions element by element, which is several times slower
than an Arrow UDF for hundreds of features.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cardsignal.functions.numbers import MISSING_SENTINEL
from cardsignal.models.tree_walks import matrix_to_list_array, as_matrix

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMPY_DTYPES = {"float": np.float32, "double": np.float64}


def to_finite_array(values: Column, element_type: str) -> Column:
    """Replace non-finite elements as ``fill_non_finite`` does, and cast to ``element_type``."""

    @arrow_udf(f"array<{element_type}>")
    def fill_batch(batch: pa.Array) -> pa.Array:
        features = as_matrix(batch)
        filled = np.where(np.isfinite(features), features, MISSING_SENTINEL)
        filled[features == -np.inf] = -MISSING_SENTINEL
        return matrix_to_list_array(
            filled.astype(NUMPY_DTYPES[element_type], copy=False)
        )

    return fill_batch(values)

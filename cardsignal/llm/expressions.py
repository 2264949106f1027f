"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, split, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside a lambda."""
    return transform(array(value), body)[0]


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first case whose condition is true, or null if none matches."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def split_chars(text: Column) -> Column:
    """Split text into an array of strings, one per code point."""
    return split(text, "")

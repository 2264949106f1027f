"""Arithmetic that never yields NaN or infinity."""

from collections.abc import Iterable

from cardsignal.functions.conditional import only_if

# Added to denominators, so that 0 / 0 is 0 and any other division by zero is large but finite.
RATIO_EPSILON = 1e-10

# Fill value for missing features in models that accept only finite numbers.
MISSING_SENTINEL = 1e10

# Floating-point error in the skewness of a symmetric sample whose range equals its magnitude.
# The error grows as the range gets narrower.
SKEW_TOLERANCE = 1e-13


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return a ratio that stays finite for a zero denominator and is null if either operand is."""
    return f"(({numerator}) / (({denominator}) + {RATIO_EPSILON}D))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return only_if(f"abs({value}) < double('Infinity')", value)


def fill_non_finite(value: str, fill: float = MISSING_SENTINEL) -> str:
    """Cast to double, mapping null, NaN and +infinity to ``fill`` and -infinity to ``-fill``."""
    as_double = f"double({value})"
    replacement = f"IF({as_double} = double('-Infinity'), {-fill}D, {fill}D)"
    return f"coalesce({finite_or_null(as_double)}, {replacement})"


def double_array(values: Iterable[str]) -> str:
    """Combine several columns into one array of doubles."""
    return f"CAST(array({', '.join(f'double({value})' for value in values)}) AS array<double>)"


def row_sum(values: Iterable[str]) -> str:
    """Sum across columns, skipping nulls."""
    return "(" + " + ".join(f"coalesce({value}, 0L)" for value in values) + ")"


def row_product(values: Iterable[str]) -> str:
    """Multiply across columns, skipping nulls."""
    return "(" + " * ".join(f"coalesce({value}, 1L)" for value in values) + ")"


def row_count_nonzero(values: Iterable[str]) -> str:
    """Count the columns that are neither 0 nor null."""
    return (
        "("
        + (" + ".join(f"IF({value} != 0, 1L, 0L)" for value in values) or "0L")
        + ")"
    )


def sample_std(count: str, min_val: str, max_val: str, std: str) -> str:
    """Return the sample standard deviation: null if count < 2, exactly 0 for constant values."""
    return only_if(f"{count} >= 2", f"IF({min_val} = {max_val}, 0D, {std})")


def sample_skew(count: str, min_val: str, max_val: str, population_skew: str) -> str:
    """Return bias-adjusted skewness: null if count < 3, 0 for constant or symmetric values."""
    adjusted = f"({population_skew}) * sqrt({count} * ({count} - 1D)) / ({count} - 2)"
    tolerance = f"{SKEW_TOLERANCE}D * greatest(abs({min_val}), abs({max_val}))"
    is_zero = f"{min_val} = {max_val} OR abs({population_skew}) * ({max_val} - {min_val}) < {tolerance}"
    return only_if(f"{count} >= 3", f"IF({is_zero}, 0D, {adjusted})")

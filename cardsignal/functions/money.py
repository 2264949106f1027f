"""Amounts are stored as integer cents, so sums are exact and do not depend on row order."""

# The source encodes an amount of money m as (m - AMOUNT_OFFSET) * AMOUNT_SCALE.
AMOUNT_SCALE = 0.00150265118
AMOUNT_OFFSET = 497.06


def decode_cents(encoded: str) -> str:
    """Decode a purchase amount to integer cents, rounding half to even."""
    return f"CAST({_rounded_cents(encoded)} AS BIGINT)"


def try_decode_cents(encoded: str) -> str:
    """Like ``decode_cents``, but return null if the amount would overflow ``cents_to_decimal``."""
    return f"IF(abs({_rounded_cents(encoded)}) < 1e18D, {decode_cents(encoded)}, NULL)"


def strict_sum(cents: str) -> str:
    """Build an overflow-safe sum aggregate that returns null if any input is null."""
    return f"IF(bool_or({cents} IS NULL), NULL, sum(CAST({cents} AS DECIMAL(38, 0))))"


def cents_to_double(cents: str) -> str:
    """Convert integer or fractional cents to a double in currency units."""
    return f"(({cents}) / 100D)"


def cents_to_decimal(cents: str) -> str:
    """Convert integer cents to an exact decimal in currency units."""
    return f"CAST(({cents}) * 0.01BD AS DECIMAL(18, 2))"


def try_cents_to_decimal(cents: str) -> str:
    """Like ``cents_to_decimal``, but return null on overflow."""
    return cents_to_decimal(f"try_cast({cents} AS DECIMAL(18, 0))")


def _rounded_cents(encoded: str) -> str:
    return f"rint(({encoded} / {AMOUNT_SCALE}D + {AMOUNT_OFFSET}D) * 100D)"

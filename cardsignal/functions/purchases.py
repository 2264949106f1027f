"""Purchase log constants and helpers: segments, lags, flags and missing-value placeholders."""

HISTORY = "his"
NEW = "new"
SEGMENTS = (HISTORY, NEW)

# Expected month range of each segment, relative to a card's reference month.
HISTORY_LAGS = range(-13, 1)
NEW_LAGS = range(1, 3)

# Placeholders for missing values. Once filled in, they are treated like any other value.
UNKNOWN_MERCHANT = "UNKNOWN_MERCHANT"
UNKNOWN_CATEGORY = "__UNKNOWN__CATEGORY"

IS_AUTHORIZED = "authorized_flag = 'Y'"
IS_DECLINED = "authorized_flag = 'N'"

# Counts under 1, and the code 999, mean no instalments or an unknown number of them.
IS_INSTALLMENT = "coalesce(installments >= 1 AND installments != 999, false)"


def in_segment(segment: str) -> str:
    """Build a predicate that matches rows in the given segment."""
    return f"segment = '{segment}'"


def lag_suffix(lag: int) -> str:
    """Format a lag as a column name suffix: -3 is ``m3``, 0 is ``0`` and 2 is ``p2``."""
    if lag == 0:
        return "0"
    return f"m{-lag}" if lag < 0 else f"p{lag}"


def format_code(code: str) -> str:
    """Format an integer-valued double code as a plain string such as ``3.0``."""
    return f"coalesce(concat(try_cast({code} AS BIGINT), '.0'), string({code}))"

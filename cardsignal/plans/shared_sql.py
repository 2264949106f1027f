"""Shared DuckDB SQL fragments. Input tables must be registered as views of the same name."""

PURCHASES = """(
    SELECT 'his' AS segment, * FROM historical_transactions
    UNION ALL BY NAME
    SELECT 'new' AS segment, * FROM new_merchant_transactions
)"""

AMOUNT = """(
    round_even((purchase_amount / 0.00150265118e0 + 497.06e0) * 100, 0)::BIGINT * 0.01
)::DECIMAL(18, 2)"""

LOG = f"""(
    SELECT * REPLACE (coalesce(merchant_id, 'UNKNOWN_MERCHANT') AS merchant_id), {AMOUNT} AS amount
    FROM {PURCHASES}
)"""

FILLED_CATEGORIES = """
    coalesce(category_2::DECIMAL(38, 1)::VARCHAR, '__UNKNOWN__CATEGORY') AS category_2,
    coalesce(category_3, '__UNKNOWN__CATEGORY') AS category_3
"""

CARDS = r"""(
    SELECT * EXCLUDE (parsed), coalesce(parsed, DATE '2017-03-09') AS activation_date,
           parsed IS NULL AS activation_filled, (target < -33)::INT AS outlier
    FROM (
        SELECT *, CASE
            WHEN first_active_month LIKE '0000%' THEN NULL
            WHEN regexp_full_match(first_active_month, '\d{4}-\d\d')
                THEN try_cast(first_active_month || '-01' AS DATE)
            WHEN regexp_full_match(first_active_month, '\d{4}-\d\d-\d\d')
                THEN try_cast(first_active_month AS DATE)
            END AS parsed
        FROM (SELECT *, true AS is_train FROM train_cards
              UNION ALL BY NAME
              SELECT *, false AS is_train FROM test_cards)
    )
)"""

PREDICTIONS = """(
    SELECT * REPLACE (CASE WHEN isfinite(prediction) THEN prediction END AS prediction)
    FROM (SELECT *, true AS is_train FROM oof_predictions
          UNION ALL BY NAME
          SELECT *, false AS is_train FROM test_predictions)
)"""


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio, adding an epsilon to the denominator to avoid division by zero."""
    return f"({numerator})::DOUBLE / (({denominator})::DOUBLE + 1e-10)"


def days(start: str, end: str) -> str:
    """Return SQL for the number of 24-hour periods between two timestamps, rounded down."""
    elapsed_us = f"(epoch_us({end}) - epoch_us({start}))"
    us_per_day = 86_400_000_000
    return (
        f"({elapsed_us} // {us_per_day} - ({elapsed_us} % {us_per_day} < 0)::INT)::INT"
    )


def std(value: str) -> str:
    """Return SQL for the sample standard deviation, exactly 0 for a constant sample of size >= 2."""
    return f"""CASE WHEN count({value}) < 2 THEN NULL WHEN min({value}) = max({value}) THEN 0
        ELSE stddev_samp({value}) END"""


def skew(value: str, mean_col: str) -> str:
    """Return SQL for the bias-adjusted sample skewness, using a precomputed mean column."""
    n = f"count({value})"
    return f"""CASE WHEN {n} < 3 THEN NULL WHEN min({value}) = max({value}) THEN 0
        ELSE {n} * sum(pow({value} - {mean_col}, 3)) / ({n} - 1) / ({n} - 2)
            / pow(stddev_samp({value}), 3) END"""


def snapshot(shift: int) -> str:
    """Return SQL for the transactions as of ``shift``, with lags relative to that month."""
    if shift == 0:
        return LOG
    return f"""(
        SELECT * REPLACE (month_lag - ({shift}) AS month_lag)
        FROM {LOG} WHERE segment = 'his' AND month_lag <= {shift}
        UNION ALL
        SELECT * REPLACE ('new' AS segment, month_lag - ({shift}) AS month_lag)
        FROM {LOG} later
        WHERE authorized_flag = 'Y' AND month_lag IN ({shift + 1}, {shift + 2}) AND NOT EXISTS (
            SELECT 1 FROM {LOG} earlier
            WHERE earlier.card_id = later.card_id AND earlier.merchant_id = later.merchant_id
              AND earlier.month_lag IN ({shift - 1}, {shift}))
    )"""

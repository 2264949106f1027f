"""DuckDB SQL reference queries for the replay jobs."""

from cardsignal.plans.shared_sql import FILLED_CATEGORIES, LOG, ratio, snapshot

_CANDIDATES = f"""(
    SELECT unnest([month_lag - 1, month_lag - 2]) AS shift, *
    FROM {LOG} WHERE month_lag BETWEEN -11 AND 2
)"""
_EARLIER_VISITS = f"""
    SELECT 1 FROM {LOG} earlier
    WHERE earlier.card_id = later.card_id AND earlier.merchant_id = later.merchant_id
"""

SHIFTED_NEW_PURCHASES = f"""
    SELECT * EXCLUDE (segment, amount) REPLACE ({FILLED_CATEGORIES})
    FROM {_CANDIDATES} later
    WHERE shift BETWEEN -12 AND 0
      AND NOT EXISTS ({_EARLIER_VISITS} AND earlier.month_lag IN (shift - 1, shift))
"""

SNAPSHOT_TWO_MONTHS_EARLIER = f"SELECT * EXCLUDE (amount) FROM {snapshot(-2)}"

FIRST_TIME_MERCHANT_PURCHASES = f"""
    SELECT shift, card_id, merchant_id, count(*) AS purchases,
           sum(amount)::DECIMAL(18, 2) AS spend, min(purchase_date) AS first_purchase
    FROM {_CANDIDATES} later
    WHERE shift BETWEEN -4 AND 0 AND authorized_flag = 'Y'
      AND NOT EXISTS ({_EARLIER_VISITS} AND earlier.month_lag <= shift)
    GROUP BY ALL
"""

_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT {shift} AS shift, * FROM {snapshot(shift)}" for shift in range(-4, 1)
)

SHIFTED_SPEND_CONTRAST = f"""
    SELECT *, {ratio("new_count", "his_count")} AS count_ratio,
           {ratio("new_amount_sum", "his_amount_sum")} AS spend_ratio,
           new_amount_sum / new_count - his_amount_sum / his_count AS mean_amount_diff
    FROM (
        SELECT shift, card_id,
               nullif(count(*) FILTER (segment = 'his'), 0) AS his_count,
               nullif(count(*) FILTER (segment = 'new'), 0) AS new_count,
               sum(amount) FILTER (segment = 'his')::DOUBLE AS his_amount_sum,
               sum(amount) FILTER (segment = 'new')::DOUBLE AS new_amount_sum
        FROM ({_SNAPSHOTS}) GROUP BY ALL)
"""

"""DuckDB reference queries that compute the streaming jobs' final results over the full tables."""

from cardsignal.plans.ingest_sql import PARSED_LINES
from cardsignal.plans.shared_sql import AMOUNT, LOG, ratio

_HISTORY = f"(SELECT * FROM {LOG} WHERE segment = 'his')"

DELIVERY_TALLY = f"""
    SELECT file_name, count(*) FILTER (accepted IS NULL) AS skipped_lines,
           count(*) FILTER (accepted) AS accepted_lines,
           count(*) FILTER (NOT accepted) AS rejected_lines,
           coalesce(sum({AMOUNT}), 0)::DECIMAL(18, 2) AS spend,
           min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
    FROM transaction_lines LEFT JOIN ({PARSED_LINES}) USING (line_id, file_name)
    GROUP BY file_name
"""

MONTHLY_HISTORY_SPEND = f"""
    SELECT card_id, month_lag, count(*) AS purchases, sum(amount)::DECIMAL(18, 2) AS spend,
           count(*) FILTER (authorized_flag = 'N') AS declines,
           {ratio("declines", "purchases")} AS decline_rate
    FROM {_HISTORY} GROUP BY card_id, month_lag
"""

PURCHASES_AT_UNKNOWN_MERCHANTS = f"""
    SELECT card_id, merchant_id, month_lag, purchase_date, amount
    FROM {_HISTORY}
    ANTI JOIN (SELECT * FROM {_HISTORY} WHERE month_lag <= -2) USING (card_id, merchant_id)
    WHERE month_lag IN (-1, 0) AND authorized_flag = 'Y'
"""

CALENDAR_DAY_GAPS = f"""
    SELECT card_id, count(*) AS active_days, min(day) AS first_day, max(day) AS last_day,
           avg(gap) AS gap_mean, min(gap) AS gap_min, max(gap) AS gap_max,
           stddev_samp(gap) AS gap_std
    FROM (
        SELECT *, (day - lag(day) OVER (PARTITION BY card_id ORDER BY day))::INT AS gap
        FROM (SELECT DISTINCT card_id, purchase_date::DATE AS day
              FROM {_HISTORY} WHERE month_lag >= -8))
    GROUP BY card_id
"""

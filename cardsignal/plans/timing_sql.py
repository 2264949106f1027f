"""DuckDB reference queries for the timing jobs."""

from cardsignal.plans.shared_sql import CARDS, PURCHASES, days, skew, std

_PREVIOUS_PURCHASE_DATE = (
    "lag(purchase_date) OVER (PARTITION BY card_id, segment ORDER BY purchase_date)"
)
_FIRST_HISTORY_DATE = (
    f"(SELECT min(purchase_date) FROM {PURCHASES} WHERE segment = 'his')"
)


def _gap_statistics(gap_expr: str) -> str:
    return f"""
        SELECT card_id, segment, count(gap) AS gaps, avg(gap) AS gap_mean, min(gap) AS gap_min,
               max(gap) AS gap_max, {std("gap")} AS gap_std, {skew("gap", "mean")} AS gap_skew
        FROM (
            SELECT *, avg(gap) OVER (PARTITION BY card_id, segment) AS mean
            FROM (SELECT card_id, segment, {gap_expr} AS gap
                  FROM {PURCHASES} WHERE segment = 'new' OR month_lag >= -8))
        GROUP BY card_id, segment
    """


_ELAPSED_HOURS = (
    f"(epoch_us(purchase_date) - epoch_us({_PREVIOUS_PURCHASE_DATE})) // 3600000000"
)

DAY_GAPS = _gap_statistics(days(_PREVIOUS_PURCHASE_DATE, "purchase_date"))
HOUR_GAPS = _gap_statistics(f"({_ELAPSED_HOURS} % 24)::INT")
TOTAL_HOUR_GAPS = _gap_statistics(f"({_ELAPSED_HOURS})::INT")
ACTIVE_DAY_GAPS = _gap_statistics(
    f"nullif({days(_FIRST_HISTORY_DATE, 'purchase_date')} - {days(_FIRST_HISTORY_DATE, _PREVIOUS_PURCHASE_DATE)}, 0)"
)

ACTIVITY_BOUNDS = f"""
    SELECT *, (date_trunc('month', his_last) + to_months(1 - his_max_lag))::DATE AS cutoff_date
    FROM (
        SELECT card_id,
               min(purchase_date) FILTER (segment = 'his') AS his_first,
               max(purchase_date) FILTER (segment = 'his') AS his_last,
               min(purchase_date) FILTER (segment = 'new') AS new_first,
               max(purchase_date) FILTER (segment = 'new') AS new_last,
               max(month_lag) FILTER (segment = 'his') AS his_max_lag
        FROM {PURCHASES} GROUP BY ALL)
"""

DATE_SPANS = f"""
    SELECT card_id,
           {days("his_first", "new_last")} AS his_new_range,
           {days("his_last", "new_first")} AS his_new_gap,
           {days("his_first", "cutoff_date")} AS his_cutoff_range,
           {days("his_last", "cutoff_date")} AS his_cutoff_gap,
           {days("cutoff_date", "new_last")} AS new_cutoff_range,
           {days("cutoff_date", "new_first")} AS new_cutoff_gap
    FROM ({ACTIVITY_BOUNDS}) WHERE his_first IS NOT NULL
"""

GLOBAL_ANCHORS = f"""
    SELECT (SELECT min(activation_date) FROM {CARDS}) AS earliest_activation,
           {_FIRST_HISTORY_DATE} AS earliest_history_purchase,
           min(month_lag) AS min_lag, max(month_lag) AS max_lag
    FROM {PURCHASES}
"""

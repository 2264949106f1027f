"""DuckDB SQL reference queries for the spending profile jobs."""

from collections.abc import Iterable, Iterator
from itertools import product

from cardsignal.plans.shared_sql import LOG, ratio, skew, std
from cardsignal.plans.timing_sql import DAY_GAPS

_SEGMENTS = ("his", "new")
_HISTORY_MONTHS = {**{f"m{-lag}": lag for lag in range(-13, 0)}, "0": 0}
_MONTHS = {**_HISTORY_MONTHS, "p1": 1, "p2": 2}
_CATEGORY_VALUES = {
    "c1_y": "category_1 = 'Y'",
    "c1_n": "category_1 = 'N'",
    **{f"c2_{code}": f"category_2 = {code}" for code in range(1, 6)},
    "c2_unknown": "category_2 IS NULL",
    **{f"c3_{code.lower()}": f"category_3 = '{code}'" for code in "ABC"},
    "c3_unknown": "category_3 IS NULL",
}
_HISTORY_ROW_COUNT = "nullif(count(*) FILTER (segment = 'his'), 0)"


def _per_card_query(columns: Iterable[str]) -> str:
    return f"SELECT card_id, {', '.join(columns)} FROM {LOG} GROUP BY card_id"


def _rows(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _sum_spend(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)::DOUBLE"


def _monthly_columns() -> Iterator[str]:
    for name, lag in _MONTHS.items():
        yield f"{_rows(f'month_lag = {lag}')} AS month_count_{name}"
        yield f"{_sum_spend(f'month_lag = {lag}')} AS month_sum_{name}"
        yield f"coalesce(avg(amount) FILTER (month_lag = {lag}), 0) AS month_mean_{name}"


def _trailing_columns() -> Iterator[str]:
    for width, offset in product((3, 6, 9), (0, 1, 2)):
        name, lags = f"w{width}_o{offset}", [-offset - i for i in range(width)]
        total = _sum_spend(f"month_lag IN {tuple(lags)}")
        months = " + ".join(
            f"({_sum_spend(f'month_lag = {lag}')} != 0)::BIGINT" for lag in lags
        )
        latest_spend = _sum_spend(f"month_lag = {-offset}")
        yield f"{total} AS trail_sum_{name}"
        yield f"{months} AS trail_months_{name}"
        yield f"{ratio(total, months)} AS trail_avg_{name}"
        yield f"{ratio(latest_spend, ratio(total, months))} AS trail_ratio_{name}"


def _decline_columns() -> Iterator[str]:
    total = _rows("authorized_flag = 'N'")
    monthly_counts = {
        name: (
            _rows(f"authorized_flag = 'N' AND month_lag = {lag}"),
            _rows(f"month_lag = {lag}"),
        )
        for name, lag in _HISTORY_MONTHS.items()
    }
    period_counts = {**monthly_counts, "total": (total, _HISTORY_ROW_COUNT)}
    for name, (declines, _) in period_counts.items():
        yield f"CASE WHEN {total} > 0 THEN {declines} END AS declines_{name}"
    for name, (declines, row_count) in period_counts.items():
        yield f"CASE WHEN {total} > 0 THEN {ratio(declines, row_count)} END AS decline_rate_{name}"


def _share_columns(metric: str) -> Iterator[str]:
    agg_fn = _rows if metric == "row" else _sum_spend
    for segment, (name, category_filter) in product(
        _SEGMENTS, _CATEGORY_VALUES.items()
    ):
        segment_filter = f"segment = '{segment}'"
        share = ratio(
            agg_fn(f"{segment_filter} AND {category_filter}"), agg_fn(segment_filter)
        )
        yield f"{share} AS {segment}_{metric}_share_{name}"


def _recurring_amounts_join(months: int) -> str:
    columns = ", ".join(
        f"coalesce(amounts[{rank}], 0)::DOUBLE AS rec_amount_{rank}_last{months}, "
        f"coalesce(counts[{rank}], 0) AS rec_count_{rank}_last{months}"
        for rank in (1, 2, 3)
    )
    return f"""
        LEFT JOIN (
            SELECT card_id, {columns}
            FROM (
                SELECT card_id, list(amount ORDER BY n DESC, amount) AS amounts,
                       list(n ORDER BY n DESC) AS counts
                FROM (SELECT card_id, amount, count(*) AS n FROM {LOG}
                      WHERE segment = 'his' AND month_lag > -{months} GROUP BY ALL)
                GROUP BY card_id)
        ) USING (card_id)
    """


AMOUNTS_PER_SEGMENT = f"""
    SELECT card_id, segment, count(*) AS purchases, sum(amount)::DOUBLE AS amount_sum,
           avg(amount) AS amount_mean, min(amount)::DOUBLE AS amount_min,
           max(amount)::DOUBLE AS amount_max, {std("amount")} AS amount_std,
           {skew("amount", "mean")} AS amount_skew
    FROM (SELECT *, avg(amount) OVER (PARTITION BY card_id, segment) AS mean FROM {LOG})
    GROUP BY card_id, segment
"""

_AMOUNT_STATISTICS = {
    "count": "purchases",
    **{
        f"amount_{name}": f"amount_{name}"
        for name in ("sum", "mean", "min", "max", "std", "skew")
    },
}
_AMOUNT_COLUMNS = ", ".join(
    f"max({column}) FILTER (segment = '{segment}') AS {segment}_{name}"
    for segment, (name, column) in product(_SEGMENTS, _AMOUNT_STATISTICS.items())
)

AMOUNT_PROFILE = (
    f"SELECT card_id, {_AMOUNT_COLUMNS} FROM ({AMOUNTS_PER_SEGMENT}) GROUP BY card_id"
)
MONTHLY_PROFILE = _per_card_query(_monthly_columns())
TRAILING_SPEND = _per_card_query(_trailing_columns())
DECLINE_PROFILE = _per_card_query(_decline_columns())
CATEGORY_COUNT_SHARE = _per_card_query(_share_columns("row"))
CATEGORY_AMOUNT_SHARE = _per_card_query(_share_columns("spend"))

CATEGORY_DIVERSITY = _per_card_query(
    f"count(DISTINCT [category_{n}]) FILTER (segment = '{segment}') AS {segment}_distinct_c{n}"
    for segment, n in product(_SEGMENTS, (1, 2, 3))
)

RECURRING_AMOUNTS = f"""
    SELECT * FROM (SELECT DISTINCT card_id FROM {LOG})
    {"".join(map(_recurring_amounts_join, (1, 2, 3, 5, 8)))}
"""

_HAS_INSTALLMENTS = "installments >= 1 AND installments != 999"

INSTALLMENT_PROFILE = _per_card_query(
    [
        f"{_rows(_HAS_INSTALLMENTS)} AS installment_count",
        f"{_sum_spend(_HAS_INSTALLMENTS)} AS installment_spend",
        f"{_sum_spend(f'NOT ({_HAS_INSTALLMENTS})')} AS other_spend",
        f"{ratio('installment_spend', 'other_spend')} AS installment_spend_ratio",
        f"{ratio('installment_spend', 'installment_count')} AS installment_mean",
        f"{ratio('installment_count', _HISTORY_ROW_COUNT)} AS installment_frequency",
    ]
)

MERCHANT_DIVERSITY = _per_card_query(
    [
        "count(DISTINCT merchant_id) AS distinct_merchants",
        "count(DISTINCT merchant_category_id) AS distinct_merchant_categories",
        "count(DISTINCT subsector_id) AS distinct_subsectors",
    ]
)


def _most_frequent_query(column: str, alias: str) -> str:
    return f"""(
        SELECT card_id, {column} AS {alias} FROM {LOG} GROUP BY card_id, {column}
        QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, {column}) = 1
    )"""


FAVOURITE_MERCHANTS = f"""
    SELECT *, count(*) OVER (PARTITION BY favourite_merchant) AS favourite_merchant_cards
    FROM {_most_frequent_query("merchant_id", "favourite_merchant")}
    JOIN {_most_frequent_query("merchant_category_id", "favourite_merchant_category")} USING (card_id)
    JOIN {_most_frequent_query("subsector_id", "favourite_subsector")} USING (card_id)
"""

SEGMENT_CONTRAST = f"""
    SELECT card_id, {ratio("new_count", "his_count")} AS count_ratio,
           {ratio("new_amount_sum", "his_amount_sum")} AS spend_ratio,
           new_amount_mean - his_amount_mean AS mean_amount_diff,
           {ratio("new_gap", "his_gap")} AS day_gap_ratio
    FROM ({AMOUNT_PROFILE})
    LEFT JOIN (
        SELECT card_id, max(gap_mean) FILTER (segment = 'his') AS his_gap,
               max(gap_mean) FILTER (segment = 'new') AS new_gap
        FROM ({DAY_GAPS}) GROUP BY card_id
    ) USING (card_id)
"""

"""DuckDB reference queries for the feature matrix jobs, composed from the per-family queries."""

from itertools import product

from cardsignal.plans import cards_sql, profiles_sql, timing_sql
from cardsignal.plans.shared_sql import (
    AMOUNT,
    CARDS,
    FILLED_CATEGORIES,
    PURCHASES,
    snapshot,
)

# Maps each feature family to its query and feature count.
_FEATURE_FAMILIES = {
    "amount_profile": (profiles_sql.AMOUNT_PROFILE, 14),
    "monthly_profile": (profiles_sql.MONTHLY_PROFILE, 48),
    "trailing_spend": (profiles_sql.TRAILING_SPEND, 36),
    "recurring_amounts": (profiles_sql.RECURRING_AMOUNTS, 30),
    "decline_profile": (profiles_sql.DECLINE_PROFILE, 30),
    "category_count_share": (profiles_sql.CATEGORY_COUNT_SHARE, 24),
    "category_amount_share": (profiles_sql.CATEGORY_AMOUNT_SHARE, 24),
    "category_diversity": (profiles_sql.CATEGORY_DIVERSITY, 6),
    "installment_profile": (profiles_sql.INSTALLMENT_PROFILE, 6),
    "merchant_diversity": (profiles_sql.MERCHANT_DIVERSITY, 3),
}
_FAVOURITE_COLUMNS = (
    "favourite_merchant_category, favourite_subsector, favourite_merchant_cards"
)

# The earliest month lag that each feature in a family depends on.
_EARLIEST_LAGS = {
    "monthly_profile": [lag for lag in range(-13, 3) for _ in range(3)],
    "trailing_spend": [
        1 - window - offset
        for window, offset, _ in product((3, 6, 9), (0, 1, 2), range(4))
    ],
    "decline_profile": [*range(-13, 1), 0] * 2,
}

_GAP_QUERIES = {
    "day": timing_sql.DAY_GAPS,
    "hour": timing_sql.HOUR_GAPS,
    "active": timing_sql.ACTIVE_DAY_GAPS,
}
_GAP_JOINS = "".join(
    rf"""
    LEFT JOIN (SELECT card_id, COLUMNS('^(gap_.*)') AS "{segment}_{gap_type}_\1"
               FROM ({_GAP_QUERIES[gap_type]}) WHERE segment = '{segment}') USING (card_id)"""
    for gap_type, segment in product(_GAP_QUERIES, ("his", "new"))
)

DATE_FEATURES = f"""
    SELECT * FROM (SELECT card_id, cutoff_date FROM ({timing_sql.ACTIVITY_BOUNDS}))
    {_GAP_JOINS}
    JOIN ({timing_sql.DATE_SPANS}) USING (card_id)
"""


def _join_feature_array(name: str, query: str) -> str:
    array_expr = "list_value(*COLUMNS(* EXCLUDE (card_id)))::DOUBLE[]"
    return f"LEFT JOIN (SELECT card_id, {array_expr} AS {name} FROM ({query})) USING (card_id)"


_FAMILY_JOINS = f"""
    {" ".join(_join_feature_array(name, query) for name, (query, _) in _FEATURE_FAMILIES.items())}
    LEFT JOIN ({profiles_sql.FAVOURITE_MERCHANTS}) USING (card_id)
"""


def _feature_array_columns(shift: int) -> str:
    array_exprs = []
    for name, (_, length) in _FEATURE_FAMILIES.items():
        is_observed = (
            f"{_EARLIEST_LAGS[name]}[i] >= {-13 - shift}"
            if name in _EARLIEST_LAGS
            else "true"
        )
        element_expr = f"CASE WHEN {is_observed} THEN {name}[i] END"
        array_exprs.append(
            f"[{element_expr} FOR i IN generate_series(1, {length})] AS {name}"
        )
    return ", ".join(array_exprs)


def _feature_matrix_query(shift: int) -> str:
    matrix_query = f"""
        SELECT card_id, is_train, target, feature_1, feature_2, feature_3,
               tenure.* EXCLUDE (card_id, is_train), rates.* EXCLUDE (card_id, is_train),
               interactions.* EXCLUDE (card_id, is_train), triple_cards,
               contrast.* EXCLUDE (card_id),
               [date_features[i] FOR i IN generate_series(1, 36)] AS date_features,
               {_feature_array_columns(shift)}, {_FAVOURITE_COLUMNS}
        FROM (SELECT card_id, is_train, target FROM {CARDS})
        JOIN ({cards_sql.ATTRIBUTE_COUNT_ENCODING}) USING (card_id, is_train)
        JOIN ({cards_sql.CARD_TENURE}) tenure USING (card_id, is_train)
        JOIN ({cards_sql.OUTLIER_RATE_ENCODING}) rates USING (card_id, is_train)
        JOIN ({cards_sql.ATTRIBUTE_INTERACTIONS}) interactions USING (card_id, is_train)
        LEFT JOIN ({profiles_sql.SEGMENT_CONTRAST}) contrast USING (card_id)
        {_join_feature_array("date_features", f"SELECT * EXCLUDE (cutoff_date) FROM ({DATE_FEATURES})")}
        {_FAMILY_JOINS}
    """
    purchases_query = f"SELECT * EXCLUDE (amount) FROM {snapshot(shift)}"
    return f"WITH shifted AS MATERIALIZED ({purchases_query}) {matrix_query.replace(PURCHASES, 'shifted')}"


TRANSACTION_FEATURES = f"""
    SELECT card_id, {_feature_array_columns(0)}, {_FAVOURITE_COLUMNS}
    FROM (SELECT DISTINCT card_id FROM {PURCHASES}) {_FAMILY_JOINS}
"""

FEATURE_MATRIX = _feature_matrix_query(0)

SHIFTED_FEATURE_MATRICES = " UNION ALL ".join(
    f"SELECT {shift} AS shift, * FROM ({_feature_matrix_query(shift)})"
    for shift in range(-4, 1)
)

_ARRAY_NAMES = ("date_features", *_FEATURE_FAMILIES)

FILLED_FEATURE_MATRIX = f"""
    SELECT card_id, is_train, target,
           coalesce(COLUMNS(* EXCLUDE (
               card_id, is_train, target, {", ".join(_ARRAY_NAMES)}, {_FAVOURITE_COLUMNS}))::DOUBLE, 1e10),
           {", ".join(f"[coalesce(x, 1e10) FOR x IN {name}] AS {name}" for name in _ARRAY_NAMES)},
           coalesce(COLUMNS('^favourite_')::DOUBLE, 1e10)
    FROM ({FEATURE_MATRIX})
"""

_SHARE_COLUMNS = ", ".join(
    f"list({segment}_{metric} / ({segment}_all_{metric} + 1e-10) ORDER BY value) AS {segment}_{name}"
    for metric, name in (("rows", "row_share"), ("spend", "spend_share"))
    for segment in ("his", "new")
)
_SHARE_AGGREGATES = ", ".join(
    f"""count(*) FILTER (segment = '{segment}' AND {predicate}) AS {segment}_{prefix}rows,
        coalesce(sum(amount) FILTER (segment = '{segment}' AND {predicate}), 0)::DOUBLE
            AS {segment}_{prefix}spend"""
    for prefix, predicate in (("", "list_contains(labels, value)"), ("all_", "true"))
    for segment in ("his", "new")
)

DISCOVERED_DOMAIN_FEATURES = f"""
WITH filled AS (
    SELECT card_id, is_later, segment, month_lag, authorized_flag = 'N' AS is_declined,
           {AMOUNT} AS amount, category_1, {FILLED_CATEGORIES}
    FROM (SELECT false AS is_later, * FROM {PURCHASES}
          UNION ALL SELECT true, * FROM {PURCHASES.replace("FROM ", "FROM later_")})),
log AS (
    SELECT *, ['category_1=' || category_1, 'category_2=' || category_2,
               'category_3=' || category_3] AS labels
    FROM filled),
listed_lags AS (SELECT DISTINCT month_lag AS lag FROM log WHERE NOT is_later),
listed_values AS (SELECT DISTINCT unnest(labels) AS value FROM log WHERE NOT is_later),
months AS (
    SELECT card_id, is_later, list(lag ORDER BY lag) AS lags,
           list(purchases ORDER BY lag) AS month_count, list(spend ORDER BY lag) AS month_sum,
           list(spend / greatest(purchases, 1) ORDER BY lag) AS month_mean,
           list(declined ORDER BY lag) FILTER (lag <= 0) AS declines,
           list(declined / (purchases + 1e-10) ORDER BY lag) FILTER (lag <= 0) AS decline_rate
    FROM (SELECT card_id, is_later, lag, count(*) FILTER (month_lag = lag) AS purchases,
                 coalesce(sum(amount) FILTER (month_lag = lag), 0)::DOUBLE AS spend,
                 CASE WHEN bool_or(is_declined)
                     THEN count(*) FILTER (month_lag = lag AND is_declined) END AS declined
          FROM log, listed_lags GROUP BY card_id, is_later, lag)
    GROUP BY card_id, is_later),
shares AS (
    SELECT card_id, is_later, list(value ORDER BY value) AS category_values, {_SHARE_COLUMNS}
    FROM (SELECT card_id, is_later, value, {_SHARE_AGGREGATES}
          FROM log, listed_values GROUP BY card_id, is_later, value)
    GROUP BY card_id, is_later)
SELECT card_id, is_later, lags, category_values,
       * EXCLUDE (card_id, is_later, lags, category_values)
FROM months JOIN shares USING (card_id, is_later)
"""

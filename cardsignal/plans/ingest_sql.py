"""DuckDB reference queries for the ingestion jobs."""

from cardsignal.plans.shared_sql import AMOUNT, CARDS, FILLED_CATEGORIES, LOG
from cardsignal.schemas import TRANSACTION_SCHEMA

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_NULLABLE_COLUMNS = ("merchant_id", "category_2", "category_3")


def _cast_field(field: str, data_type: str) -> str:
    if data_type == "string":
        return field
    if data_type == "timestamp_ntz":
        value = f"try_strptime({field}, '%Y-%m-%d %H:%M:%S')"
        is_valid = (
            f"strftime({value}, '%Y-%m-%d %H:%M:%S') = {field} AND year({value}) > 0"
        )
    elif data_type == "double":
        value = f"try_cast({field} AS DOUBLE)"
        number_pattern = r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
        is_valid = (
            f"regexp_full_match({field}, '{number_pattern}') AND isfinite({value})"
        )
    else:
        value = f"try_cast({field} AS {data_type})"
        is_valid = f"regexp_full_match({field}, '-?[0-9]+')"
    return f"CASE WHEN {is_valid} THEN {value} END"


_RAW_FIELDS = {
    name: f"fields[{index}]" for index, name in enumerate(TRANSACTION_SCHEMA, start=1)
}
_TYPED_COLUMNS = ", ".join(
    f"{_cast_field(_RAW_FIELDS[name], data_type)} AS {name}"
    for name, data_type in TRANSACTION_SCHEMA.items()
)
_ALL_FIELDS_VALID = " AND ".join(
    (
        f"({name} IS NOT NULL OR {field} IS NULL)"
        if name in _NULLABLE_COLUMNS
        else f"{name} IS NOT NULL"
    )
    for name, field in _RAW_FIELDS.items()
)
_UNQUOTED_FIELD = (
    """CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END"""
)

PARSED_LINES = f"""
    SELECT line_id, file_name, accepted,
           {", ".join(f"CASE WHEN accepted THEN {name} END AS {name}" for name in TRANSACTION_SCHEMA)}
    FROM (
        SELECT *, regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{13}}')
                  AND {_ALL_FIELDS_VALID} AS accepted
        FROM (
            SELECT *, {_TYPED_COLUMNS}
            FROM (
                SELECT *, [nullif({_UNQUOTED_FIELD}, '')
                           FOR field IN regexp_extract_all(raw_line || ',', '({_FIELD_PATTERN}),', 1)]
                          AS fields
                FROM transaction_lines
                WHERE raw_line NOT IN ('', '{",".join(TRANSACTION_SCHEMA)}'))))
"""

TYPED_CARDS = f"""
    SELECT card_id, is_train, activation_date, activation_filled,
           feature_1, feature_2, feature_3, target, outlier
    FROM {CARDS}
"""

DECODED_TRANSACTIONS = f"""
    SELECT segment, {", ".join(TRANSACTION_SCHEMA).replace("purchase_amount", "amount")}
    FROM (SELECT * REPLACE ({FILLED_CATEGORIES}) FROM {LOG})
"""

MONTHLY_SPEND_WITH_DELIVERIES = f"""
    SELECT card_id, month_lag, count(*) AS purchases, sum({AMOUNT})::DECIMAL(18, 2) AS spend,
           count(delivered_at) AS late_purchases, max(delivered_at) AS last_delivered_at
    FROM (
        SELECT card_id, month_lag, purchase_amount, NULL AS delivered_at FROM {LOG}
        UNION ALL
        SELECT card_id, month_lag, purchase_amount, delivered_at
        FROM ({PARSED_LINES}) JOIN transaction_lines USING (line_id) WHERE accepted)
    GROUP BY ALL
"""

"""Explicit schemas for all input tables. Readers never use schema inference."""

from collections.abc import Mapping

# Column order matches the transaction files.
TRANSACTION_SCHEMA = {
    "authorized_flag": "string",
    "card_id": "string",
    "city_id": "bigint",
    "category_1": "string",
    "installments": "int",
    "category_3": "string",
    "merchant_category_id": "bigint",
    "merchant_id": "string",
    "month_lag": "int",
    "purchase_amount": "double",
    "purchase_date": "timestamp_ntz",
    "category_2": "double",
    "state_id": "bigint",
    "subsector_id": "bigint",
}
OPTIONAL_TRANSACTION_COLUMNS = ("merchant_id", "category_2", "category_3")
CATEGORY_COLUMNS = ("category_1", "category_2", "category_3")

# Composite key, because a train card and a test card may share an id.
CARD_KEY = ["card_id", "is_train"]

ATTRIBUTES = ("feature_1", "feature_2", "feature_3")
CARD_SCHEMA = {
    "card_id": "string",
    "first_active_month": "string",
    **dict.fromkeys(ATTRIBUTES, "int"),
}

PURCHASE_TABLES = ("historical_transactions", "new_merchant_transactions")
CARD_TABLES = ("train_cards", "test_cards")
RUN_TABLES = (
    "model_runs",
    "oof_predictions",
    "test_predictions",
    "validation_curves",
    "fold_importances",
)

# Alternative file names used to locate a table.
TABLE_ALIASES = {
    "train_cards": "train",
    "test_cards": "test",
    "submission_template": "sample_submission",
}

TABLE_SCHEMAS = {
    "historical_transactions": TRANSACTION_SCHEMA,
    "new_merchant_transactions": TRANSACTION_SCHEMA,
    "transaction_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "train_cards": {**CARD_SCHEMA, "target": "double"},
    "test_cards": CARD_SCHEMA,
    "submission_template": {"card_id": "string", "target": "double"},
    "model_runs": {
        "run_id": "bigint",
        "task": "string",
        "model": "string",
        "dataset": "string",
        "shift": "int",
        "saved_at": "timestamp_ntz",
        "in_stack": "boolean",
    },
    "oof_predictions": {
        "run_id": "bigint",
        "card_id": "string",
        "fold": "int",
        "prediction": "double",
    },
    "test_predictions": {
        "run_id": "bigint",
        "card_id": "string",
        "prediction": "double",
    },
    "validation_curves": {
        "run_id": "bigint",
        "fold": "int",
        "boost_round": "int",
        "train_score": "double",
        "valid_score": "double",
    },
    "fold_importances": {
        "run_id": "bigint",
        "fold": "int",
        "feature": "string",
        "importance": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

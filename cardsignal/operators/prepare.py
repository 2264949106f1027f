"""Row-level input preprocessing that works on both batch and streaming DataFrames."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsignal.functions.labels import outlier_label
from cardsignal.functions.money import decode_cents
from cardsignal.functions.numbers import finite_or_null
from cardsignal.functions.purchases import (
    HISTORY,
    NEW,
    UNKNOWN_CATEGORY,
    UNKNOWN_MERCHANT,
    format_code,
)
from cardsignal.functions.times import parse_month_or_day
from cardsignal.schemas import ATTRIBUTES

# Fallback for cards whose activation date is missing or cannot be parsed.
DEFAULT_ACTIVATION = date(2017, 3, 9)


def with_segment(purchases: DataFrame, segment: str) -> DataFrame:
    """Add a literal ``segment`` column to the purchases."""
    return purchases.selectExpr(f"'{segment}' AS segment", "*")


def union_segments(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union the historical and new-merchant purchases, tagged by ``segment``."""
    return with_segment(history_df, HISTORY).unionByName(with_segment(new_df, NEW))


def decode_transactions(purchases: DataFrame) -> DataFrame:
    """Decode the purchase amount to ``cents`` and fill null merchant IDs with a placeholder."""
    return purchases.withColumns(
        {
            "merchant_id": expr(f"coalesce(merchant_id, '{UNKNOWN_MERCHANT}')"),
            "cents": expr(decode_cents("purchase_amount")),
        }
    )


def fill_unknown_categories(purchases: DataFrame) -> DataFrame:
    """Convert the two nullable category columns to strings, filling nulls with a placeholder."""
    return purchases.withColumns(
        {
            "category_2": expr(
                f"coalesce({format_code('category_2')}, '{UNKNOWN_CATEGORY}')"
            ),
            "category_3": expr(f"coalesce(category_3, '{UNKNOWN_CATEGORY}')"),
        }
    )


def normalize_cards(
    cards: DataFrame, is_train: bool, default_activation: date = DEFAULT_ACTIVATION
) -> DataFrame:
    """Parse or impute activation dates for train or test cards. Labels are null for test cards."""
    activation = parse_month_or_day("first_active_month")
    target = "target" if is_train else "double(NULL)"
    return cards.selectExpr(
        "card_id",
        f"{is_train} AS is_train",
        f"coalesce({activation}, DATE '{default_activation}') AS activation_date",
        f"{activation} IS NULL AS activation_filled",
        *ATTRIBUTES,
        f"{target} AS target",
        f"{outlier_label(target)} AS outlier",
    )


def union_cards(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Normalize and union the train and test cards, tagged by ``is_train``."""
    return normalize_cards(train_df, is_train=True).unionByName(
        normalize_cards(test_df, is_train=False)
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on ``is_train`` into train and test DataFrames with the same schema."""
    return df.filter("is_train"), df.filter("NOT is_train")


def clean_predictions(predictions: DataFrame, is_train: bool) -> DataFrame:
    """Normalize stored train or test predictions. Non-finite values and test folds become null."""
    return predictions.selectExpr(
        "run_id",
        f"{is_train} AS is_train",
        "card_id",
        "fold" if is_train else "int(NULL) AS fold",
        f"{finite_or_null('prediction')} AS prediction",
    )

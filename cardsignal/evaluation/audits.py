"""Data quality checks for the assumptions that feature engineering and stacking rely on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cardsignal.functions.conditional import count_where, sum_where
from cardsignal.functions.purchases import (
    HISTORY,
    HISTORY_LAGS,
    IS_AUTHORIZED,
    NEW,
    NEW_LAGS,
    SEGMENTS,
    in_segment,
)
from cardsignal.functions.times import month_index
from cardsignal.operators.small import create_small_df
from cardsignal.operators.wide import aggregate, project, union_all
from cardsignal.schemas import CARD_KEY, TRANSACTION_SCHEMA

SEGMENT_ROW_COUNTS = {segment: count_where(in_segment(segment)) for segment in SEGMENTS}
RULE_COUNTS = (
    "row_count",
    "lag_out_of_range",
    "not_authorized",
    "missing_merchant",
    "in_other_segment",
    "extra_copies",
    "off_reference_month",
)


def count_segment_violations(raw_log: DataFrame) -> DataFrame:
    """Count the rows that violate each segmentation rule, per segment, including empty segments.

    The rules need three different grouping keys. Each is aggregated separately and the counts are
    summed, which avoids joining purchases to their card or merchant.
    """
    segments = create_small_df(
        raw_log.sparkSession, [[name] for name in SEGMENTS], "segment string"
    )
    violations = union_all(
        [
            segments,
            _count_row_violations(raw_log),
            _count_cross_segment_merchants(raw_log),
            _count_reference_month_mismatches(raw_log),
        ]
    )
    aggs = {name: f"coalesce(sum({name}), 0)" for name in RULE_COUNTS}
    return aggregate(violations, ["segment"], aggs)


def card_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count cards by the combination of tables they appear in.

    Returns one row per combination of ``in_<table>`` flags, with the number of ``cards`` and their
    row counts in ``<table>_rows``.
    """
    card_sources = union_all(
        df.selectExpr("card_id", f"'{name}' AS source") for name, df in tables.items()
    )
    counts = {f"{name}_rows": count_where(f"source = '{name}'") for name in tables}
    flags = {f"in_{name}": f"{name}_rows > 0" for name in tables}
    flagged = project(aggregate(card_sources, ["card_id"], counts), list(counts), flags)
    aggs = {"cards": "count(*)", **{name: f"sum({name})" for name in counts}}
    return aggregate(flagged, list(flags), aggs)


def prediction_coverage(
    runs: DataFrame, predictions: DataFrame, cards: DataFrame
) -> DataFrame:
    """Report, per run and split, whether every card has exactly one non-null prediction."""
    card_aggs = {"copies": "count(*)", "usable": "count(prediction) > 0"}
    prediction_counts = aggregate(predictions, ["run_id", *CARD_KEY], card_aggs)
    known_cards = cards.selectExpr(*CARD_KEY, "true AS known")
    coverage_aggs = {
        "usable_cards": count_where("known AND usable"),
        "unusable_cards": count_where("known AND NOT usable"),
        "unknown_cards": count_where("known IS NULL"),
        "extra_rows": "sum(copies - 1)",
    }
    joined = prediction_counts.join(known_cards, CARD_KEY, "left")
    actual = aggregate(joined, ["run_id", "is_train"], coverage_aggs)
    expected = aggregate(cards, ["is_train"], {"expected": "count(*)"})
    return (
        runs.selectExpr("run_id", "explode(array(true, false)) AS is_train")
        .join(actual, ["run_id", "is_train"], "left")
        .join(expected, "is_train", "left")
        .fillna(0)
        .selectExpr(
            "run_id",
            "IF(is_train, 'train', 'test') AS side",
            "usable_cards",
            "unusable_cards",
            "expected - usable_cards - unusable_cards AS missing_cards",
            "unknown_cards",
            "extra_rows",
            "usable_cards = expected AND unknown_cards = 0 AND extra_rows = 0 AS ready",
        )
    )


def _count_row_violations(raw_log: DataFrame) -> DataFrame:
    """Count row-level rule violations and duplicate rows per segment."""
    history_lag_check, new_lag_check = (
        f"month_lag BETWEEN {lags[0]} AND {lags[-1]}"
        for lags in (HISTORY_LAGS, NEW_LAGS)
    )
    lag_in_range = f"IF({in_segment(HISTORY)}, {history_lag_check}, {new_lag_check})"
    aggs = {
        "row_count": "sum(copies)",
        "lag_out_of_range": sum_where(f"NOT {lag_in_range}", "copies"),
        "not_authorized": sum_where(f"NOT {IS_AUTHORIZED}", "copies"),
        "missing_merchant": sum_where("merchant_id IS NULL", "copies"),
        "extra_copies": "sum(copies - 1)",
    }
    distinct_rows = aggregate(
        raw_log, ["segment", *TRANSACTION_SCHEMA], {"copies": "count(*)"}
    )
    return aggregate(distinct_rows, ["segment"], aggs)


def _count_cross_segment_merchants(raw_log: DataFrame) -> DataFrame:
    """Count rows whose card-merchant pair appears in both segments, ignoring null merchants."""
    with_merchant = raw_log.filter("merchant_id IS NOT NULL")
    pairs = aggregate(with_merchant, ["card_id", "merchant_id"], SEGMENT_ROW_COUNTS)
    return _unpivot_segments(
        pairs.filter(f"{HISTORY} > 0 AND {NEW} > 0"), "in_other_segment"
    )


def _count_reference_month_mismatches(raw_log: DataFrame) -> DataFrame:
    """Count rows whose reference month (purchase month minus lag) differs from the card's mode."""
    ref_month = {"month": f"{month_index('purchase_date')} - month_lag"}
    month_counts = aggregate(
        project(raw_log, ["card_id", "segment"], ref_month),
        ["card_id", "month"],
        SEGMENT_ROW_COUNTS,
    )
    modal_month = f"max(struct({HISTORY} + {NEW}, month, {HISTORY}, {NEW}))"
    mismatches = {
        segment: f"sum({segment}) - {modal_month}.{segment}" for segment in SEGMENTS
    }
    return _unpivot_segments(
        aggregate(month_counts, ["card_id"], mismatches), "off_reference_month"
    )


def _unpivot_segments(counts: DataFrame, value_column: str) -> DataFrame:
    return counts.unpivot([], list(SEGMENTS), "segment", value_column)

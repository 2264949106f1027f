"""Edge cases of the expression helpers, with ANSI mode on and off."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from cardsignal.functions import labels, money, numbers, purchases, times
from cardsignal.operators.small import create_small_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, data_type, values):
        df = create_small_df(session, [[value] for value in values], f"x {data_type}")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_amount_rounding_matches_numpy(evaluate):
    encoded = (np.arange(0, 20, 0.005) - money.AMOUNT_OFFSET) * money.AMOUNT_SCALE
    decoded = evaluate(
        money.cents_to_double(money.decode_cents("x")), "double", encoded
    )
    assert (
        decoded
        == np.round(encoded / money.AMOUNT_SCALE + money.AMOUNT_OFFSET, 2).tolist()
    )


def test_cents_to_decimal_is_exact_beyond_double_precision(evaluate):
    amounts = evaluate(money.cents_to_decimal("x"), "bigint", [10**17 + 1])
    assert amounts == [Decimal("1000000000000000.01")]


def test_safe_ratio_handles_zero_denominator(evaluate):
    assert evaluate(numbers.safe_ratio("x", "0"), "int", [0, 2, None]) == [
        0,
        2e10,
        None,
    ]


def test_fill_non_finite_preserves_large_finite_values(evaluate):
    values = [None, np.nan, np.inf, -np.inf, 3e10, -1.0]
    filled = evaluate(numbers.fill_non_finite("x"), "double", values)
    assert filled == [1e10, 1e10, 1e10, -1e10, 3e10, -1]


def test_row_reductions_skip_nulls(evaluate):
    columns = ["x", "3", "2147483647"]
    assert evaluate(numbers.row_sum(columns), "int", [None, 1]) == [
        2**31 + 2,
        2**31 + 3,
    ]
    assert evaluate(numbers.row_product(columns), "int", [None, 0]) == [
        3 * (2**31 - 1),
        0,
    ]
    assert evaluate(numbers.row_count_nonzero(columns), "int", [None, 0, -1]) == [
        2,
        2,
        3,
    ]


def test_elapsed_days_are_floored(evaluate):
    day = times.MICROS_PER_DAY
    start = "TIMESTAMP_NTZ '2018-01-01 12:00:00'"
    offsets = [-day - 1, -day, -1, 0, day - 1, day]
    end = f"{start} + x * INTERVAL 1 MICROSECOND"
    days_expr = times.elapsed_days(
        times.to_microseconds(start), times.to_microseconds(end)
    )
    assert evaluate(days_expr, "bigint", offsets) == [
        offset // day for offset in offsets
    ]


def test_activation_dates_are_parsed_strictly(evaluate):
    date_strings = [
        "2016-02",
        "2016-02-29",
        "2017-02-29",
        "2016",
        "2016-2",
        "2016-02\n",
        "0000-01",
        None,
    ]
    expected = [date(2016, 2, 1), date(2016, 2, 29)] + [None] * 6
    assert evaluate(times.parse_month_or_day("x"), "string", date_strings) == expected


def test_labels_at_boundary_values(evaluate):
    targets = [-36.0, -33.0, -18.0, -0.5, 0.5, 18.0, 18.1, None]
    assert evaluate(labels.outlier_label("x"), "double", targets) == [1] + [0] * 6 + [
        None
    ]
    assert evaluate(labels.bin_label("x"), "double", targets) == [
        None,
        0,
        0,
        1,
        2,
        3,
        None,
        None,
    ]


def test_format_code_avoids_scientific_notation(evaluate):
    formatted = evaluate(purchases.format_code("x"), "double", [3.0, 2e7, None])
    assert formatted == ["3.0", "20000000.0", None]

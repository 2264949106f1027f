"""Feature tests on six purchases, small enough to verify by hand. Card C has no purchases."""

from datetime import date

import pytest

from cardsignal.features import matrix
from cardsignal.features.store import FeatureStore
from cardsignal.plans import replay
from tests.comparison import collect_by_key
from tests.made_up import make_card, make_purchase, write_tables


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        historical_transactions=[
            make_purchase("A", "2017-12-10 10:00", -2, 10, merchant_id="shop1"),
            make_purchase(
                "A", "2018-01-05 23:00", -1, 10, merchant_id="shop1", installments=1
            ),
            make_purchase(
                "A",
                "2018-01-06 01:00",
                -1,
                40,
                merchant_id="shop2",
                authorized_flag="N",
            ),
            make_purchase(
                "A", "2018-02-20 12:00", 0, 20, merchant_id="shop3", installments=3
            ),
            make_purchase(
                "B", "2017-11-30 08:00", -3, 5, merchant_id=None, installments=999
            ),
        ],
        new_merchant_transactions=[
            make_purchase("A", "2018-03-15 09:00", 1, 30, merchant_id="shop4")
        ],
        train_cards=[
            make_card("A", -33.2),
            make_card("B", 1.0, feature_1=2, first_active_month="2018-03"),
        ],
        test_cards=[make_card("C", feature_1=6, first_active_month=None)],
    )


@pytest.fixture(scope="module")
def store(spark, data):
    return FeatureStore(spark, data)


@pytest.fixture(scope="module")
def features(store):
    rows_by_card = collect_by_key(matrix.unpack_features(store.matrix()), "card_id")
    return lambda card_id, prefix: [
        rows_by_card[card_id][name]
        for name in matrix.FEATURE_NAMES
        if name.startswith(prefix)
    ]


def test_matrix_has_281_distinct_features():
    assert len(set(matrix.FEATURE_NAMES)) == 281
    assert not {"card_id", "is_train", "target", "cutoff_date"} & set(
        matrix.FEATURE_NAMES
    )


def test_amount_features(features):
    assert features("A", "his_amount_") == pytest.approx(
        [80, 20, 10, 40, 200**0.5, 2**0.5]
    )
    assert features("A", "new_amount_") == [30, 30, 30, 30, None, None]
    assert features("B", "new_count") == [None]


def test_monthly_and_trailing_window_features(features):
    assert features("A", "month_sum_") == [0] * 11 + [10, 50, 20, 30, 0]
    assert features("A", "month_mean_")[-4] == 25
    window_stats = [
        features("A", f"trail_{stat}_w3_o0")[0]
        for stat in ("sum", "months", "avg", "ratio")
    ]
    assert window_stats == pytest.approx([80, 3, 80 / 3, 0.75])


def test_decline_features_are_null_for_card_without_declines(features):
    assert features("A", "decline_rate_")[-3:] == pytest.approx([0.5, 0, 0.25])
    assert set(features("B", "decline")) == {None}


def test_installment_features(features):
    assert features("A", "installment_") == pytest.approx([2, 30, 0.375, 15, 0.5])
    assert features("B", "installment_") == [0] * 5


def test_recurring_amount_features(features):
    assert features("A", "rec_")[12:18] == [10, 2, 20, 1, 40, 1]
    assert features("B", "rec_") == [None] * 18 + [5, 1, 0, 0, 0, 0] * 2


def test_purchase_gap_features(features):
    assert features("A", "his_day_gap_")[:3] == pytest.approx([71 / 3, 0, 45])
    assert features("A", "his_hour_gap_")[:3] == pytest.approx([26 / 3, 2, 13])
    assert features("A", "his_active_gap_")[:3] == [36, 26, 46]
    assert features("B", "his_day_gap_") == [None] * 5


def test_cutoff_date_and_span_features(store, features):
    assert {row.cutoff_date for row in store.date_features().collect()} == {
        date(2018, 3, 1)
    }
    assert features("A", ("his_new_", "his_cutoff_", "new_cutoff_")) == [
        94,
        22,
        80,
        8,
        14,
        14,
    ]


def test_card_features(features):
    assert features("B", "recency")[0] == 0
    assert features("B", "per_recency_") == [None] * 3
    assert features("A", "outlier_rate_") == [1, 0.5, 0.5]
    assert features("C", "outlier_rate_") == [None, 0.5, 0.5]
    assert features("C", "activation_days") == [
        (date(2017, 3, 9) - date(2017, 1, 1)).days
    ]


def test_card_without_purchases_is_retained_with_null_purchase_features(features):
    assert set(features("C", "")[matrix.FEATURE_NAMES.index("count_ratio") :]) == {None}


def test_shift_sets_unobserved_months_to_null(store):
    shifted_row = collect_by_key(matrix.unpack_features(store.matrix(-4)), "card_id")[
        "A"
    ]
    assert (
        shifted_row.month_count_m10,
        shifted_row.month_count_m9,
        shifted_row.month_count_p2,
    ) == (None, 0, 1)
    assert (shifted_row.trail_sum_w9_o2, shifted_row.trail_sum_w9_o1) == (None, 0)


def test_replay_keeps_declines_and_snapshot_drops_them(spark, data):
    replayed_rows = replay.replay_shifted_new_purchases(
        spark, data, shifts=[-1, -2]
    ).collect()
    assert sorted((row.shift, row.merchant_id) for row in replayed_rows) == [
        (-2, "shop2"),
        (-2, "shop3"),
        (-1, "shop3"),
        (-1, "shop4"),
    ]
    new_segment_rows = (
        replay.shifted_snapshot(spark, data).filter("segment = 'new'").collect()
    )
    assert [(row.merchant_id, row.month_lag) for row in new_segment_rows] == [
        ("shop3", 2)
    ]

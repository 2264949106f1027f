"""Regular cards' features are computed in one shuffle, and all other cards' are equally exact."""

from pathlib import Path

import pytest

from cardsignal.features import card_totals, dates, matrix, partials
from cardsignal.features.domain import DEFAULT_DOMAIN
from cardsignal.features.partials import Partials
from cardsignal.features.store import FeatureStore
from cardsignal.operators.snapshots import build_timeline
from cardsignal.plans import matrices_sql
from cardsignal.session import ARROW_BYTES_SETTING, UNLIMITED_BYTES
from cardsignal.sources.workspace import Commit
from tests.comparison import assert_matches_sql, assert_tables_equal
from tests.made_up import make_purchase, write_tables


@pytest.mark.parametrize("listed", [10, 1])
def test_features_are_correct_for_heavy_and_incomplete_cards(
    spark, tmp_path, monkeypatch, listed
):
    overrides_by_card = {
        "plain": [
            {"category_2": code}
            for code in (0.0, -0.0, float("nan"), float("nan"), 7.0)
        ],
        "unlabelled": [
            {"subsector_id": None, "category_1": None, "authorized_flag": None}
        ]
        * 2,
        "large": [{}] * 12,
        "undated": [
            {},
            {"purchase_date": None},
            {"month_lag": None},
            {"purchase_amount": None},
        ],
        None: [{}, {}],
    }
    history = [
        make_purchase(
            card_id, f"2018-01-{1 + 2 * n:02d} {n * n % 24:02d}:30", -n, 1.0 + n % 3
        )
        | fields
        for card_id, rows in overrides_by_card.items()
        for n, fields in enumerate(rows)
    ]
    monkeypatch.setattr(partials, "HEAVY_PURCHASES", 10)
    monkeypatch.setattr(partials, "HEAVY_CARDS", listed)
    store = FeatureStore(spark, write_tables(tmp_path, historical_transactions=history))
    regular_df = store.purchases().filter(~store.census().is_apart)
    assert regular_df.count() == (7 if listed == 10 else 0)

    log_partials = Partials.of(store.tables.log)
    expected_dfs = matrix.transaction_features(log_partials), dates.date_features(
        log_partials
    )
    for actual_df, expected_df in zip(
        (store.purchase_profiles(), store.date_features()), expected_dfs
    ):
        assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())


def test_single_matrix_build_does_not_materialize_log(spark, awkward_data, workspace):
    result_df = FeatureStore(spark, awkward_data, workspace).matrix()
    assert_matches_sql(result_df, matrices_sql.FEATURE_MATRIX, awkward_data)
    stored_tables = {folder.name for folder in Path(workspace).iterdir()}
    assert stored_tables == {"census", "card_totals", "encoded_cards", "feature_matrix"}


@pytest.fixture
def shuffled_at(spark, tmp_path, monkeypatch):
    """Return a function mapping shifts to the shuffle input of a card with one purchase per lag."""
    history = [make_purchase("A", "2018-01-01", lag) for lag in range(-4, 1)]
    new = [make_purchase("A", "2018-03-01", lag) for lag in (1, 2)]
    data_dir = write_tables(
        tmp_path, historical_transactions=history, new_merchant_transactions=new
    )
    timeline_df = build_timeline(FeatureStore(spark, data_dir).tables.log, None)
    monkeypatch.setattr(
        card_totals, "apply_to_buckets", lambda bucketed_df, *_: bucketed_df
    )
    return lambda *shifts: card_totals.card_totals(
        timeline_df, dict.fromkeys(shifts, 0), DEFAULT_DOMAIN, 7
    )


def test_flags_and_categories_are_shuffled_in_narrow_types(shuffled_at):
    types = dict(shuffled_at(0).dtypes)
    assert {types["declines"], types["installment_purchases"]} == {"boolean"}
    assert {types["c1"], types["c2"], types["c3"]} == {"smallint"}


def test_arrow_byte_limit_is_disabled_for_card_totals_then_restored(
    spark, tmp_path, monkeypatch
):
    original_write = Commit.write
    limits = {}
    original_limit = spark.conf.get(ARROW_BYTES_SETTING)

    def spy_write(commit, rows, *args, **kwargs):
        limits[Path(commit.folder).parts[-3]] = spark.conf.get(ARROW_BYTES_SETTING)
        original_write(commit, rows, *args, **kwargs)

    monkeypatch.setattr(Commit, "write", spy_write)
    data_dir = write_tables(
        tmp_path, historical_transactions=[make_purchase("A", "2018-01-01")]
    )
    FeatureStore(spark, data_dir).description()
    assert limits == {"census": original_limit, "card_totals": UNLIMITED_BYTES}
    assert spark.conf.get(ARROW_BYTES_SETTING) == original_limit


def test_purchases_after_last_cutoff_are_not_shuffled(shuffled_at):
    assert sorted(row.month_lag for row in shuffled_at(-3, -2).collect()) == [
        -4,
        -3,
        -2,
    ]
    assert shuffled_at(-2, 0).count() == 7

"""Partial aggregates merge losslessly and let a regular card's features be computed in one task."""

import statistics

import pytest

from cardsignal.features import dates, matrix
from cardsignal.features.merchants import merchant_profile
from cardsignal.features.partials import ALL_KINDS, TALLY_KEYS, Partials
from cardsignal.features.recurring import recurring_amounts
from cardsignal.features.store import FeatureStore
from cardsignal.operators.snapshots import MODEL_SHIFTS
from cardsignal.plans import matrices_sql
from cardsignal.sources.tables import Tables
from tests.comparison import assert_matches_sql
from tests.made_up import make_purchase, write_tables


def test_merged_partials_match_full_log_features(spark, awkward_data):
    log_df = Tables(spark, awkward_data).log
    first, second = (
        Partials.of(log_df.filter(f"hash(purchase_date) & 1 = {half}"))
        for half in (0, 1)
    )
    merged = first.merged(second)
    profiles_df = matrix.transaction_features(merged).drop("favourite_merchant")
    assert_matches_sql(profiles_df, matrices_sql.TRANSACTION_FEATURES, awkward_data)
    assert_matches_sql(
        dates.date_features(merged), matrices_sql.DATE_FEATURES, awkward_data
    )


@pytest.mark.parametrize(
    ("table", "describe"),
    [
        ("visits", merchant_profile),
        ("amounts", recurring_amounts),
        ("sums", dates.date_spans),
    ],
)
def test_five_shifts_of_regular_cards_use_one_shuffle(
    spark, tiny_data, table, describe
):
    features_df = (
        FeatureStore(spark, tiny_data)
        .partials_at(MODEL_SHIFTS)
        .per_card(table, describe)
    )
    plan = features_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("Generate explode") < plan.index("Exchange")


@pytest.mark.parametrize("kind", TALLY_KEYS)
def test_purchases_are_stored_once_and_columns_are_pruned_per_kind(
    spark, tiny_data, kind
):
    store = FeatureStore(spark, tiny_data)
    partials_df = store.partials().table(kind)
    purchase_count = store.tables.log.count()
    assert (
        store.tallies().count()
        <= purchase_count
        == partials_df.selectExpr("sum(purchases)").first()[0]
    )

    scan = partials_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    scanned_columns = set(scan.requiredSchema().fieldNames())
    assert scanned_columns & set().union(*TALLY_KEYS.values()) == set(TALLY_KEYS[kind])


def test_compaction_aggregates_heavy_card_and_preserves_features(
    strained_spark, tmp_path
):
    history = [
        make_purchase(
            card_id, f"2018-01-0{1 + n % 7}", 0, 1.0 + n % 5, merchant_id=f"M_{n % 6}"
        )
        for card_id, purchase_count in [("pooled", 250), ("ordinary", 9)]
        for n in range(purchase_count)
    ]
    data_dir = write_tables(tmp_path, historical_transactions=history)
    partials = FeatureStore(strained_spark, data_dir).partials().compacted()
    counts_by_kind = dict(partials.tallies.groupBy("kind").count().collect())
    assert counts_by_kind == {ALL_KINDS: 9, "hours": 7, "amounts": 5, "visits": 6}

    profiles_df = matrix.transaction_features(partials).drop("favourite_merchant")
    assert_matches_sql(profiles_df, matrices_sql.TRANSACTION_FEATURES, data_dir)
    assert_matches_sql(
        dates.date_features(partials), matrices_sql.DATE_FEATURES, data_dir
    )

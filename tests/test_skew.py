"""Test that shuffles stay balanced when one hot key holds a third of the purchases."""

from datetime import datetime, timedelta
from random import Random

import pytest

from cardsignal.features import dates, matrix, merchants
from cardsignal.features.partials import Partials, as_single_row_partials
from cardsignal.features.store import FeatureStore
from cardsignal.operators.snapshots import (
    ALL_SHIFTS,
    MODEL_SHIFTS,
    find_new_merchant_purchases,
    expand_snapshots,
    build_timeline,
)
from cardsignal.plans import audits, replay
from cardsignal.sources.tables import Tables
from tests.made_up import make_purchase, write_tables

NUM_PURCHASES = 60_000

# Ignore smaller shuffles: they have too little data to spread evenly or affect performance.
SMALL_SHUFFLE_BYTES = 100_000

HOT_KEY_FIELDS = {
    "card": {"card_id": "hot"},
    "merchant": {"merchant_id": "hot"},
    "subscription": {
        "card_id": "hot",
        "merchant_id": "hot",
        "month_lag": 0,
        "purchase_amount": 1,
    },
}

QUERY_BUILDERS = {
    "transaction_features": lambda tables: matrix.transaction_features(
        Partials.of(tables.log)
    ),
    "date_features": lambda tables: dates.date_features(Partials.of(tables.log)),
    "stored_profiles": lambda tables: matrix.purchase_profiles(stored_partials(tables)),
    "stored_rhythms": lambda tables: dates.date_features(stored_partials(tables)),
    "replay": lambda tables: find_new_merchant_purchases(tables.log, ALL_SHIFTS),
    "contrast": lambda tables: replay.shifted_spend_contrast(
        tables.spark, tables.folder
    ),
    "audit": lambda tables: audits.segment_rule_audit(tables.spark, tables.folder),
}


@pytest.fixture(scope="module", params=HOT_KEY_FIELDS)
def skewed_data(request, tmp_path_factory):
    rng = Random(0)
    rows = [
        make_purchase(
            f"C_{rng.randrange(5_000)}",
            datetime(2018, 1, 1) + timedelta(days=60 * rng.random()),
            rng.randint(-7, 0),
            rng.uniform(0, 5_000),
            merchant_id=f"M_{rng.randrange(50_000)}",
        )
        for _ in range(NUM_PURCHASES)
    ]
    rows[::3] = [row | HOT_KEY_FIELDS[request.param] for row in rows[::3]]
    return write_tables(tmp_path_factory.mktemp("skewed"), historical_transactions=rows)


def stored_partials(tables):
    return FeatureStore(
        tables.spark, tables.folder, f"{tables.folder}/workspace"
    ).partials()


def shuffle_sizes(node):
    """Yield the partition sizes in bytes of each shuffle under an executed plan node."""
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from shuffle_sizes(node.plan())
    for index in range(node.children().size()):
        yield from shuffle_sizes(node.children().apply(index))


def max_skew_ratio(df):
    """Return the highest max-to-mean partition size ratio, ignoring small shuffles."""
    df.toArrow()
    shuffles = shuffle_sizes(df._jdf.queryExecution().executedPlan().executedPlan())
    large_shuffles = [sizes for sizes in shuffles if sum(sizes) > SMALL_SHUFFLE_BYTES]
    return max(max(sizes) * len(sizes) / sum(sizes) for sizes in large_shuffles)


@pytest.mark.parametrize("plan", QUERY_BUILDERS)
def test_shuffles_are_not_skewed(strained_spark, skewed_data, plan):
    assert (
        max_skew_ratio(QUERY_BUILDERS[plan](Tables(strained_spark, skewed_data))) < 1.4
    )


def test_naive_repartition_by_key_is_skewed(strained_spark, skewed_data):
    transactions_df = Tables(strained_spark, skewed_data).log
    assert (
        max(
            max_skew_ratio(transactions_df.repartition(key))
            for key in ("card_id", "merchant_id")
        )
        > 1.4
    )


def test_shifts_share_merchant_visit_shuffle(strained_spark, sample_data):
    def get_max_shuffle_bytes(df):
        profile_df = merchants.merchant_profile(df)
        profile_df.toArrow()
        plan = profile_df._jdf.queryExecution().executedPlan().executedPlan()
        return max(map(sum, shuffle_sizes(plan)))

    purchases_df = as_single_row_partials(Tables(strained_spark, sample_data).log)
    shifted_df = expand_snapshots(build_timeline(purchases_df, None), MODEL_SHIFTS)
    assert get_max_shuffle_bytes(shifted_df) < 0.5 * get_max_shuffle_bytes(
        shifted_df.withMetadata("shift", {})
    )

"""Drift computed from packed value blocks matches drift computed from exploded rows."""

import numpy as np
import pytest

from cardsignal.evaluation import value_blocks
from cardsignal.evaluation.distributions import compute_drift
from cardsignal.operators.small import create_small_df
from tests.comparison import assert_tables_equal


@pytest.mark.parametrize(
    ("cards", "range_cards"), [(300, 40), (300, 1_000), (1, 40), (0, 40)]
)
def test_block_drift_matches_exploded_drift(spark, monkeypatch, cards, range_cards):
    samples = np.random.default_rng(0).normal(size=cards)
    rows = [
        (n % 3 > 0, [x + n % 3, np.round(x), 1e10, max(x, 0.0)])
        for n, x in enumerate(samples)
    ]
    features_df = create_small_df(
        spark, rows, "is_train boolean, values array<double>"
    ).coalesce(2)
    monkeypatch.setattr(value_blocks, "RANGE_CARDS", range_cards)
    feature_names = ["moved", "tied", "constant", "half_zero"]
    block_drift_df = compute_drift(features_df, feature_names, value_blocks.walk_blocks)
    assert_tables_equal(
        block_drift_df.toArrow(), compute_drift(features_df, feature_names).toArrow()
    )
    assert (
        "explode" not in block_drift_df._jdf.queryExecution().executedPlan().toString()
    )

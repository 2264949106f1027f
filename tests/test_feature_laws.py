"""Feature matrix invariants that hold for any input."""

import numpy as np
import pytest

from cardsignal.features.matrix import FEATURE_NAMES
from cardsignal.plans import profiles
from tests import made_up


def test_skewness_is_zero_only_for_symmetric_amounts(spark, tmp_path):
    amounts_by_card = {
        "narrow": [1_000_000.00, 1_000_000.01, 1_000_000.03, 1_000_000.04],
        "wide": [0.1, 33.3, 66.7, 99.9],
        "almost": [0.0, 100_000_000.00, 200_000_000.01],
    }
    history = [
        made_up.make_purchase(card_id, "2018-01-01", amount=amount)
        for card_id, amounts in amounts_by_card.items()
        for amount in amounts
    ]
    data_dir = made_up.write_tables(tmp_path, historical_transactions=history)
    profile_df = profiles.amount_profile(spark, data_dir)
    skewness = dict(profile_df.select("card_id", "his_amount_skew").collect())
    assert skewness["narrow"] == skewness["wide"] == 0 < skewness["almost"]

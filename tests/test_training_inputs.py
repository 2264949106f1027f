"""Wide feature matrix rows are shuffled only once when training data is loaded."""

import re

import pytest

from cardsignal.features.store import FeatureStore
from cardsignal.models import inputs
from cardsignal.models.experiment import load_training_data
from cardsignal.models.learners import Boosting
from tests.made_up import make_card, make_purchase, write_tables


def test_fold_and_group_joins_add_no_feature_shuffle(
    strained_spark, tmp_path, monkeypatch
):
    def count_wide_shuffles(node):
        is_wide = re.search(r"\b(values|amount_profile)#", node.output().mkString(" "))
        children = (node.children().apply(i) for i in range(node.children().size()))
        return bool(node.nodeName() == "Exchange" and is_wide) + sum(
            map(count_wide_shuffles, children)
        )

    cards = [make_card(f"C_{n}") for n in range(12)]
    history = [make_purchase("C_0", "2018-01-01")]
    data_dir = write_tables(
        tmp_path, train_cards=cards, historical_transactions=history
    )
    monkeypatch.setattr("cardsignal.operators.joins.BROADCAST_ROWS", 100)
    monkeypatch.setattr(inputs, "cut_lineage", lambda df: df)
    training_df = load_training_data(
        FeatureStore(strained_spark, data_dir), ranks=True, task_rows=4
    ).rows
    assert (
        count_wide_shuffles(
            training_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        == 1
    )

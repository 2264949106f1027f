"""Approximate jobs match the exact results within their documented error bounds."""

import numpy as np
import pytest

from cardsignal.plans import profiles, profiles_sql, runs, runs_sql
from tests.comparison import query_duckdb, collect_by_key


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_merchant_diversity_is_within_tolerance(spark, data):
    estimates = collect_by_key(
        profiles.approx_merchant_diversity(spark, data), "card_id"
    )
    exact = query_duckdb(profiles_sql.MERCHANT_DIVERSITY, data).to_pylist()
    assert len(estimates) == len(exact)
    for counts in exact:
        estimate = estimates[counts.pop("card_id")]
        assert [estimate[name] for name in counts] == pytest.approx(
            [*counts.values()], 0.1, 2
        )


def test_approx_auc_is_within_tolerance(spark, data):
    estimates = collect_by_key(runs.approx_outlier_auc(spark, data), "run_id")
    exact = query_duckdb(runs_sql.EXACT_POOLED_OUTLIER_AUC, data).to_pylist()
    assert len(estimates) == len(exact)
    for run in exact:
        assert estimates[run["run_id"]].asDict() == pytest.approx(run, abs=0.002)


def test_approx_bin_edges_are_within_tolerance(spark, data):
    cards_pdf = (
        query_duckdb(profiles_sql.AMOUNT_PROFILE, data)
        .to_pandas()
        .dropna(subset="his_count")
    )
    edges = profiles.approx_feature_bins(spark, data).collect()
    assert len(edges) == (36 if len(cards_pdf) else 0)
    for edge in edges:
        values = cards_pdf[edge.feature]
        target_rank = edge.edge_no * len(cards_pdf) / 10
        tolerance = len(cards_pdf) / 500 + 1
        assert edge.cards == len(cards_pdf) and np.isin(float(edge.edge), values)
        assert (values < float(edge.edge)).sum() <= target_rank + tolerance
        assert (values <= float(edge.edge)).sum() >= target_rank - tolerance

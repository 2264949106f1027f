"""Features, training and scoring use the value domain discovered in the transaction log."""

import pytest

from cardsignal.features import domain
from cardsignal.features.domain import DEFAULT_DOMAIN, Domain
from cardsignal.features.matrix import FEATURE_NAMES, features
from cardsignal.plans import scoring, training
from cardsignal.sources.tables import Tables
from tests.made_up import EDGE_CASE_IDS, make_purchase, write_tables


def test_default_domain_preserves_feature_names_and_paths():
    assert (
        tuple(features(DEFAULT_DOMAIN)) == FEATURE_NAMES
        and DEFAULT_DOMAIN.parameters == {}
    )
    assert {
        "his_row_share_c1_y",
        "new_spend_share_c2_5",
        "his_row_share_c3_unknown",
    } < {*FEATURE_NAMES}


def test_distinct_values_get_unique_column_names():
    values = (
        *EDGE_CASE_IDS,
        None,
        "UNKNOWN",
        "unknown",
        "A.0",
        "`",
        "A" * 99,
        "A" * 100,
    )
    edge_case_domain = Domain((-20, 7), values, (1.0, -1.0, 1.5, 15.0, 1e30, None), ())
    share_columns = [
        name for name in features(edge_case_domain) if name.startswith("his_row_share")
    ]
    assert len({name.lower() for name in share_columns}) == len(values) + 6
    assert all(name.isidentifier() and name.isascii() for name in share_columns)


def test_discover_rejects_high_cardinality_domain(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(domain, "MAX_MEMBERS", 20)
    with pytest.raises(ValueError, match="over 20"):
        Domain.discover(Tables(spark, awkward_data).log)

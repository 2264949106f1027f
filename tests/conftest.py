"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cardsignal.features import partials
from cardsignal.operators import joins
from cardsignal.session import build_session
from cardsignal.sources import buckets
from tests import made_up

# Simulate large tables on a cluster by disabling automatic broadcast joins and AQE partition
# coalescing. The time zone has daylight saving transitions, which must not affect any result.
STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained_spark(spark, monkeypatch):
    """Configure the session so small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(partials, "HEAVY_PURCHASES", 100)
    monkeypatch.setattr(buckets, "FILE_ROWS", 40)
    original_settings = {name: spark.conf.get(name) for name in STRESS_SETTINGS}
    for name, value in STRESS_SETTINGS.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tiny_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(tmp_path):
    return str(tmp_path / "workspace")

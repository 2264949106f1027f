"""Test that stored results are reused if intact, rebuilt otherwise, and survive job failures."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from cardsignal.features.monthly_spend import MonthlySpend
from cardsignal.features.store import FeatureStore
from cardsignal.operators.small import create_small_df
from cardsignal.plans import cards, ingest, ingest_sql, replay
from cardsignal.session import CHECKPOINT_SETTING, get_shared_folder
from cardsignal.sources.files import Files
from cardsignal.sources.incremental import AppendLog, UpsertTable
from cardsignal.sources.predictions import PREDICTION_SCHEMA, PredictionStore, Run
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace
from tests.comparison import assert_matches_sql, assert_tables_equal
from tests.made_up import make_card, make_purchase, write_parquet_file, write_tables


def stop(*_):
    raise InterruptedError


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def entry(spark, workspace):
    return Workspace(spark, workspace).entry("numbers")


class FakeSparkContext:
    """Minimal SparkContext fake with only a master URL and a checkpoint directory."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def make_fake_session(master, **settings):
    return SimpleNamespace(conf=settings, sparkContext=FakeSparkContext(master))


def test_new_workspace_uses_configured_shared_folder():
    cluster_session = make_fake_session(
        "yarn", **{CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert Workspace(cluster_session).root.startswith("hdfs:///shared/workspace-")


def test_cluster_mode_requires_shared_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_session("yarn"))


def test_local_mode_reuses_one_temporary_folder():
    local_session = make_fake_session("local[2]")
    assert Path(get_shared_folder(local_session)).is_dir()
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_entries_are_keyed_by_all_parameters(spark, workspace):
    store = Workspace(spark, workspace)
    variants = [{}, {"a": 1}, {"a": 1, "b": 2}, {"a": "1,b=2"}, {"a": "../x y*"}]
    for row_count, parameters in enumerate(variants):
        store.entry("table", **parameters).replace(spark.range(row_count))
    counts = [
        store.entry("table", **parameters).latest().read().count()
        for parameters in variants
    ]
    assert counts == list(range(len(variants)))


def test_failed_write_keeps_previous_table_readable_and_forces_rebuild(spark, entry):
    previous_df = entry.replace(spark.range(2))
    assert ids(entry.load_or_build(stop)) == [0, 1]
    with pytest.raises(InterruptedError), entry.commit() as commit:
        commit.write(spark.range(5))
        stop()
    assert ids(entry.latest().read()) == [0, 1]
    assert ids(entry.load_or_build(lambda: spark.range(3))) == [0, 1, 2]
    assert ids(previous_df) == [0, 1]


def test_table_with_truncated_file_is_rebuilt(spark, entry):
    entry.replace(spark.range(2))
    next(Path(entry.latest().path()).glob("*.parquet")).write_bytes(b"")
    assert ids(entry.load_or_build(lambda: spark.range(3))) == [0, 1, 2]


def test_same_size_input_rewrite_invalidates_stored_result(spark, tmp_path, workspace):
    path = tmp_path / "train_cards.parquet" / "part.parquet"
    sizes = set()
    for card_id in "AB":
        write_parquet_file(path, "train_cards", [make_card(card_id)])
        sizes.add(path.stat().st_size)
        assert (
            cards.stratified_folds(spark, str(tmp_path), workspace).first().card_id
            == card_id
        )
    assert len(sizes) == 1


def test_external_reader_sees_each_exported_row_once(spark, tiny_data, workspace):
    def run_replay(*shifts):
        return replay.replay_shifted_new_purchases(
            spark, tiny_data, workspace, shifts
        ).count()

    run_replay(-1, -2)
    expected_count = run_replay(-2, -3)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "rename", stop)
        run_replay(-4)
    exported_df = spark.read.csv(
        f"{workspace}/shifted_new_purchases/lookback=2/current", header=True
    )
    assert exported_df.count() == expected_count > 0
    assert {row.shift for row in exported_df.select("shift").collect()} == {-2, -3}


def test_recompute_replaces_only_its_own_entry(spark, tiny_data, workspace):
    store = FeatureStore(spark, tiny_data, workspace)
    for num_folds in (3, 5):
        assert store.folds(num_folds).select("fold").distinct().count() == num_folds
    FeatureStore(spark, tiny_data, workspace, recompute=True).folds(3)
    entries = [
        store.workspace.entry("folds", count=num_folds, seed=42) for num_folds in (3, 5)
    ]
    assert [entry.latest().serial for entry in entries] == [2, 1]


def test_upserts_keep_latest_row_across_compactions(spark, entry):
    table = UpsertTable(entry, ["key"], max_patches=2)
    expected = {}
    for step in range(6):
        changes = {key: None if step == 2 else step for key in (step, step + 1, 99)}
        table.upsert(create_small_df(spark, changes.items(), "key int, value int"))
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert [commit.notes["is_patch"] for commit in entry.commits()] == [
        True,
        True,
        False,
    ] * 2


def test_append_is_idempotent_per_batch_id(spark, entry):
    log = AppendLog(entry)
    for batch_id in (0, 1, 1, 2):
        log.append(batch_id, rows=spark.range(batch_id, batch_id + 1))
    assert ids(log.read()) == [0, 1, 2]


def test_files_merge_exactly_once_regardless_of_batching_or_failure(
    spark, awkward_data, workspace
):
    tables = Tables(spark, awkward_data)
    lines_df = tables.read("transaction_lines")
    monthly_spend = MonthlySpend(Workspace(spark, workspace))
    monthly_spend.create_if_missing(tables.log)
    monthly_spend.merge(lines_df.filter("file_name = 'A.csv'"))
    before_failure = monthly_spend.read().toArrow()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "write_text", stop)
        monthly_spend.merge(lines_df)
    assert_tables_equal(monthly_spend.read().toArrow(), before_failure)

    for num_batches in (3, 1):
        merged_df = ingest.late_delivery_upsert(
            spark, awkward_data, workspace, num_batches
        )
        assert_matches_sql(
            merged_df, ingest_sql.MONTHLY_SPEND_WITH_DELIVERIES, awkward_data
        )


def test_resaving_run_overwrites_only_that_run(spark, workspace):
    store = PredictionStore(Workspace(spark, workspace))
    first_run = Run(1, "regression", "boost_a", "final", 0, datetime(2018, 7, 1))
    second_run = replace(first_run, run_id=2, shift=-1)

    def make_predictions(*rows):
        full_rows = [
            (run_id, True, card_id, 0, value) for run_id, card_id, value in rows
        ]
        return create_small_df(spark, full_rows, PREDICTION_SCHEMA)

    store.save(
        [first_run, second_run],
        make_predictions((1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)),
    )
    store.save([first_run], make_predictions((1, "a", 9.0), (2, "a", 9.0)))
    stored = (
        store.read(store.latest_runs())
        .select("run_id", "card_id", "prediction")
        .collect()
    )
    assert sorted(map(tuple, stored)) == [(1, "a", 9.0), (2, "a", 3.0)]

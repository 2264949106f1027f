"""Wide feature joins use partitions of bounded size, regardless of the session's partition count."""

import re
from functools import partial

import pytest

from cardsignal.features.store import FeatureStore
from cardsignal.models import inputs, meta_features
from cardsignal.operators import joins
from cardsignal.plans.training import adversarial_validation, outlier_meta_feature
from cardsignal.schemas import CARD_KEY
from cardsignal.sources.workspace import Commit
from tests.made_up import make_card, make_purchase, write_tables


def wide_shuffle_partition_counts(df):
    """Return the partition count of each shuffle that includes feature columns."""

    def iter_partition_counts(node):
        is_wide = re.search(r"\b(values|amount_profile)#", node.output().mkString(" "))
        if node.nodeName() == "Exchange" and is_wide:
            yield node.numPartitions()
        for i in range(node.children().size()):
            yield from iter_partition_counts(node.children().apply(i))

    return list(
        iter_partition_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.fixture
def store(strained_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(joins, "WIDE_TASK_ROWS", 2)
    cards = [make_card(f"C_{n}") for n in range(20)]
    history = [make_purchase(f"C_{n}", "2018-01-01") for n in range(20)]
    data_dir = write_tables(
        tmp_path, train_cards=cards, historical_transactions=history
    )
    return FeatureStore(strained_spark, data_dir)


def test_meta_feature_join_partitions_scale_with_card_count(store, monkeypatch):
    matrix_df = store.tables.cards.selectExpr(
        "card_id", "is_train", "array(target) AS amount_profile"
    )
    meta_df = store.tables.cards.selectExpr(
        "card_id", "is_train", "target AS meta_probability"
    )
    monkeypatch.setattr(meta_features, "meta_features", lambda *_: meta_df)
    monkeypatch.setattr(store, "matrix", lambda shift: matrix_df)
    monkeypatch.setattr(store, "stored", lambda name, build, **_: build())
    assert wide_shuffle_partition_counts(
        meta_features.matrix_with_meta_features(store, 2)
    ) == [10]


def test_matrix_join_partitions_scale_with_card_count(store, monkeypatch):
    store.description()
    monkeypatch.setattr(store, "stored", lambda name, build, **_: build())
    assert wide_shuffle_partition_counts(store.matrix()) == [10]


def test_adversarial_validation_fold_assignment_adds_no_feature_shuffle(
    store, monkeypatch
):
    def capture_and_abort(df):
        raise InterruptedError(df)

    monkeypatch.setattr(inputs, "cut_lineage", capture_and_abort)
    monkeypatch.setattr(
        inputs.TrainingData, "of", partial(inputs.TrainingData.of, task_rows=4)
    )
    with pytest.raises(InterruptedError) as exc_info:
        adversarial_validation(store.spark, store.tables.folder, size="quick")
    (training_df,) = exc_info.value.args
    assert len(wide_shuffle_partition_counts(training_df)) == 1
    assert dict(training_df.groupBy("fold").count().collect()) == dict.fromkeys(
        range(5), 4
    )


def test_meta_feature_join_does_not_shuffle_matrix(store, tmp_path, monkeypatch):
    original_write = Commit.write
    shuffles = {}
    commits = {}

    def spy_write(commit, rows, buckets=None, **options):
        table_name = commit.folder.split("/")[-3]
        if table_name.startswith("feature_matrix"):
            commits[table_name] = commit
            shuffles[table_name] = wide_shuffle_partition_counts(
                rows.repartition(*buckets) if buckets else rows
            )
        original_write(commit, rows, buckets=buckets, **options)

    # Stub predictions. Some belong to test cards that share an ID with a train card and must not join to it.
    meta_df = store.tables.cards.selectExpr(
        "card_id",
        "card_id < 'C_7' AS is_train",
        "double(hash(card_id)) AS meta_probability",
    )
    for module in ("models.meta_features", "plans.training"):
        monkeypatch.setattr(f"cardsignal.{module}.meta_features", lambda *_: meta_df)
    monkeypatch.setattr(Commit, "write", spy_write)
    tables_before = store.spark.catalog.listTables()
    outlier_meta_feature(
        store.spark, store.tables.folder, str(tmp_path / "a card's 100%")
    )
    assert shuffles == {"feature_matrix": [10], "feature_matrix_with_meta": []}
    assert store.spark.catalog.listTables() == tables_before

    joined_df = commits["feature_matrix_with_meta"].read().orderBy("card_id")
    expected_df = (
        commits["feature_matrix"]
        .read()
        .join(meta_df, CARD_KEY, "left")
        .orderBy("card_id")
    )
    assert (joined_df.dtypes, joined_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )
    assert joined_df.selectExpr("count(*)", "count(meta_probability)").first() == (
        20,
        17,
    )

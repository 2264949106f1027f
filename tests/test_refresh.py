"""Incrementally refreshing the matrix with late-arriving files matches a full rebuild."""

import re
from pathlib import Path

import pytest
from cardsignal.features.refresh import KNOWN_MERCHANT_REASON, IncrementalMatrix
from cardsignal.features.store import FeatureStore
from cardsignal.plans import matrices_sql
from cardsignal.schemas import TRANSACTION_SCHEMA
from cardsignal.sources.bucket_folders import BucketFolders
from cardsignal.sources.files import Files
from cardsignal.sources.tables import Tables
from tests.comparison import assert_matches_sql, assert_tables_equal
from tests.made_up import (
    make_edge_case_tables,
    make_card,
    make_delivery,
    make_purchase,
    write_tables,
)

# Synthetic deliveries. Each purchase is paired with its target table or its rejection reason.
HISTORY = "historical_transactions"
NEW = "new_merchant_transactions"
DELIVERY_FILES = {
    "first": [
        (make_purchase("C_1", "2018-01-05 07:00", -1, merchant_id="late"), HISTORY),
        (make_purchase("C_1", "2018-01-05 07:00", -1, merchant_id="late"), HISTORY),
        (
            make_purchase("C_1", "2018-03-01", 1, merchant_id="late"),
            KNOWN_MERCHANT_REASON,
        ),
        (make_purchase("C_2", "2018-03-02", 1, merchant_id="late"), NEW),
        (
            make_purchase("C_70", "2018-03-03", 2, merchant_id=None),
            KNOWN_MERCHANT_REASON,
        ),
        (
            make_purchase("C_3", "2018-03-04", 1, authorized_flag="N"),
            "new purchase not authorised",
        ),
    ],
    "second": [
        (make_purchase("C_70", "2001-01-01 13:17", 0, merchant_id=None), HISTORY),
        (make_purchase("stranger", "2018-01-01", 0), HISTORY),
        (make_purchase("C_4", "2018-01-01", 0, amount=1e17), "amount too large"),
    ],
}
EXPECTED_OUTCOMES = [pair for pairs in DELIVERY_FILES.values() for pair in pairs]


def as_line(row):
    return ",".join(
        "" if row[name] is None else str(row[name]) for name in TRANSACTION_SCHEMA
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    lines = []
    for day, (name, pairs) in enumerate(DELIVERY_FILES.items(), start=1):
        lines += make_delivery(
            name, [*(as_line(row) for row, _ in pairs), "", "Y"], len(lines), day
        )
    tables = make_edge_case_tables() | {"transaction_lines": lines}
    return write_tables(tmp_path_factory.mktemp("late"), **tables)


@pytest.fixture(scope="module")
def assert_rebuilt(tmp_path_factory):
    tables = make_edge_case_tables()
    for name in (HISTORY, NEW):
        tables[name] += [row for row, outcome in EXPECTED_OUTCOMES if outcome == name]
    full_data_dir = write_tables(tmp_path_factory.mktemp("enlarged"), **tables)

    def assert_matches_rebuild(matrix_df):
        assert_matches_sql(
            matrix_df.drop("late_purchases"), matrices_sql.FEATURE_MATRIX, full_data_dir
        )
        late_counts_df = matrix_df.filter("late_purchases > 0").select(
            "card_id", "late_purchases"
        )
        assert dict(late_counts_df.collect()) == {"C_1": 2, "C_2": 1, "C_70": 1}

    return assert_matches_rebuild


def test_merge_is_order_independent_atomic_and_idempotent(
    strained_spark, data, assert_rebuilt
):
    store = FeatureStore(strained_spark, data)
    incremental_matrix = IncrementalMatrix(store)
    lines_df = store.tables.read("transaction_lines")
    incremental_matrix.merge(lines_df.filter("file_name = 'second'"))
    before = incremental_matrix.read().toArrow()

    def interrupt_write(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "write_text", interrupt_write)
        incremental_matrix.merge(lines_df)
    assert_tables_equal(incremental_matrix.read().toArrow(), before)
    incremental_matrix.merge(lines_df)
    assert_rebuilt(incremental_matrix.read())


def test_merge_reads_and_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    # These lines change the card's favourite merchant, and so a feature of cards in other buckets.
    late_rows = [make_purchase("C_0", "2018-01-09", merchant_id="M_1")] * 3
    cards = [make_card(f"C_{n}") for n in range(60)]
    base_rows = [
        make_purchase(f"C_{n}", "2018-01-01", merchant_id=f"M_{n % 7}")
        for n in range(58)
    ]
    lines = make_delivery("small", list(map(as_line, late_rows)))
    tables = {"train_cards": cards, "transaction_lines": lines}
    data_dir = write_tables(
        tmp_path / "given", historical_transactions=base_rows, **tables
    )
    full_data_dir = write_tables(
        tmp_path / "enlarged", historical_transactions=base_rows + late_rows, **tables
    )

    store = FeatureStore(spark, data_dir, str(tmp_path / "workspace"))
    incremental_matrix = IncrementalMatrix(store, 16)
    lines_df = store.tables.read("transaction_lines")
    incremental_matrix.merge(lines_df.limit(0))
    original_read, reads = BucketFolders.read, set()

    def spy_read(state, table, *buckets):
        df = original_read(state, table, *buckets)
        reads.update(
            (table, re.search(r"bucket=\d+", path)[0]) for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(BucketFolders, "read", spy_read)
    monkeypatch.delattr(Tables, "read")
    IncrementalMatrix(FeatureStore(spark, data_dir, store.workspace.root)).merge(
        lines_df
    )

    initial_writes, empty_batch_writes, merge_writes = (
        {(folder.parent.name, folder.name) for folder in commit.glob("*/bucket=*")}
        for commit in sorted(Path(store.workspace.root).glob("refreshed_matrix/*/*"))
    )
    assert (
        len({bucket for _, bucket in initial_writes}) == 16 and not empty_batch_writes
    )
    assert (
        len({bucket for table, bucket in reads | merge_writes if table != "fans"}) == 1
    )
    assert (
        1
        <= len({bucket for table, bucket in reads | merge_writes if table == "fans"})
        <= 2
    )
    matrix_df = incremental_matrix.read().drop("late_purchases")
    assert_matches_sql(matrix_df, matrices_sql.FEATURE_MATRIX, full_data_dir)

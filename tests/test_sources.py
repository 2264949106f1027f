"""Test table reads, delivery file ingestion and CSV exports."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from cardsignal.operators.small import create_small_df
from cardsignal.plans import ingest, replay, runs
from cardsignal.schemas import TRANSACTION_SCHEMA
from cardsignal.sources.deliveries import parse_lines
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace
from tests.comparison import query_duckdb, assert_tables_equal
from tests.made_up import EDGE_CASE_IDS, INVALID_LINES, EDGE_CASE_VALID_LINES, make_line

TEXT_STRATEGY = st.text(alphabet='a," \t\\\r\n#\0é店', max_size=8)


@settings(max_examples=8, deadline=None, derandomize=True)
@example(
    [
        (text, 1e-320, datetime(2017, 10, 15, 0, 30, 0, 10))
        for text in [*EDGE_CASE_IDS, None]
    ]
)
@given(
    st.lists(
        st.tuples(
            st.none() | TEXT_STRATEGY,
            st.none() | st.floats(allow_nan=False),
            st.datetimes(),
        ),
        min_size=50,
    )
)
def test_csv_export_round_trips(spark, rows):
    df = create_small_df(spark, rows, "text string, number double, time timestamp_ntz")
    exported_df = Workspace(spark).entry("export").replace(df, csv=True)
    assert Counter(exported_df.collect()) == Counter(df.collect())


@pytest.mark.parametrize("name", ["historical_transactions", "test_cards"])
def test_reads_csv_with_columns_in_any_order(spark, sample_data, tmp_path, name):
    table = query_duckdb(f"SELECT * FROM {name}", sample_data)
    with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, ["unused", *reversed(table.column_names)])
        writer.writeheader()
        writer.writerows(table.to_pylist())
    assert_tables_equal(Tables(spark, str(tmp_path)).read(name).toArrow(), table)


def test_csv_with_missing_column_raises(spark, tmp_path):
    (tmp_path / "submission_template.csv").write_text("card,target\nC_1,0\n")
    with pytest.raises(ValueError, match="card_id"):
        Tables(spark, str(tmp_path)).read("submission_template")


def test_resolves_table_by_file_name_alias(spark, tmp_path):
    (tmp_path / "sample_submission.csv").write_text("card_id,target\r\nC_1,0\r\n")
    assert Tables(spark, str(tmp_path)).read("submission_template").collect() == [
        ("C_1", 0.0)
    ]


def parse(spark, lines):
    return parse_lines(
        create_small_df(spark, [[line] for line in lines], "raw_line string")
    ).collect()


def test_invalid_lines_are_rejected_with_first_validation_error(spark):
    parsed = parse(spark, INVALID_LINES)
    assert {row.raw_line: row.reason for row in parsed} == INVALID_LINES
    assert {row[name] for row in parsed for name in TRANSACTION_SCHEMA} == {None}


def test_valid_edge_case_lines_are_accepted(spark):
    parsed = parse(spark, EDGE_CASE_VALID_LINES)
    assert {(row.status, row.reason) for row in parsed} == {("accepted", None)}


@settings(max_examples=3, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet='a," \\é', min_size=1), min_size=50))
def test_parsing_preserves_quoted_field_values(spark, merchant_ids):
    quoted = [
        '"' + merchant_id.replace('"', '""') + '"' for merchant_id in merchant_ids
    ]
    parsed = parse(spark, [make_line(merchant_id=field) for field in quoted])
    assert [row.merchant_id for row in parsed] == merchant_ids


def test_ingestion_is_idempotent(spark, awkward_data, workspace):
    first = ingest.ingest_transaction_files(spark, awkward_data, workspace).toArrow()
    second = ingest.ingest_transaction_files(spark, awkward_data, workspace).toArrow()
    assert_tables_equal(second, first)
    commit = Workspace(spark, workspace).entry("delivered_transactions").latest()
    accepted_df, rejected_df = (
        spark.read.parquet(f"{commit.path()}/status={status}")
        for status in ("accepted", "rejected")
    )
    quarantined_rows = rejected_df.select("raw_line", "reason").collect()
    assert sorted(map(tuple, quarantined_rows)) == sorted(INVALID_LINES.items())
    assert accepted_df.count() == sum(first["accepted"].to_pylist())


def read_csv_headers(folder):
    """Return the distinct (subfolder name, header line) pairs of the CSV files in each subfolder."""
    files = Path(folder).glob("*/*.csv")
    return {
        (file.parent.name, file.read_text("utf-8").split("\n")[0]) for file in files
    }


def test_replay_partitions_by_shift_and_overwrites_previous_export(
    spark, tiny_data, workspace
):
    replay.replay_shifted_new_purchases(spark, tiny_data, workspace)
    replay.replay_shifted_new_purchases(
        spark, tiny_data, workspace, shifts=[0, -1, -40]
    )
    entry = Workspace(spark, workspace).entry("shifted_new_purchases", lookback=2)
    header = ",".join(TRANSACTION_SCHEMA)
    assert read_csv_headers(entry.export_path) == {
        (f"shift={shift}", header) for shift in (0, -1, -40)
    }


def test_submissions_partition_by_run_and_report_missing_targets(
    spark, awkward_data, workspace
):
    rows = runs.base_model_submissions(spark, awkward_data, workspace).collect()
    store = Workspace(spark, workspace)
    expected_headers = {(f"run_id={row.run_id}", "card_id,target") for row in rows}
    assert (
        read_csv_headers(store.entry("base_submissions").export_path)
        == expected_headers
    )
    missing_counts = (
        store.entry("reports/base_submissions").latest().notes["unfilled_cards"]
    )
    assert sum(missing_counts.values()) == sum(row.target is None for row in rows) > 0

"""Streams end with the batch result, wherever they are stopped and however late rows arrive."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardsignal.plans import ingest, profiles_sql, streams, streams_sql
from cardsignal.schemas import PURCHASE_TABLES
from cardsignal.sources.csv_files import csv_writer
from cardsignal.sources.files import Files
from cardsignal.sources.incremental import AppendLog
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace
from tests.comparison import assert_matches_sql
from tests.made_up import (
    INVALID_LINES,
    make_delivery,
    make_line,
    make_purchase,
    write_parquet_file,
    write_tables,
)

SQL_BY_STREAM = {
    streams.stream_ingest_deliveries: streams_sql.DELIVERY_TALLY,
    streams.stream_monthly_spend: streams_sql.MONTHLY_HISTORY_SPEND,
    streams.stream_amount_profile: profiles_sql.AMOUNTS_PER_SEGMENT,
    streams.stream_new_merchant_purchases: streams_sql.PURCHASES_AT_UNKNOWN_MERCHANTS,
    streams.stream_active_day_gaps: streams_sql.CALENDAR_DAY_GAPS,
}


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize("job", SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_a_stopped_stream_resumes(spark, awkward_data, workspace, job, committed):
    write_text, batches = Files.write_text, count(1)

    def stop_in_second_batch(files, path, text):
        stopping = "/streamed_" in path and next(batches) == 2
        if committed or not stopping:
            write_text(files, path, text)
        if stopping:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Files, "write_text", stop_in_second_batch)
        job(spark, awkward_data, workspace)
    assert_matches_sql(
        job(spark, awkward_data, workspace), SQL_BY_STREAM[job], awkward_data
    )
    assert len(list(Path(workspace).glob("streamed_*/*/progress/commits/[0-9]*"))) == 3


@pytest.mark.parametrize("job", SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_csv_files_added_between_two_runs_count(
    spark, tiny_data, tmp_path, workspace, job
):
    late = {"transaction_lines": "line_id % 2 = 0"}
    late |= dict.fromkeys(PURCHASE_TABLES, "month_lag > -2 AND day(purchase_date) > 12")
    for side in ("NOT", ""):
        for name, condition in late.items():
            rows = Tables(spark, tiny_data).read(name).filter(f"{side} ({condition})")
            csv_writer(rows).save(f"{tmp_path}/{name}.csv", mode="append")
        result = job(spark, str(tmp_path), workspace)
    assert_matches_sql(result, SQL_BY_STREAM[job], tiny_data)


def test_a_single_file_that_has_changed_is_refused(spark, tmp_path, workspace):
    table = "historical_transactions"
    row = make_purchase("A", "2018-01-01")
    write_parquet_file(tmp_path / f"{table}.parquet", table, [row])
    streams.stream_monthly_spend(spark, str(tmp_path), workspace)
    write_parquet_file(tmp_path / f"{table}.parquet", table, [row] * 5)
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_monthly_spend(spark, str(tmp_path), workspace)


def test_deliveries_fill_the_typed_table_and_the_quarantine(
    spark, awkward_data, workspace
):
    for _ in range(2):
        tally = streams.stream_ingest_deliveries(
            spark, awkward_data, workspace
        ).collect()
    stored = AppendLog(Workspace(spark, workspace).entry("streamed_deliveries"))
    assert stored.read("accepted").count() == sum(row.accepted_lines for row in tally)
    assert sorted(
        row.raw_line for row in stored.read("quarantine").collect()
    ) == sorted(INVALID_LINES)


@pytest.mark.parametrize(
    ("job", "columns", "report"),
    [
        (
            streams.stream_ingest_deliveries,
            ["file_name", "accepted_lines"],
            "oversized_file_spend",
        ),
        (
            ingest.late_delivery_upsert,
            ["card_id", "purchases"],
            "oversized_monthly_spend",
        ),
    ],
    ids=["stream", "upsert"],
)
def test_oversized_amounts_void_only_their_own_spend(
    spark, tmp_path, job, columns, report
):
    # Made-up amounts: too large alone, too large only together, and ordinary.
    amounts = {
        "alone": ["1e15", "-1e300", "0"],
        "together": ["1e13"] * 20,
        "fine": ["0", "0"],
    }
    lines = []
    for name, paid in amounts.items():
        raw = [make_line(card_id=name, purchase_amount=amount) for amount in paid]
        lines += make_delivery(name, raw, first_id=len(lines))
    data = write_tables(tmp_path, transaction_lines=lines)
    store = Workspace(spark)
    for _ in range(2):
        found = sorted(
            map(tuple, job(spark, data, store.root).select(*columns, "spend").collect())
        )
        assert found == [
            ("alone", 3, None),
            ("fine", 2, Decimal("994.12")),
            ("together", 20, None),
        ]
    reported = store.entry(f"reports/{report}").latest().read().collect()
    assert sorted(row[0] for row in reported) == ["alone", "together"]


def test_a_late_file_splits_a_gap_and_rewrites_only_its_card(
    spark, tmp_path, workspace
):
    def deliver(file_name, *rows):
        table = "historical_transactions"
        write_parquet_file(tmp_path / f"{table}.parquet" / file_name, table, list(rows))
        gaps = streams.stream_active_day_gaps(spark, str(tmp_path), workspace)
        return gaps.filter("card_id = 'A'").first()

    early = [
        make_purchase("A", "2018-01-01"),
        make_purchase("A", "2018-01-11"),
        make_purchase("B", "2018-01-02"),
    ]
    assert deliver("1.parquet", *early).gap_max == 10
    late = deliver("2.parquet", make_purchase("A", "2018-01-04 23:59"), early[1])
    assert (late.active_days, late.first_day) == (3, date(2018, 1, 1))
    assert (late.gap_min, late.gap_max) == (3, 7)

    patch = Workspace(spark, workspace).entry("streamed_active_day_gaps").latest()
    assert [row.card_id for row in patch.read().collect()] == ["A"]


def test_a_file_counts_however_old_it_is_when_it_arrives(spark, tmp_path, workspace):
    table = "historical_transactions"
    for number, age in enumerate([timedelta(0), timedelta(days=400)], start=1):
        path = tmp_path / f"{table}.parquet" / f"{number}.parquet"
        write_parquet_file(path, table, [make_purchase("A", "2018-01-01")])
        written = (datetime.now() - age).timestamp()
        os.utime(path, (written, written))
        months = streams.stream_monthly_spend(spark, str(tmp_path), workspace)
        assert months.first().purchases == number

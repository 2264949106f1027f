"""Jobs that ingest cards and purchases from files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsignal.features.monthly_spend import CARD_MONTH_KEY, MonthlySpend
from cardsignal.functions.conditional import only_if
from cardsignal.functions.money import cents_to_decimal
from cardsignal.operators.prepare import fill_unknown_categories, union_cards
from cardsignal.schemas import CARD_TABLES, TABLE_SCHEMAS, TRANSACTION_SCHEMA, to_ddl
from cardsignal.sources.csv_files import read_exported_csv
from cardsignal.sources.deliveries import (
    IS_ACCEPTED,
    IS_REJECTED,
    IS_SKIPPED,
    compute_batch_cutoffs,
    parse_lines,
)
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Parse delivered lines into a typed table and quarantine malformed records.

    A single write overwrites both partitions: ``status=accepted`` holds the typed rows, and
    ``status=rejected`` holds the raw text and rejection reason. Returns the validation result for
    every line except empty lines and headers, with parsed values for accepted lines.
    """
    parsed = parse_lines(Tables(spark, data_dir).read("transaction_lines"))
    rejected_raw_line = expr(only_if(IS_REJECTED, "raw_line"))
    records = parsed.filter(f"NOT {IS_SKIPPED}").withColumn(
        "raw_line", rejected_raw_line
    )
    with Workspace(spark, workspace).entry("delivered_transactions").commit() as commit:
        commit.write(records, partition_by=["status"])
    accepted_expr = f"{IS_ACCEPTED} AS accepted"
    return commit.read().selectExpr(
        "line_id", "file_name", accepted_expr, *TRANSACTION_SCHEMA
    )


def ingest_card_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stage the train and test cards as CSV files and load them into one typed card table.

    Unparseable activation dates are imputed and flagged, and train cards get an outlier label.
    """
    tables = Tables(spark, data_dir)
    store = Workspace(spark, workspace)
    with store.entry("card_files").commit() as commit:
        for name in CARD_TABLES:
            commit.write(tables.read(name), name, csv=True)
    train, test = (
        read_exported_csv(spark, commit.path(name), to_ddl(TABLE_SCHEMAS[name]))
        for name in CARD_TABLES
    )
    return store.entry("cards").replace(union_cards(train, test))


def decoded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both transaction tables with a segment tag, filled categories and decoded amounts."""
    log = fill_unknown_categories(Tables(spark, data_dir).log)
    amount_expr = f"{cents_to_decimal('cents')} AS amount"
    columns = [
        amount_expr if name == "purchase_amount" else name
        for name in TRANSACTION_SCHEMA
    ]
    return log.selectExpr("segment", *columns)


def late_delivery_upsert(
    spark: SparkSession, data_dir: str, workspace: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert late-arriving files into the per-card monthly spend table, each file exactly once.

    Files are merged oldest first in ``batches`` commits of roughly equal size, so an interruption
    loses only part of the work. Returns the full table. If an amount or total overflows
    ``decimal(18,2)``, that month keeps its purchase count but has a null spend and is reported.
    """
    tables = Tables(spark, data_dir)
    store = Workspace(spark, workspace)
    monthly_spend = MonthlySpend(store)
    monthly_spend.create_if_missing(tables.raw_log)
    lines = tables.read("transaction_lines")
    for batch_cutoff in compute_batch_cutoffs(lines, batches):
        monthly_spend.merge(lines, batch_cutoff)
    spend_df = monthly_spend.read()
    store.report_rows(
        "oversized_monthly_spend",
        spend_df.filter("spend IS NULL").select(*CARD_MONTH_KEY),
    )
    return spend_df

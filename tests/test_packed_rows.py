"""Rows are shuffled as a few packed blocks, and each bucket receives exactly its own rows."""

from cardsignal.operators import packed_rows


def test_buckets_receive_all_rows_with_few_shuffle_records(spark, monkeypatch):
    def count_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        if node.nodeName() == "Exchange":
            return node.metrics().apply("shuffleRecordsWritten").value()
        return count_shuffle_records(node.children().head())

    monkeypatch.setattr(packed_rows, "GATHERED_BYTES", 300_000)
    columns = [
        "id",
        "IF(id % 5 = 0, NULL, string(id)) AS name",
        "int(id % 3 * 2) AS bucket",
    ]
    df = spark.range(60_000, numPartitions=2).selectExpr(*columns)

    def keep_complete_bucket(table):
        return (
            table
            if len(table) == 20_000 and len(table["bucket"].unique()) == 1
            else table[:0]
        )

    result_df = packed_rows.apply_to_buckets(
        df, 5, keep_complete_bucket, df.schema.toDDL()
    )
    assert sorted(result_df.collect()) == df.collect()
    assert (
        6
        < count_shuffle_records(
            result_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 30
    )

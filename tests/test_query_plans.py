"""Physical plan properties that the jobs rely on to scale."""

import re

import pytest

from cardsignal.features import dates, matrix, recurring
from cardsignal.features.partials import Partials, as_single_row_partials
from cardsignal.operators.small import create_small_df
from cardsignal.operators.snapshots import (
    ALL_SHIFTS,
    CARD_MERCHANT_KEY,
    flag_known_pairs,
    find_new_merchant_purchases,
    without_known_pairs,
)
from cardsignal.plans import audits, cards, profiles, replay, runs, stacking, timing
from cardsignal.sources.buckets import bucketed
from cardsignal.sources.deliveries import select_accepted_rows, parse_lines
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace

FORBIDDEN_PLAN_PATTERN = re.compile(
    r"Python|CartesianProduct|NestedLoopJoin|collect_list"
)


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


@pytest.fixture
def tables(strained_spark, tiny_data):
    strained_spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield Tables(strained_spark, tiny_data)
    strained_spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "job",
    [
        audits.segment_rule_audit,
        audits.train_test_drift,
        cards.card_tenure,
        cards.ranking_groups,
        runs.outlier_auc,
        runs.outlier_ndcg,
        stacking.meta_matrix,
        timing.global_anchors,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_python_udfs_and_cross_joins(tables, job):
    assert not FORBIDDEN_PLAN_PATTERN.search(
        get_executed_plan(job(tables.spark, tables.folder))
    )


@pytest.mark.parametrize("features", [matrix.purchase_profiles, dates.date_features])
def test_purchases_are_aggregated_before_shuffle(tables, features):
    plan = get_executed_plan(features(Partials.of(tables.log)))
    assert not FORBIDDEN_PLAN_PATTERN.search(plan)
    operators = re.findall(r"Exchange|Aggregate|FileScan", plan)
    assert ("Exchange", "FileScan") not in zip(operators, operators[1:])


def test_bucketed_known_pairs_need_no_shuffle_or_sort(tables):
    pairs_df = tables.log.select(*CARD_MERCHANT_KEY).distinct()
    with bucketed(
        Workspace(tables.spark).entry("pairs"), pairs_df, CARD_MERCHANT_KEY
    ) as known_pairs:
        plan = get_executed_plan(flag_known_pairs(pairs_df, known_pairs.near(pairs_df)))
    assert (
        plan.count("Exchange") == 1 and "Sort" not in plan and "Bucketed: true" in plan
    )


def test_small_batch_prunes_known_pairs_scan(tables):
    def count_scanned_rows(df):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    pairs_df = tables.log.select(*CARD_MERCHANT_KEY).distinct()
    pairs = sorted(map(tuple, pairs_df.collect()))
    unknown_pairs = [(pairs[500][0], "a new shop"), ("", ""), ("~", "~")]
    lookup_keys = [pairs[0], pairs[700], pairs[700], pairs[-1], *unknown_pairs]
    batch_df = create_small_df(
        tables.spark, lookup_keys, "card_id string, merchant_id string"
    )
    with bucketed(
        Workspace(tables.spark).entry("pairs"), pairs_df, CARD_MERCHANT_KEY
    ) as known_pairs:
        assert (
            count_scanned_rows(known_pairs.rows)
            == len(pairs)
            > 10 * count_scanned_rows(known_pairs.near(batch_df))
        )
        assert sorted(
            without_known_pairs(batch_df, known_pairs.near(batch_df)).collect()
        ) == sorted(unknown_pairs)
        assert known_pairs.near(pairs_df).count() == len(pairs)
        assert known_pairs.near(batch_df.limit(0)).isEmpty()


def test_merchant_profile_is_computed_once_and_reused(tables):
    assert (
        get_executed_plan(
            profiles.favourite_merchants(tables.spark, tables.folder)
        ).count("FileScan")
        == 2
    )


def test_monthly_profile_prunes_columns_and_shuffles_once(tables):
    plan = get_executed_plan(profiles.monthly_profile(tables.spark, tables.folder))
    assert plan.count("Exchange") == 1
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "card_id:string,month_lag:int,purchase_amount:double"
    }


def test_recurring_amounts_apply_top_k_limit_before_shuffle(tables):
    plan = get_executed_plan(
        recurring.recurring_amounts(as_single_row_partials(tables.log))
    )
    assert re.search(
        r"Exchange hashpartitioning\(card_id.*\n.*WindowGroupLimit .*3, Partial", plan
    )
    assert "GreaterThan(month_lag,-8)" in plan and "new_merchant" not in plan


def test_all_shifts_share_one_aggregate_and_one_shuffle_join(tables):
    plan = get_executed_plan(find_new_merchant_purchases(tables.history, ALL_SHIFTS))
    assert plan.count("FileScan") == 2
    assert len(re.findall("SortMergeJoin|ShuffledHashJoin", plan)) == 1


def test_shifted_totals_need_no_join(tables):
    assert "Join" not in get_executed_plan(
        replay.shifted_spend_contrast(tables.spark, tables.folder)
    )


def test_run_id_filter_is_pushed_down_to_scan(tables):
    assert "In(run_id" in get_executed_plan(
        runs.outlier_auc(tables.spark, tables.folder)
    )


def test_line_parsing_splits_once_without_shuffle(tables):
    plan = get_executed_plan(
        select_accepted_rows(parse_lines(tables.read("transaction_lines")))
    )
    assert plan.count("split(") == 1 and "Exchange" not in plan

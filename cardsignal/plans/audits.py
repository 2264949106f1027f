"""Data quality jobs to run before building features or stacking predictions."""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.evaluation import audits
from cardsignal.evaluation.distributions import compute_drift
from cardsignal.evaluation.value_blocks import walk_blocks
from cardsignal.features import spending
from cardsignal.features.matrix import FEATURE_NAMES, model_vector_expr
from cardsignal.features.partials import as_single_row_partials
from cardsignal.features.store import FeatureStore
from cardsignal.functions.numbers import double_array
from cardsignal.operators.joins import join_on_card
from cardsignal.operators.wide import Summary, summarize
from cardsignal.schemas import ATTRIBUTES
from cardsignal.sources.tables import Tables

DRIFT_FEATURES = (
    *ATTRIBUTES,
    "his_count",
    "his_amount_sum",
    "new_count",
    "new_amount_sum",
    "declines_total",
    "installment_count",
)


def segment_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each segment that violate the rules of the history/new split."""
    return audits.count_segment_violations(Tables(spark, data_dir).raw_log)


def card_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards missing purchases, a card record or a template row, before joins mask them."""
    tables = Tables(spark, data_dir)
    sources = {
        "train": tables.read("train_cards"),
        "test": tables.read("test_cards"),
        "template": tables.read("submission_template"),
        "history": tables.read("historical_transactions"),
        "new": tables.read("new_merchant_transactions"),
    }
    return audits.card_coverage(sources).drop(
        "train_rows", "test_rows", "template_rows"
    )


def prediction_coverage_audit(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Check that each stored run has exactly one usable prediction per train and test card."""
    tables = Tables(spark, data_dir, runs_in)
    return audits.prediction_coverage(
        tables.read("model_runs"), tables.predictions, tables.cards
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between train and test cards for nine basic features.

    A feature defaults to 0 for cards with no matching purchases.
    """
    tables = Tables(spark, data_dir)
    summary = Summary.of(
        [
            spending.amount_profile(),
            spending.decline_profile(),
            spending.installment_profile(),
        ]
    )
    cards = join_on_card(
        tables.cards,
        summarize(as_single_row_partials(tables.log), ["card_id"], summary),
    )
    vector_expr = double_array(f"coalesce({name}, 0)" for name in DRIFT_FEATURES)
    return compute_drift(
        cards.selectExpr("is_train", f"{vector_expr} AS values"), DRIFT_FEATURES
    )


def feature_matrix_drift(
    spark: SparkSession, data_dir: str, workspace: str | None = None, shift: int = 0
) -> DataFrame:
    """Compute the exact train/test Kolmogorov-Smirnov distance for each of the 281 model features.

    Missing values are replaced by the same large sentinel value that the models receive.
    """
    matrix = FeatureStore(spark, data_dir, workspace).matrix(shift)
    feature_vectors = matrix.selectExpr("is_train", f"{model_vector_expr()} AS values")
    return compute_drift(feature_vectors, FEATURE_NAMES, walk_blocks).select(
        "feature", "max_distance"
    )

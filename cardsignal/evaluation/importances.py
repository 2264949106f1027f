"""Feature importances, averaged over folds and ranked. Ties are broken by ascending name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cardsignal.operators.ordering import top_n_per_group, with_position
from cardsignal.operators.wide import aggregate

TOP_FEATURES = 20
BOTTOM_FEATURES = 10


def mean_importances(fold_importances: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``mean_importance`` per group and ``feature``, over the ``folds`` that include it."""
    aggs = {"folds": "count(*)", "mean_importance": "avg(importance)"}
    return aggregate(fold_importances, [*by, "feature"], aggs)


def with_importance_rank(importances: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``importance_rank`` within each group, where 1 is the most important feature."""
    ranked = with_position(importances, by, [desc("mean_importance"), "feature"])
    return ranked.selectExpr(
        *importances.columns, "int(position + 1) AS importance_rank"
    )


def top_and_bottom_features(
    importances: DataFrame,
    by: Sequence[str],
    top_n: int = TOP_FEATURES,
    bottom_n: int = BOTTOM_FEATURES,
) -> DataFrame:
    """Return each group's most and least important features, with ``side`` and rank (``place``)."""
    stack_expr = "stack(2, 'top', -mean_importance, 'bottom', mean_importance) AS (side, standing)"
    ranked = top_n_per_group(
        importances.selectExpr("*", stack_expr),
        [*by, "side"],
        ["standing", "feature"],
        max(top_n, bottom_n),
    )
    selected = ranked.filter(f"place <= IF(side = 'top', {top_n}, {bottom_n})")
    return selected.select(*by, "side", "place", "feature", "mean_importance")

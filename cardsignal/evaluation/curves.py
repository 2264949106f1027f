"""Find the best boosting round by applying early stopping to validation curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsignal.functions.conditional import only_if
from cardsignal.operators.wide import aggregate

EARLY_STOPPING_PATIENCE = 100

# Chunk size for splitting a curve, as a multiple of the patience.
PATIENCE_WINDOWS_PER_CHUNK = 10


def find_best_rounds(
    curves: DataFrame, by: Sequence[str], patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return the early-stopping ``best_round`` for each curve of ``boost_round`` and ``loss``.

    Also returns ``best_loss`` and ``stopped``, which is true if the curve is long enough to
    trigger early stopping.

    Early stopping selects the first round with no improvement in the next ``patience`` rounds.
    This needs only a bounded lookahead, so curves of any length are processed in parallel chunks,
    each overlapping the first ``patience`` rounds of the next.
    """
    chunk_size = PATIENCE_WINDOWS_PER_CHUNK * patience
    rounds = curves.selectExpr(
        *by, "bigint(boost_round) AS boost_round", "loss"
    ).distinct()
    chunk = f"floor(boost_round / {chunk_size})"
    overlap_chunk = f"floor((boost_round - {patience}) / {chunk_size})"
    chunked = rounds.selectExpr(
        "*", f"explode(sequence({overlap_chunk}, {chunk})) AS stretch"
    )

    lookahead = (
        Window.partitionBy(*by, "stretch")
        .orderBy("boost_round")
        .rangeBetween(0, patience)
    )
    is_candidate = f"stretch = {chunk} AND loss <= lowest_ahead"
    aggs = {
        "best": f"min({only_if(is_candidate, 'struct(boost_round, loss)')})",
        "last_round": "max(boost_round)",
    }
    with_min_loss = chunked.withColumn("lowest_ahead", F.min("loss").over(lookahead))
    return aggregate(with_min_loss, by, aggs).selectExpr(
        *by,
        "int(best.boost_round) AS best_round",
        "best.loss AS best_loss",
        f"last_round - best.boost_round >= {patience} AS stopped",
    )

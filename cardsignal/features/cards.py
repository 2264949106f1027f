"""Card-level features: tenure and encodings of the three anonymized attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardsignal.functions.conditional import only_if
from cardsignal.functions.numbers import row_product
from cardsignal.operators.joins import join_lookup
from cardsignal.operators.wide import aggregate
from cardsignal.schemas import ATTRIBUTES
from cardsignal.session import cut_lineage

NUMBERED_ATTRIBUTES = dict(enumerate(ATTRIBUTES, start=1))
OUTLIER_RATE_COLUMNS = {
    f"outlier_rate_{number}": name for number, name in NUMBERED_ATTRIBUTES.items()
}

# SQL expressions over a card's activation_date and cutoff_date, and the global first_activation.
RECENCY = "datediff(cutoff_date, activation_date)"
TENURE_FEATURES = {
    "activation_days": "datediff(activation_date, first_activation)",
    "observation_days": "datediff(cutoff_date, first_activation)",
    "recency": RECENCY,
}
INTERACTION_FEATURES = {
    **{
        f"recency_times_{n}": f"bigint({RECENCY}) * {a}"
        for n, a in NUMBERED_ATTRIBUTES.items()
    },
    **{
        f"per_recency_{n}": f"try_divide({a}, {RECENCY})"
        for n, a in NUMBERED_ATTRIBUTES.items()
    },
    "triple_product": row_product(ATTRIBUTES),
}


def first_activation(cards: DataFrame) -> Column:
    """Return the earliest activation date across all cards as a scalar subquery."""
    return cards.select(F.min("activation_date")).scalar()


def with_first_activation(cards: DataFrame) -> DataFrame:
    """Add the global ``first_activation`` date from which tenure is measured."""
    return cards.withColumn("first_activation", first_activation(cards))


def with_attribute_combination_counts(cards: DataFrame) -> DataFrame:
    """Add ``triple_cards``, the number of cards with the same values for all three attributes."""
    counts = aggregate(cards, ATTRIBUTES, {"triple_cards": "count(*)"})
    return join_lookup(cards, counts, ATTRIBUTES, weight="triple_cards")


def outlier_rate_table(cards: DataFrame, folds: Sequence[int] = ()) -> DataFrame:
    """Compute the number of ``cards`` and their outlier ``rates`` per ``attribute`` and ``value``.

    The array holds an out-of-fold rate for each of ``folds``, followed by the rate over all
    labelled cards. A rate is null if there are no labelled cards to compute it from.
    """
    oof_rates = [
        f"avg({only_if(f'fold IS DISTINCT FROM {fold}', 'outlier')})" for fold in folds
    ]
    id_columns = ["outlier", "fold"] if folds else ["outlier"]
    unpivoted = cards.unpivot(id_columns, list(ATTRIBUTES), "attribute", "value")
    aggs = {
        "cards": "count(*)",
        "rates": f"array({', '.join([*oof_rates, 'avg(outlier)'])})",
    }
    return aggregate(unpivoted, ["attribute", "value"], aggs)


def with_rate_arrays(cards: DataFrame, rate_table: DataFrame) -> DataFrame:
    """Add ``OUTLIER_RATE_COLUMNS``, each holding the rate array for the card's attribute value."""
    num_rows = rate_table.count()
    for name, attribute in OUTLIER_RATE_COLUMNS.items():
        rates = rate_table.filter(f"attribute = '{attribute}'").selectExpr(
            f"value AS {attribute}", "cards", f"rates AS {name}"
        )
        cards = join_lookup(
            cards, rates, [attribute], weight="cards", at_most=num_rows
        ).drop("cards")
    return cards


def with_outlier_rates(cards: DataFrame, folds: Sequence[int] = ()) -> DataFrame:
    """Add ``OUTLIER_RATE_COLUMNS``. Cards whose ``fold`` is in ``folds`` get out-of-fold rates."""
    cases = " ".join(f"WHEN {fold} THEN {i}" for i, fold in enumerate(folds))
    index = f"CASE fold {cases} ELSE {len(folds)} END" if folds else "0"
    encoded = with_rate_arrays(cards, cut_lineage(outlier_rate_table(cards, folds)))
    return encoded.withColumns(
        {name: expr(f"{name}[{index}]") for name in OUTLIER_RATE_COLUMNS}
    )

"""DuckDB reference queries for the card jobs."""

from cardsignal.plans.shared_sql import CARDS
from cardsignal.plans.timing_sql import ACTIVITY_BOUNDS

_CARDS_WITH_AGE = f"""(
    SELECT *, cutoff_date - activation_date AS age, min(activation_date) OVER () AS origin
    FROM {CARDS} LEFT JOIN ({ACTIVITY_BOUNDS}) USING (card_id)
)"""

_CARDS_WITH_FOLDS = f"""(
    SELECT * FROM {CARDS}
    LEFT JOIN (SELECT card_id, true AS is_train, min(fold) AS fold
               FROM oof_predictions GROUP BY ALL) USING (card_id, is_train)
)"""


def _outlier_rates(cards_query: str, predicate: str) -> str:
    return ", ".join(
        f"""(SELECT avg(outlier) FROM {cards_query} other
             WHERE other.feature_{n} = card.feature_{n} AND {predicate}) AS outlier_rate_{n}"""
        for n in (1, 2, 3)
    )


CARD_TENURE = f"""
    SELECT card_id, is_train, (activation_date - origin)::INT AS activation_days,
           (cutoff_date - origin)::INT AS observation_days, age::INT AS recency
    FROM {_CARDS_WITH_AGE}
"""

ATTRIBUTE_INTERACTIONS = f"""
    SELECT card_id, is_train,
           {", ".join(f"age * feature_{n} AS recency_times_{n}" for n in (1, 2, 3))},
           {", ".join(f"feature_{n} / nullif(age, 0) AS per_recency_{n}" for n in (1, 2, 3))},
           feature_1::BIGINT * feature_2 * feature_3 AS triple_product
    FROM {_CARDS_WITH_AGE}
"""

ATTRIBUTE_COUNT_ENCODING = f"""
    SELECT card_id, is_train, feature_1, feature_2, feature_3,
           count(*) OVER (PARTITION BY feature_1, feature_2, feature_3) AS triple_cards
    FROM {CARDS}
"""

TARGET_CLASSES = """
    SELECT card_id, target, (target < -33)::INT AS outlier, (target < -32)::INT AS meta_outlier,
           CASE WHEN target <= -36 THEN NULL WHEN target <= -18 THEN 0 WHEN target <= -0.5 THEN 1
                WHEN target <= 0.5 THEN 2 WHEN target <= 18 THEN 3 END AS target_bin
    FROM train_cards
"""

OUTLIER_RATE_ENCODING = f"""
    SELECT card_id, is_train, {_outlier_rates(CARDS, "true")} FROM {CARDS} card
"""

OUT_OF_FOLD_OUTLIER_ENCODING = f"""
    SELECT card_id, is_train, fold,
           {_outlier_rates(_CARDS_WITH_FOLDS, "coalesce(other.fold != card.fold, true)")}
    FROM {_CARDS_WITH_FOLDS} card
"""

RANKING_GROUPS = f"""
    WITH cards AS (SELECT card_id, fold AS own_fold FROM {_CARDS_WITH_FOLDS} WHERE fold IS NOT NULL),
    per_fold AS (SELECT *, unnest((SELECT list(DISTINCT own_fold) FROM cards)) AS fold FROM cards),
    numbered AS (
        SELECT fold, card_id, 'train' AS side,
               (ntile(40) OVER (PARTITION BY fold ORDER BY card_id) - 1)::INT AS group_no
        FROM per_fold WHERE own_fold != fold
        UNION ALL
        SELECT fold, card_id, 'valid',
               (ntile(10) OVER (PARTITION BY fold ORDER BY card_id) - 1)::INT
        FROM per_fold WHERE own_fold = fold)
    SELECT *, count(*) OVER (PARTITION BY fold, side, group_no) AS group_size FROM numbered
"""

OUT_OF_FOLD_BASELINE = f"""
    WITH cards AS (
        SELECT *, [feature_1, feature_2, feature_3] AS attributes
        FROM {_CARDS_WITH_FOLDS} WHERE fold IS NOT NULL OR NOT is_train),
    asked AS (
        SELECT *, unnest(CASE WHEN is_train THEN [fold]
                              ELSE (SELECT list(DISTINCT fold) FROM cards) END) AS model
        FROM cards)
    SELECT card_id, is_train, fold, avg(coalesce(
        (SELECT avg(target) FROM cards other
         WHERE other.fold != asked.model AND other.attributes = asked.attributes),
        (SELECT avg(target) FROM cards other WHERE other.fold != asked.model))) AS prediction
    FROM asked GROUP BY card_id, is_train, fold
"""

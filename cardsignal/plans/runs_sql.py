"""DuckDB SQL reference queries for the jobs that process stored runs."""

from cardsignal.plans.shared_sql import PREDICTIONS

_LABELLED_PREDICTIONS = """(
    SELECT *, (target < -33)::INT AS outlier
    FROM (SELECT DISTINCT * FROM oof_predictions WHERE isfinite(prediction))
    JOIN model_runs USING (run_id) JOIN train_cards USING (card_id)
)"""
_OUTLIER_SCORES = (
    f"(SELECT * FROM {_LABELLED_PREDICTIONS} WHERE task IN ('classification', 'rank'))"
)

_MEAN_IMPORTANCES = """(
    SELECT run_id, feature, count(*) AS folds, avg(importance) AS mean_importance
    FROM fold_importances GROUP BY ALL
)"""


def _rank_sum_auc(scores_sql: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS cards, sum(outlier)::BIGINT AS outliers,
               (sum(outlier * mid_rank) - outliers * (outliers + 1) / 2)
                   / nullif(outliers * (cards - outliers), 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY prediction)
                      + (count(*) OVER (PARTITION BY {group_keys}, prediction) - 1) / 2 AS mid_rank
            FROM {scores_sql})
        GROUP BY {group_keys}
    """


LATEST_RUN_PREDICTIONS = f"""
    SELECT DISTINCT run_id, is_train, card_id, task, model, dataset, shift, saved_at,
                    fold, prediction
    FROM {PREDICTIONS} JOIN (
        SELECT * FROM model_runs WHERE run_id IN (SELECT run_id FROM {PREDICTIONS})
        QUALIFY row_number() OVER (
            PARTITION BY task, model, dataset, shift ORDER BY saved_at DESC, run_id DESC) = 1
    ) USING (run_id)
"""

BASE_MODEL_SUBMISSIONS = f"""
    WITH test AS (SELECT DISTINCT * FROM {PREDICTIONS} WHERE NOT is_train),
    runs AS (SELECT run_id FROM model_runs WHERE run_id IN (SELECT run_id FROM test))
    SELECT run_id, card_id, prediction AS target
    FROM (SELECT unnest((SELECT list(run_id) FROM runs)) AS run_id, card_id
          FROM submission_template)
    LEFT JOIN test USING (run_id, card_id)
"""

REGRESSION_CV_SUMMARY = f"""
    WITH errors AS (SELECT *, pow(target - prediction, 2) AS error FROM {_LABELLED_PREDICTIONS}
                    WHERE task = 'regression')
    SELECT run_id, fold, model, shift, cards, rmse,
           avg(rmse) OVER (PARTITION BY run_id) AS mean_rmse,
           stddev_pop(rmse) OVER (PARTITION BY run_id) AS std_rmse, pooled_rmse
    FROM (SELECT run_id, fold, model, shift, count(*) AS cards, sqrt(avg(error)) AS rmse
          FROM errors GROUP BY ALL)
    JOIN (SELECT run_id, sqrt(avg(error)) AS pooled_rmse FROM errors GROUP BY ALL) USING (run_id)
"""

OUTLIER_AUC = f"""
    SELECT *, avg(auc) OVER (PARTITION BY run_id) AS mean_auc
    FROM ({_rank_sum_auc(_OUTLIER_SCORES, "run_id, fold")})
"""

EXACT_POOLED_OUTLIER_AUC = _rank_sum_auc(
    f"""(SELECT * REPLACE (if(task = 'regression', -prediction, prediction) AS prediction)
         FROM {_LABELLED_PREDICTIONS})""",
    "run_id",
)

OUTLIER_NDCG = f"""
    WITH grouped AS (
        SELECT *, ntile(10) OVER (PARTITION BY run_id, fold ORDER BY card_id) AS query
        FROM {_OUTLIER_SCORES}),
    ranked AS (
        SELECT *, row_number() OVER (in_query ORDER BY prediction DESC, card_id) AS place,
               row_number() OVER (in_query ORDER BY outlier DESC) AS ideal_place
        FROM grouped WINDOW in_query AS (PARTITION BY run_id, fold, query)),
    gains AS (
        SELECT run_id, fold, query,
               sum(outlier / log2(place + 1)) FILTER (place <= 5) AS gain,
               sum(outlier / log2(ideal_place + 1)) FILTER (ideal_place <= 5) AS ideal
        FROM ranked GROUP BY ALL)
    SELECT run_id, fold, count(*)::INT AS group_count, avg(if(ideal = 0, 1, gain / ideal)) AS ndcg
    FROM gains GROUP BY ALL
"""

BEST_ITERATION = """
    WITH curves AS (
        SELECT DISTINCT run_id, fold, boost_round, valid_score,
               if(task = 'regression', valid_score, -valid_score) AS loss
        FROM validation_curves JOIN model_runs USING (run_id) WHERE valid_score IS NOT NULL),
    records AS (
        SELECT *, max(boost_round) OVER (PARTITION BY run_id, fold) AS last_round FROM curves
        QUALIFY coalesce(loss < min(loss) OVER (
            PARTITION BY run_id, fold ORDER BY boost_round
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
    lasting AS (
        SELECT * FROM records
        QUALIFY coalesce(lead(boost_round) OVER (PARTITION BY run_id, fold ORDER BY boost_round)
                         - boost_round > 100, true))
    SELECT run_id, fold, min(boost_round) AS best_round,
           arg_min(valid_score, boost_round) AS best_score,
           max(last_round) - min(boost_round) >= 100 AS stopped,
           floor(avg(min(boost_round)) OVER (PARTITION BY run_id))::INT AS mean_best_round
    FROM lasting GROUP BY run_id, fold
"""

MEAN_IMPORTANCE = f"""
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_importance DESC, feature)::INT
              AS importance_rank
    FROM {_MEAN_IMPORTANCES}
"""

IMPORTANCE_EXTREMES = " UNION ALL ".join(f"""
    SELECT run_id, '{side}' AS side,
           row_number() OVER (PARTITION BY run_id ORDER BY mean_importance {order}, feature)::INT
               AS place,
           feature, mean_importance
    FROM {_MEAN_IMPORTANCES} QUALIFY place <= {limit}
    """ for side, order, limit in (("top", "DESC", 20), ("bottom", "ASC", 10)))

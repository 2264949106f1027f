"""DuckDB reference queries for the audit jobs."""

from cardsignal.plans.shared_sql import CARDS, LOG, PREDICTIONS, PURCHASES

SEGMENT_RULE_AUDIT = f"""
    WITH log AS (
        SELECT *, year(purchase_date) * 12 + month(purchase_date) - month_lag AS implied
        FROM {PURCHASES}),
    usual AS (
        SELECT card_id, implied AS usual_month FROM log GROUP BY card_id, implied
        QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, implied DESC) = 1),
    flagged AS (
        SELECT *, EXISTS (
            SELECT 1 FROM log other
            WHERE other.segment != log.segment AND other.card_id = log.card_id
              AND other.merchant_id = log.merchant_id) AS shared
        FROM log JOIN usual USING (card_id))
    SELECT name AS segment, count(card_id) AS row_count,
           count(*) FILTER (CASE name WHEN 'his' THEN month_lag NOT BETWEEN -13 AND 0
                                      ELSE month_lag NOT BETWEEN 1 AND 2 END) AS lag_out_of_range,
           count(*) FILTER (authorized_flag != 'Y') AS not_authorized,
           count(card_id) - count(merchant_id) AS missing_merchant,
           count(*) FILTER (shared) AS in_other_segment,
           count(card_id) - (SELECT count(*) FROM (SELECT DISTINCT * FROM log WHERE segment = name))
               AS extra_copies,
           count(*) FILTER (implied != usual_month) AS off_reference_month
    FROM (VALUES ('his'), ('new')) segments (name) LEFT JOIN flagged ON segment = name
    GROUP BY name
"""

CARD_COVERAGE_AUDIT = """
    SELECT train IS NOT NULL AS in_train, test IS NOT NULL AS in_test,
           listed IS NOT NULL AS in_template, history IS NOT NULL AS in_history,
           recent IS NOT NULL AS in_new, count(*) AS cards,
           coalesce(sum(history), 0)::BIGINT AS history_rows,
           coalesce(sum(recent), 0)::BIGINT AS new_rows
    FROM (SELECT card_id, 1 AS train FROM train_cards)
    FULL JOIN (SELECT card_id, 1 AS test FROM test_cards) USING (card_id)
    FULL JOIN (SELECT card_id, 1 AS listed FROM submission_template) USING (card_id)
    FULL JOIN (SELECT card_id, count(*) AS history FROM historical_transactions GROUP BY ALL)
        USING (card_id)
    FULL JOIN (SELECT card_id, count(*) AS recent FROM new_merchant_transactions GROUP BY ALL)
        USING (card_id)
    GROUP BY ALL
"""

PREDICTION_COVERAGE_AUDIT = f"""
    WITH cells AS (
        SELECT *, (card_id, is_train) IN (SELECT (card_id, is_train) FROM {CARDS}) AS known
        FROM {PREDICTIONS}),
    counted AS (
        SELECT run_id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS side,
               count(DISTINCT card_id) FILTER (known AND prediction IS NOT NULL) AS usable_cards,
               count(DISTINCT card_id) FILTER (known AND prediction IS NULL) AS unusable_cards,
               (SELECT count(*) FROM {CARDS} card WHERE card.is_train = sides.is_train)
                   - count(DISTINCT card_id) FILTER (known) AS missing_cards,
               count(DISTINCT card_id) FILTER (NOT known) AS unknown_cards,
               count(card_id) - count(DISTINCT card_id) AS extra_rows
        FROM (SELECT run_id, unnest([true, false]) AS is_train FROM model_runs) sides
        LEFT JOIN cells USING (run_id, is_train)
        GROUP BY run_id, is_train)
    SELECT *, unusable_cards + missing_cards + unknown_cards + extra_rows = 0 AS ready FROM counted
"""

_DRIFT_FEATURES = (
    "feature_1",
    "feature_2",
    "feature_3",
    "his_count",
    "his_amount_sum",
    "new_count",
    "new_amount_sum",
    "declines_total",
    "installment_count",
)


def _drift_query(feature: str) -> str:
    return f"""
        SELECT '{feature}' AS feature, avg(value) FILTER (is_train) AS train_mean,
               avg(value) FILTER (NOT is_train) AS test_mean, max(abs(train - test)) AS max_distance
        FROM (
            SELECT *,
                   count_if(is_train) OVER up / nullif(count_if(is_train) OVER (), 0) AS train,
                   count_if(NOT is_train) OVER up / nullif(count_if(NOT is_train) OVER (), 0)
                       AS test
            FROM (SELECT is_train, coalesce({feature}, 0) AS value FROM measured)
            WINDOW up AS (ORDER BY value))
    """


TRAIN_TEST_DRIFT = f"""
    WITH measured AS (
        SELECT * FROM {CARDS} LEFT JOIN (
            SELECT card_id,
                   count(*) FILTER (segment = 'his') AS his_count,
                   sum(amount) FILTER (segment = 'his') AS his_amount_sum,
                   count(*) FILTER (segment = 'new') AS new_count,
                   sum(amount) FILTER (segment = 'new') AS new_amount_sum,
                   count(*) FILTER (authorized_flag = 'N') AS declines_total,
                   count(*) FILTER (installments >= 1 AND installments != 999) AS installment_count
            FROM {LOG} GROUP BY ALL) USING (card_id))
    {" UNION ALL ".join(map(_drift_query, _DRIFT_FEATURES))}
"""

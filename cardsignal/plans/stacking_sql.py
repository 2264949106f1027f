"""DuckDB SQL reference query for the stack's meta-feature matrix."""

from cardsignal.plans.shared_sql import CARDS, PREDICTIONS

_INPUTS = {
    **{f"boost_a_lag_{lag}": ("regression", "boost_a", -lag) for lag in range(5)},
    **{f"boost_b_lag_{lag}": ("regression", "boost_b", -lag) for lag in range(5)},
    "reg_forest_lag_0": ("regression", "reg_forest", 0),
    "boost_a_clf_lag_0": ("classification", "boost_a", 0),
    "boost_b_clf_lag_0": ("classification", "boost_b", 0),
}
_PIVOT_COLUMNS = ", ".join(f"""max(prediction) FILTER (run_id = (
        SELECT max(run_id) FROM model_runs WHERE in_stack AND (task, model, shift) = {base_model}
    )) AS {name}""" for name, base_model in _INPUTS.items())

META_MATRIX = f"""
    SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in _INPUTS)} AS missing_inputs
    FROM (SELECT card_id, is_train, {_PIVOT_COLUMNS}
          FROM {CARDS} LEFT JOIN {PREDICTIONS} USING (card_id, is_train)
          GROUP BY card_id, is_train)
"""

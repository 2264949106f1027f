"""Group-mean baseline for benchmarking the trained models."""

from pyspark.sql import DataFrame

from cardsignal.functions.conditional import only_if
from cardsignal.operators.joins import join_lookup
from cardsignal.operators.small import collect_small
from cardsignal.operators.wide import aggregate
from cardsignal.schemas import ATTRIBUTES


def predict_group_means(cards_df: DataFrame) -> DataFrame:
    """Predict the mean target of cards with the same attributes, cross-validated by ``fold``.

    Each fold's model falls back to its global mean for unseen attributes. Training cards get an
    out-of-fold ``prediction``, and test cards get the mean of all fold models. All models are fit
    in a single aggregation. Training cards without a fold are excluded.
    """
    labelled_df = cards_df.filter("fold IS NOT NULL")
    fold_stats_df = aggregate(
        labelled_df, ["fold"], {"cards": "count(*)", "total": "sum(target)"}
    )
    folds = collect_small(fold_stats_df, ["fold"])
    scoring_df = cards_df.filter("fold IS NOT NULL OR NOT is_train")
    if len(folds) < 2:
        return scoring_df.selectExpr(
            "card_id", "is_train", "fold", "double(NULL) AS prediction"
        )

    agg_exprs, fold_exprs = {"cards": "count(*)"}, {}
    for i, held_out in enumerate(folds):
        train_folds = [fold for fold in folds if fold is not held_out]
        global_mean = sum(fold.total for fold in train_folds) / sum(
            fold.cards for fold in train_folds
        )
        agg_exprs[f"mean_{i}"] = f"avg({only_if(f'fold != {held_out.fold}', 'target')})"
        fold_exprs[held_out.fold] = f"coalesce(mean_{i}, {global_mean}D)"

    when_clauses = " ".join(
        f"WHEN {fold} THEN {expr}" for fold, expr in fold_exprs.items()
    )
    ensemble_expr = f"({' + '.join(fold_exprs.values())}) / {len(fold_exprs)}"
    group_means_df = aggregate(scoring_df, ATTRIBUTES, agg_exprs)
    return join_lookup(
        scoring_df, group_means_df, ATTRIBUTES, weight="cards"
    ).selectExpr(
        "card_id",
        "is_train",
        "fold",
        f"CASE fold {when_clauses} ELSE {ensemble_expr} END AS prediction",
    )

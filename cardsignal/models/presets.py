"""Learner presets in two sizes: ``full`` for production and ``quick`` for trial runs."""

from dataclasses import replace

from cardsignal.evaluation.curves import EARLY_STOPPING_PATIENCE
from cardsignal.models.learners import (
    Boosting,
    DeepForest,
    Forest,
    Learner,
    RegularizedForest,
)
from cardsignal.models.ranker import PairwiseRanker

BOOSTERS = ("boost_a", "boost_b")
MAX_ROUNDS = 65_535

# Production settings. MLlib holds a model in a single process, so the forest's depth is capped to
# allow at most 511 nodes per tree, regardless of data size. The deep forest uses batches instead.
FULL_PRESETS = {
    "boost_a": Boosting(
        trees=MAX_ROUNDS,
        step=0.005,
        depth=9,
        leaf_rows=150,
        row_share=0.88,
        feature_share=0.88,
        patience=EARLY_STOPPING_PATIENCE,
    ),
    "boost_b": Boosting(
        trees=MAX_ROUNDS,
        step=0.01,
        depth=7,
        leaf_rows=50,
        row_share=0.67,
        feature_share=0.76,
        patience=EARLY_STOPPING_PATIENCE,
    ),
    "forest": Forest(trees=3_000, depth=8, leaf_rows=5),
    "deep_forest": DeepForest(trees=3_000),
    "reg_forest": RegularizedForest(trees=100),
    "ranker": PairwiseRanker(),
}

# Fewer, shallower trees and higher learning rates. These still train on all rows and features.
QUICK_PRESETS = {
    "boost_a": replace(
        FULL_PRESETS["boost_a"], trees=8, step=0.3, depth=3, patience=None
    ),
    "boost_b": replace(
        FULL_PRESETS["boost_b"], trees=8, step=0.25, depth=2, patience=None
    ),
    "forest": replace(FULL_PRESETS["forest"], trees=20, depth=5, leaf_rows=10, bins=16),
    "deep_forest": replace(FULL_PRESETS["deep_forest"], trees=24, bins=16),
    "reg_forest": replace(FULL_PRESETS["reg_forest"], trees=20),
    "ranker": FULL_PRESETS["ranker"],
}

# Overrides of the quick presets for early stopping and for hyperparameter search trials.
QUICK_EARLY_STOPPING = {"trees": 12, "patience": 3}
QUICK_TUNING = {model: {"trees": 4} for model in BOOSTERS}

PRESETS_BY_SIZE = {"full": FULL_PRESETS, "quick": QUICK_PRESETS}


def preset(model: str, size: str = "full", **settings: float | None) -> Learner:
    """Look up a learner in ``PRESETS_BY_SIZE`` and apply any ``settings`` as overrides."""
    if size not in PRESETS_BY_SIZE:
        raise ValueError(
            f"Unknown size {size!r}; choose from {sorted(PRESETS_BY_SIZE)}."
        )
    if model not in PRESETS_BY_SIZE[size]:
        raise ValueError(
            f"Unknown model {model!r}; choose from {sorted(PRESETS_BY_SIZE[size])}."
        )
    return apply_overrides(PRESETS_BY_SIZE[size][model], **settings)


def get_early_stopping_preset(
    model: str, size: str = "full", **settings: float | None
) -> Learner:
    """Return a ``preset``, with early stopping enabled for boosters of any size."""
    quick_overrides = (
        QUICK_EARLY_STOPPING if size == "quick" and model in BOOSTERS else {}
    )
    return apply_overrides(preset(model, size, **quick_overrides), **settings)


def apply_overrides(learner: Learner, **settings: float | None) -> Learner:
    """Return a copy of the learner with ``settings`` applied, ignoring ``None`` values."""
    overrides = {name: value for name, value in settings.items() if value is not None}
    if unknown_names := [name for name in overrides if not hasattr(learner, name)]:
        raise ValueError(f"{type(learner).__name__} has no settings {unknown_names}.")
    return replace(learner, **overrides)

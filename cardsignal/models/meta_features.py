"""Meta-features for stacking: a random forest's out-of-fold class probabilities."""

from contextlib import ExitStack
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsignal.features.store import FeatureStore
from cardsignal.functions.labels import META_OUTLIER_THRESHOLD, bin_label, outlier_label
from cardsignal.models.experiment import Experiment
from cardsignal.models.presets import preset
from cardsignal.models.tasks import Task
from cardsignal.schemas import CARD_KEY

# A separate seed keeps the forest's folds independent of those used by downstream models.
META_SEED = 1412

# Keyed by number of classes: the binary outlier label and the four loyalty bands.
META_TASKS = {
    2: Task(
        "meta_outlier", outlier_label(below=META_OUTLIER_THRESHOLD), "auc", classes=2
    ),
    4: Task("meta_band", bin_label(), "auc", classes=4),
}
META_COLUMNS = {2: ["meta_probability"], 4: META_TASKS[4].outputs}


def meta_features(
    store: FeatureStore,
    classes: int,
    size: str = "full",
    seed: int = META_SEED,
    model: str = "forest",
) -> DataFrame:
    """Load or build each card's ``META_COLUMNS``, with the ``label`` and ``fold`` used to fit them.

    ``model`` is the preset name, either ``forest`` or ``deep_forest``.
    """
    if classes not in META_TASKS:
        raise ValueError(
            f"Meta features have {sorted(META_TASKS)} classes, not {classes}."
        )
    experiment = Experiment(model, preset(model, size), META_TASKS[classes], seed=seed)

    def build() -> DataFrame:
        predictions_df = experiment.run(store).predictions
        renamed_df = predictions_df.withColumnRenamed("prediction", "meta_probability")
        return renamed_df.select(*CARD_KEY, "label", "fold", *META_COLUMNS[classes])

    parameters = asdict(experiment.learner) | store.domain.parameters
    return store.stored(
        "meta_features", build, classes=classes, seed=seed, **parameters
    )


def matrix_with_meta_features(
    store: FeatureStore,
    classes: int,
    size: str = "full",
    seed: int = META_SEED,
    shift: int = 0,
    model: str = "forest",
) -> DataFrame:
    """Load or build the feature matrix with ``META_COLUMNS`` joined as additional features."""

    def build() -> DataFrame:
        meta_df = meta_features(store, classes, size, seed, model).drop("label", "fold")
        renamed_df = meta_df.withColumnsRenamed(
            {"card_id": "of_card", "is_train": "of_train"}
        )
        # Avoid making is_train a second equi-join key, which would shuffle the feature matrix.
        join_condition = expr(
            "card_id = of_card AND IF(is_train, of_train, NOT of_train)"
        )
        matrix_df = stack.enter_context(store.matrix_for_join(shift))
        return matrix_df.join(
            renamed_df.hint("shuffle_hash"), join_condition, "left"
        ).drop("of_card", "of_train")

    parameters = {"classes": classes, "size": size, "seed": seed, "shift": shift}
    if model != "forest":
        parameters["model"] = model
    parameters |= store.domain.parameters
    with ExitStack() as stack:
        return store.stored("feature_matrix_with_meta", build, **parameters)

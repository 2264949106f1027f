"""Jobs that cross-validate one model type on the feature matrix.

Train cards get out-of-fold predictions, and test cards get the mean prediction of all fold models.
Every job logs its fold scores and feature importances and writes them to the
workspace. ``size`` selects the ``full`` or ``quick`` settings in ``models.presets``.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from cardsignal.features.domain import Domain
from cardsignal.features.store import FeatureStore
from cardsignal.models.experiment import (
    DATASET,
    Experiment,
    Outcome,
    load_training_data,
)
from cardsignal.models.inputs import FeatureLayout, TrainingData
from cardsignal.models.meta_features import (
    META_COLUMNS,
    META_SEED,
    matrix_with_meta_features,
    meta_features,
)
from cardsignal.models.presets import BOOSTERS, preset
from cardsignal.models.tasks import (
    IS_TEST_CARD,
    OUTLIER,
    OUTLIER_RANK,
    infer_task,
    get_task,
)
from cardsignal.operators.folds import FOLD_COUNT, FOLD_SEED, assign_stratified_folds
from cardsignal.operators.wide import union_all
from cardsignal.schemas import CARD_KEY
from cardsignal.session import map_concurrently, run_concurrently
from cardsignal.sources.workspace import Commit, Workspace


def train_loyalty_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    recompute: bool = False,
    model: str = "boost_a",
    task: str = "regression",
    shift: int = 0,
    folds: int = FOLD_COUNT,
    seed: int = FOLD_SEED,
    size: str = "full",
    rounds: int | None = None,
    meta_classes: int | None = None,
    dataset: str = DATASET,
    save: bool = True,
    domain: str | Domain = "usual",
) -> DataFrame:
    """Train cross-validated models and build a submission from raw cards and purchases.

    This is the general entry point: any preset ``model`` on any ``task`` and ``shift``. ``rounds``
    overrides the preset's number of trees, and ``meta_classes`` of 2 or 4 adds the meta features.
    With ``save``, the models, predictions, importances and submission are written to the workspace,
    tagged by task, model, ``dataset`` and shift. ``domain="discovered"`` generates features for
    all lags and category values in the transaction log; the domain is saved with the models.
    """
    learner = preset(model, size, trees=rounds)
    experiment = Experiment(model, learner, get_task(task), shift, dataset, folds, seed)
    store = FeatureStore(
        spark,
        data_dir,
        workspace,
        recompute,
        domain=domain,
        bucketed=bool(meta_classes),
    )
    data = None
    if meta_classes:
        matrix = matrix_with_meta_features(store, meta_classes, size, shift=shift)
        data = experiment.data(store, matrix, META_COLUMNS[meta_classes])

    result = experiment.run(store, data)
    if save:
        run_concurrently(
            spark,
            result.save_models,
            result.store_predictions,
            result.write_importances,
            lambda: result.write_submission(store.tables.read("submission_template")),
        )
    return _select_loyalty_predictions(result)


def get_or_train_run(
    workspace: Workspace, data_dir: str, tags: dict[str, Any], **options: Any
) -> Commit:
    """Return the latest run for ``tags``, training with ``options`` if it is missing or corrupt."""
    entry = workspace.entry("models", **tags)
    if not (commit := entry.latest()) or not commit.is_intact():
        train_loyalty_model(
            workspace.spark, data_dir, workspace.root, **tags, **options
        )
    return entry.latest()


def shifted_boosted_regression(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    size: str = "full",
    shift: int = -2,
) -> DataFrame:
    """Train a boosted regressor with an earlier cutoff so that it learns from older behaviour."""
    experiment = Experiment("boost_b", preset("boost_b", size), shift=shift)
    result = experiment.run(FeatureStore(spark, data_dir, workspace))
    result.store_predictions()
    return _select_loyalty_predictions(result)


def forest_regression(
    spark: SparkSession, data_dir: str, workspace: str | None = None, size: str = "full"
) -> DataFrame:
    """Predict each card's loyalty score with a random forest."""
    experiment = Experiment("forest", preset("forest", size))
    return _select_loyalty_predictions(
        experiment.run(FeatureStore(spark, data_dir, workspace))
    )


def regularized_forest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    size: str = "full",
    label: str = "target",
) -> DataFrame:
    """Predict loyalty with a shallow forest whose leaf values are regularized.

    ``label`` is a SQL expression over ``target``. If it is binary, such as ``target < -33``,
    the predictions are probabilities and are evaluated by AUC.
    """
    store = FeatureStore(spark, data_dir, workspace)
    task = infer_task(store.tables.train, label)
    return _select_loyalty_predictions(
        Experiment("reg_forest", preset("reg_forest", size), task).run(store)
    )


def boosted_outlier_classifier(
    spark: SparkSession, data_dir: str, workspace: str | None = None, size: str = "full"
) -> DataFrame:
    """Predict each card's outlier probability with both boosting presets on the same folds."""
    store = FeatureStore(spark, data_dir, workspace)
    data = load_training_data(store)

    def run_classifier(model: str) -> DataFrame:
        result = Experiment(model, preset(model, size), OUTLIER).run(store, data)
        result.store_predictions()
        return _select_outlier_predictions(result, "probability").select(
            lit(model).alias("preset"), "*"
        )

    return union_all(map_concurrently(spark, run_classifier, BOOSTERS))


def forest_outlier_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    size: str = "full",
    model: str = "forest",
) -> DataFrame:
    """Predict each card's outlier probability with the ``forest`` or ``deep_forest`` preset."""
    experiment = Experiment(model, preset(model, size), OUTLIER)
    return _select_outlier_predictions(
        experiment.run(FeatureStore(spark, data_dir, workspace)), "probability"
    )


def outlier_ranker(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Rank outliers above the other cards in each query group, evaluated by NDCG@5."""
    experiment = Experiment("ranker", preset("ranker"), OUTLIER_RANK)
    return _select_outlier_predictions(
        experiment.run(FeatureStore(spark, data_dir, workspace)), "score"
    )


def boosted_outlier_ranker(
    spark: SparkSession, data_dir: str, workspace: str | None = None, size: str = "full"
) -> DataFrame:
    """Rank outliers as in ``outlier_ranker``, using boosted trees instead of a linear model."""
    experiment = Experiment("boost_a", preset("boost_a", size), OUTLIER_RANK)
    return _select_outlier_predictions(
        experiment.run(FeatureStore(spark, data_dir, workspace)), "score"
    )


def adversarial_validation(
    spark: SparkSession, data_dir: str, workspace: str | None = None, size: str = "full"
) -> DataFrame:
    """Detect drift by training a classifier to distinguish test cards from train cards.

    A ``fold_auc`` near 0.5 indicates similar distributions. Otherwise, the reported importances
    show which features have drifted.
    """
    store = FeatureStore(spark, data_dir, workspace)
    cards = store.tables.cards
    matrix, folds, card_count = run_concurrently(
        spark,
        store.matrix,
        lambda: assign_stratified_folds(cards, "is_train"),
        cards.count,
    )

    def add_folds(assembled_df: DataFrame, num_partitions: int) -> DataFrame:
        # Using is_train as a second join key would shuffle the features again.
        folds_df = folds.repartition(num_partitions, "card_id").withColumnRenamed(
            "is_train", "of_train"
        )
        joined_df = assembled_df.join(folds_df, "card_id")
        return joined_df.filter("IF(is_train, of_train, NOT of_train)").drop("of_train")

    layout = FeatureLayout(kind="double")
    data = TrainingData.of(matrix, layout, FOLD_COUNT, card_count, add_folds=add_folds)
    result = Experiment("boost_a", preset("boost_a", size), IS_TEST_CARD).run(
        store, data
    )

    aucs = lit([result.scores.by_fold.get(fold) for fold in range(FOLD_COUNT)])
    fold_auc = get(aucs.cast("array<double>"), "fold").alias("fold_auc")
    test_probability = col("prediction").alias("test_probability")
    return result.predictions.select(*CARD_KEY, "fold", test_probability, fold_auc)


def outlier_meta_feature(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    recompute: bool = False,
    size: str = "full",
    seed: int = META_SEED,
    model: str = "forest",
) -> DataFrame:
    """Store a forest's out-of-fold outlier probability, and join it to the matrix as a feature."""
    store = FeatureStore(spark, data_dir, workspace, recompute, bucketed=True)
    matrix_with_meta_features(store, 2, size, seed, model=model)
    return meta_features(store, 2, size, seed, model)


def target_bin_meta_features(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    recompute: bool = False,
    size: str = "full",
    seed: int = META_SEED,
    model: str = "forest",
) -> DataFrame:
    """Store a forest's out-of-fold probabilities for the four target bins as features.

    Train cards outside all bins are scored but excluded from training.
    """
    store = FeatureStore(spark, data_dir, workspace, recompute)
    return meta_features(store, 4, size, seed, model).withColumnRenamed(
        "label", "target_bin"
    )


def _select_loyalty_predictions(result: Outcome) -> DataFrame:
    return result.predictions.select(*CARD_KEY, "target", "fold", "prediction")


def _select_outlier_predictions(result: Outcome, output: str) -> DataFrame:
    return result.predictions.selectExpr(
        *CARD_KEY, "label AS outlier", "fold", f"prediction AS {output}"
    )

"""Tree-based learners. Each holds its hyperparameters and fits a model for one fold."""

import math
import zlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched
from typing import ClassVar

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Interaction
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cardsignal.models.batched_forest import BatchedForest
from cardsignal.models.boosting import fit_boosted_trees
from cardsignal.models.deep_trees import BinnedCards
from cardsignal.models.running_scores import BLOCK_TREES, RunningScores
from cardsignal.models.saved_trees import TRAVERSAL_TREE_THRESHOLD, SavedTrees
from cardsignal.models.tasks import Task
from cardsignal.models.tree_arrays import TreeArrays
from cardsignal.models.tree_walks import Scorer
from cardsignal.operators.wide import aggregate
from cardsignal.session import cut_lineage, get_shared_folder
from cardsignal.sources.files import Files

# With early stopping, the initial number of rounds is this multiple of the patience. Later folds
# start with the first fold's stopping round times a safety factor.
OPENING_PATIENCES = 4
INITIAL_ROUNDS_FACTOR = 1.5

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30

# Regression trees are scored as flat arrays, which use about 1/16 of the memory per node of an
# MLlib model.
ARRAY_SAVING = 16


@dataclass(frozen=True)
class LearningCurve:
    """Per-round metric values up to the stopping round. ``train`` is empty unless logged."""

    train: list[float]
    valid: list[float]
    best_round: int

    @property
    def best_score(self) -> float:
        """The validation score of the best round."""
        return self.valid[self.best_round - 1]


@dataclass(frozen=True)
class FoldModel:
    """A fitted model for one fold, with normalised gain-based feature importances.

    ``curve`` is set for boosters trained with early stopping. ``size_scores`` is set for deep
    regression forests and holds the validation error after each additional tree. ``scorer``
    computes the pipeline's predictions for a batch of rows.
    """

    pipeline: PipelineModel | BatchedForest
    importances: list[float] = field(default_factory=list)
    curve: LearningCurve | None = None
    size_scores: list[float] = field(default_factory=list)
    scorer: Scorer | None = field(default=None, repr=False, compare=False)


class Learner(ABC):
    """Base class for a model family and its hyperparameters.

    ``metrics`` lists the supported task metrics, ``bounds`` defines the hyperparameter search
    space, and ``log_scale`` requests log-scaled features. If ``needs_vectors`` is false, the learner
    also accepts the ``FeatureLayout.parts`` struct, which is much cheaper to build than a vector.
    """

    metrics: ClassVar[tuple[str, ...]] = ("rmse", "auc")
    bounds: ClassVar[dict[str, tuple]] = {}
    log_scale: ClassVar[bool] = False
    needs_vectors: ClassVar[bool] = True

    @abstractmethod
    def fit(
        self, train: DataFrame, valid: DataFrame, task: Task, seed: int
    ) -> FoldModel:
        """Fit a model that predicts ``label`` from ``features``.

        ``valid`` may influence the model only through early stopping.
        """

    @property
    def needs_scout(self) -> bool:
        """Whether to fit a pilot fold first and pass it to ``informed_by`` for the other folds."""
        return False

    def informed_by(self, pilot_model: FoldModel) -> "Learner":
        """Return a learner that uses the pilot fold's results to fit the same models faster."""
        return self


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees for least-squares regression, binary classification or ranking.

    For ranking, each row is weighted by its number of positive-negative pairs in its query group.
    The weighted squared error then bounds the pairwise error without materialising any pairs.

    If ``patience`` is set, training stops after that many rounds without improvement in the
    validation metric and keeps the best round's model. That round is selected on the fold that is
    later scored, so the score is slightly optimistic. Training RMSE is also logged. Training AUC
    and NDCG need a sort for every round, so they are logged only if ``log_training`` is set.
    """

    trees: int
    step: float
    depth: int
    leaf_rows: int
    row_share: float
    feature_share: float
    bins: int = 32
    patience: int | None = None
    log_training: bool = field(default=False, repr=False, compare=False)
    opening_rounds: int | None = field(default=None, repr=False, compare=False)

    metrics = ("rmse", "auc", "ndcg")
    needs_vectors = False
    bounds = {
        "depth": (4, 12),
        "leaf_rows": (10, 300),
        "row_share": (0.5, 1.0),
        "feature_share": (0.5, 1.0),
    }

    @property
    def needs_scout(self) -> bool:
        return (
            self.patience is not None and OPENING_PATIENCES * self.patience < self.trees
        )

    def informed_by(self, pilot_model: FoldModel) -> Learner:
        return replace(
            self,
            opening_rounds=math.ceil(
                INITIAL_ROUNDS_FACTOR * len(pilot_model.curve.valid)
            ),
        )

    def fit(
        self, train: DataFrame, valid: DataFrame, task: Task, seed: int
    ) -> FoldModel:
        if task.ranks:
            train = with_pair_weights(train)
        if self.patience is not None and valid.isEmpty():
            raise ValueError("Early stopping needs at least one card in every fold.")
        with Files.scratch_folder(train.sparkSession) as temp_dir:
            if self.patience is None:
                return _load_model_with_scorer(
                    fit_boosted_trees(
                        self._estimator(task, self.trees, seed), train, temp_dir
                    )
                )
            return self._fit_until_stopped(train, valid, task, seed, temp_dir)

    def _fit_until_stopped(
        self, train: DataFrame, valid: DataFrame, task: Task, seed: int, temp_dir: str
    ) -> FoldModel:
        """Fit with early stopping, evaluating rounds in blocks, and return the best round's model.

        When the round budget is exhausted, it is doubled and the model is refit from scratch.
        Training depends only on the data and seed, so the refit reproduces the earlier trees and
        evaluation resumes where it left off. If rounding error changes a split, evaluation restarts.
        """
        rounds = self.opening_rounds or OPENING_PATIENCES * self.patience
        create_evaluator = partial(RunningScores, valid, task, trees=self.trees)
        ensemble = None
        blocks = []
        valid_evaluator = create_evaluator()
        stop_round = self.trees
        while len(valid_evaluator.scores) < stop_round:
            estimator = self._estimator(task, min(rounds, self.trees), seed)
            previous_ensemble = ensemble
            ensemble = fit_boosted_trees(estimator, train, temp_dir)
            if previous_ensemble and not ensemble.begins_with(previous_ensemble):
                blocks, valid_evaluator = [], create_evaluator()
            for block in ensemble.blocks(
                len(valid_evaluator.scores), BLOCK_TREES, temp_dir
            ):
                valid_evaluator.add(block)
                blocks.append(block)
                best_iteration = best_round(valid_evaluator.losses, self.patience)
                stop_round = min(best_iteration + self.patience, self.trees)
                if stop_round <= len(valid_evaluator.scores):
                    break
            rounds *= 2

        train_evaluator = RunningScores(train, task, trees=len(valid_evaluator.scores))
        if self.log_training or task.metric == "rmse":
            for block in blocks:
                train_evaluator.add(block)
        curve = LearningCurve(
            train_evaluator.scores[:stop_round],
            valid_evaluator.scores[:stop_round],
            best_iteration,
        )
        return _load_model_with_scorer(
            ensemble.part(range(best_iteration), temp_dir), curve
        )

    def _estimator(self, task: Task, rounds: int, seed: int) -> Estimator:
        # MLlib fits twice the residual in each round, so halve the step to get standard shrinkage.
        estimator = (GBTClassifier if task.classes else GBTRegressor)(
            maxIter=rounds,
            stepSize=self.step / 2,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=seed,
        )
        return estimator.setWeightCol("pairs") if task.ranks else estimator


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest. Each split considers all n features, or sqrt(n) for classification."""

    trees: int
    depth: int
    leaf_rows: int
    bins: int = 32

    bounds = {"depth": (4, 12), "leaf_rows": (5, 300)}

    def fit(
        self, train: DataFrame, valid: DataFrame, task: Task, seed: int
    ) -> FoldModel:
        model = self._estimator(task, self.trees, seed).fit(train)
        if task.classes or self.trees > TRAVERSAL_TREE_THRESHOLD:
            return _to_fold_model(model)
        with Files.scratch_folder(train.sparkSession) as temp_dir:
            return _load_model_with_scorer(
                SavedTrees.of(train.sparkSession, model, temp_dir)
            )

    def _estimator(self, task: Task, trees: int, seed: int) -> Estimator:
        return (RandomForestClassifier if task.classes else RandomForestRegressor)(
            numTrees=trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.leaf_rows,
            featureSubsetStrategy="sqrt" if task.classes else "all",
            seed=seed,
        )


@dataclass(frozen=True)
class DeepForest(Forest):
    """A random forest of fully grown trees, whose size scales with the training set.

    Trees are trained, saved and scored in batches sized to stay within ``batch_nodes``, with at
    least one tree per batch. Fitting raises ``ValueError`` if a single tree could use more memory
    than ``batch_nodes`` MLlib nodes; increase ``leaf_rows`` to shrink the trees. Classification uses
    MLlib. Regression uses ``deep_trees`` and also records the validation error after each tree.
    """

    depth: int = MAX_TREE_DEPTH
    leaf_rows: int = 1
    batch_nodes: int = 1_000_000

    bounds = {"depth": (8, MAX_TREE_DEPTH), "leaf_rows": (1, 50)}

    def fit(
        self, train: DataFrame, valid: DataFrame, task: Task, seed: int
    ) -> FoldModel:
        fit_batches = self._classifiers if task.classes else self._regressors
        forest = BatchedForest(train.sparkSession, list(fit_batches(train, task, seed)))
        valid_evaluator = RunningScores(valid, task, averaged=True, trees=self.trees)
        if task.metric == "rmse":
            for block in TreeArrays.blocks(forest.batches):
                valid_evaluator.add(block)
        return FoldModel(
            forest, forest.importances(), size_scores=valid_evaluator.scores
        )

    def batch_trees(self, cards: int, saving: int = ARRAY_SAVING) -> int:
        """Return the number of trees per batch for a training set with ``cards`` rows."""
        max_nodes = 2 * min(2**self.depth, max(cards // self.leaf_rows, 1))
        if max_nodes > self.batch_nodes * saving:
            raise ValueError(
                f"One tree on {cards} cards can have {max_nodes} nodes. Raise leaf_rows, or raise "
                f"batch_nodes from {self.batch_nodes} if there is memory for that."
            )
        return min(max(self.batch_nodes // max_nodes, 1), BLOCK_TREES)

    def _classifiers(
        self, train: DataFrame, task: Task, seed: int
    ) -> Iterator[SavedTrees]:
        spark = train.sparkSession
        batch_size = self.batch_trees(train.count(), saving=1)
        for start in range(0, self.trees, batch_size):
            estimator = self._estimator(
                task,
                min(batch_size, self.trees - start),
                _derive_batch_seed(seed, start),
            )
            batch_dir = SavedTrees.of(
                spark, estimator.fit(train), get_forest_dir(spark)
            ).folder
            yield SavedTrees(spark, batch_dir)

    def _regressors(
        self, train: DataFrame, task: Task, seed: int
    ) -> Iterator[SavedTrees]:
        binned = BinnedCards.of(train, self.bins, self.depth, self.leaf_rows)
        batch_size = self.batch_trees(binned.cards)
        forest_dir = get_forest_dir(train.sparkSession)
        seeds = [
            _derive_batch_seed(seed, tree_index) for tree_index in range(self.trees)
        ]
        partial_trees = (
            tree
            for seed_batch in batched(seeds, BLOCK_TREES)
            for tree in binned.crowns(seed_batch)
        )
        for batch in batched(partial_trees, batch_size):
            estimator = self._estimator(task, len(batch), seed)
            with binned.nodes(batch) as nodes:
                yield SavedTrees.of_nodes(
                    nodes, estimator, binned.rules.width, forest_dir
                )


@dataclass(frozen=True)
class RegularizedForest(Learner):
    """An additive ensemble of shallow trees with jointly fitted, regularised leaf values.

    A random forest provides the tree structures. The leaves are then one-hot encoded as inputs to
    an elastic-net linear regression, or logistic regression for binary classification. Penalties
    are relative to the total loss and scaled by the label's dispersion, so they carry over to other
    labels. ``l2`` is multiplied by the number of trees, so it carries over to other forest sizes.
    """

    trees: int
    depth: int = 4
    bins: int = 10
    leaf_rows: int = 20
    l1: float = 2.0
    l2: float = 8.0

    bounds = {"l1": (0.1, 20.0), "l2": (1.0, 50.0)}

    def fit(
        self, train: DataFrame, valid: DataFrame, task: Task, seed: int
    ) -> FoldModel:
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.leaf_rows,
            leafCol="leaves",
            predictionCol="forest_mean",
            seed=seed,
        ).fit(train)
        # With a single nominal vector as input, Interaction simply one-hot encodes it.
        leaf_encoder = Interaction(inputCols=["leaves"], outputCol="in_leaf")

        num_rows, variance = train.selectExpr("count(*)", "var_pop(label)").first()
        penalty = self.l1 + self.l2 * self.trees
        label_scale = variance if task.classes else math.sqrt(variance)
        linear_model = (LogisticRegression if task.classes else LinearRegression)(
            featuresCol="in_leaf",
            regParam=penalty * label_scale / num_rows,
            elasticNetParam=self.l1 / penalty,
            standardization=False,
        ).fit(leaf_encoder.transform(forest.transform(train)))
        pipeline = PipelineModel([forest, leaf_encoder, linear_model])
        return FoldModel(pipeline, forest.featureImportances.toArray().tolist())


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the one-based round with the lowest loss under early stopping with ``patience``."""
    best_index = 0
    for index, loss in enumerate(losses):
        if index - best_index > patience:
            break
        if loss < losses[best_index]:
            best_index = index
    return best_index + 1


def with_pair_weights(cards: DataFrame) -> DataFrame:
    """Add a ``pairs`` weight: the opposite-class row count in the same ``group_no``, at least 1."""
    class_counts_df = cut_lineage(
        aggregate(cards, ["group_no", "label"], {"pairs": "count(*)"})
    )
    opposite_counts_df = class_counts_df.withColumn("label", 1 - col("label"))
    # Small enough to broadcast: at most two rows per group.
    weighted_df = cards.join(
        broadcast(opposite_counts_df), ["group_no", "label"], "left"
    )
    return weighted_df.fillna({"pairs": 1})


def get_forest_dir(spark: SparkSession) -> str:
    """Return the staging directory for deep forest batches not yet saved to a workspace."""
    return f"{get_shared_folder(spark)}/forests"


def _derive_batch_seed(seed: int, first_tree_index: int) -> int:
    """Derive a batch's seed by hashing.

    MLlib adds the partition index to the seed, so nearby seeds would produce shared samples.
    """
    return zlib.crc32(f"{seed}:{first_tree_index}".encode())


def _load_model_with_scorer(
    saved_trees: SavedTrees, curve: LearningCurve | None = None
) -> FoldModel:
    return replace(
        _to_fold_model(saved_trees.load(), curve), scorer=saved_trees.scorer()
    )


def _to_fold_model(model: Model, curve: LearningCurve | None = None) -> FoldModel:
    return FoldModel(
        PipelineModel([model]), model.featureImportances.toArray().tolist(), curve
    )

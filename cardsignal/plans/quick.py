"""Training jobs with ``size="quick"``, for smoke testing a dataset or cluster in minutes.

They fit fewer, shallower trees with a higher learning rate, but still use all cards and features.
"""

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardsignal.plans import ensemble, scoring, selection, training

Job = Callable[..., DataFrame]


def _with_quick_settings(job: Job) -> Job:
    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, **options: Any) -> DataFrame:
        return job(spark, data_dir, size="quick", **options)

    return wrapper


train_loyalty_model = _with_quick_settings(training.train_loyalty_model)
shifted_boosted_regression = _with_quick_settings(training.shifted_boosted_regression)
forest_regression = _with_quick_settings(training.forest_regression)
regularized_forest = _with_quick_settings(training.regularized_forest)
boosted_outlier_classifier = _with_quick_settings(training.boosted_outlier_classifier)
forest_outlier_classifier = _with_quick_settings(training.forest_outlier_classifier)
boosted_outlier_ranker = _with_quick_settings(training.boosted_outlier_ranker)
adversarial_validation = _with_quick_settings(training.adversarial_validation)
outlier_meta_feature = _with_quick_settings(training.outlier_meta_feature)
target_bin_meta_features = _with_quick_settings(training.target_bin_meta_features)
saved_model_scoring = _with_quick_settings(scoring.saved_model_scoring)
score_with_saved_models = _with_quick_settings(scoring.score_with_saved_models)
score_with_saved_ensemble = _with_quick_settings(scoring.score_with_saved_ensemble)
saved_model_split_counts = _with_quick_settings(selection.saved_model_split_counts)
learned_feature_importance = _with_quick_settings(selection.learned_feature_importance)
early_stopped_boosting = _with_quick_settings(selection.early_stopped_boosting)
early_stopped_outlier_models = _with_quick_settings(
    selection.early_stopped_outlier_models
)
outlier_training_curves = _with_quick_settings(selection.outlier_training_curves)
tuned_deep_forest = _with_quick_settings(selection.tuned_deep_forest)
tuned_run_submission = _with_quick_settings(selection.tuned_run_submission)
tune_and_train = _with_quick_settings(selection.tune_and_train)
train_evaluate_stack = _with_quick_settings(ensemble.train_evaluate_stack)
shift_ensemble_submission = _with_quick_settings(ensemble.shift_ensemble_submission)

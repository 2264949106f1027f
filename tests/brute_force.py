"""Naive reference implementations of the metrics and ridge regression, for small inputs."""

import numpy as np


def rmse(labels, predictions) -> float:
    return float(np.sqrt(np.mean((np.asarray(labels) - np.asarray(predictions)) ** 2)))


def auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    is_positive = np.asarray(labels) == 1
    scores = np.asarray(scores)
    margins = np.subtract.outer(scores[is_positive], scores[~is_positive])
    return float((np.sign(margins).mean() + 1) / 2)


def ndcg(labels, scores, groups: int, depth: int = 5) -> float:
    """Compute mean NDCG over consecutive groups of cards. Inputs must be sorted by card ID."""
    group_ndcgs = []
    for indices in np.array_split(np.arange(len(labels)), groups):
        gains, sort_keys = np.asarray(labels)[indices], -np.asarray(scores)[indices]
        dcg, ideal_dcg = (
            sum(
                gain / np.log2(rank + 2)
                for rank, gain in enumerate(ranked_gains[:depth])
            )
            for ranked_gains in (
                gains[np.argsort(sort_keys, kind="stable")],
                np.sort(gains)[::-1],
            )
        )
        group_ndcgs.append(dcg / ideal_dcg if ideal_dcg else 1.0)
    return float(np.mean(group_ndcgs))


def ridge(inputs, target, alpha: float) -> tuple[np.ndarray, float]:
    """Fit ridge regression by least squares, adding one L2 penalty row per coefficient."""
    inputs = np.asarray(inputs)
    n_samples, n_features = inputs.shape
    design_matrix = np.block(
        [
            [inputs, np.ones((n_samples, 1))],
            [np.sqrt(alpha) * np.eye(n_features), np.zeros((n_features, 1))],
        ]
    )
    solution = np.linalg.lstsq(design_matrix, np.append(target, np.zeros(n_features)))[
        0
    ]
    return solution[:-1], solution[-1]

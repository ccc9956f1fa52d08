"""Brute-force reference implementations for validating the distributed algorithms."""

import math
from collections import Counter

import numpy as np


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array(
        [np.linalg.norm(points - center, axis=1) for center in centers]
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def standardize(points: np.ndarray) -> np.ndarray:
    stddevs = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)


def run_lloyd_kmeans(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(20):
        labels, _ = nearest(points, centers)
        new_centers = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centers)
            ]
        )
        centers, shift = (
            new_centers,
            np.linalg.norm(new_centers - centers, axis=1).max(),
        )
        if shift <= 1e-4:
            break
    return centers, np.bincount(labels, minlength=len(centers))


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, label in zip(points, labels):
        sq_distances = np.square(points - point).sum(axis=1)
        intra_distances = sq_distances[labels == label]
        inter_means = [
            sq_distances[labels == other].mean() for other in set(labels) - {label}
        ]
        if len(intra_distances) == 1 or not inter_means:
            scores.append(0.0)
            continue
        within = intra_distances.sum() / (len(intra_distances) - 1)
        between = min(inter_means)
        scores.append((between - within) / max(within, between))
    return np.array(scores)


def weighted_densities(points: np.ndarray, components: list[tuple]) -> np.ndarray:
    densities = []
    for weight, mean, cov in components:
        centered = points - mean
        sq_mahalanobis = (centered @ np.linalg.inv(cov) * centered).sum(axis=1)
        densities.append(
            weight
            * np.exp(-sq_mahalanobis / 2)
            / math.sqrt(np.linalg.det(2 * math.pi * cov))
        )
    return np.array(densities)


def init_components_from_groups(values: np.ndarray, groups: np.ndarray) -> list[tuple]:
    subsets = [values[groups == group] for group in (0, 1)]
    return [
        (
            len(subset) / len(values),
            subset.mean(keepdims=True),
            np.array([[max(subset.var(), 1e-6)]]),
        )
        for subset in subsets
    ]


def em_history(
    points: np.ndarray, initial_components: list[tuple], ridge: float = 0.0
) -> list[tuple]:
    """Return the components after each EM update, paired with the log-likelihood before it."""
    history = [(initial_components, None)]
    while len(history) <= 100:
        components, prev_log_likelihood = history[-1]
        densities = weighted_densities(points, components) + 2.0**-52
        log_likelihood = np.log(densities.sum(axis=0)).sum()
        new_components = []
        for responsibilities in densities / densities.sum(axis=0):
            mean = responsibilities @ points / responsibilities.sum()
            cov = (
                (points - mean).T
                * responsibilities
                @ (points - mean)
                / responsibilities.sum()
            )
            np.fill_diagonal(cov, np.maximum(cov.diagonal() + ridge, 1e-6))
            new_components.append((responsibilities.mean(), mean, cov))
        history.append((new_components, log_likelihood))
        if (
            prev_log_likelihood is not None
            and abs(log_likelihood - prev_log_likelihood) <= 1e-4
        ):
            break
    return history


def impurity(criterion: str, labels) -> float:
    probabilities = [count / len(labels) for count in Counter(labels).values()]
    if criterion == "gini":
        return 1 - sum(p**2 for p in probabilities)
    return -sum(p * math.log2(p) for p in probabilities)


def decision_path(nodes: dict[int, dict], features: list[float]) -> list[int]:
    """Return a row's root-to-leaf node IDs in a tree whose `nodes` are keyed by ID."""
    path = [1]
    while (node := nodes[path[-1]])["leaf_label"] is None:
        value = features[node["feature"]]
        threshold = node["threshold"]
        goes_left = (
            value in node["left_codes"] if threshold is None else value <= threshold
        )
        path.append(2 * path[-1] + (0 if goes_left else 1))
    return path


def is_within_binomial_tolerance(count: int, total: int, probability: float) -> bool:
    """Return whether `count` is within five binomial standard deviations of its expected value."""
    expected = total * probability
    return abs(count - expected) <= 5 * math.sqrt(expected * (1 - probability))

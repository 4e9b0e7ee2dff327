"""In-memory reference implementations of the delay model and k-means."""

import numpy as np
import pandas as pd

CATEGORICAL_COLUMNS = ["dep_station", "arr_station", "category"]


def features(df: pd.DataFrame, training_df: pd.DataFrame) -> np.ndarray:
    """Build the five-column feature matrix, using label indexes fitted on ``training_df``."""
    columns = [df["train_number"], df["dep_delay"]]
    for field in CATEGORICAL_COLUMNS:
        counts = training_df[field].value_counts().to_dict()
        sorted_labels = sorted(
            counts, key=lambda label, counts=counts: (-counts[label], label)
        )
        label_to_index = {label: index for index, label in enumerate(sorted_labels)}
        columns.append(df[field].map(label_to_index).fillna(len(label_to_index)))
    return np.column_stack(columns).astype(float)


def fit_elastic_net(
    x: np.ndarray, y, reg_param=0.1, l1_ratio=0.5
) -> tuple[float, np.ndarray]:
    """Fit an elastic net by proximal gradient descent and return its intercept and weights."""
    y = np.asarray(y, dtype=float)
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    z = (x - x.mean(axis=0)) / scale
    gram = z.T @ z / len(y)
    cov_zy = z.T @ (y - y.mean()) / len(y)
    l2_penalty = reg_param * (1 - l1_ratio) / (y.std() or 1)
    step_size = 1 / (x.shape[1] + l2_penalty)
    coef = np.zeros(x.shape[1])
    for _ in range(3000):
        coef = coef - step_size * (gram @ coef - cov_zy + l2_penalty * coef)
        coef = np.sign(coef) * np.maximum(
            np.abs(coef) - step_size * reg_param * l1_ratio, 0
        )
    return y.mean() - (coef / scale) @ x.mean(axis=0), coef / scale


def predict(model: tuple[float, np.ndarray], x: np.ndarray) -> np.ndarray:
    return model[0] + x @ model[1]


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each point's nearest centroid."""
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster, keeping the current centroid for empty clusters."""
    assignments, _ = find_nearest_centroids(points, centroids)
    groups = [points[assignments == cluster_id] for cluster_id in range(len(centroids))]
    return np.array(
        [
            g.mean(axis=0) if len(g) else c
            for g, c in zip(groups, centroids, strict=True)
        ]
    )

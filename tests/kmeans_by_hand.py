"""Reference NumPy implementation of k-means for validating the distributed version."""

import numpy as np
import pandas as pd

from patronscope.queries.customers_sql import SEGMENTATION_MATRIX
from tests.support import run_sql, to_pandas


def load_segmentation_points(input_dir: str) -> pd.DataFrame:
    long_df = to_pandas(run_sql(SEGMENTATION_MATRIX, input_dir))
    wide_df = long_df.pivot(index="pk_cid", columns="feature", values="value")
    return wide_df.drop(columns="ordinal__region_code")


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def fit_lloyd_kmeans(points: np.ndarray, initial_centroids: np.ndarray) -> np.ndarray:
    centroids, labels = initial_centroids.copy(), None
    while True:
        new_labels = squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            return centroids
        labels = new_labels
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)


def best_sse(points: np.ndarray, k: int, n_init: int = 30) -> float:
    rng = np.random.default_rng(0)
    fits = (
        fit_lloyd_kmeans(points, rng.choice(points, k, replace=False))
        for _ in range(n_init)
    )
    return min(
        squared_distances(points, centroids).min(axis=1).sum() for centroids in fits
    )

"""NumPy reference implementations of the model computations."""

import numpy as np
import pandas as pd

from tests.support.tables import table_path

FEATURES = ["price_kg", "rating", "reviews", "price"]


def read_complete_rows(folder, table_name):
    """Read the rows where all four features are finite, sorted by ID."""
    df = pd.read_parquet(table_path(folder, table_name))
    return df[np.isfinite(df[FEATURES]).all(axis=1)].sort_values(
        df.columns[0], ignore_index=True
    )


def scale_features(data, like=None):
    """Divide each feature by its sample standard deviation, computed from `like` if given."""
    values = np.asarray(data[FEATURES] if like is None else data, dtype=float)
    reference_df = (data if like is None else like)[FEATURES]
    return values / np.where(reference_df.nunique() > 1, reference_df.std(), np.inf)


def compute_pca(points):
    """Return the first two principal components as columns, and the points projected onto them."""
    components = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[2][
        :2
    ].T
    components *= np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])
    return components, points @ components


def nearest(points, centroids):
    """Return the index of each point's nearest centroid and the Euclidean distance to it."""
    distances = np.linalg.norm(points[:, None] - np.asarray(centroids)[None], axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def predict_least_squares(df, is_test):
    """Regress price per kilogram on rating and reviews using the training rows, then predict for all rows."""
    design_matrix = np.column_stack([np.ones(len(df)), df.rating, df.reviews])
    is_train = ~np.asarray(is_test)
    return (
        design_matrix
        @ np.linalg.lstsq(design_matrix[is_train], df.price_kg[is_train], rcond=1e-12)[
            0
        ]
    )


def brute_force_dbscan(points, radius, min_points):
    adjacency = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2)) <= radius
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster_id = labels.max() + 1
            frontier = np.arange(len(points)) == start
            while frontier.any():
                labels[frontier] = cluster_id
                frontier = adjacency[frontier & is_core].any(axis=0) & (labels < 0)
    return list(
        zip(labels, np.where(is_core, "core", np.where(labels < 0, "noise", "border")))
    )

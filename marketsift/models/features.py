"""Numeric feature helpers and models derived from feature moments: scaling, PCA and least squares regression.

Means and covariances are computed in a single pass over the data. Each model is then solved exactly from them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_samp,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from marketsift.functions.numbers import is_finite
from marketsift.sources.tables import create_small_dataframe

# Relative singular value cutoff below which predictors are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


# --- Features and their moments


def is_complete(features: Sequence[str]) -> Column:
    """Return a predicate for complete rows: those with no null, NaN or infinite features."""
    return reduce(and_, map(is_finite, features))


def scaled_column_names(features: Sequence[str]) -> list[str]:
    """Return the names of the columns added by ``with_scaled_features``."""
    return [f"scaled_{name}" for name in features]


def with_scaled_features(
    rows: DataFrame, features: Sequence[str], scales: Sequence[float]
) -> DataFrame:
    """Filter to complete rows and add each feature divided by its scale, without centring. A zero scale yields 0."""
    scaled_cols = [
        (col(name) / float(scale) if scale else lit(0.0)).alias(alias)
        for name, scale, alias in zip(features, scales, scaled_column_names(features))
    ]
    return rows.filter(is_complete(features)).select("*", *scaled_cols)


def with_vector(
    rows: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble ``columns`` into an MLlib vector column. Setting its size in the metadata avoids an extra job."""
    metadata = {"ml_attr": {"num_attrs": len(columns)}}
    return rows.select(
        "*",
        array_to_vector(array(*columns).cast("array<double>")).alias(
            output_col, metadata=metadata
        ),
    )


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``intercept``."""
    terms = [col(name) * float(weight) for name, weight in zip(columns, weights)]
    return reduce(add, [*terms, lit(float(intercept))])


@dataclass(frozen=True)
class Moments:
    """Means and sample covariances of the complete rows. ``left_out`` counts the excluded incomplete rows."""

    features: Sequence[str]
    count: int
    left_out: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        """Each feature's sample standard deviation; 0 if it is constant or undefined."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def scaled_covariance(self) -> np.ndarray:
        """The covariance matrix of the scaled features, i.e. the correlation matrix."""
        products = np.outer(self.scales, self.scales)
        return np.divide(
            self.covariance, products, out=np.zeros_like(products), where=products > 0
        )

    def scale(self, rows: DataFrame) -> DataFrame:
        """Filter to complete rows and add each feature scaled to unit variance as ``scaled_NAME``."""
        return with_scaled_features(rows, self.features, self.scales)


def measure(rows: DataFrame, features: Sequence[str]) -> Moments:
    """Compute the feature means and covariances in a single pass."""
    num_features = len(features)
    values = [col(name).cast("double") for name in features]
    upper_indices = np.triu_indices(num_features)
    stats_df = rows.groupBy(is_complete(features).alias("complete")).agg(
        F.count("*").alias("size"),
        array(*(avg(value) for value in values)).alias("means"),
        array(*(F.min(value) < F.max(value) for value in values)).alias("varies"),
        array(
            *(covar_samp(values[i], values[j]) for i, j in zip(*upper_indices))
        ).alias("covariances"),
    )

    count = 0
    incomplete_count = 0
    means = np.zeros(num_features)
    covariance = np.zeros((num_features, num_features))
    for group in stats_df.collect():
        if not group.complete:
            incomplete_count += group.size
            continue
        count, means = group.size, np.array(group.means)
        covariance[upper_indices] = covariance.T[upper_indices] = [
            value or 0.0 for value in group.covariances
        ]
        # Floating-point error can give a constant feature a tiny variance, which scaling would amplify.
        has_variance = np.isfinite(np.diag(covariance)) & group.varies
        covariance = np.where(np.outer(has_variance, has_variance), covariance, 0.0)
    return Moments(tuple(features), count, incomplete_count, means, covariance)


# --- Principal components of the scaled features


def principal_axes(moments: Moments, num_components: int = 2) -> dict[str, np.ndarray]:
    """Return the top unit eigenvectors as ``pc1``, ``pc2``, ..., each with its largest-magnitude loading positive."""
    _, eigenvectors = np.linalg.eigh(moments.scaled_covariance)
    top_axes = eigenvectors.T[::-1][:num_components]
    return {
        f"pc{rank}": axis * np.sign(axis[np.abs(axis).argmax()])
        for rank, axis in enumerate(top_axes, 1)
    }


def has_components(moments: Moments) -> bool:
    """Return whether there are enough rows for PCA. Sample variance requires at least two."""
    return moments.count >= 2


def with_pca_scores(
    scaled_df: DataFrame, moments: Moments, num_components: int = 2
) -> DataFrame:
    """Add an uncentred score column per principal component. All scores are 0 if ``has_components`` is false."""
    columns = scaled_column_names(moments.features)
    axes = principal_axes(moments, num_components)
    return scaled_df.withColumns(
        {name: weighted_sum(columns, axis) for name, axis in axes.items()}
    )


def component_loadings(
    spark: SparkSession, moments: Moments, num_components: int = 2
) -> DataFrame:
    """Return one row per ``feature`` with its loading on each principal component."""
    axes = principal_axes(moments, num_components)
    rows = zip(moments.features, *axes.values()) if has_components(moments) else []
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(["feature string", *(f"{name}_weight double" for name in axes)]),
    )


# --- Unregularised least squares


def _dispersion(agg_func: Callable[[str], Column], column: str) -> Column:
    """Apply a dispersion aggregate, returning exactly 0 for a constant column despite floating-point error."""
    return agg_func(column) * (F.min(column) < F.max(column)).cast("int")


@dataclass(frozen=True)
class LinearModel:
    """Weights in the predictors' own units. Without training rows, the ``intercept`` is None."""

    target: str
    predictors: Sequence[str]
    weights: Sequence[float]
    intercept: float | None

    @classmethod
    def fit(
        cls, moments: Moments, target: str, predictors: Sequence[str]
    ) -> "LinearModel":
        """Solve the normal equations from the training set's moments. A constant predictor gets weight 0."""
        y = moments.features.index(target)
        xs = [moments.features.index(name) for name in predictors]
        correlations = moments.scaled_covariance
        scales = moments.scales
        scaled_weights, *_ = np.linalg.lstsq(
            correlations[np.ix_(xs, xs)],
            correlations[xs, y],
            rcond=_COLLINEARITY_TOLERANCE,
        )
        weights = np.divide(
            scaled_weights * scales[y],
            scales[xs],
            out=np.zeros(len(xs)),
            where=scales[xs] > 0,
        )
        intercept = (
            float(moments.means[y] - weights @ moments.means[xs])
            if moments.count
            else None
        )
        return cls(target, predictors, weights.tolist(), intercept)

    def prediction(self) -> Column:
        """Return the predicted target, or null if the model had no training rows."""
        if self.intercept is None:
            return lit(None).cast("double")
        return weighted_sum(self.predictors, self.weights, self.intercept)

    def report(self, split_df: DataFrame) -> DataFrame:
        """Return a one-row summary of row counts, predictor scales, coefficients in scaled units and test metrics."""
        predictions_df = split_df.withColumns(
            {
                "_actual": when(col("is_test"), col(self.target)),
                "_predicted": self.prediction(),
            }
        )
        metrics_df = predictions_df.select(
            F.count("*").alias("examples"),
            F.count("_actual").alias("test_rows"),
            avg(F.pow(col("_actual") - col("_predicted"), 2)).alias("mean_square"),
            _dispersion(var_pop, "_actual").alias("variance"),
            *(
                _dispersion(stddev_samp, name).alias(f"{name}_scale")
                for name in self.predictors
            ),
        )
        weights = [None] * len(self.weights) if self.intercept is None else self.weights
        return metrics_df.select(
            "examples",
            (col("examples") - col("test_rows")).alias("train_rows"),
            "test_rows",
            *(f"{name}_scale" for name in self.predictors),
            lit(self.intercept).cast("double").alias("intercept"),
            *(
                (zeroifnull(f"{name}_scale") * w).alias(f"{name}_weight")
                for name, w in zip(self.predictors, weights)
            ),
            (1 - try_divide("mean_square", "variance")).alias("r2"),
            sqrt("mean_square").alias("rmse"),
        )

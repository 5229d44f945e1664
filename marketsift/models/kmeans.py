"""Market segmentation using k-means on scaled features."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    from_json,
    get,
    inline,
    lit,
    sqrt,
)

from marketsift.models.features import (
    Moments,
    is_complete,
    scaled_column_names,
    with_scaled_features,
    with_vector,
)
from marketsift.models.matching import solve_linear_assignment
from marketsift.operators.cleaning import SEED
from marketsift.sources.store import Store
from marketsift.sources.tables import create_small_dataframe
from marketsift.workspace import StagedDataFrame, run_concurrently, stage, task_count

MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# MLlib caches the points once per fit. Concurrency is capped to keep the total cached points within this limit.
_MAX_CACHED_POINTS = 20_000_000

# Fixed rather than read from the Spark cluster, so that the segments do not depend on its size.
_PARALLELISM = 256

_MODEL_SCHEMA = (
    "features array<string>, scales array<double>, centres array<array<double>>"
)
_FITS_SCHEMA = "array<struct<k: int, centres: array<array<double>>>>"


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model: the feature scales and the cluster centres in scaled units."""

    features: Sequence[str]
    scales: Sequence[float]
    centres: Sequence[Sequence[float]]

    def placement(self) -> dict[str, Column]:
        """Return expressions for a scaled row's nearest ``segment`` and the ``distance`` to its centre.

        Ties resolve to the lowest segment id.
        """
        squared_distances = []
        for centre in self.centres:
            diffs = [
                col(name) - float(coord)
                for name, coord in zip(scaled_column_names(self.features), centre)
            ]
            squared_distances.append(reduce(add, (diff * diff for diff in diffs)))
        squared = array(*squared_distances).cast("array<double>")
        min_squared = array_min(squared)
        return {
            "segment": (array_position(squared, min_squared) - 1).cast("int"),
            "distance": sqrt(min_squared),
        }

    def assign(self, rows: DataFrame) -> DataFrame:
        """Return the complete rows with scaled features and the ``placement`` columns added."""
        return with_scaled_features(rows, self.features, self.scales).withColumns(
            self.placement()
        )

    def numbered_like(
        self, previous_model: "SegmentModel", rows: DataFrame
    ) -> "SegmentModel":
        """Renumber the segments from 0 so that as many rows as possible keep their previous segment id."""
        previous_df = previous_model.assign(rows).select(
            *self.features, col("segment").alias("number")
        )
        overlaps = np.zeros((len(self.centres), len(self.centres)), np.int64)
        for old_id, segment, count in (
            self.assign(previous_df)
            .groupBy("number", "segment")
            .count()
            .dropna()
            .collect()
        ):
            if old_id < len(overlaps):
                overlaps[old_id, segment] = count
        return replace(
            self,
            centres=[
                self.centres[segment] for segment in solve_linear_assignment(overlaps)
            ],
        )

    def save(self, store: Store, name: str) -> None:
        """Save the model as a single Parquet row, which any engine can read."""
        store.as_parquet().replace(
            name, create_small_dataframe(store.spark, [astuple(self)], _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, store: Store, name: str) -> "SegmentModel":
        """Load a model written by ``save``."""
        (row,) = store.as_parquet().read(name, _MODEL_SCHEMA).collect()
        return cls(*row)


def _training_points(rows: DataFrame, moments: Moments) -> StagedDataFrame:
    """Stage the distinct scaled points with their ``count``, partitioned and sorted deterministically.

    MLlib samples its initial centres per partition, so a seed alone does not make them reproducible.
    Partitioning and sorting use the raw values, because the last bit of a scale depends on summation order.
    """
    features = moments.features
    points = rows.filter(is_complete(features)).groupBy(*features).count()
    sorted_df = points.repartition(
        task_count(moments.count, _PARALLELISM), *features
    ).sortWithinPartitions(*features)
    return stage(
        with_vector(moments.scale(sorted_df), scaled_column_names(features)).drop(
            *features
        )
    )


class FitResult(NamedTuple):
    """A fitted model, its row count per segment, and its within-cluster sum of squared distances."""

    model: SegmentModel
    sizes: list[int]
    cost: float


def _find_centres(points: StagedDataFrame, k: int, seed: int) -> list[list[float]]:
    # Use the row solver: the block solver fails when given fewer than k initial centres.
    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="count",
        solver="row",
    )
    return (
        [centre.tolist() for centre in k_means.fit(points.rows).clusterCenters()]
        if points.size
        else []
    )


def _summarise_segments(
    points: StagedDataFrame, models: Mapping[int, SegmentModel], features: Sequence[str]
) -> dict[int, list[Row]]:
    """Compute the ``size``, ``cost``, ``mean`` and ``farthest`` point of each non-empty ``segment``.

    All models are evaluated in a single pass.
    """
    names = scaled_column_names(features)
    count = col("count")
    fits_json = json.dumps(
        [{"k": k, "centres": model.centres} for k, model in models.items()]
    )
    # Pass the centres as data rather than literals to keep the generated code small. Missing centres yield null.
    squared_distances = [
        reduce(
            add, (F.pow(col(name) - get(centre, i), 2) for i, name in enumerate(names))
        )
        for centre in (get("centres", segment) for segment in range(max(models)))
    ]
    with_centres_df = points.rows.select(
        "*", inline(from_json(lit(fits_json), _FITS_SCHEMA))
    )
    assigned_df = with_centres_df.withColumn(
        "squares", array(*squared_distances)
    ).select(
        "*",
        array_min("squares").alias("squared"),
        (array_position("squares", array_min("squares")) - 1).alias("segment"),
    )
    summary_df = assigned_df.groupBy("k", "segment").agg(
        F.sum(count).alias("size"),
        F.sum(count * col("squared")).alias("cost"),
        array(*(F.sum(count * col(name)) / F.sum(count) for name in names)).alias(
            "mean"
        ),
        F.max(array("squared", *names)).alias("farthest"),
    )
    segments = summary_df.collect()
    return {k: [segment for segment in segments if segment.k == k] for k in models}


def fit_each(
    rows: DataFrame, moments: Moments, ks: Sequence[int], seed: int = SEED
) -> dict[int, FitResult]:
    """Fit one model per value in ``ks`` on all complete rows. Segments are numbered in sorted centre order.

    Each fit is initialised once, from ``seed``. If a segment ends up empty, its centre is relocated to
    the point farthest from its assigned centre, and the k-means iterations resume from there.
    """
    points = _training_points(rows, moments)
    fit_jobs = [partial(_find_centres, points, k, seed) for k in ks]
    max_concurrency = max(1, min(len(ks), _MAX_CACHED_POINTS // max(1, points.size)))
    pending = dict(
        zip(ks, run_concurrently(rows.sparkSession, fit_jobs, max_concurrency))
    )
    fits = {}
    remaining_iterations = dict.fromkeys(ks, 0)
    while pending:
        scales = moments.scales.tolist()
        models = {
            k: SegmentModel(list(moments.features), scales, sorted(centres))
            for k, centres in pending.items()
        }
        pending = {}
        for k, segments in _summarise_segments(
            points, models, moments.features
        ).items():
            centres, sizes = models[k].centres, {
                row.segment: row.size for row in segments
            }
            cost = sum(row.cost for row in segments)
            fits[k] = FitResult(
                models[k],
                [sizes.get(segment, 0) for segment in range(len(centres))],
                cost,
            )
            farthest = sorted((row.farthest for row in segments), reverse=True)
            relocated_centres = [point for squared, *point in farthest if squared][
                : min(k, points.size) - len(segments)
            ]
            has_moved = any(
                math.dist(row.mean, centres[row.segment]) > TOLERANCE
                for row in segments
            )
            remaining_iterations[k] = (
                MAX_ITERATIONS if relocated_centres else remaining_iterations[k] - 1
            )
            if relocated_centres or (has_moved and remaining_iterations[k] > 0):
                pending[k] = [row.mean for row in segments] + relocated_centres
    return fits


def fit_segments(
    rows: DataFrame, moments: Moments, k: int = 3, seed: int = SEED
) -> SegmentModel:
    """Fit a single model with ``k`` segments. See ``fit_each``."""
    return fit_each(rows, moments, [k], seed)[k].model


def elbow_curve(
    spark: SparkSession, fits: Mapping[int, FitResult], features: Sequence[str]
) -> DataFrame:
    """Return one row per ``k`` and ``segment`` with its centre, its row ``count`` and the total ``cost`` of the fit."""
    rows = [
        (k, segment, *centre, size, fit.cost)
        for k, fit in fits.items()
        for segment, (centre, size) in enumerate(zip(fit.model.centres, fit.sizes))
    ]
    centres_ddl = ", ".join(f"`centre_{name}` double" for name in features)
    return create_small_dataframe(
        spark, rows, f"k int, segment int, {centres_ddl}, count bigint, cost double"
    )

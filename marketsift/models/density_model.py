"""A persistable DBSCAN model that assigns new rows to existing clusters without refitting.

Unlike centroids, core points grow with the data, so they stay in a DataFrame and are neither collected nor broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketsift.models.dbscan import assign_clusters_within_radius, density_clusters
from marketsift.models.features import (
    Moments,
    scaled_column_names,
    with_scaled_features,
)
from marketsift.sources.tables import create_small_dataframe
from marketsift.sources.versions import current_folder, publish_version

_SETTINGS_SCHEMA = "features array<string>, scales array<double>, radius double"


@dataclass(frozen=True)
class DensityModel:
    """Holds the distinct scaled core points with their ``cluster_id``, and the scaling parameters for new rows."""

    cores: DataFrame
    features: Sequence[str]
    scales: Sequence[float]
    radius: float

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, moments: Moments, radius: float, min_points: int
    ) -> "DensityModel":
        """Run DBSCAN on the complete rows, using the features and scales in ``moments``."""
        scaled_df = moments.scale(df)
        scaled_cols = scaled_column_names(moments.features)
        cores_df = density_clusters(
            scaled_df, key, scaled_cols, radius, min_points
        ).filter(col("point_kind") == "core")
        points_df = (
            cores_df.join(scaled_df.select(key, *scaled_cols), key)
            .select(*scaled_cols, "cluster_id")
            .distinct()
        )
        return cls(
            points_df, list(moments.features), moments.scales.tolist(), float(radius)
        )

    def place(self, df: DataFrame, key: str) -> DataFrame:
        """Return ``key`` and ``cluster_id`` for each complete row. Training rows get their original cluster."""
        scaled_df = with_scaled_features(df, self.features, self.scales)
        return assign_clusters_within_radius(
            scaled_df, self.cores, key, scaled_column_names(self.features), self.radius
        )

    def save(self, path: str) -> None:
        """Publish the core points and settings together as one new version."""
        spark = self.cores.sparkSession
        settings_df = create_small_dataframe(
            spark, [(self.features, self.scales, self.radius)], _SETTINGS_SCHEMA
        )

        def write_version(folder: str) -> None:
            self.cores.write.parquet(f"{folder}/cores")
            settings_df.write.parquet(f"{folder}/settings")

        publish_version(spark, path, write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DensityModel":
        """Load the latest model version saved at ``path``."""
        folder = current_folder(spark, path)
        settings = (
            spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{folder}/settings").first()
        )
        return cls(spark.read.parquet(f"{folder}/cores"), *settings)

"""The full modelling pipeline as one MLlib estimator that produces a self-contained, persistable model.

A saved model is a directory. ``metadata`` holds the scales, centroids and price model, ``codes`` holds the category
mappings (as a table, since they grow with the data), and ``classifiers`` holds the models in MLlib's native format.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketsift.models.classifiers import (
    MODEL_TYPES,
    Classifier,
    Examples,
    fit_all,
    with_predictions,
)
from marketsift.models.features import (
    LinearModel,
    measure,
    scaled_column_names,
    with_vector,
)
from marketsift.models.kmeans import SegmentModel, fit_segments
from marketsift.operators.categories import ENTRY_SCHEMA, Codebook
from marketsift.workspace import run_concurrently

# Increment whenever the saved layout changes, so that older library versions reject newer models.
FORMAT_VERSION = 1


class FittedChain(Model, MLWritable, MLReadable):
    """Applies category encoding, segmentation, classification and price prediction to each row independently.

    It can be used as a ``PipelineModel`` stage, and is saved and loaded with the pipeline.
    """

    def __init__(
        self,
        codebook: Codebook,
        segments: SegmentModel,
        classifiers: Mapping[str, Classifier],
        price: LinearModel,
    ):
        super().__init__()
        self.codebook = codebook
        self.segments = segments
        self.classifiers = classifiers
        self.price = price

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Return complete rows with ``COLUMN_code``, ``segment``, a column per classifier and ``predicted_TARGET``.

        Null labels and labels not seen during fitting get the codebook's unknown code.
        """
        segmented_df = with_vector(
            self.segments.assign(dataset), scaled_column_names(self.segments.features)
        )
        classified_df = with_predictions(segmented_df, self.classifiers).drop(
            "features"
        )
        return self.codebook.encode(
            classified_df.withColumn(
                f"predicted_{self.price.target}", self.price.prediction()
            )
        )

    def write(self) -> MLWriter:
        """Return the writer used by ``save``."""
        return _ChainWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by ``load``."""
        return _ChainReader()


class ModelChain(Estimator):
    """Fits a ``FittedChain`` on a DataFrame with an ``is_test`` column.

    Category codes are fitted on all rows, and scales and segments on all complete rows. The classifiers, which
    predict the segment, and the ``target`` regression are fitted only on complete training rows.

    Fitting from scratch assigns new category codes and segment IDs. Pass the previous chain as ``earlier`` to
    preserve its codes and IDs, so that stored scores and reports stay comparable.
    """

    def __init__(
        self,
        categories: Sequence[str],
        features: Sequence[str],
        target: str,
        predictors: Sequence[str],
        k: int = 3,
        earlier: FittedChain | None = None,
    ):
        super().__init__()
        self.categories = categories
        self.features = features
        self.k = k
        self.target = target
        self.predictors = predictors
        self.earlier = earlier

    def _fit(self, dataset: DataFrame) -> FittedChain:
        compute_train_moments = partial(
            measure, dataset.filter(~col("is_test")), self.features
        )
        fit_tasks = [
            partial(self._fit_codes, dataset),
            partial(self._fit_segments, dataset),
            compute_train_moments,
        ]
        codebook, (segments, classifiers), moments = run_concurrently(
            dataset.sparkSession, fit_tasks
        )
        return FittedChain(
            codebook,
            segments,
            classifiers,
            LinearModel.fit(moments, self.target, self.predictors),
        )

    def _fit_codes(self, df: DataFrame) -> Codebook:
        return (
            self.earlier.codebook.extended(df)
            if self.earlier
            else Codebook.fit(df, self.categories)
        )

    def _fit_segments(
        self, df: DataFrame
    ) -> tuple[SegmentModel, dict[str, Classifier]]:
        moments = measure(df, self.features)
        segments = fit_segments(df, moments, self.k)
        if self.earlier:
            segments = segments.numbered_like(self.earlier.segments, df)
        labelled_df = segments.assign(df).select(*self.features, "segment", "is_test")
        return segments, fit_all(
            Examples.prepare(labelled_df, self.features, "segment", self.k, moments)
        )


def _model_path(path: str, model_type: str, index: int) -> str:
    return f"{path}/classifiers/{model_type}/{index}"


class _ChainWriter(MLWriter):
    def __init__(self, chain: FittedChain):
        super().__init__()
        self._chain = chain

    def saveImpl(self, path: str) -> None:
        """Save the chain, writing the metadata last so that a partially written model cannot be loaded."""
        chain, spark = self._chain, self.sparkSession
        save_tasks = [
            partial(
                model.write().session(spark).save, _model_path(path, model_type, index)
            )
            for model_type, classifier in chain.classifiers.items()
            for index, model in enumerate(classifier.models)
        ]
        run_concurrently(
            spark,
            [
                partial(chain.codebook.entries.write.parquet, f"{path}/codes"),
                *save_tasks,
            ],
        )
        metadata = {
            "format": FORMAT_VERSION,
            "codes": {
                "unknown_codes": chain.codebook.unknown_codes,
                "size_bytes": chain.codebook.size_bytes,
            },
            "segments": asdict(chain.segments),
            "classifiers": {
                model_type: [clf.classes, len(clf.models)]
                for model_type, clf in chain.classifiers.items()
            },
            "price": asdict(chain.price),
        }
        DefaultParamsWriter.saveMetadata(chain, path, spark, extraMetadata=metadata)


class _ChainReader(MLReader):
    def load(self, path: str) -> FittedChain:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        if metadata.get("format") != FORMAT_VERSION:
            raise ValueError(f"{path} holds no model chain of format {FORMAT_VERSION}")
        load_tasks = [
            partial(
                MODEL_TYPES[model_type].read().session(spark).load,
                _model_path(path, model_type, index),
            )
            for model_type, (_, count) in metadata["classifiers"].items()
            for index in range(count)
        ]
        models = iter(run_concurrently(spark, load_tasks))
        segments = SegmentModel(**metadata["segments"])
        classifiers = {
            model_type: Classifier(
                segments.features, classes, [next(models) for _ in range(count)]
            )
            for model_type, (classes, count) in metadata["classifiers"].items()
        }
        codebook = Codebook(
            spark.read.schema(ENTRY_SCHEMA).parquet(f"{path}/codes"),
            **metadata["codes"],
        )
        return FittedChain(
            codebook, segments, classifiers, LinearModel(**metadata["price"])
        )._resetUid(metadata["uid"])

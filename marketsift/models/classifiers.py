"""Train four MLlib classifiers on the same scaled features and train/test split, and extract decision tree rules."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    min_by,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
)

from marketsift.models.features import (
    Moments,
    is_complete,
    measure,
    scaled_column_names,
    weighted_sum,
    with_vector,
)
from marketsift.operators.cleaning import SEED
from marketsift.sources.tables import create_small_dataframe
from marketsift.workspace import run_concurrently, stage

MAX_CLASSES = 100
MAX_DEPTH = 5
FOREST_TREES = 20
MAX_ITERATIONS = 10

# Maps a node ID to its split column and threshold. The root is 1, and node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[str, float]]

# Candidate thresholds per feature. Thresholds are the main output of an explanation, so use fine-grained bins.
_EXPLANATION_BINS = 256

# Information gain below this value is floating-point noise.
_MIN_INFO_GAIN = 1e-12

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict:")


# --- Training and scoring


def classes_of(
    rows: DataFrame, label: str, max_classes: int = MAX_CLASSES
) -> list[int]:
    """Return the sorted distinct labels. They need not start at 0 or be consecutive."""
    label_rows = (
        rows.select(label).distinct().orderBy(label).limit(max_classes + 1).collect()
    )
    if len(label_rows) > max_classes:
        raise ValueError(
            f"{label} has more than {max_classes} values; raise max_classes if it is a class label"
        )
    return [row[0] for row in label_rows]


def to_training_data(
    rows: DataFrame, label_index: Column, class_count: int
) -> DataFrame:
    """Select ``features`` and ``label`` for MLlib. Setting the class count in the metadata avoids an extra pass."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": class_count}}
    return rows.select(
        "features", label_index.cast("double").alias("label", metadata=label_metadata)
    )


def class_index(label: str, classes: Sequence[int]) -> Column:
    """Return the label's zero-based index in ``classes``."""
    return array_position(lit(list(classes)), col(label)) - 1


@dataclass(frozen=True)
class Examples:
    """Complete labelled rows with ``is_test``, scaled features and the assembled feature vector.

    ``training_rows`` is a checkpoint of just the feature vectors and labels, shared by all classifiers.
    """

    rows: DataFrame
    training_rows: DataFrame
    label: str
    classes: Sequence[int]
    moments: Moments

    @classmethod
    def prepare(
        cls,
        split_df: DataFrame,
        features: Sequence[str],
        label: str,
        max_classes: int = MAX_CLASSES,
        precomputed_moments: Moments | None = None,
    ) -> "Examples":
        """Scale the features and find the training classes. Moments default to those of all complete rows."""
        train_df = split_df.filter(is_complete(features)).filter(~col("is_test"))
        tasks = [
            lambda: precomputed_moments or measure(split_df, features),
            partial(classes_of, train_df, label, max_classes),
        ]
        moments, classes = run_concurrently(split_df.sparkSession, tasks)
        rows = with_vector(moments.scale(split_df), scaled_column_names(features))
        return cls(
            rows,
            stage(rows.filter(~col("is_test")).select("features", label)).rows,
            label,
            classes,
            moments,
        )

    def training(self, positive_class: int | None = None) -> DataFrame:
        """Return MLlib training data: multiclass by default, or one-vs-rest if ``positive_class`` is given."""
        if positive_class is None:
            return to_training_data(
                self.training_rows,
                class_index(self.label, self.classes),
                len(self.classes),
            )
        return to_training_data(
            self.training_rows, col(self.label) == positive_class, 2
        )


def _fit_decision_tree(examples: Examples) -> list[Model]:
    return [
        DecisionTreeClassifier(maxDepth=MAX_DEPTH, seed=SEED).fit(examples.training())
    ]


def _fit_random_forest(examples: Examples) -> list[Model]:
    return [
        RandomForestClassifier(
            numTrees=FOREST_TREES, maxDepth=MAX_DEPTH, seed=SEED
        ).fit(examples.training())
    ]


def _fit_logistic_regression(examples: Examples) -> list[Model]:
    return [
        LogisticRegression(family="multinomial", maxIter=MAX_ITERATIONS).fit(
            examples.training()
        )
    ]


def _fit_linear_svm(examples: Examples) -> list[Model]:
    """Fit one binary SVM per class. Avoids MLlib's ``OneVsRest``, which scores with a row-at-a-time Python UDF."""
    fit_tasks = [
        partial(LinearSVC(maxIter=MAX_ITERATIONS).fit, examples.training(label))
        for label in examples.classes
    ]
    return run_concurrently(examples.rows.sparkSession, fit_tasks)


TRAINERS: dict[str, Callable[[Examples], list[Model]]] = {
    "decision_tree": _fit_decision_tree,
    "random_forest": _fit_random_forest,
    "linear_svm": _fit_linear_svm,
    "logistic_regression": _fit_logistic_regression,
}

# The MLlib class used to load each trainer's saved models.
MODEL_TYPES = {
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
    "linear_svm": LinearSVCModel,
    "logistic_regression": LogisticRegressionModel,
}


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier. With fewer than two classes, training is skipped and ``models`` is empty."""

    features: Sequence[str]
    classes: Sequence[int]
    models: Sequence[Model]

    @classmethod
    def fit(cls, model_type: str, examples: Examples) -> "Classifier":
        """Train the classifier registered under ``model_type`` in ``TRAINERS``."""
        models = TRAINERS[model_type](examples) if len(examples.classes) > 1 else []
        return cls(examples.moments.features, examples.classes, models)

    def predict(self, rows: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the predicted class as ``output_col``, and its probability or margin as ``score``."""
        best_position = array_position("_scores", array_max("_scores")).cast("int")
        classes = lit(list(self.classes)).cast("array<int>")
        prediction_cols = {
            output_col: try_element_at(classes, best_position),
            "score": array_max("_scores"),
        }
        return self._with_scores(rows).withColumns(prediction_cols).drop("_scores")

    def _with_scores(self, rows: DataFrame) -> DataFrame:
        if not self.models:
            return rows.withColumn("_scores", array_repeat(lit(1.0), len(self.classes)))
        model = self.models[0]
        if isinstance(model, LinearSVCModel):
            columns = scaled_column_names(self.features)
            margins = [
                weighted_sum(columns, svm.coefficients.toArray(), svm.intercept)
                for svm in self.models
            ]
            return rows.withColumn("_scores", array(*margins))
        # The column overrides apply to a copy, so a shared or saved model keeps MLlib's default output columns.
        columns = {
            model.probabilityCol: "_scores",
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        return model.transform(rows, columns).withColumn(
            "_scores", vector_to_array("_scores")
        )


def fit_all(examples: Examples) -> dict[str, Classifier]:
    """Train all classifiers in ``TRAINERS`` concurrently and return them keyed by name."""
    fit_tasks = [
        partial(Classifier.fit, model_type, examples) for model_type in TRAINERS
    ]
    return dict(zip(TRAINERS, run_concurrently(examples.rows.sparkSession, fit_tasks)))


def with_predictions(
    rows: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Add a prediction column named after each classifier. The input must already be scaled."""
    for model_type, classifier in classifiers.items():
        rows = classifier.predict(rows, model_type)
    return rows.drop("score")


def predict_with_all(examples: Examples) -> DataFrame:
    """Train every classifier and return the examples with a prediction column for each."""
    return with_predictions(examples.rows, fit_all(examples))


def accuracy_report(
    predictions_df: DataFrame, label: str, models: Sequence[str] = tuple(TRAINERS)
) -> DataFrame:
    """Return row counts and test accuracy per ``model``. ``models`` lists the prediction columns."""
    correct_counts = [
        count_if(col("is_test") & (col(model) == col(label))) for model in models
    ]
    counts_df = predictions_df.agg(
        count("*").alias("examples"),
        count_if("is_test").alias("test_rows"),
        map_from_arrays(lit(list(models)), array(*correct_counts)).alias("hits"),
    )
    return counts_df.select("*", explode("hits").alias("model", "correct")).select(
        "model",
        "examples",
        (col("examples") - col("test_rows")).alias("train_rows"),
        "test_rows",
        "correct",
        try_divide("correct", "test_rows").alias("accuracy"),
    )


# --- Human-readable decision tree rules


def extract_splits(
    tree: DecisionTreeClassificationModel, columns: Sequence[str]
) -> Splits:
    """Parse the splits of a tree fitted on a feature vector assembled from ``columns``."""
    splits, stack = {}, [1]
    for feature_index, threshold in _NODE_PATTERN.findall(tree.toDebugString):
        node = stack.pop()
        if feature_index:
            splits[node] = (columns[int(feature_index)], float(threshold))
            stack += [2 * node + 1, 2 * node]
    return splits


def format_tree_rules(
    tree: DecisionTreeClassificationModel,
    columns: Sequence[str],
    classes: Sequence[int],
) -> str:
    """Format a tree's nested rules, replacing feature and class indices with column names and labels."""
    rules = re.sub(
        r"feature (\d+)", lambda match: columns[int(match[1])], tree.toDebugString
    )
    return re.sub(
        r"(?<=Predict: )(\d+)\.0", lambda match: str(classes[int(match[1])]), rules
    )


def _leaf_id(splits: Splits, node: int = 1) -> Column:
    if node not in splits:
        return lit(node)
    column, threshold = splits[node]
    return when(col(column) <= threshold, _leaf_id(splits, 2 * node)).otherwise(
        _leaf_id(splits, 2 * node + 1)
    )


def build_node_table(rows: DataFrame, splits: Splits, label: str) -> DataFrame:
    """Return each node's split, row count (``examples``), majority label and majority count (``agreeing``)."""
    levels = (2 * max(splits, default=0) + 1).bit_length()
    ancestors = array_remove(
        array(*(shiftright("leaf", level) for level in range(levels))), 0
    )
    nodes_df = (
        rows.select(_leaf_id(splits).alias("leaf"), col(label).alias("label"))
        .select(explode(ancestors).alias("node_id"), "label")
        .groupBy("node_id", "label")
        .count()
        .groupBy("node_id")
        .agg(
            F.sum("count").alias("examples"),
            min_by("label", struct(-col("count"), "label")).alias(label),
            F.max("count").alias("agreeing"),
        )
    )
    rules = [(node, *split) for node, split in splits.items()]
    rules_df = create_small_dataframe(
        rows.sparkSession, rules, "node_id int, feature string, threshold double"
    )
    return rules_df.join(nodes_df, "node_id", "right").orderBy("node_id")


def explain_labels(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int = 3,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Fit a shallow tree on all complete rows and return its node table, with thresholds in unscaled units."""
    complete_df = rows.filter(is_complete(features))
    classes = classes_of(complete_df, label, max_classes)
    splits = {}
    if len(classes) > 1:
        train_df = to_training_data(
            with_vector(complete_df, features),
            class_index(label, classes),
            len(classes),
        )
        tree = DecisionTreeClassifier(
            maxDepth=max_depth,
            maxBins=_EXPLANATION_BINS,
            minInfoGain=_MIN_INFO_GAIN,
            seed=SEED,
        )
        splits = extract_splits(tree.fit(train_df), features)
    return build_node_table(complete_df, splits, label)

"""Supervised models that predict a product's segment from all features and its unit price from its reviews.

Segment labels come from clustering the same features, so a classifier's accuracy only measures
how well it reproduces the clustering.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, min_by, struct, when

from marketsift.models.classifiers import (
    MAX_CLASSES,
    TRAINERS,
    Classifier,
    Examples,
    accuracy_report,
    explain_labels,
    build_node_table,
    predict_with_all,
    format_tree_rules,
    extract_splits,
)
from marketsift.models.features import (
    LinearModel,
    is_complete,
    measure,
    scaled_column_names,
)
from marketsift.operators.cleaning import mark_test_rows
from marketsift.plans.products.offers import curate_products
from marketsift.plans.segments.clustering import FEATURES, label_products
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import read_table
from marketsift.workspace import run_concurrently

log = logging.getLogger(__name__)

LABEL = "segment"
PRICE_TARGET = "price_kg"
PRICE_PREDICTORS = ("rating", "reviews")

PREDICTIONS = "model_predictions"

# Output column name for each classifier's prediction.
PREDICTION_NAMES = {
    "decision_tree": "by_tree",
    "random_forest": "by_forest",
    "linear_svm": "by_svm",
    "logistic_regression": "by_logistic",
}


# --- Individual models


def read_split(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled products and apply the 70/30 train/test split shared by all supervised jobs."""
    labelled_products = read_table(spark, folder, "labelled_products")
    return mark_test_rows(labelled_products, "example_id")


def fit_price_model(split: DataFrame) -> LinearModel:
    """Fit the unit-price model on the complete training rows."""
    return LinearModel.fit(
        measure(split.filter(~col("is_test")), FEATURES), PRICE_TARGET, PRICE_PREDICTORS
    )


def _prepare_examples(spark: SparkSession, data_dir: str, max_classes: int) -> Examples:
    return Examples.prepare(read_split(spark, data_dir), FEATURES, LABEL, max_classes)


def _train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out: Destination,
    max_classes: int,
    kind: str,
    score: str,
) -> tuple[Classifier, DataFrame]:
    """Train one classifier, store its predictions as ``KIND_predictions`` and report its test accuracy."""
    store = open_store(spark, out)
    examples = _prepare_examples(spark, data_dir, max_classes)
    classifier = Classifier.fit(kind, examples)
    predictions = classifier.predict(examples.rows).select(
        "example_id", LABEL, "is_test", "predicted", col("score").alias(score)
    )
    accuracy = avg(
        when(col("is_test"), col("predicted").eqNullSafe(col(LABEL)).cast("int"))
    )
    metrics = store.replace(f"{kind}_predictions", predictions, accuracy=accuracy)
    log.info("%s: test accuracy %s", kind, metrics["accuracy"])
    return classifier, store.read(f"{kind}_predictions", predictions.schema)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a reproducible random 30% of the labelled products as test rows."""
    split = read_split(spark, data_dir).select("example_id", LABEL, "is_test")
    log.info(
        "%d training rows, %d test rows",
        *split.select(count_if(~col("is_test")), count_if("is_test")).first(),
    )
    return split


def segment_decision_tree(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each product's segment with a decision tree, and log the tree's rules."""
    classifier, predictions = _train_and_evaluate(
        spark, data_dir, out, max_classes, "decision_tree", "confidence"
    )
    for tree in classifier.models:
        log.info(
            "tree rules:\n%s",
            format_tree_rules(tree, scaled_column_names(FEATURES), classifier.classes),
        )
    return predictions


def segment_random_forest(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each product's segment with a random forest of 20 trees."""
    return _train_and_evaluate(
        spark, data_dir, out, max_classes, "random_forest", "confidence"
    )[1]


def segment_linear_svm(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each product's segment with one-vs-rest linear support vector machines."""
    return _train_and_evaluate(
        spark, data_dir, out, max_classes, "linear_svm", "margin"
    )[1]


def segment_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each product's segment and its probability with multinomial logistic regression."""
    return _train_and_evaluate(
        spark, data_dir, out, max_classes, "logistic_regression", "confidence"
    )[1]


def compare_segment_classifiers(
    spark: SparkSession, data_dir: str, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Compare the accuracy of all four classifiers on the same held-out rows."""
    return accuracy_report(
        predict_with_all(_prepare_examples(spark, data_dir, max_classes)), LABEL
    )


def segment_tree_nodes(
    spark: SparkSession, data_dir: str, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Return the nodes of the ``segment_decision_tree`` model, summarising the training rows that reach each."""
    examples = _prepare_examples(spark, data_dir, max_classes)
    trees = Classifier.fit("decision_tree", examples).models
    splits = extract_splits(trees[0], scaled_column_names(FEATURES)) if trees else {}
    return build_node_table(examples.rows.filter(~col("is_test")), splits, LABEL)


def explain_segments(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = 3,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Explain the segments with a shallow tree whose thresholds are unscaled prices, ratings and review counts."""
    labelled_products = read_table(spark, data_dir, "labelled_products")
    return explain_labels(labelled_products, FEATURES, LABEL, max_depth, max_classes)


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size, share, feature means, brand count and most common brand."""
    labelled_products = read_table(spark, data_dir, "labelled_products")
    products = labelled_products.filter(is_complete(FEATURES))
    brand_totals = products.groupBy(LABEL, "brand_code").agg(
        count("*").alias("count"), *(F.sum(name).alias(name) for name in FEATURES)
    )
    segments = brand_totals.groupBy(LABEL).agg(
        F.sum("count").alias("products"),
        (F.sum("count") / F.sum(F.sum("count")).over(Window.partitionBy())).alias(
            "share"
        ),
        *((F.sum(name) / F.sum("count")).alias(f"avg_{name}") for name in FEATURES),
        count("*").alias("brands"),
        min_by("brand_code", struct(-col("count"), "brand_code")).alias(
            "top_brand_code"
        ),
    )
    return segments.orderBy(LABEL)


def unit_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's actual price per kilogram and the price predicted from its rating and review count."""
    split = read_split(spark, data_dir).filter(is_complete(FEATURES))
    predicted_price = fit_price_model(split).prediction().alias("predicted_price_kg")
    return split.select(
        "example_id", "brand_code", "price_kg", "is_test", predicted_price
    )


def unit_price_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unit-price model's coefficients in scaled units and its performance on the held-out rows."""
    split = read_split(spark, data_dir).filter(is_complete(FEATURES))
    return fit_price_model(split).report(split)


# --- End-to-end pipeline: labelling writes the labelled products, and training reads them


def _report_models(store: Store, name: str, report: DataFrame) -> None:
    """Store and log a report that has one row per model."""
    store.export(f"reports/{name}", report)
    for row in store.read(f"reports/{name}", report.schema).collect():
        log.info("%s: %s", name, row.asDict())


def train_product_models(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Train the four segment classifiers and the unit-price model using only the labelled products.

    Overwrites ``model_predictions`` with the predictions and returns them. Test metrics overwrite
    ``reports/classifier_accuracy`` and ``reports/price_model``.
    """
    store = open_store(spark, out)
    split = read_split(spark, data_dir)
    initial_tasks = [
        partial(fit_price_model, split),
        partial(Examples.prepare, split, FEATURES, LABEL, max_classes),
    ]
    price_model, examples = run_concurrently(spark, initial_tasks)
    predictions = predict_with_all(examples).select(
        "example_id",
        *FEATURES,
        LABEL,
        "is_test",
        *TRAINERS,
        price_model.prediction().alias("predicted_price_kg"),
    )
    store.replace(PREDICTIONS, predictions)
    stored_predictions = store.read(PREDICTIONS, predictions.schema)
    reports = {
        "classifier_accuracy": accuracy_report(stored_predictions, LABEL),
        "price_model": price_model.report(stored_predictions),
    }
    run_concurrently(
        spark,
        [
            partial(_report_models, store, name, report)
            for name, report in reports.items()
        ],
    )
    return stored_predictions


def product_modelling_run(
    spark: SparkSession, data_dir: str, out: Destination = None, lenient: bool = False
) -> DataFrame:
    """Clean the raw offers, segment them, and train all five models from the stored labels."""
    store = open_store(spark, out)
    label_products(curate_products(spark, data_dir, store, lenient), "offer_id", store)
    return train_product_models(spark, store.root, store).select(
        col("example_id").alias("offer_id"),
        "price_kg",
        LABEL,
        "is_test",
        *(col(kind).alias(name) for kind, name in PREDICTION_NAMES.items()),
        "predicted_price_kg",
    )

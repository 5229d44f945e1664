"""Held-out accuracy and exact-value tests for the train/test split, the classifiers and the price model."""

import math
import re
from functools import partial

import numpy as np
import pytest

from marketsift import Store
from marketsift.plans.segments import supervised
from marketsift.plans.segments.supervised import (
    product_modelling_run,
    train_product_models,
)
from marketsift.workspace import run_concurrently
from tests.support.numeric import (
    FEATURES,
    read_complete_rows,
    predict_least_squares,
    scale_features,
)
from tests.support.tables import read_table_rows, write_tables

MIN_ACCURACY = {
    "decision_tree": 0.9,
    "random_forest": 0.9,
    "linear_svm": 0.8,
    "logistic_regression": 0.9,
}


def by_id(frame):
    return frame.toPandas().sort_values(frame.columns[0], ignore_index=True)


@pytest.fixture(scope="module")
def examples(spark, data_dir):
    """Return the complete labelled rows with their train/test assignment."""
    return read_complete_rows(data_dir, "labelled_products").merge(
        supervised.train_test_split(spark, data_dir).toPandas()
    )


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    jobs = [
        partial(getattr(supervised, f"segment_{kind}"), spark, data_dir)
        for kind in MIN_ACCURACY
    ]
    return dict(zip(MIN_ACCURACY, map(by_id, run_concurrently(spark, jobs))))


def test_split_is_uniform_and_independent_of_row_order_and_file_layout(
    spark, sample_dir, tmp_path, reported
):
    split = by_id(supervised.train_test_split(spark, sample_dir))
    for group in [
        split,
        split[:200],
        split[::2],
        *(rows for _, rows in split.groupby("segment")),
    ]:
        assert abs(group.is_test.mean() - 0.3) <= 4 * math.sqrt(0.21 / len(group))
    assert (
        f"{(~split.is_test).sum()} training rows, {split.is_test.sum()} test rows"
        in reported.text
    )
    for part in range(3):
        write_tables(
            tmp_path,
            labelled_products=map(
                vars, read_table_rows(sample_dir, "labelled_products")[::-1][part::3]
            ),
        )
    assert by_id(supervised.train_test_split(spark, str(tmp_path))).equals(split)


@pytest.mark.parametrize("kind", MIN_ACCURACY)
def test_classifier_meets_minimum_held_out_accuracy(examples, predictions, kind):
    actual = predictions[kind]
    shared_columns = ["example_id", "segment", "is_test"]
    assert actual[shared_columns].equals(examples[shared_columns])
    assert (actual.predicted == actual.segment)[actual.is_test].mean() >= MIN_ACCURACY[
        kind
    ]
    if "confidence" in actual:
        assert actual.confidence.between(1 / 3, 1).all()


def test_svm_margin_is_linear_within_each_predicted_class(examples, predictions):
    design_matrix = np.column_stack([np.ones(len(examples)), scale_features(examples)])
    for _, rows in predictions["linear_svm"].groupby("predicted"):
        weights = np.linalg.lstsq(design_matrix[rows.index], rows.margin)[0]
        np.testing.assert_allclose(
            design_matrix[rows.index] @ weights, rows.margin, atol=1e-8
        )


def test_classifier_comparison_matches_individual_predictions(
    spark, data_dir, examples, predictions
):
    test_count = examples.is_test.sum()
    correct_counts = {
        kind: ((rows.predicted == rows.segment) & rows.is_test).sum()
        for kind, rows in predictions.items()
    }
    assert set(supervised.compare_segment_classifiers(spark, data_dir).collect()) == {
        (
            kind,
            len(examples),
            len(examples) - test_count,
            test_count,
            correct,
            correct / test_count,
        )
        for kind, correct in correct_counts.items()
    }


def walk_tree(nodes, rows, node_id=1):
    """Check a node's counts against the rows that reach it, and yield each leaf with its rows."""
    node = nodes.pop(node_id)
    counts = rows.segment.value_counts().sort_index()
    assert (node.examples, node.segment, node.agreeing) == (
        len(rows),
        counts.idxmax(),
        counts.max(),
    )
    if node.feature is None:
        yield node, rows
    else:
        left_mask = rows[node.feature] <= node.threshold
        yield from walk_tree(nodes, rows[left_mask], 2 * node_id)
        yield from walk_tree(nodes, rows[~left_mask], 2 * node_id + 1)


def test_explanation_tree_counts_match_split_thresholds(spark, data_dir, examples):
    nodes = {
        node.node_id: node
        for node in supervised.explain_segments(spark, data_dir).collect()
    }
    assert max(nodes) < 16
    assert sum(leaf.agreeing for leaf, _ in walk_tree(nodes, examples)) >= 0.85 * len(
        examples
    )
    assert not nodes


def test_tree_nodes_reproduce_decision_tree_predictions(
    spark, data_dir, examples, predictions
):
    rows = examples.assign(
        **dict(zip([f"scaled_{name}" for name in FEATURES], scale_features(examples).T))
    )
    rows = rows.merge(predictions["decision_tree"])
    nodes = {
        node.node_id: node
        for node in supervised.segment_tree_nodes(spark, data_dir).collect()
    }
    for leaf, leaf_rows in walk_tree(nodes, rows[~rows.is_test]):
        assert set(leaf_rows.predicted) == {leaf.segment}
        np.testing.assert_allclose(leaf_rows.confidence, leaf.agreeing / leaf.examples)


def test_price_model_matches_least_squares_solution(spark, data_dir, examples):
    expected = predict_least_squares(examples, examples.is_test)
    np.testing.assert_allclose(
        by_id(supervised.unit_price_regression(spark, data_dir)).predicted_price_kg,
        expected,
    )

    (report,) = supervised.unit_price_regression_report(spark, data_dir).collect()
    test_prices = examples.price_kg[examples.is_test]
    residuals = (examples.price_kg - expected)[examples.is_test]
    assert report[:3] == (
        len(examples),
        len(examples) - len(test_prices),
        len(test_prices),
    )
    assert report[3:5] == pytest.approx((examples.rating.std(), examples.reviews.std()))
    weights = [0, report.rating_weight, report.reviews_weight, 0]
    np.testing.assert_allclose(
        report.intercept + scale_features(examples) @ weights, expected
    )
    assert report.rmse == pytest.approx(math.sqrt((residuals**2).mean()))
    assert report.r2 == pytest.approx(
        1 - (residuals**2).mean() / test_prices.var(ddof=0)
    )


def test_single_class_input_predicts_that_class_for_all_rows(spark, tmp_path):
    rows = [
        dict.fromkeys(["example_id", "brand_code", *FEATURES], n) | {"segment": 7}
        for n in range(20)
    ]
    input_dir = write_tables(tmp_path, labelled_products=rows)
    assert {
        row.accuracy
        for row in supervised.compare_segment_classifiers(spark, input_dir).collect()
    } == {1.0}
    assert supervised.explain_segments(spark, input_dir).collect() == [
        (1, None, None, 20, 7, 20)
    ]
    # Rating and reviews are collinear here, and the fit is still exact.
    price_predictions = supervised.unit_price_regression(spark, input_dir).toPandas()
    np.testing.assert_allclose(
        price_predictions.predicted_price_kg, price_predictions.price_kg, atol=1e-9
    )


def test_empty_input_returns_null_metrics(spark, tmp_path):
    input_dir = write_tables(tmp_path, labelled_products=[])
    assert supervised.unit_price_regression_report(spark, input_dir).collect() == [
        (0, 0, 0, *[None] * 7)
    ]
    assert {
        row[1:]
        for row in supervised.compare_segment_classifiers(spark, input_dir).collect()
    } == {(0, 0, 0, 0, None)}


def test_decision_tree_logs_rules_and_accuracy(spark, awkward_dir, reported):
    predictions = (
        supervised.segment_decision_tree(spark, awkward_dir).where("is_test").toPandas()
    )
    assert (
        f"test accuracy {(predictions.predicted == predictions.segment).mean()}"
        in reported.text
    )
    root = supervised.segment_tree_nodes(spark, awkward_dir).first()
    first_rule = reported.text.split("tree rules:\n")[1].splitlines()[1]
    assert root.feature in first_rule
    assert float(re.search(r"<= (-?[0-9.]+)", first_rule)[1]) == pytest.approx(
        root.threshold, rel=1e-3
    )


def test_raises_when_max_classes_is_exceeded(spark, awkward_dir):
    with pytest.raises(ValueError, match="more than 2 values"):
        supervised.explain_segments(spark, awkward_dir, max_classes=2)


def test_all_models_train_from_stored_labels_only(
    spark, data_dir, examples, predictions
):
    actual = by_id(train_product_models(spark, data_dir))
    assert all(
        actual[kind].equals(rows.predicted) for kind, rows in predictions.items()
    )
    np.testing.assert_allclose(
        actual.predicted_price_kg, predict_least_squares(examples, examples.is_test)
    )


def test_modelling_run_end_to_end(spark, sample_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    result = by_id(product_modelling_run(spark, sample_dir, store))
    clean_products = read_complete_rows(store.root, "clean_products")
    held_out = result[result.is_test]
    assert (
        list(result.offer_id)
        == list(clean_products.offer_id)
        == list(read_complete_rows(store.root, "labelled_products").example_id)
    )
    np.testing.assert_allclose(
        result.predicted_price_kg, predict_least_squares(clean_products, result.is_test)
    )

    accuracies = {
        column: (held_out[column] == held_out.segment).mean()
        for column in result.filter(like="by_")
    }
    majority_baseline = (
        held_out.segment == result.segment[~result.is_test].mode()[0]
    ).mean()
    assert (
        accuracies["by_tree"] >= 0.9
        and min(accuracies.values()) >= majority_baseline - 0.05
    )
    assert sorted(
        row.accuracy for row in store.read("reports/classifier_accuracy").collect()
    ) == sorted(accuracies.values())
    assert store.read("reports/price_model").first().test_rows == len(held_out)

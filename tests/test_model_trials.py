"""Test that retrained models are promoted only after passing evaluation and keep segment IDs as stable as possible."""

import shutil
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from marketsift import Store
from marketsift.models.chain import FittedChain
from marketsift.models.kmeans import SegmentModel
from marketsift.models.matching import solve_linear_assignment
from marketsift.models.trial import ALL_ROWS, PRICE_MODEL
from marketsift.plans.segments import scoring
from marketsift.sources.tables import create_small_dataframe
from tests.support.tables import assert_same_rows, write_tables


@pytest.fixture(scope="module")
def saved(spark, sample_dir, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("saved")
    scoring.ensure_product_models(Store(spark, str(model_dir)), sample_dir)
    return model_dir


@pytest.fixture
def store(spark, saved, tmp_path):
    return Store(spark, str(shutil.copytree(saved, tmp_path / "out")))


def zero_one_losses(predictions, model_name):
    if model_name == PRICE_MODEL:
        return (
            predictions.predicted_price_kg - predictions.price_kg
        ) ** 2 / predictions.price_kg.var(ddof=0)
    return (predictions[model_name] != predictions.segment).astype(float)


def expected_trial_metrics(before, after, model_names):
    for source in (ALL_ROWS, "offer", "product"):
        mask = (before.source == source) | (source == ALL_ROWS)
        for name in model_names:
            old = zero_one_losses(before[mask], name)
            new = zero_one_losses(after[mask], name)
            metrics = {
                "loss_before": old.mean(),
                "loss": new.mean(),
                "standard_error": (new - old).sem(),
            }
            yield dict(source=source, model=name, test_rows=len(new)) | {
                k: float(v) for k, v in metrics.items()
            }


def test_refit_within_margin_is_promoted_with_paired_metrics(spark, sample_dir, store):
    trial_df = scoring.promote_product_models(spark, sample_dir, store, margin=1.0)
    assert trial_df.select("promoted").distinct().collect() == [(True,)]
    current, new = (
        scoring.load_product_models(store, version)
        for version in scoring.product_model_versions(store)
    )
    test_df = scoring._products_and_offers(spark, sample_dir, lenient=False).where(
        "is_test"
    )
    before, after = (
        chain.transform(test_df).orderBy("source", "row_id").toPandas()
        for chain in (current, new)
    )
    assert_same_rows(
        trial_df.drop("verdict", "promoted"),
        expected_trial_metrics(before, after, [*new.classifiers, PRICE_MODEL]),
    )


def test_refit_with_higher_loss_is_not_promoted(
    spark, sample_dir, store, monkeypatch, reported
):
    def fit_with_price_bias(_df, _k, chain):
        biased_model = replace(chain.price, intercept=chain.price.intercept + 1000)
        return FittedChain(
            chain.codebook, chain.segments, chain.classifiers, biased_model
        )

    monkeypatch.setattr(scoring, "_fit", fit_with_price_bias)
    trial_rows = scoring.promote_product_models(spark, sample_dir, store).collect()
    assert {(row.model == PRICE_MODEL, row.verdict) for row in trial_rows} == {
        (True, "worse"),
        (False, "even"),
    }
    assert (
        not any(row.promoted for row in trial_rows)
        and len(scoring.product_model_versions(store)) == 1
    )
    assert "1 refitted models do worse" in reported.text


def test_empty_input_skips_evaluation_and_keeps_current_models(spark, store, tmp_path):
    empty_dir = write_tables(tmp_path, product_metrics=[], raw_products=[])
    assert scoring.promote_product_models(spark, empty_dir, store).collect() == []
    assert len(scoring.product_model_versions(store)) == 1


@given(
    st.integers(0, 5).flatmap(
        lambda size: arrays(np.int64, (size, size), elements=st.integers(0, 9))
    )
)
def test_linear_assignment_matches_brute_force_optimum(weights):
    columns = solve_linear_assignment(weights)
    assert sorted(columns) == list(range(len(weights)))
    assert weights[:, columns].trace() == max(
        weights[:, list(order)].trace() for order in permutations(columns)
    )


def test_segment_relabeling_prefers_total_overlap_to_greedy_match(spark):
    df = create_small_dataframe(
        spark, [(0.0,)] * 4 + [(5.0,)] * 5 + [(10.0,)] * 4, "x double"
    )
    old_model = SegmentModel(["x"], [1.0], [[3.0], [10.0]])
    new_model = SegmentModel(["x"], [1.0], [[7.0], [0.0]])
    assert new_model.numbered_like(old_model, df).centres == [[0.0], [7.0]]

"""The saved model chain is self-contained and produces the same scores as the in-memory fitted chain."""

import shutil
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel

from marketsift import Store
from marketsift.models.chain import ModelChain
from marketsift.models.kmeans import SegmentModel
from marketsift.operators.categories import Codebook
from marketsift.plans.segments import scoring
from marketsift.sources import merged_table
from marketsift.sources.tables import read_table, create_small_dataframe
from marketsift.sources.versions import current_folder, restore_version
from marketsift.statements import get_sql_by_job
from marketsift.streaming.scoring import stream_offer_scores
from tests.support.numeric import (
    FEATURES,
    read_complete_rows,
    predict_least_squares,
    nearest,
    scale_features,
)
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

STATEMENTS = get_sql_by_job()
OFFER = dict(
    sku="a", price_text="9", format_text="1,5 kg", rating_text="4", reviews_text="1"
)


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    """Return the store, the scores and the fitted model chain captured before saving."""
    store = Store(spark, str(tmp_path_factory.mktemp("models")))
    fitted_chains = []
    original_fit = ModelChain._fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ModelChain,
            "_fit",
            lambda *args: fitted_chains.append(original_fit(*args)) or fitted_chains[0],
        )
        scores = scoring.score_offers_with_saved_models(spark, sample_dir, store)
    return store, scores.orderBy("source", "row_id").toPandas(), fitted_chains[0]


def test_scores_match_reference_fitted_on_products_only(sample_dir, run):
    _, scores, fitted_chain = run
    products = read_complete_rows(sample_dir, "product_metrics")
    offers = pd.DataFrame(run_sql(sample_dir, STATEMENTS["curate_products"])).dropna(
        subset=FEATURES
    )
    rows = pd.concat([offers.sort_values("offer_id"), products], ignore_index=True)
    assert list(scores.row_id) == sorted(offers.offer_id) + list(products.product_id)
    assert list(scores.is_test.isna()) == list(scores.source == "offer")

    entries = [
        entry
        for entry in run_sql(sample_dir, STATEMENTS["category_codes"])
        if entry["label"] is not None
    ]
    for column in scoring.CATEGORICAL_COLUMNS:
        codes = {
            entry["label"]: entry["code"]
            for entry in entries
            if entry["column_name"] == column
        }
        assert list(scores[f"{column}_code"]) == [
            codes.get(label, len(codes)) for label in rows[column]
        ]
    assert set(offers.brand) - set(products.brand)

    assert list(scores.segment) == list(
        nearest(
            scale_features(rows[FEATURES], like=products), fitted_chain.segments.centres
        )[0]
    )
    np.testing.assert_allclose(
        scores.predicted_price_kg,
        predict_least_squares(rows, scores.is_test.ne(False)),
        atol=1e-6,
    )
    held_out = scores[scores.is_test.eq(True)]
    accuracies = held_out.filter(like="by_").eq(held_out.segment, axis=0).mean()
    assert (
        accuracies.by_tree >= 0.9
        and accuracies.min() >= held_out.segment.value_counts(normalize=True).max()
    )


def test_new_session_scores_offers_using_only_copied_models(
    spark, sample_dir, run, tmp_path, reported
):
    store, scores, fitted_chain = run
    shutil.copytree(
        store.path(scoring.PRODUCT_MODELS),
        tmp_path / "elsewhere" / scoring.PRODUCT_MODELS,
    )
    new_offers = [
        dict(OFFER, offer_id=1, brand="Never seen"),
        dict(OFFER, offer_id=2),
        dict(offer_id=3, sku="incomplete"),
    ]
    known_offers = [
        vars(row) for row in read_table_rows(sample_dir, "raw_products")[:300]
    ]
    input_dir = write_tables(tmp_path, raw_products=new_offers + known_offers)
    rescored = scoring.score_new_offers(
        spark.newSession(), input_dir, f"{tmp_path}/elsewhere"
    ).toPandas()
    rescored = rescored.set_index("offer_id").sort_index()

    assert (
        list(rescored.brand_code[:2])
        == [fitted_chain.codebook.unknown_codes["brand"]] * 2
    )
    original_scores = scores[scores.source == "offer"].set_index("row_id")
    assert len(rescored) > 50 and rescored[2:].equals(
        original_scores.loc[rescored.index[2:], rescored.columns]
    )
    cleaned_count = len(run_sql(input_dir, STATEMENTS["curate_products"]))
    assert (
        f"{len(rescored)} rows scored; {cleaned_count - len(rescored)} incomplete"
        in reported.text
    )


def test_models_round_trip_through_mllib_persistence(spark, sample_dir, run, tmp_path):
    store, _, fitted_chain = run
    products_df = read_table(spark, sample_dir, "product_metrics")
    PipelineModel([fitted_chain]).save(f"{tmp_path}/pipeline")
    reloaded = PipelineModel.load(f"{tmp_path}/pipeline")
    assert set(reloaded.transform(products_df).collect()) == set(
        fitted_chain.transform(products_df).collect()
    )
    model_dir = current_folder(spark, store.path(scoring.PRODUCT_MODELS))
    forest = RandomForestClassificationModel.load(
        f"{model_dir}/classifiers/random_forest/0"
    )
    assert (forest.getNumTrees, forest.getPredictionCol()) == (20, "prediction")


def test_stream_scores_each_offer_once_with_active_model_version(
    spark, sample_dir, run, tmp_path, monkeypatch
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    source_store, scores, _ = run
    store = Store(spark, f"{tmp_path}/out")
    offers = list(map(vars, read_table_rows(sample_dir, "raw_products")))
    shutil.copytree(
        source_store.path(scoring.PRODUCT_MODELS), store.path(scoring.PRODUCT_MODELS)
    )
    input_dir = write_tables(
        tmp_path / "inbox", raw_products=offers[::2], product_metrics=[]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(merged_table, "create_file", crash)
        stream_offer_scores(spark, input_dir, store)
    stream_offer_scores(spark, input_dir, store)

    # Simulate a bad refit on an empty products table, score one offer with it, then roll back.
    scoring.save_product_models(spark, input_dir, store)
    stream_offer_scores(
        spark, write_tables(input_dir, raw_products=[dict(OFFER, offer_id=-1)]), store
    )
    restore_version(spark, store.path(scoring.PRODUCT_MODELS), 1)
    streamed_df = stream_offer_scores(
        spark, write_tables(input_dir, raw_products=offers[1::2]), store
    )

    assert streamed_df.where("model_version = 2").select(
        "offer_id", "segment"
    ).collect() == [(-1, None)]
    actual = (
        streamed_df.where("model_version <> 2")
        .orderBy("offer_id")
        .toPandas()
        .set_index("offer_id")
    )
    expected_versions = {
        offer["offer_id"]: 3 if i % 2 else 1 for i, offer in enumerate(offers)
    }
    assert list(actual.pop("model_version")) == [
        expected_versions[offer_id] for offer_id in actual.index
    ]
    assert actual.equals(
        scores[scores.source == "offer"].set_index("row_id")[actual.columns]
    )


def test_models_fitted_on_empty_input_load_and_score(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        product_metrics=[],
        raw_products=[dict(OFFER, offer_id=1, brand="Any")],
    )
    scores = scoring.score_offers_with_saved_models(spark, input_dir)
    non_null_values = {
        "source": "offer",
        "row_id": 1,
        "brand_code": 0,
        "specialty_code": 0,
    }
    assert_same_rows(scores, [dict.fromkeys(scores.columns) | non_null_values])


def test_extended_codebook_never_changes_or_reuses_codes(spark):
    def make_brands_df(*labels):
        return create_small_dataframe(
            spark, [(label,) for label in labels], "brand string"
        )

    codebook = (
        Codebook.fit(make_brands_df(*"bba"), ["brand"])
        .extended(make_brands_df(*"aaazzy", None))
        .extended(make_brands_df(*"zx"))
    )
    codes = dict(codebook.encode(make_brands_df(*"abxyz?", None)).collect())
    assert codes == {"b": 0, "a": 1, None: 2, "?": 2, "z": 3, "y": 4, "x": 5}


@pytest.mark.parametrize(
    ("centres", "renumbered"),
    [
        ([21, 1, 11], [1, 11, 21]),
        ([30, 11, 20, 1], [1, 11, 20, 30]),
        ([11, 25], [11, 25]),
        ([25, 4], [4, 25]),
    ],
)
def test_segment_ids_align_with_previous_model(spark, centres, renumbered):
    def make_model(centroids):
        return SegmentModel(["x"], [1.0], [[centroid] for centroid in centroids])

    df = create_small_dataframe(
        spark,
        [(x,) for x in (0.0, 1.0, 2.0, 10.0, 11.0, 20.0, 21.0, 30.0, None)],
        "x double",
    )
    assert make_model(centres).numbered_like(make_model([0, 10, 20]), df) == make_model(
        renumbered
    )


def test_refit_includes_offers_and_preserves_codes_and_segment_ids(
    spark, sample_dir, run, tmp_path
):
    source_store, scores, _ = run
    store = Store(spark, f"{tmp_path}/out")
    shutil.copytree(
        source_store.path(scoring.PRODUCT_MODELS), store.path(scoring.PRODUCT_MODELS)
    )
    changes = (
        scoring.refit_product_models(spark, sample_dir, store)
        .orderBy("source", "row_id")
        .toPandas()
    )
    for column in ("brand_code", "specialty_code", "segment", "predicted_price_kg"):
        assert list(changes[f"{column}_before"]) == list(scores[column])

    refitted_chain = scoring.load_product_models(store)
    offers = pd.DataFrame(run_sql(sample_dir, STATEMENTS["curate_products"])).dropna(
        subset=FEATURES
    )
    rows = pd.concat(
        [
            offers.sort_values("offer_id"),
            read_complete_rows(sample_dir, "product_metrics"),
        ],
        ignore_index=True,
    )
    is_new_brand = (
        changes.brand_code_before == refitted_chain.codebook.unknown_codes["brand"]
    ) & rows.brand.notna()
    assert is_new_brand.any() and list(
        changes.brand_code != changes.brand_code_before
    ) == list(is_new_brand)
    assert changes.brand_code.nunique() == rows.brand.fillna("no brand").nunique()

    assert list(changes.segment) == list(
        nearest(scale_features(rows[FEATURES]), refitted_chain.segments.centres)[0]
    )
    overlaps = pd.crosstab(changes.segment_before, changes.segment).to_numpy()
    assert overlaps.trace() == max(
        overlaps[:, order].trace() for order in permutations(range(3))
    )
    np.testing.assert_allclose(
        changes.predicted_price_kg,
        predict_least_squares(rows, changes.is_test),
        atol=1e-6,
    )

    empty_input_dir = write_tables(tmp_path, product_metrics=[], raw_products=[])
    assert scoring.refit_product_models(spark, empty_input_dir, store).count() == 0
    assert len(scoring.product_model_versions(store)) == 2

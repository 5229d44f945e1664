"""Test PCA, k-means and DBSCAN results against NumPy reference implementations."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

from marketsift import Store
from marketsift.models import dbscan, kmeans
from marketsift.models.dbscan import density_clusters
from marketsift.models.features import measure
from marketsift.models.kmeans import SegmentModel, fit_segments
from marketsift.operators.components import connected_components
from marketsift.operators.proximity import find_near_box_pairs
from marketsift.plans.segments import clustering
from marketsift.plans.segments.clustering import (
    FEATURES,
    pca_percentile_bounds,
    product_pca_loadings,
    product_pca_scores,
    scale_product_features,
)
from marketsift.sources.schemas import SCHEMAS
from marketsift.statements import get_sql_by_job
from marketsift.workspace import stage
from tests.support.numeric import (
    brute_force_dbscan,
    read_complete_rows,
    nearest,
    scale_features,
    compute_pca,
)
from tests.support.tables import run_sql, write_tables


def to_pandas_sorted_by_id(df):
    return df.toPandas().sort_values(df.columns[0], ignore_index=True)


def products(points):
    return [
        dict(zip(FEATURES, point), product_id=n, shop="s", specialty="x")
        for n, point in enumerate(points)
    ]


def test_principal_components(spark, data_dir):
    table = read_complete_rows(data_dir, "product_metrics")
    expected_loadings, expected_scores = compute_pca(scale_features(table))

    loadings = (
        product_pca_loadings(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .loc[list(FEATURES)]
    )
    np.testing.assert_allclose(loadings, expected_loadings, atol=1e-9)

    scores = to_pandas_sorted_by_id(product_pca_scores(spark, data_dir))
    assert list(scores.product_id) == list(table.product_id)
    np.testing.assert_allclose(scores[["pc1", "pc2"]], expected_scores, atol=1e-8)

    bounds = to_pandas_sorted_by_id(pca_percentile_bounds(spark, data_dir))
    assert list(zip(bounds.component, bounds.products)) == [
        ("pc1", len(table)),
        ("pc2", len(table)),
    ]
    np.testing.assert_allclose(
        bounds[["p01", "p99"]],
        np.percentile(expected_scores, [1, 99], axis=0).T,
        atol=1e-8,
    )


def test_single_product_has_no_principal_components(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, product_metrics=products([(1.0, 2.0, 3, 4.0), (None, 1.0, 1, 1.0)])
    )
    assert scale_product_features(spark, input_dir).collect() == [
        (0, 0.0, 0.0, 0.0, 0.0)
    ]
    for job in (
        product_pca_loadings,
        pca_percentile_bounds,
        clustering.segment_market_map,
    ):
        assert job(spark, input_dir).collect() == []
    assert clustering.product_density_clusters(spark, input_dir).collect() == [
        (0, -1, "noise")
    ]
    assert clustering.segment_products(spark, input_dir).collect() == [
        (0, None, 1.0, 2.0, 3, 4.0, 0, 0.0)
    ]
    assert clustering.segment_elbow_curve(spark, input_dir, most=3).collect() == [
        (k, 0, 0, 0, 0, 0, 1, 0) for k in (2, 3)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path, product_metrics=[])
    for job in (
        clustering.segment_products,
        clustering.segment_elbow_curve,
        clustering.product_density_clusters,
    ):
        assert job(spark, input_dir).collect() == []


def test_segments_are_stored_with_their_model(spark, data_dir, tmp_path, reported):
    table = read_complete_rows(data_dir, "product_metrics")
    store = Store(spark, str(tmp_path))
    points = scale_features(table)
    result = to_pandas_sorted_by_id(clustering.segment_products(spark, data_dir, store))
    segments, distances = nearest(
        points, SegmentModel.load(store, clustering.SEGMENT_MODEL).centres
    )
    assert list(result.product_id) == list(table.product_id)
    assert list(result.segment) == list(segments) and set(segments) == {0, 1, 2}
    np.testing.assert_allclose(result.distance, distances, atol=1e-9)
    centroids = [points[segments == segment].mean(axis=0) for segment in range(3)]
    assert (nearest(points, centroids)[0] == segments).mean() >= 0.95

    stored_rows = (
        store.read(clustering.LABELLED_PRODUCTS).orderBy("example_id").collect()
    )
    brand_codes = {
        r["label"]: r["code"]
        for r in run_sql(data_dir, get_sql_by_job()["category_codes"])
        if r["column_name"] == "brand"
    }
    assert all(row.brand_code == brand_codes[row.brand] for row in stored_rows)
    np.testing.assert_allclose(
        [row.scaled_features.toArray() for row in stored_rows], points
    )
    assert f"{len(table)} complete products" in reported.text


def test_segments_are_independent_of_partitioning(spark, sample_dir):
    metrics_df = spark.read.schema(SCHEMAS["product_metrics"]).parquet(
        f"{sample_dir}/product_metrics.parquet"
    )
    first, second = (
        fit_segments(df, measure(df, FEATURES), k=6)
        for df in (metrics_df, metrics_df.repartition(7))
    )
    np.testing.assert_allclose(first.centres, second.centres, rtol=1e-9)


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_no_segment_is_empty_given_enough_distinct_points(spark, distinct):
    points = [(1.0,)] * 300 + [(1.0001,), (500.0,), (1.0002,)][: distinct - 1]
    df = spark.createDataFrame(points, "x double")
    assignments = fit_segments(df, measure(df, ["x"])).assign(df).collect()
    assert {row.segment for row in assignments} == set(range(min(distinct, 3)))


def test_empty_segments_are_reinitialized_within_a_single_seeded_fit(
    spark, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        kmeans,
        "_find_centres",
        lambda _, k, seed: calls.append((k, seed)) or [[0.0], [99.0]],
    )
    df = spark.createDataFrame([(float(n**2),) for n in range(12)], "x double")
    moments = measure(df, ["x"])
    for k, fit in kmeans.fit_each(df, moments, [3, 5]).items():
        points = np.arange(12.0)[:, None] ** 2 / moments.scales
        segments, distances = nearest(points, fit.model.centres)
        assert (
            fit.sizes == list(np.bincount(segments))
            and len(fit.sizes) == k
            and all(fit.sizes)
        )
        np.testing.assert_allclose(
            fit.model.centres, [points[segments == s].mean(axis=0) for s in range(k)]
        )
        assert fit.cost == pytest.approx((distances**2).sum())
    assert sorted(calls) == [(3, 42), (5, 42)]


def test_elbow_curve(spark, sample_dir):
    points = scale_features(read_complete_rows(sample_dir, "product_metrics"))
    curve = clustering.segment_elbow_curve(spark, sample_dir).toPandas()
    assert list(zip(curve.k, curve.segment)) == [
        (k, segment) for k in range(2, 11) for segment in range(k)
    ]
    for k, fit in curve.groupby("k"):
        segments, distances = nearest(points, fit.filter(like="centre_"))
        assert list(fit.products) == list(np.bincount(segments, minlength=k))
        np.testing.assert_allclose(fit.cost, (distances**2).sum())
        recentred_cost = sum(
            points[segments == s].var(axis=0).sum() * size
            for s, size in Counter(segments).items()
        )
        assert recentred_cost > 0.9 * fit.cost.max()
    assert curve.cost.iloc[-1] <= curve.cost.iloc[0]


def test_market_map_clusters_on_all_features(spark, sample_dir):
    points = scale_features(read_complete_rows(sample_dir, "product_metrics"))
    market_map = to_pandas_sorted_by_id(
        clustering.segment_market_map(spark, sample_dir)
    )
    np.testing.assert_allclose(
        market_map[["pc1", "pc2"]], compute_pca(points)[1], atol=1e-8
    )
    centroids = [
        points[market_map.segment == segment].mean(axis=0) for segment in range(3)
    ]
    assert (nearest(points, centroids)[0] == market_map.segment).mean() >= 0.95


def test_offers_are_scored_with_saved_scaling_factors(spark, data_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    scored = to_pandas_sorted_by_id(
        clustering.score_with_saved_segments(spark, data_dir, store)
    )
    offers = sorted(
        run_sql(data_dir, get_sql_by_job()["curate_products"]),
        key=lambda row: row["offer_id"],
    )
    offers = [row for row in offers if all(row[name] is not None for name in FEATURES)]
    points = scale_features(
        [[row[name] for name in FEATURES] for row in offers],
        like=read_complete_rows(data_dir, "product_metrics"),
    )
    segments, distances = nearest(
        points, SegmentModel.load(store, clustering.SEGMENT_MODEL).centres
    )
    assert list(zip(scored.offer_id, scored.segment)) == [
        (row["offer_id"], s) for row, s in zip(offers, segments)
    ]
    np.testing.assert_allclose(scored.filter(like="scaled_"), points)
    np.testing.assert_allclose(scored.distance, distances)


def test_product_density_clusters(spark, data_dir):
    _, points = compute_pca(
        scale_features(read_complete_rows(data_dir, "product_metrics"))
    )
    result = to_pandas_sorted_by_id(
        clustering.product_density_clusters(spark, data_dir)
    )
    assert list(zip(result.cluster_id, result.point_kind)) == brute_force_dbscan(
        points, 0.5, 5
    )


def test_dbscan_with_cluster_gaps_just_above_and_below_radius(spark):
    rng = np.random.default_rng(8)

    def sample_diagonal_line(normal_offset, offset):
        positions = rng.uniform(0, 2, 400)
        return (
            np.column_stack([positions + normal_offset, positions - normal_offset])
            / np.sqrt(2)
            + offset
        )

    point_groups = [
        *(
            sample_diagonal_line(0, 0),
            sample_diagonal_line(0.504, 0),
            sample_diagonal_line(0, 10),
            sample_diagonal_line(0.49999, 10),
        ),
        *(
            np.full((900, 2), -7.0),
            np.full((5, 2), [-7.5, -7.0]),
            np.full((4, 2), -20.0),
        ),
        rng.uniform(20, 28, (350, 2)),
    ]
    points = rng.permutation(np.vstack(point_groups))
    df = spark.createDataFrame(
        [(n, *map(float, point)) for n, point in enumerate(points)],
        "n long, a double, b double",
    )
    result = to_pandas_sorted_by_id(density_clusters(df, "n", ["a", "b"]))
    assert set(result.point_kind) == {"core", "border", "noise"}
    assert list(zip(result.cluster_id, result.point_kind)) == brute_force_dbscan(
        points, 0.5, 5
    )


def test_dbscan_merges_cells_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        dbscan, "connected_components", partial(connected_components, task_edges=1)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    points = np.random.default_rng(9).uniform(0, 7, (300, 2))
    df = session.createDataFrame(
        [(n, *xy) for n, xy in enumerate(points.tolist())], "n long, a double, b double"
    )
    result = to_pandas_sorted_by_id(density_clusters(df, "n", ["a", "b"]))
    assert list(zip(result.cluster_id, result.point_kind)) == brute_force_dbscan(
        points, 0.5, 5
    )


def test_dbscan_on_all_four_features(spark, data_dir, reported):
    table = read_complete_rows(data_dir, "product_metrics")
    result = to_pandas_sorted_by_id(
        clustering.feature_density_clusters(spark, data_dir, FEATURES[::-1])
    )
    assert (
        list(result.product_id) == list(table.product_id)
        and f"{len(table)} complete products" in reported.text
    )
    assert list(zip(result.cluster_id, result.point_kind)) == brute_force_dbscan(
        scale_features(table), 0.5, 5
    )


@pytest.mark.parametrize(("axes", "scatter"), [(1, 60), (4, 2.6), (7, 1.2)])
def test_dbscan_handles_multiple_spatial_partitions_and_skew_in_any_dimension(
    spark, axes, scatter
):
    rng = np.random.default_rng(axes)
    normal = np.ones(axes) / np.sqrt(axes)

    def sample_hyperplane(offset):
        samples = rng.uniform(-0.1, 0.1, (150, axes))
        return samples + np.outer(offset - samples @ normal, normal)

    hyperplanes = [sample_hyperplane(-offset) for offset in (5, 5.501, 9, 9.497)]
    points = rng.permutation(
        np.vstack(
            [*hyperplanes, np.zeros((500, axes)), rng.uniform(0, scatter, (400, axes))]
        )
    )
    columns = [f"x{axis}" for axis in range(axes)]
    df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate(points.tolist())], ["n", *columns]
    )
    result = to_pandas_sorted_by_id(density_clusters(df, "n", columns, leaf_cells=60))
    assert set(result.point_kind) == {"core", "border", "noise"}
    assert list(zip(result.cluster_id, result.point_kind)) == brute_force_dbscan(
        points, 0.5, 5
    )


def test_find_near_box_pairs_returns_each_pair_exactly_once(spark):
    rng = np.random.default_rng(3)
    lows = np.vstack(
        [
            rng.normal(0, 1.5, (300, 3)).round(),
            np.zeros((30, 3)),
            rng.uniform(0, 1e6, (5, 3)),
        ]
    )
    highs = lows + rng.uniform(0, 0.9, lows.shape)
    boxes_df = spark.createDataFrame(
        zip(range(len(lows)), lows.tolist(), highs.tolist()), ["n", "low", "high"]
    )
    pairs = (
        find_near_box_pairs(stage(boxes_df), 3, 0.5, leaf_boxes=25)
        .select("a.n", "b.n")
        .collect()
    )
    gaps = np.maximum(
        0, np.maximum(lows[:, None] - highs[None], lows[None] - highs[:, None])
    )
    assert (
        sorted(map(list, pairs))
        == np.argwhere(np.linalg.norm(gaps, axis=2) <= 0.5).tolist()
    )

"""Test assignment to saved DBSCAN clusters against a brute-force search over all core points."""

import numpy as np
import pytest

from marketsift.models.dbscan import assign_clusters_within_radius
from marketsift.plans.segments.novelty import offer_density_clusters
from marketsift.sources.tables import create_small_dataframe
from tests.support.tables import write_tables


def assign_clusters(spark, query_points, core_points, cluster_ids, **options):
    features = [f"x{axis}" for axis in range(query_points.shape[1])]
    schema = ", ".join(f"{name} double" for name in features)
    df = create_small_dataframe(
        spark,
        zip(range(len(query_points)), *query_points.T.tolist()),
        f"id long, {schema}",
    )
    core_df = create_small_dataframe(
        spark,
        zip(cluster_ids.tolist(), *core_points.T.tolist()),
        f"cluster_id int, {schema}",
    )
    return [
        row.cluster_id
        for row in sorted(
            assign_clusters_within_radius(
                df, core_df, "id", features, **options
            ).collect()
        )
    ]


def assign_clusters_brute_force(query_points, core_points, cluster_ids):
    return [
        min(cluster_ids[np.linalg.norm(core_points - point, axis=1) <= 0.5], default=-1)
        for point in query_points
    ]


@pytest.mark.parametrize("axes", [1, 3])
def test_assigns_lowest_cluster_id_within_radius(spark, axes):
    rng = np.random.default_rng(axes)
    core_points = rng.normal(size=(3000, axes)) / 3
    cluster_ids = np.digitize(core_points[:, 0], [-0.3, 0.4])
    duplicate_points = np.full((400, axes), 0.7)
    query_points = np.concatenate(
        [rng.normal(size=(800, axes)), duplicate_points, np.full((1, axes), 1e200)]
    )
    expected = assign_clusters_brute_force(
        query_points[:-1], core_points, cluster_ids
    ) + [-1]
    assert set(expected) == {-1, 0, 1, 2}
    assert (
        assign_clusters(spark, query_points, core_points, cluster_ids, leaf_cells=300)
        == expected
    )


def test_distinguishes_points_just_inside_and_outside_radius_of_dense_cluster(spark):
    rng = np.random.default_rng(7)
    directions = rng.normal(size=(5000, 3))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    core_points = 0.14 + 0.1 * directions
    cluster_ids = np.zeros(5000, int)
    query_points = 0.14 + directions[:200] * np.resize([0.5999, 0.6001], (200, 1))
    assert (
        assign_clusters(spark, query_points, core_points, cluster_ids) == [0, -1] * 100
    )


def test_new_offers_are_assigned_using_only_the_saved_model(spark, tmp_path, reported):
    prices = [10.0] * 5 + [50.0] * 5 + [90.0]
    product = dict(price_kg=1.5, rating=4.0, reviews=1)
    products = [
        dict(product, product_id=i, price=price) for i, price in enumerate(prices)
    ]
    training_dir = write_tables(
        tmp_path / "first", product_metrics=products, raw_products=[]
    )
    assert (
        offer_density_clusters(spark, training_dir, f"{tmp_path}/out").collect() == []
    )

    offer = dict(sku="a", format_text="1,5 kg", rating_text="4", reviews_text="1")
    offers = [
        dict(offer, offer_id=i, price_text=price)
        for i, price in enumerate(["12", "55", "90", "30", "none"])
    ]
    result_df = offer_density_clusters(
        spark, write_tables(tmp_path / "later", raw_products=offers), f"{tmp_path}/out"
    )
    assert sorted(result_df.collect()) == [(0, 0), (1, 1), (2, -1), (3, -1)]
    assert "2 of 4 offers lie in no cluster" in reported.text

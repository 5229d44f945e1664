"""Tests for chaining jobs through stored outputs and importing external files as input tables."""

import hashlib
import json
from collections import Counter

import numpy as np
import pytest

from marketsift import Store
from marketsift.plans.catalog.items import (
    analyse_catalog_export,
    catalog_cleaning_counts,
    category_price_report,
    import_catalog_export,
    load_book_catalog,
    report_stored_books,
    top_clothing_brands,
)
from marketsift.plans.products.offers import curate_products, extract_shop_g_products
from marketsift.plans.rentals.reports import rental_analysis_run, report_stored_adverts
from marketsift.plans.segments.clustering import (
    product_segments_from_pages,
    segment_clean_products,
)
from marketsift.statements import get_sql_by_job
from tests.support import page_jobs
from tests.support.numeric import (
    FEATURES,
    brute_force_dbscan,
    nearest,
    scale_features,
    compute_pca,
)
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

STATEMENTS = get_sql_by_job()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


def test_segmentation_pipeline_runs_end_to_end_from_shop_pages(
    spark, sample_dir, store, tmp_path, reported
):
    offers = sorted(
        page_jobs.collect_shop_products(sample_dir),
        key=lambda row: (row["page_id"], row["card_pos"]),
    )
    raw_dir = write_tables(
        tmp_path,
        raw_products=[
            dict(offer, offer_id=index) for index, offer in enumerate(offers)
        ],
    )
    cleaned = sorted(
        run_sql(raw_dir, STATEMENTS["curate_products"]), key=lambda row: row["offer_id"]
    )
    complete = [
        offers[row["offer_id"]] | row
        for row in cleaned
        if None not in map(row.get, FEATURES)
    ]

    result = (
        product_segments_from_pages(spark, sample_dir, store)
        .orderBy("page_id", "card_pos")
        .toPandas()
    )
    input_columns = result.columns[:10]
    assert result[input_columns].to_dict("records") == [
        {name: row[name] for name in input_columns} for row in complete
    ]
    components, scores = compute_pca(scale_features(result))
    np.testing.assert_allclose(result[["pc1", "pc2"]], scores, atol=1e-8)
    assert list(zip(result.cluster_id, result.point_kind)) == brute_force_dbscan(
        scores, 0.5, 5
    )
    segments, distances = nearest(
        scale_features(result), store.read("segment_model").first().centres
    )
    assert list(result.segment) == list(segments) and set(segments) == {0, 1, 2}
    np.testing.assert_allclose(result.distance, distances, atol=1e-9)

    assert [
        row.segment
        for row in store.read("labelled_products").orderBy("example_id").collect()
    ] == list(segments)
    loadings = (
        store.read("reports/pca_loadings").toPandas().set_index("feature").loc[FEATURES]
    )
    np.testing.assert_allclose(loadings, components, atol=1e-9)
    costs = {row.k: row.cost for row in store.read("reports/segment_costs").collect()}
    assert sorted(costs) == list(range(2, 11)) and costs[3] == pytest.approx(
        (distances**2).sum()
    )
    assert (
        f"{len(offers)} offers before cleaning, {len(cleaned)} after" in reported.text
    )
    assert (
        f"{len(complete)} complete products; {len(cleaned) - len(complete)} incomplete"
        in reported.text
    )


@pytest.mark.parametrize(
    ("copies", "placement"),
    [(1, (None, None, 0, 0.0, -1, "noise")), (5, (0.0, 0.0, 0, 0.0, 0, "core"))],
)
def test_clustering_runs_from_clean_table_even_with_duplicate_keys(
    spark, store, tmp_path, copies, placement
):
    offer = dict(
        offer_id=1,
        sku="a",
        price_text="9",
        format_text="1,5 kg",
        rating_text="4",
        reviews_text="1",
    )
    curate_products(spark, write_tables(tmp_path, raw_products=[offer] * copies), store)
    assert [row[-6:] for row in segment_clean_products(spark, store).collect()] == [
        placement
    ] * copies


def test_rent_reports_run_from_stored_adverts(spark, awkward_dir, store, reported):
    assert (
        report_stored_adverts(spark, store).collect() == []
        and "no adverts" in reported.text
    )
    rental_analysis_run(spark, awkward_dir, store)
    assert_same_rows(
        report_stored_adverts(spark, store.root),
        run_sql(awkward_dir, STATEMENTS["rental_analysis_run"]),
    )
    assert (
        f"read {len(run_sql(awkward_dir, STATEMENTS['load_rental_ads']))} adverts"
        in reported.text
    )


def test_book_reports_run_from_stored_books(spark, sample_dir, store):
    books = [
        book
        for book in load_book_catalog(spark, sample_dir, store).collect()
        if book.price is not None
    ]
    assert_same_rows(
        report_stored_books(spark, store, store),
        page_jobs.book_market_from_pages(sample_dir),
    )
    assert dict(store.read("reports/books_per_team").collect()) == Counter(
        book.team for book in books
    )
    expensive_books = sorted(book[:2] for book in books if book.price > 100)
    assert (
        expensive_books
        and sorted(book[:2] for book in store.read("reports/dear_books").collect())
        == expensive_books
    )


def test_catalog_export_is_analysed_line_by_line(spark, store, tmp_path, reported):
    expensive_doc = {"item": "a", "valor": 150, "grupo": "x"}
    extra_field_doc = {"identificador": "b", "valor": 50, "nuevo": [1]}
    (tmp_path / "export" / "later").mkdir(parents=True)
    # The truncated JSON line is synthetic test data.
    (tmp_path / "export" / "1.jsonl").write_text(
        f'{json.dumps(expensive_doc)}\r\n \n{{"item": "cut\n'
    )
    (tmp_path / "export" / "later" / "2.jsonl").write_text(json.dumps(extra_field_doc))
    assert analyse_catalog_export(spark, f"{tmp_path}/export", store).collect() == [
        ("all", None, 2, 2, 2, 1, 100, 50, 150),
        ("category", None, 2, 2, 2, 1, 100, 50, 150),
        ("damaged", None, 1, 0, 0, 0, None, None, None),
        ("team", None, 1, 1, 1, 0, 50, 50, 50),
        ("team", "x", 1, 1, 1, 1, 150, 150, 150),
    ]
    assert store.read("reports/dear_documents").select("name", "price").collect() == [
        ("a", 150)
    ]
    assert ("nuevo", "array", 1, 0.5) in store.read("reports/catalog_fields").collect()
    assert "valor: number (2), grupo: string (1)" in reported.text


def test_catalog_jobs_return_same_rows_for_imported_export(
    spark, sample_dir, store, tmp_path, reported
):
    lines = [
        row.doc.replace("\n", " ")
        for row in read_table_rows(sample_dir, "catalog_docs")
        if row.doc
    ]
    (tmp_path / "export.jsonl").write_text(
        "\n".join(lines).replace('{"', '{"nuevo": true, "', 1), encoding="utf-8"
    )
    import_catalog_export(spark, f"{tmp_path}/export.jsonl", store)
    for job in (category_price_report, catalog_cleaning_counts, top_clothing_brands):
        assert_same_rows(
            job(spark, store.root), run_sql(sample_dir, STATEMENTS[job.__name__])
        )
    assert "nuevo: boolean (1)" in reported.text

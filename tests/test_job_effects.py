"""Tests for job side effects (writes and log messages) and job options."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from marketsift import Store
from marketsift.plans.catalog.items import (
    book_market_from_pages,
    category_price_report,
    load_book_catalog,
    marketplace_brand_prices,
    top_clothing_brands,
)
from marketsift.plans.products import reports
from marketsift.plans.products.offers import (
    CLEAN_PRODUCTS,
    collect_shop_products,
    curate_products,
    dedupe_shop_products,
    extract_shop_b_products,
    normalize_product_offers,
    compare_rating_review_parsing,
)
from marketsift.plans.products.reports import compare_markets, run_product_eda
from marketsift.plans.rentals import reports as rent_reports
from marketsift.plans.rentals.listings import (
    SNAPSHOT,
    consolidate_listings,
    extract_aggregator_listings,
    rental_snapshot_from_pages,
)
from marketsift.plans.rentals.reports import ADVERTS, load_rental_ads, rent_by_feature
from marketsift.plans.segments.clustering import category_codes
from marketsift.statements import get_sql_by_job
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

NOON = datetime(2026, 3, 2, 12)
STATEMENTS = get_sql_by_job()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


def page(site, html, page_id=1):
    return dict(
        page_id=page_id,
        crawl_id=1,
        site=site,
        url="https://site.example/",
        captured_at=NOON,
        html=html,
    )


@pytest.mark.parametrize("job", [consolidate_listings, rental_snapshot_from_pages])
def test_snapshot_is_preserved_when_all_sites_are_empty(
    spark, store, tmp_path, reported, job
):
    store.replace(SNAPSHOT, spark.sql("SELECT 'earlier' AS link"))
    empty_dir = write_tables(
        tmp_path, sites=[], listing_records=[], result_pages=[], detail_pages=[]
    )
    assert job(spark, empty_dir, store).collect() == []
    assert store.read(SNAPSHOT).collect() == [("earlier",)]
    assert "no site delivered any record" in reported.text


def test_consolidation_warns_on_empty_site_and_overwrites_snapshot(
    spark, awkward_dir, store, reported
):
    first_run = set(consolidate_listings(spark, awkward_dir, store).collect())
    second_run = consolidate_listings(spark, awkward_dir, store).collect()
    assert len(second_run) == len(first_run) and set(second_run) == first_run
    assert "aggregator delivered no records" in reported.text
    assert f"the snapshot holds {len(first_run)} listings" in reported.text


def test_rental_ads_are_appended_per_batch(spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path / "in box", rental_ads=[{"ad_id": 0, "title": " ", "price_text": "$1"}]
    )
    assert load_rental_ads(spark, input_dir, store).collect() == []
    assert not Path(store.root).exists()

    write_tables(
        input_dir, rental_ads=[{"ad_id": 1, "title": "Piso", "price_text": "$1"}]
    )
    assert load_rental_ads(spark, input_dir, store).count() == 1
    # Add a corrupt file, named so that it is loaded last.
    Path(input_dir, "rental_ads.parquet", "z.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="z.parquet"):
        load_rental_ads(spark, input_dir, store, batch_bytes=1)
    assert store.read(ADVERTS).count() == 2


def test_loaded_and_rejected_books_are_stored_separately(
    spark, awkward_dir, store, reported
):
    books = load_book_catalog(spark, awkward_dir, store).collect()
    for outcome, collection in {
        "loaded": "books",
        "rejected": "rejected_books",
    }.items():
        expected = sorted(
            (book.page_id, book.card_pos, book.price_text)
            for book in books
            if book.outcome == outcome
        )
        assert (
            sorted(
                store.read(collection)
                .select("page_id", "card_pos", "price_text")
                .collect()
            )
            == expected
        )
    assert f"books loaded, {len(expected)} rejected" in reported.text


def test_shops_without_offers_do_not_stop_collection(spark, store, tmp_path, reported):
    input_dir = write_tables(
        tmp_path, crawls=[], result_pages=[page("shop_g", "<div class=product-tile>")]
    )
    assert [
        collect_shop_products(spark, input_dir, store).count() for _ in range(2)
    ] == [1, 2]
    assert (
        "shop_g: 1 offers stored" in reported.text
        and "shop_a: 0 offers stored" in reported.text
    )


def test_extraction_logs_card_counts(spark, tmp_path, reported):
    priced_card = "<div class=isk-product-card data-itemid=1><i class=isk-product-card__price data-min-price=2></div>"
    pages = [
        page("shop_b", f"{priced_card}<div class=isk-product-card>"),
        page("aggregator", "<p>captcha", page_id=2),
    ]
    input_dir = write_tables(tmp_path, result_pages=pages, detail_pages=[])
    extract_shop_b_products(spark, input_dir)
    extract_aggregator_listings(spark, input_dir)
    assert "shop_b: 2 cards detected, 1 kept" in reported.text
    assert "1 of 1 aggregator pages have no cards, such as page 2" in reported.text


def test_eda_and_market_comparison_write_reports(spark, awkward_dir, store, reported):
    run_product_eda(spark, awkward_dir, store)
    compare_markets(spark, awkward_dir, store, dedupe=True)
    clean_rows = read_table_rows(store.root, CLEAN_PRODUCTS)
    reports_dir = store.path("reports")
    assert f"400 offers before cleaning, {len(clean_rows)} after" in reported.text
    assert not hasattr(clean_rows[0], "brand_code")
    assert len(list(Path(reports_dir).glob("*.parquet"))) == 11
    assert {row.brand for row in read_table_rows(reports_dir, "brand_codes")} == {
        row.brand for row in clean_rows
    }
    assert read_table_rows(reports_dir, "product_duplicates")[0].total_rows == len(
        clean_rows
    )
    for name in ("brand_dispersion", "brand_specialty_prices"):
        assert sum(row.products for row in read_table_rows(reports_dir, name)) == len(
            clean_rows
        )
    deduplicated_count = dedupe_shop_products(spark, awkward_dir).count()
    assert (
        sum(row.offers for row in read_table_rows(reports_dir, "offers_per_shop"))
        == deduplicated_count
    )


def test_eda_profiling_reports_match_reference(spark, awkward_dir, store, tmp_path):
    run_product_eda(spark, awkward_dir, store)
    assert_same_rows(
        store.read("reports/unit_price_outliers"),
        run_sql(awkward_dir, STATEMENTS["unit_price_outliers"]),
    )
    clean_rows = run_sql(awkward_dir, STATEMENTS["curate_products"])
    missing_counts = {
        row.column_name: row.missing
        for row in store.read("reports/product_missing_values").collect()
    }
    assert missing_counts == pd.DataFrame(clean_rows).isna().sum().to_dict()
    histograms = run_sql(
        write_tables(tmp_path, product_metrics=clean_rows),
        STATEMENTS["product_histograms"],
    )
    assert_same_rows(store.read("reports/product_histograms"), histograms)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (rent_reports.amenity_study, "listings"),
        (rent_reports.portal_room_report, "listings"),
        (rent_reports.rental_analysis_run, "listings"),
        (marketplace_brand_prices, "products"),
        (book_market_from_pages, "books"),
    ],
)
def test_rerun_appends_and_doubles_report_counts(spark, awkward_dir, store, job, count):
    first_run, second_run = (
        sorted(row[count] for row in job(spark, awkward_dir, store).collect())
        for _ in range(2)
    )
    assert first_run and second_run == [2 * n for n in first_run]


def test_encoded_products_match_category_codes(spark, awkward_dir, store):
    codes = {
        (row.column_name, row.label): row.code
        for row in category_codes(spark, awkward_dir, store).collect()
    }
    products = read_table_rows(awkward_dir, "product_metrics")
    encoded_df = store.read("coded_products").select(
        "product_id", "brand_code", "specialty_code"
    )
    assert sorted(encoded_df.collect()) == sorted(
        (row.product_id, codes["brand", row.brand], codes["specialty", row.specialty])
        for row in products
    )


def test_ranking_and_deduplication_log_counts(spark, awkward_dir, reported):
    brands = top_clothing_brands(spark, awkward_dir, count=1000).collect()
    assert (
        f"{sum(row.products for row in brands)} products of {len(brands)} brands"
        in reported.text
    )
    deduplicated_count = dedupe_shop_products(spark, awkward_dir).count()
    assert (
        f"400 offers before deduplication, {deduplicated_count} after" in reported.text
    )


def test_clean_products_are_queryable_with_sql(spark, awkward_dir):
    report = reports.brand_specialty_prices(spark, awkward_dir).collect()
    assert spark.sql("SELECT count(*) FROM clean_products").first()[0] == sum(
        row.products for row in report
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (reports.brand_dispersion, "avg_price_kg"),
        (reports.brand_price_ranking, "avg_price_kg"),
        (category_price_report, "avg_price"),
        (marketplace_brand_prices, "avg_price"),
    ],
)
def test_reports_sort_by_average_price_descending(spark, sample_dir, job, column):
    means = [row[column] for row in job(spark, sample_dir).collect()]
    assert means == sorted(
        means, key=lambda mean: (mean is not None, mean), reverse=True
    )


def test_empty_collection_logs_warning(spark, tmp_path, reported):
    assert rent_by_feature(spark, write_tables(tmp_path, rental_ads=[])).collect() == []
    assert "no adverts" in reported.text


def test_options_override_default_price_and_weight_parsing(spark, tmp_path):
    offer = {"offer_id": 1, "price_text": "60", "format_text": "Adulto 12 Kg"}
    input_dir = write_tables(
        tmp_path,
        rental_ads=[{"ad_id": 1, "price_text": "$370.000\n-5%"}],
        raw_products=[offer],
    )
    assert rent_by_feature(spark, input_dir).collect() == []
    assert {
        row.avg_price
        for row in rent_by_feature(spark, input_dir, reading="first_amount").collect()
    } == {370_000}
    assert normalize_product_offers(spark, input_dir).first().eur_per_kg == 5000
    assert (
        normalize_product_offers(spark, input_dir, weigh_by_unit=True)
        .first()
        .eur_per_kg
        == 5
    )


def test_lenient_parsing_recovers_ratings_and_review_counts(spark, tmp_path):
    offer = dict(
        offer_id=1,
        sku="a",
        price_text="9",
        format_text="1,5 kg",
        rating_text="4,5",
        reviews_text="1.234",
    )
    input_dir = write_tables(tmp_path, raw_products=[offer])
    assert compare_rating_review_parsing(spark, input_dir).first()[4:] == (
        None,
        4.5,
        None,
        1234,
        "recovered",
    )
    assert curate_products(spark, input_dir).select("rating", "reviews").first() == (
        None,
        None,
    )
    assert curate_products(spark, input_dir, lenient=True).select(
        "rating", "reviews"
    ).first() == (4.5, 1234)


def test_rent_band_cities_and_amenity_keywords_are_configurable(spark, tmp_path):
    ad = dict(
        ad_id=1,
        title="Casa",
        address="Ovalle",
        price_text="$90.000",
        description="Con BODEGA",
    )
    record = dict(
        record_id=1, captured_at=NOON, link="a", address="OVALLE", price=90_000.0
    )
    path = write_tables(tmp_path, rental_ads=[ad], listing_records=[record])
    band = (1, 100_000)
    cities = ["Ovalle"]
    amenities = {"storage": ["bodega"]}
    assert rent_reports.rental_analysis_run(spark, path).collect() == []
    analysis_df = rent_reports.rental_analysis_run(
        spark, path, None, band, cities, amenities
    )
    assert analysis_df.where("feature = 'storage'").collect() == [
        ("Ovalle", "storage", 1, 1, 90_000, "$90,000")
    ]
    assert (
        rent_reports.consolidated_rent_report(spark, path, band, cities).first().city
        == "Ovalle"
    )
    assert (
        rent_reports.rent_by_city_and_feature(spark, path, band=band, cities=cities)
        .first()
        .city
        == "Ovalle"
    )
    assert rent_reports.amenity_rent_impact(
        spark, path, band=band, amenities=amenities
    ).first()[:2] == ("storage", 1)

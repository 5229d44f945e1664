"""Declared schemas of the input tables. Timestamps are local wall-clock times without a time zone."""

SCHEMAS = {
    # One row per crawled website.
    "sites": """
        site string, kind string, base_url string, paging string, currency string, default_brand string
    """,
    # One row per collector run for a single search.
    "crawls": """
        crawl_id bigint, site string, team string, category string, start_url string,
        first_page int, last_page int, started_at timestamp_ntz
    """,
    # One row per fetch of a search result page.
    "result_pages": """
        page_id bigint, crawl_id bigint, site string, url string, captured_at timestamp_ntz, html string
    """,
    # One row per fetch of a search result page whose HTML was saved to a file.
    "fetch_log": "page_id bigint, crawl_id bigint, site string, url string, captured_at timestamp_ntz",
    # One row per fetch of a listing's detail page.
    "detail_pages": "detail_id bigint, site string, url string, captured_at timestamp_ntz, html string",
    # One row per stored web page of any type.
    "pages": "page_id bigint, url string, html string",
    # One row per observation of a rental listing. Rows with the same record_id are duplicates.
    "listing_records": """
        record_id bigint, site string, captured_at timestamp_ntz, loaded_at timestamp_ntz, title string,
        address string, area_m2 int, price double, bedrooms int, bathrooms int, parking int, pool int,
        barbecue int, terrace int, gym int, laundry int, link string
    """,
    # One row per classified ad, including its description; numeric fields are unparsed strings.
    "rental_ads": """
        ad_id bigint, title string, price_text string, address string, bedrooms_text string,
        bathrooms_text string, parking_text string, description string, link string, team string,
        captured_at timestamp_ntz
    """,
    # One row per line of an exported document collection.
    "catalog_docs": "doc_id bigint, doc string",
    # One row per raw pet-food offer; numeric fields are unparsed strings.
    "raw_products": """
        offer_id bigint, shop string, sku string, brand string, price_text string, format_text string,
        rating_text string, reviews_text string, currency string, team string, captured_at timestamp_ntz
    """,
    # One row per raw offer extracted from a stored page by ``collect_shop_products``.
    "collected_offers": """
        page_id bigint, card_pos int, shop string, captured_at timestamp_ntz, sku string, brand string,
        price_text string, format_text string, rating_text string, reviews_text string, currency string, team string
    """,
    # One row per product with typed columns, ready for profiling and clustering.
    "product_metrics": """
        product_id bigint, shop string, brand string, specialty string, price_kg double, rating double,
        reviews int, price double
    """,
    # One row per product, labelled with its market segment.
    "labelled_products": """
        example_id bigint, brand_code int, price_kg double, rating double, reviews int, price double,
        segment int
    """,
}

"""Tests that the `cards` SQL UDTF returns the same results as the DataFrame operators."""

import gc
import re
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row

from marketsift.operators import markup
from marketsift.operators.card_function import query_tables
from marketsift.operators.cards import extract_cards
from marketsift.plans.crawls.analysts import query_stored_tables, seller_rents_by_sql
from marketsift.sites import classifieds
from marketsift.sources.tables import read_table
from tests.support import dom
from tests.support.tables import assert_same_rows, read_table_rows


def test_seller_rents_match_python_reference(spark, data_dir):
    prices = defaultdict(list)
    for page in (
        page
        for page in read_table_rows(data_dir, "result_pages")
        if page.site == "classifieds"
    ):
        for card in dom.parse(page.html).all(".d3-ad-tile__content"):
            title, price, location, seller = (
                card.text(f".d3-ad-tile__{suffix}")
                for suffix in ("title", "price", "location", "seller span")
            )
            price = float(re.sub("[^0-9]", "", price or "") or 0)
            city = next(
                (
                    city
                    for city in ("La Serena", "Coquimbo")
                    if city in (location or "")
                ),
                "Otras zonas",
            )
            if title and 150_000 <= price <= 1_500_000:
                prices[
                    city, "Particular / No especificado" if seller is None else seller
                ].append(price)
    aggregations = {
        "listings": len,
        "avg_price": fmean,
        "min_price": min,
        "max_price": max,
    }
    expected = [
        {
            "city": city,
            "seller": seller,
            **{name: aggregate(rents) for name, aggregate in aggregations.items()},
        }
        for (city, seller), rents in prices.items()
    ]
    assert expected
    assert_same_rows(seller_rents_by_sql(spark, data_dir), expected)


def test_udtf_matches_extract_cards_for_full_site_layout(spark, data_dir):
    specs = {
        name: (f"'{css}::{mode}'", is_array)
        for name, (css, mode, is_array) in classifieds.LAYOUT.fields.items()
    }
    fields = ", ".join(
        f"{name} => {f'array({spec})' if is_array else spec}"
        for name, (spec, is_array) in specs.items()
    )
    sql = f"SELECT * FROM cards(TABLE(result_pages), '{classifieds.LAYOUT.card}', {fields})"
    pages = read_table(spark, data_dir, "result_pages")
    cards = (
        extract_cards(pages, classifieds.LAYOUT, pages.drop("html").columns)
        .select("*", "card.*")
        .drop("card")
    )
    assert_same_rows(
        query_stored_tables(spark, data_dir, sql),
        [row.asDict() for row in cards.collect()],
    )


def test_query_joins_arbitrary_tables_without_leaking_temp_views(spark):
    html = "\ufeff<title>Two</title><li data-id=7><b>dog 12</b><li data-id=8><b>cat</b><li data-id=9><a href="
    pages = spark.createDataFrame(
        [(1, html), (2, None), (3, "")], "id int, html string"
    )
    stock = spark.createDataFrame([("7", 5), ("8", 0)], "sku string, units int")
    sql = """
        SELECT title, card_pos, regexp_extract(name, '[0-9]{2}', 0), units
        FROM cards(TABLE(pages), 'li', sku => '::@data-id', name => 'b')
        JOIN cards(TABLE(pages), NULL, title => 'title') AS page (id, place, title) USING (id)
        JOIN `in stock` USING (sku)
        ORDER BY card_pos DESC -- last first;
    """
    joined = query_tables(spark, sql, pages=pages, **{"in stock": stock})
    assert joined.collect() == [("Two", 2, "", 0), ("Two", 1, "12", 5)]
    assert query_tables(
        spark, "SELECT count(*) FROM cards(TABLE(pages), 'li');", pages=pages
    ).first() == (3,)
    assert not spark.catalog.tableExists("pages")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("TABLE(SELECT '' AS html), 'li', name => 'b + i'", "unsupported selector"),
        ("TABLE(SELECT 1), 'li'", "column html"),
    ],
)
def test_invalid_arguments_fail_at_analysis_time(spark, arguments, complaint):
    with pytest.raises(AnalysisException, match=complaint):
        query_tables(spark, f"SELECT * FROM cards({arguments})")


def test_query_pushes_down_site_filter_and_prunes_columns(spark, sample_dir):
    plan = (
        seller_rents_by_sql(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "EqualTo(site,classifieds)" in plan
        and "ArrowEvalPythonUDTF" in plan
        and "captured_at" not in plan
    )


def test_python_worker_page_buffer_is_bounded(spark, monkeypatch):
    class CountingReader:
        """Stub reader that emits one card per page, containing the number of pages in memory at the first read."""

        def __init__(self, *layout):
            self.held = sum(
                type(value) is Row and value[:1] == ("long",)
                for value in gc.get_objects()
            )

        def read(self, html, url):
            return [(str(self.held),)]

    monkeypatch.setattr(markup, "CardReader", CountingReader)
    session, page_bytes = spark.newSession(), 100_000
    pages = session.range(0, 200, numPartitions=1).selectExpr(
        "'long' AS site", f"lpad(id, {page_bytes}) AS html"
    )
    sql = "SELECT count(*), max(int(held)) FROM cards(TABLE(pages), 'li', held => 'b')"
    card_count, buffered_pages = query_tables(session, sql, pages=pages).first()
    assert card_count == 200 and 0 < buffered_pages * page_bytes < 5 << 20

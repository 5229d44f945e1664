"""Tests for jobs on HTML that requires browser parsing rules. All pages are synthetic and deliberately malformed."""

from datetime import datetime

import pytest
from marketsift.plans.products.offers import (
    extract_shop_b_products,
    extract_shop_g_products,
)
from tests.support.tables import write_tables

FETCH_METADATA = dict(url="https://site.example/", captured_at=datetime(2026, 3, 2))
TILE = "<div class=product-tile>"
PRICE = "<span class=sales><span class=value>$9.990</span></span>"
NAME = "<h2 class=text-base>Dog 2 kg"


def write_single_page(folder, site, html):
    return write_tables(
        folder,
        result_pages=[
            dict(FETCH_METADATA, page_id=1, crawl_id=1, site=site, html=html)
        ],
    )


@pytest.mark.parametrize(
    "html",
    [
        f"<template>{TILE}<h2 class=text-base>{{{{name}}}}</h2></div></template>{TILE}{NAME}</h2>{PRICE}",
        f"<iframe>{TILE}</div></iframe>{TILE}{NAME}</h2>{PRICE}",
        f"{TILE}{NAME}</h3>{PRICE}",
        f"{TILE}<table><tr><td></div>{NAME}</h2><td>{PRICE}</table></div>",
    ],
    ids=["template", "iframe", "wrong heading end", "stray end in a cell"],
)
def test_extracts_only_rendered_product(spark, tmp_path, html):
    offers = extract_shop_g_products(spark, write_single_page(tmp_path, "shop_g", html))
    assert offers.select("card_pos", "sku", "price_text").collect() == [
        (1, "Dog 2 kg", "9990")
    ]


def test_unmatched_end_tag_does_not_split_product_name(spark, tmp_path):
    html = """<div class=isk-product-card><i class=isk-product-card__price data-min-price=2></i>
        <p class=isk-product-card__headline><span>Brand</span>Adult</b> Large</p></div>"""
    assert (
        extract_shop_b_products(spark, write_single_page(tmp_path, "shop_b", html))
        .first()
        .sku
        == "Adult Large"
    )

"""Parsing rules for the two general catalogues: a bookshop and a marketplace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from marketsift.functions.numbers import pound_price, strict_price
from marketsift.operators.cards import Field, Layout, extract_cards
from marketsift.operators.merging import lookup_join

BOOKSHOP = Layout(
    ".product_pod",
    {
        "anchor": Field("h3 a", "name"),
        "name": Field("h3 a", "@title"),
        "price": Field(".price_color"),
    },
)
MARKETPLACE = Layout(
    "div[data-component-type=s-search-result]",
    {"name": Field("h2"), "price": Field(".a-price-whole")},
)

_PAGE_COLUMNS = ("page_id", "crawl_id", "captured_at")


def _build_catalog_items(priced_cards: DataFrame, crawls: DataFrame) -> DataFrame:
    """Build catalogue items, enriched with their crawl's category and team where available."""
    items = priced_cards.select(
        *_PAGE_COLUMNS,
        "card_pos",
        "card.name",
        col("card.price").alias("price_text"),
        "price"
    )
    enriched_items = lookup_join(
        items, crawls.select("crawl_id", "category", "team"), "crawl_id"
    )
    return enriched_items.select(
        "page_id",
        "card_pos",
        "name",
        "price_text",
        "price",
        "category",
        "team",
        "captured_at",
    )


def books(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Extract bookshop items that have a title link and price text. Unparseable prices become null."""
    cards = extract_cards(
        pages.filter(col("site") == "bookshop"), BOOKSHOP, _PAGE_COLUMNS
    )
    valid_cards = cards.filter(isnotnull("card.anchor") & isnotnull("card.price"))
    return _build_catalog_items(
        valid_cards.withColumn("price", pound_price("card.price")), crawls
    )


def marketplace_items(pages: DataFrame, crawls: DataFrame) -> DataFrame:
    """Extract marketplace items that have a title and a price. Prices are in whole units, or 0 if unparseable."""
    cards = extract_cards(
        pages.filter(col("site") == "marketplace"), MARKETPLACE, _PAGE_COLUMNS
    )
    valid_cards = cards.filter(isnotnull("card.name") & isnotnull("card.price"))
    return _build_catalog_items(
        valid_cards.withColumn("price", strict_price("card.price", (".", ","))), crawls
    )

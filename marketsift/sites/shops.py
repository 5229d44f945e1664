"""Offer parsers for the seven pet-food shops. Output is raw: numbers stay strings, missing values get placeholders."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from marketsift.functions.documents import get_field, parse_json_object
from marketsift.functions.numbers import (
    normalize_price_text,
    replace_first_comma_with_dot,
    first_number_text,
    join_price_parts,
    extract_digits,
)
from marketsift.functions.text import first_non_empty, first_word, or_default, strip
from marketsift.operators.cards import (
    Field,
    Layout,
    extract_cards_by_site,
    explode_cards,
)

# Placeholders that collectors write for missing card fields.
NO_ID = "Sin ID"
NO_NAME = "Sin nombre"
NO_BRAND = "S/M"
NO_PRICE = "0.0"
NO_NUMBER = "0"

OFFER_FIELDS = (
    "sku",
    "brand",
    "price_text",
    "format_text",
    "rating_text",
    "reviews_text",
    "currency",
)
PAGE_COLUMNS = ("page_id", "crawl_id", "site", "captured_at")

# Maps offer field names to expressions. Strings are literals, and omitted fields are null.
Offer = dict[str, Column | str]


class Shop(NamedTuple):
    """Parser config for one shop. If ``unusable_sku`` is set, offers with that SKU or no price are dropped."""

    layout: Layout
    offer: Callable[[Column], Offer]
    unusable_sku: str | None = None


# shop_a and shop_b run on the same storefront software.
_STOREFRONT_FIELDS = {
    "item_id": Field(None, "@data-itemid"),
    "name": Field(".isk-product-card__headline", "last_child_text"),
    "brand": Field(".isk-product-card__headline-brand"),
    "exact_price": Field(".isk-product-card__price", "@data-min-price"),
    "details": Field(".isk-product-card__pum"),
    "rating": Field(".isk-reviews", "@data-rating"),
    "reviews": Field(".isk-product-card__reviews-total"),
}
_SHOP_A = Layout(
    ".isk-product-card",
    {
        **_STOREFRONT_FIELDS,
        "data": Field(None, "@data-product-card-data"),
        "link": Field("a", "link"),
        "price": Field(".price-value"),
        "details": Field(".isk-product-card__options, .isk-product-card__pum"),
        "rating": Field(".isk-reviews, [data-rating]", "@data-rating"),
    },
)
_SHOP_B = Layout("div.isk-product-card", _STOREFRONT_FIELDS)


def _parse_storefront_offer(card: Column) -> Offer:
    return {
        "format_text": concat_ws(
            " ", or_default(card["name"], NO_NAME), or_default(card["details"], "")
        ),
        "rating_text": first_non_empty(card["rating"], default=NO_NUMBER),
        "reviews_text": first_non_empty(
            strip(translate(card["reviews"], "()", "")), default=NO_NUMBER
        ),
        "currency": "EUR",
    }


def _parse_shop_a_offer(card: Column) -> Offer:
    embedded_id = get_field(parse_json_object(card["data"]), "id").try_cast("string")
    url_id = replace(substring_index(card["link"], "-", -1), lit(".html"))
    return {
        **_parse_storefront_offer(card),
        "sku": first_non_empty(embedded_id, card["item_id"], url_id, default=NO_ID),
        "brand": first_non_empty(card["brand"], default=NO_BRAND),
        "price_text": first_non_empty(
            card["exact_price"], card["price"], default=NO_PRICE
        ),
    }


def _parse_shop_b_offer(card: Column) -> Offer:
    return {
        **_parse_storefront_offer(card),
        "sku": coalesce(
            first_non_empty(card["item_id"]), or_default(card["name"], NO_NAME)
        ),
        "brand": or_default(card["brand"], NO_BRAND),
        "price_text": first_non_empty(card["exact_price"], default=NO_PRICE),
    }


def _build_shared_layout_shop(
    price: str, rating: str, brand: str, reviews: str
) -> Shop:
    """Build the config for shop_c or shop_f. CSS classes have dynamic suffixes, and cards lack brand and reviews."""
    fields = {
        "name": Field("span[class*=ProductCard_productTitle]"),
        "details": Field("p[class*=ProductCard_productDesc]"),
        "price": Field(price),
        "rating": Field(rating),
    }

    def parse_offer(card: Column) -> Offer:
        return {
            "sku": first_non_empty(card["name"], default=NO_NAME),
            "brand": brand,
            "price_text": first_non_empty(
                normalize_price_text(card["price"]), default=NO_PRICE
            ),
            "format_text": first_non_empty(
                card["details"], card["name"], default=NO_NAME
            ),
            "rating_text": or_default(first_number_text(card["rating"]), NO_NUMBER),
            "reviews_text": reviews,
        }

    return Shop(Layout("div[class*=ProductCard_productCard]", fields), parse_offer)


_SHOP_D = Layout(
    "div[data-component-type=s-search-result]",
    {
        "name": Field("h2"),
        "price": Field(".a-price-whole"),
        "price_fraction": Field(".a-price-fraction"),
        "rating": Field(".a-icon-alt"),
        "reviews": Field(
            "span[aria-label*=valoraciones], .a-size-base.s-underline-text"
        ),
    },
)


def _parse_shop_d_offer(card: Column) -> Offer:
    name = first_non_empty(card["name"], default=NO_NAME)
    return {
        "sku": name,
        "brand": "D_Mascotas",
        "price_text": join_price_parts(card["price"], card["price_fraction"]),
        "format_text": name,
        "rating_text": replace_first_comma_with_dot(
            first_word(first_non_empty(card["rating"], default=NO_NUMBER))
        ),
        "reviews_text": extract_digits(
            first_non_empty(card["reviews"], default=NO_NUMBER)
        ),
    }


_SHOP_E = Layout(
    "li.prod_box",
    {
        "name": Field(".prod-name--title"),
        "brand": Field(".prod-name--brand"),
        "price": Field(".price, .prod_box--price, .current-price"),
        "rating": Field("[data-rating]", "@data-rating"),
        "reviews": Field(".reviews-count"),
    },
)


def _parse_shop_e_offer(card: Column) -> Offer:
    name = first_non_empty(card["name"], default=NO_NAME)
    return {
        "sku": name,
        "brand": first_non_empty(card["brand"], default=NO_BRAND),
        "price_text": first_non_empty(
            normalize_price_text(card["price"]), default=NO_PRICE
        ),
        "format_text": name,
        "rating_text": first_non_empty(card["rating"], default=NO_NUMBER),
        "reviews_text": first_non_empty(
            extract_digits(card["reviews"]), default=NO_NUMBER
        ),
    }


_SHOP_G = Layout(
    "div.product-tile",
    {
        "name": Field("h2.text-base"),
        "exact_price": Field("span.sales span.value", "@content"),
        "price": Field("span.sales span.value"),
        "rating": Field(".tile-ratings .rating-stars", "@data-rating"),
    },
)


def _parse_shop_g_offer(card: Column) -> Offer:
    name = first_non_empty(card["name"])
    return {
        "sku": name,
        "brand": "Pendiente",
        "price_text": first_non_empty(
            card["exact_price"], extract_digits(card["price"])
        ),
        "format_text": name,
        "rating_text": first_non_empty(card["rating"]),
        "currency": "CLP",
    }


SHOPS = {
    "shop_a": Shop(_SHOP_A, _parse_shop_a_offer, unusable_sku=NO_ID),
    "shop_b": Shop(_SHOP_B, _parse_shop_b_offer, unusable_sku=NO_NAME),
    "shop_c": _build_shared_layout_shop(
        price="[class*=priceBlock], [class*=Price]",
        rating="[class*=ProductCard_productRating]",
        brand="C_Veterinary",
        reviews="Consultar Web",
    ),
    "shop_d": Shop(_SHOP_D, _parse_shop_d_offer),
    "shop_e": Shop(_SHOP_E, _parse_shop_e_offer),
    "shop_f": _build_shared_layout_shop(
        price="[class*=price], [class*=PriceBlock]",
        rating="[class*=Rating], [data-zta=rating-link]",
        brand="F_Veterinary",
        reviews="Ver en tienda",
    ),
    "shop_g": Shop(_SHOP_G, _parse_shop_g_offer),
}


def parse_page_offers(shop_name: str) -> Column:
    """Parse a page's ``cards`` into an array of the given shop's offers. Dropped cards become null elements."""
    shop = SHOPS[shop_name]

    def parse_card(card: Column) -> Column:
        offer = shop.offer(card)
        return struct(
            *(
                lit(offer.get(field)).cast("string").alias(field)
                for field in OFFER_FIELDS
            )
        )

    def null_if_invalid(offer: Column) -> Column:
        return when(
            (offer["price_text"] != NO_PRICE) & (offer["sku"] != shop.unusable_sku),
            offer,
        )

    all_offers = transform("cards", parse_card)
    return transform(all_offers, null_if_invalid) if shop.unusable_sku else all_offers


def parse_pages(
    pages_df: DataFrame, shop_names: Iterable[str] = tuple(SHOPS)
) -> DataFrame:
    """Parse the given shops' pages in a single scan, with the result of ``parse_page_offers`` in ``cards``."""
    layouts = {name: SHOPS[name].layout for name in shop_names}
    site = col("site")
    shop_offers = coalesce(
        *(when(site == name, parse_page_offers(name)) for name in layouts)
    )
    return extract_cards_by_site(pages_df, layouts, PAGE_COLUMNS).withColumn(
        "cards", shop_offers
    )


def offers(parsed_pages_df: DataFrame, *page_columns: str) -> DataFrame:
    """Explode the output of ``parse_pages`` into one row per non-null offer, appending any ``page_columns``."""
    return (
        explode_cards(parsed_pages_df)
        .filter(col("card").isNotNull())
        .select(
            "page_id",
            "card_pos",
            col("site").alias("shop"),
            "captured_at",
            "card.*",
            *page_columns
        )
    )

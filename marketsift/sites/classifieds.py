"""Parsing rules for the classifieds site: cards show price and room icons, and detail pages have a free-text description."""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    lower,
    substring,
    when,
)

from marketsift.functions import let
from marketsift.functions.numbers import (
    count_or_zero,
    digits_before,
    digits_price,
    joined_count,
    strict_price,
)
from marketsift.functions.text import Lexicon, is_filled, keyword_flags, or_default
from marketsift.operators.cards import (
    Field,
    Layout,
    extract_cards,
    items_by_marker,
    items_by_position,
)
from marketsift.sites.listing import (
    NO_ADDRESS,
    NO_DESCRIPTION,
    PAGE_COLUMNS,
    ROOMS,
    RentalSite,
    named_struct,
)

SITE = "classifieds"

LAYOUT = Layout(
    ".d3-ad-tile__content",
    {
        "title": Field(".d3-ad-tile__title"),
        "price": Field(".d3-ad-tile__price"),
        "anchor": Field("a.d3-ad-tile__description", "name"),
        "link": Field("a.d3-ad-tile__description", "link"),
        "location": Field(".d3-ad-tile__location"),
        "seller": Field(".d3-ad-tile__seller span"),
        "teaser": Field(".d3-ad-tile__short-description"),
        "items": Field(".d3-ad-tile__details-item", every=True),
        "item_markups": Field(".d3-ad-tile__details-item", "inner_markup", every=True),
    },
)
VALIDITY_FIELDS = ("title", "price", "anchor")
DESCRIPTION = Field(".d3-property-about__text")

# Icon references that identify each detail item on a card.
ROOM_ICONS = {"bedrooms": ["#bed"], "bathrooms": ["#bath"], "parking": ["#parking"]}

# Lowercase keywords that advertisers use for floor area and amenities.
AREA_UNITS = ("m2", "mts", "metros")
AMENITY_KEYWORDS = {
    "pool": ["piscina"],
    "barbecue": ["quincho", "asador"],
    "terrace": ["terraza", "balcon", "balcón"],
    "gym": ["gimnasio", "gym"],
    "laundry": ["lavanderia", "lavandería", "logia"],
}

NO_LOCATION = "Sin ubicación"
NO_SELLER = "Particular / No especificado"


def is_valid(card: Column) -> Column:
    """Check that a card has a title, a price and an anchor, which distinguishes adverts from banners."""
    return (
        is_filled(card["title"]) & is_filled(card["price"]) & card["anchor"].isNotNull()
    )


def extract_valid_cards(
    pages: DataFrame, *fields: str, keep: Sequence[str] = PAGE_COLUMNS
) -> DataFrame:
    """Extract the site's valid cards with title, price, link and any additional ``fields``."""
    cards = extract_cards(
        pages.filter(col("site") == SITE),
        LAYOUT.only(*VALIDITY_FIELDS, "link", *fields),
        keep,
    )
    return cards.filter(is_valid(col("card")))


def _read_card(card: Column, no_address: str) -> Column:
    rooms = items_by_marker(card["items"], card["item_markups"], ROOM_ICONS)
    values = named_struct(
        link=card["link"],
        title=card["title"],
        address=or_default(card["location"], no_address),
        price=digits_price(card["price"]),
        **{name: joined_count(text) for name, text in rooms.items()},
    )
    return when(is_valid(card), values)


def _extract_description_features(
    page: Column, lexicon: Lexicon, **more: Column
) -> Column:
    """Extract the area and keyword flags from the full description.

    The description's prefix is returned as ``opening`` to match phrases that start in the title.
    """
    max_phrase_length = max(map(len, chain(AREA_UNITS, *lexicon.values())))

    def extract_features(text: Column) -> Column:
        prefix = substring(text, 1, max_phrase_length)
        area = digits_before(text, AREA_UNITS)
        return named_struct(
            opening=prefix,
            area_m2=area,
            flags=named_struct(**keyword_flags(text, lexicon)),
            **more,
        )

    return let(lower(page["description"]), extract_features)


def _combine(card: Column, findings: Column, lexicon: Lexicon) -> dict[str, Column]:
    """Combine the card's values with the area and keyword flags from its space-joined title and description."""
    text = concat_ws(" ", lower(card["title"]), findings["opening"])
    return {
        **{name: card[name] for name in ("link", "title", "address", "price", *ROOMS)},
        "area_m2": count_or_zero(
            coalesce(digits_before(text, AREA_UNITS), findings["area_m2"])
        ),
        **{
            name: greatest(findings["flags"][name], flag)
            for name, flag in keyword_flags(text, lexicon).items()
        },
    }


def _build_listing(card: Column, findings: Column) -> dict[str, Column]:
    return _combine(card, findings, AMENITY_KEYWORDS) | {
        "parking": least(card["parking"], lit(1))
    }


# Standard rental records. A card is dropped unless the latest capture of its advert has a description.
LISTINGS = RentalSite(
    SITE,
    LAYOUT.only(*VALIDITY_FIELDS, "link", "location", "items", "item_markups"),
    partial(_read_card, no_address=NO_LOCATION),
    {"description": DESCRIPTION},
    partial(_extract_description_features, lexicon=AMENITY_KEYWORDS),
    _build_listing,
    needs="opening",
)


def described_adverts(lexicon: Lexicon) -> RentalSite:
    """Build a site definition that keeps every valid card.

    Records include the numeric price and room counts, area, ``lexicon`` flags and latest description.
    """

    def build_advert(card: Column, findings: Column) -> dict[str, Column]:
        return _combine(card, findings, lexicon) | {
            "description": or_default(findings["description"], NO_DESCRIPTION)
        }

    return LISTINGS._replace(
        read_card=partial(_read_card, no_address=NO_ADDRESS),
        read_detail=lambda page: _extract_description_features(
            page, lexicon, description=page["description"]
        ),
        combine=build_advert,
        needs=None,
    )


def extract_card_summaries(pages: DataFrame) -> DataFrame:
    """Summarise each valid card that has a location, including seller and teaser, without reading detail pages."""
    rooms = items_by_position(col("card.items"), ("bedrooms", "parking", "bathrooms"))
    cards = extract_valid_cards(
        pages, "location", "seller", "teaser", "items", keep=["page_id"]
    )
    return cards.filter(col("card.location").isNotNull()).select(
        "page_id",
        "card_pos",
        "card.title",
        col("card.price").alias("price_text"),
        strict_price("card.price", ("$", ".")).alias("price"),
        col("card.location").alias("address"),
        or_default("card.seller", NO_SELLER).alias("seller"),
        *(or_default(rooms[name], "0").alias(f"{name}_text") for name in ROOM_ICONS),
        or_default("card.teaser", NO_DESCRIPTION).alias("description"),
        "card.link",
    )

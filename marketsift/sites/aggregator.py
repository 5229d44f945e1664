"""Parsing rules for the aggregator, whose cards have base64-encoded links and give city, area and rooms as free text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, when

from marketsift.functions import let
from marketsift.functions.numbers import count_or_zero, digits_before, strict_price
from marketsift.functions.text import (
    decode_base64,
    first_label,
    keyword_flags,
    or_default,
)
from marketsift.operators.cards import Field, Layout
from marketsift.sites.listing import RentalSite, named_struct

SITE = "aggregator"
HOST = "https://aggregator.example"

LAYOUT = Layout(
    "article.listing-card",
    {
        "id": Field(None, "@data-listingid"),
        "destination": Field(None, "@data-clickdestination"),
        "text": Field(None),
        "price": Field(".price__actual"),
    },
)

# Default title, because cards have no usable one.
TITLE = "Departamento"
PRICE_DECORATION = ("$", "/mes", ".", ",")

# Lowercase keywords matched in cards and detail pages. On this site, Coquimbo takes precedence if both cities match.
CITIES = {"Coquimbo": ["coquimbo"], "La Serena": ["la serena"]}
UNITS = {
    "area_m2": ["m2", "m²", "mts"],
    "bedrooms": ["dormitorio"],
    "bathrooms": ["baño"],
}
AMENITY_KEYWORDS = {
    "parking": ["estacionamiento"],
    "pool": ["piscina"],
    "barbecue": ["quincho"],
    "terrace": ["terraza"],
    "gym": ["gimnasio"],
    "laundry": ["lavander"],
}


def _build_link(card: Column) -> Column:
    """Build the URL from the decoded destination, or from the ID if there is none. Return null if decoding fails."""
    destination = card["destination"]
    fallback_path = concat(lit("/propiedad_id_"), card["id"])
    return concat(
        lit(HOST),
        when(destination != "", decode_base64(destination)).otherwise(fallback_path),
    )


def _read_card(card: Column) -> Column:
    def parse_values(text: Column) -> Column:
        measures = {
            name: count_or_zero(digits_before(text, units))
            for name, units in UNITS.items()
        }
        price = strict_price(card["price"], PRICE_DECORATION)
        return named_struct(
            link=_build_link(card),
            address=first_label(text, CITIES),
            price=price,
            **measures
        )

    def null_if_invalid(values: Column) -> Column:
        has_city_and_link = values["address"].isNotNull() & ~values["link"].contains(
            "javascript"
        )
        return when(has_city_and_link & (values["price"] > 0), values)

    return when(
        card["id"] != "", let(let(lower(card["text"]), parse_values), null_if_invalid)
    )


def _extract_amenities(page: Column) -> Column:
    return let(
        lower(page["text"]),
        lambda text: named_struct(**keyword_flags(text, AMENITY_KEYWORDS)),
    )


def _build_listing(card: Column, amenities: Column) -> dict[str, Column]:
    return {
        "title": lit(TITLE),
        **{name: card[name] for name in ("link", "address", "price", *UNITS)},
        **{name: or_default(amenities[name], 0) for name in AMENITY_KEYWORDS},
    }


# Standard rental records for cards in the two cities with a price and a valid link. Cards without a stored
# detail page are kept, with all amenity flags set to 0.
LISTINGS = RentalSite(
    SITE,
    LAYOUT,
    _read_card,
    {"text": Field(None, "visible_text")},
    _extract_amenities,
    _build_listing,
)

"""Parsing rules for the property portal: cards show title, location and price, and detail pages have a spec table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lower,
    nullifzero,
    reverse,
    struct,
    transform,
    when,
)

from marketsift.functions import let
from marketsift.functions.numbers import (
    ASCII_SPACE,
    count_or_zero,
    digits_before,
    first_integer,
    strict_price,
)
from marketsift.functions.text import (
    canonical_link,
    contains_any,
    first_label,
    is_filled,
    or_default,
)
from marketsift.operators.cards import (
    Field,
    Layout,
    extract_cards_by_page,
    extract_cards,
)
from marketsift.sites.listing import (
    CITIES,
    MEASURES,
    NO_ADDRESS,
    PAGE_COLUMNS,
    RentalSite,
    build_capture_filter,
    latest_capture_id,
    named_struct,
)

SITE = "portal"

LAYOUT = Layout(
    ".ui-search-layout__item",
    {
        "title": Field(".poly-component__title"),
        "current_price": Field(".poly-price__current"),
        "price": Field(".poly-component__price"),
        "link": Field("a", "link"),
        "location": Field(".poly-component__location"),
        "attributes": Field(".poly-component__attributes-list"),
    },
)
VALIDITY_FIELDS = ("title", "current_price", "price")
DETAIL_FIELDS = {
    "text": Field(None),
    "sheet": Field(".ui-pdp-collapsable__container", "name"),
    "rows": Field(".andes-table__row", every=True),
}

PRICE_DECORATION = ("$", ".", ",", "\n")
NO_ATTRIBUTES = "Sin datos"

# Units matched in a card's attribute text (case-sensitive).
ATTRIBUTE_UNITS = {"bedrooms": ["dorm"], "bathrooms": ["baño"], "area_m2": ["m²"]}

# Lowercase keywords matched in detail pages and their specification rows, in priority order.
INACTIVE_NOTICES = ("publicación pausada", "publicación finaliz")
NUMERIC_SPEC_LABELS = {
    "area_m2": ["superficie total"],
    "bedrooms": ["dormitorios"],
    "bathrooms": ["baños"],
    "parking": ["estacionamiento"],
}
AMENITY_SPEC_LABELS = {
    "pool": ["piscina"],
    "barbecue": ["quincho"],
    "terrace": ["terraza"],
    "gym": ["gimnasio"],
    "laundry": ["lavander"],
}
# Amenities require the accented spelling, because "gimnasio" itself contains "si".
YES = "sí"
PARKING_YES = ("sí", "si")


def price_text(card: Column) -> Column:
    """Return the card's current price text, falling back to the whole price block."""
    return coalesce(card["current_price"], card["price"])


def is_valid(card: Column) -> Column:
    """Check that a card has a title and a price, which distinguishes adverts from banners."""
    return is_filled(card["title"]) & is_filled(price_text(card))


def _classify_row(text: Column) -> Column:
    """Return a struct of a specification row's matching ``measure``, if any, and its ``text``."""
    amenity = when(text.contains(YES), first_label(text, AMENITY_SPEC_LABELS))
    return struct(
        coalesce(first_label(text, NUMERIC_SPEC_LABELS), amenity).alias("measure"),
        text.alias("text"),
    )


def _parse_row_value(row: Column) -> Column:
    """Parse a classified row into a struct of its ``measure`` and ``value``, if any."""
    measure, text = row["measure"], row["text"]
    number = first_integer(text)
    parking_spaces = coalesce(
        nullifzero(number), when(contains_any(text, PARKING_YES), 1)
    )
    value = (
        when(measure == "parking", parking_spaces)
        .when(measure.isin(*NUMERIC_SPEC_LABELS), number)
        .otherwise(1)
    )
    return struct(measure.alias("measure"), value.alias("value"))


def _read_sheet(page: Column) -> Column:
    """Parse a detail page into its ``state`` and measures.

    Measures default to 0 and are populated only for active adverts. Each row sets at most one measure, and
    later rows overwrite earlier ones.
    """

    def parse_state(text: Column) -> Column:
        is_inactive = contains_any(text, INACTIVE_NOTICES)
        return (
            when(is_inactive, "inactive")
            .when(page["sheet"].isNull(), "unreadable")
            .otherwise("active")
        )

    def get_last_value(reversed_specs: Column, measure: str) -> Column:
        index = array_position(reversed_specs["measure"], measure).cast("int") - 1
        return or_default(get(reversed_specs, index)["value"], 0)

    def build_sheet(state: Column) -> Column:
        rows = transform(
            reverse(page["rows"]),
            lambda row: let(let(lower(row), _classify_row), _parse_row_value),
        )
        reversed_specs = when(
            state == "active", F.filter(rows, lambda row: row["value"].isNotNull())
        )
        return let(
            reversed_specs,
            lambda specs: named_struct(
                state=state, **{name: get_last_value(specs, name) for name in MEASURES}
            ),
        )

    return let(let(lower(page["text"]), parse_state), build_sheet)


def _parse_detail_pages(pages: DataFrame) -> DataFrame:
    parsed_pages = extract_cards_by_page(
        pages, Layout(None, DETAIL_FIELDS), ["url", "detail_id"]
    )
    return parsed_pages.select(
        "url", "detail_id", inline(array(_read_sheet(get("cards", 0))))
    )


def extract_spec_sheets(detail_pages: DataFrame) -> DataFrame:
    """Extract the ``state`` and measures for each advert URL, parsing only its latest capture."""
    portal_pages = detail_pages.filter(col("site") == SITE)
    capture_filter = build_capture_filter(
        portal_pages.groupBy("url")
        .agg(latest_capture_id().alias("detail_id"))
        .drop("url")
    )
    return capture_filter.confirmed(
        capture_filter.narrowed(portal_pages, _parse_detail_pages)
    ).select("url", "state", "detail_id", *MEASURES)


def _read_card(card: Column) -> Column:
    def null_if_invalid(values: Column) -> Column:
        is_complete = (
            values["link"].isNotNull()
            & values["title"].isNotNull()
            & values["address"].isNotNull()
        )
        return when(is_complete & (values["price"] > 0), values)

    city = first_label(lower(card["location"]), CITIES)
    price = strict_price(price_text(card), PRICE_DECORATION)
    return let(
        named_struct(
            link=canonical_link(card["link"]),
            title=card["title"],
            address=city,
            price=price,
        ),
        null_if_invalid,
    )


def _build_listing(card: Column, sheet: Column) -> dict[str, Column]:
    return {
        **{name: card[name] for name in ("link", "title", "address")},
        "price": when(sheet["state"] == "active", card["price"]).otherwise(0.0),
        **{name: or_default(sheet[name], 0) for name in MEASURES},
    }


# Standard rental records for cards in the two cities with a price. If an advert is paused, ended,
# unreadable or not stored, its card is kept with price 0.
LISTINGS = RentalSite(
    SITE,
    LAYOUT.only(*VALIDITY_FIELDS, "link", "location"),
    _read_card,
    DETAIL_FIELDS,
    _read_sheet,
    _build_listing,
    own_details_only=True,
)


def card_summaries(pages: DataFrame) -> DataFrame:
    """Return every valid card with its numeric price, plus room counts and area parsed from its attribute text."""
    card = col("card")
    layout = LAYOUT.only(*VALIDITY_FIELDS, "location", "attributes")
    attribute_digits = {
        name: digits_before("card.attributes", units, ASCII_SPACE)
        for name, units in ATTRIBUTE_UNITS.items()
    }
    return (
        extract_cards(pages.filter(col("site") == SITE), layout, PAGE_COLUMNS)
        .filter(is_valid(card))
        .select(
            "page_id",
            "card_pos",
            "captured_at",
            "card.title",
            or_default("card.location", NO_ADDRESS).alias("address"),
            strict_price(price_text(card), PRICE_DECORATION).alias("price"),
            or_default("card.attributes", NO_ATTRIBUTES).alias("attributes"),
            *(
                count_or_zero(digits).alias(name)
                for name, digits in attribute_digits.items()
            ),
        )
    )

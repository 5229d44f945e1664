"""The common rental listing schema and the pipeline that extracts listings from result and detail pages."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit, struct, when

from marketsift.operators.cards import (
    Field,
    Layout,
    extract_cards_by_site,
    explode_cards,
)
from marketsift.operators.cleaning import with_pushdown_barrier
from marketsift.operators.merging import salted_lookup_join
from marketsift.operators.screening import KeyScreen
from marketsift.workspace import StagedDataFrame, stage

ROOMS = ("bedrooms", "bathrooms", "parking")
AMENITIES = ("pool", "barbecue", "terrace", "gym", "laundry")

# Integer columns where 0 means unknown or absent.
MEASURES = ("area_m2", *ROOMS, *AMENITIES)

LISTING_COLUMNS = (
    "page_id",
    "card_pos",
    "captured_at",
    "link",
    "title",
    "address",
    "price",
    *MEASURES,
)

# Result page columns retained during extraction.
PAGE_COLUMNS = ("page_id", "captured_at")

# Target cities and their lowercase keywords. An address may match both.
CITIES = {"La Serena": ["la serena"], "Coquimbo": ["coquimbo"]}
OTHER_CITY = "Otras zonas"

NO_DESCRIPTION = "Sin descripción"
NO_ADDRESS = "Dirección no especificada"

# Estimated size of a capture ID and site name in a join's hash table.
_CAPTURE_BYTES = 64


class RentalSite(NamedTuple):
    """Rules for parsing one site's pages into records. Raw fields, card values and parsed details are structs.

    ``read_card`` parses the ``layout`` fields into values that include a ``link``, or returns null to drop the card.
    ``read_detail`` parses the ``detail_fields`` into details (the ``findings`` column). ``combine`` builds the
    record's columns from the card values and the details, which are null if no detail page is stored.
    ``needs`` names a required field of the parsed details; cards without it are dropped. Links match detail
    pages stored under any site unless ``own_details_only`` is set.
    """

    name: str
    layout: Layout
    read_card: Callable[[Column], Column]
    detail_fields: Mapping[str, Field]
    read_detail: Callable[[Column], Column]
    combine: Callable[[Column, Column], Mapping[str, Column]]
    needs: str | None = None
    own_details_only: bool = False


def named_struct(**values: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in values.items()))


def _parse_by_site(
    parsers: Mapping[str, Callable[[Column], Column]], fields: Column
) -> Column:
    """Parse ``fields`` into a struct with one field per site, all null except the one for the row's site."""
    return named_struct(
        **{
            name: when(col("site") == name, parse(fields))
            for name, parse in parsers.items()
        }
    )


def parse_pages(pages: DataFrame, sites: Sequence[RentalSite]) -> DataFrame:
    """Parse the sites' result pages in a single scan, returning each page with its ``cards``."""
    return extract_cards_by_site(
        pages, {site.name: site.layout for site in sites}, ["site", *PAGE_COLUMNS]
    )


def extract_valid_cards(
    parsed_pages: DataFrame, sites: Sequence[RentalSite]
) -> DataFrame:
    """Return the parsed values of valid cards, dropping their raw text."""
    values = _parse_by_site({site.name: site.read_card for site in sites}, col("card"))
    cards = with_pushdown_barrier(explode_cards(parsed_pages), "values", values)
    advert_key = named_struct(
        site=col("site"), link=coalesce(*(f"values.{site.name}.link" for site in sites))
    )
    valid_cards = cards.filter(
        reduce(or_, (col("values")[site.name].isNotNull() for site in sites))
    )
    return valid_cards.select(
        advert_key.alias("advert"), "card_pos", *PAGE_COLUMNS, "values"
    )


def stage_cards(
    parsed_pages: DataFrame, sites: Sequence[RentalSite]
) -> StagedDataFrame:
    """Checkpoint the output of ``extract_valid_cards``."""
    return stage(extract_valid_cards(parsed_pages, sites))


def latest_capture_id(condition: Column | None = None) -> Column:
    """Return an aggregate for the ``detail_id`` of the latest capture matching ``condition``, if given. Reads no HTML."""
    capture = struct("captured_at", "detail_id")
    return F.max(capture if condition is None else when(condition, capture))[
        "detail_id"
    ]


def find_linked_captures(
    cards: DataFrame, detail_pages: DataFrame, sites: Sequence[RentalSite]
) -> DataFrame:
    """Find the ``detail_id`` of the latest eligible capture for each ``site`` and each URL it links to."""
    latest_by_site = {
        site.name: latest_capture_id(
            col("site") == site.name if site.own_details_only else None
        )
        for site in sites
    }
    captures = detail_pages.groupBy("url").agg(
        named_struct(**latest_by_site).alias("latest")
    )
    links = cards.select("advert.site", col("advert.link").alias("url")).distinct()
    detail_id = coalesce(
        *(when(col("site") == name, col("latest")[name]) for name in latest_by_site)
    )
    return links.join(captures, "url").select(detail_id.alias("detail_id"), "site")


def build_capture_filter(captures: DataFrame) -> KeyScreen:
    """Build a key filter from distinct ``captures`` so matching detail pages are parsed without shuffling their HTML."""
    return KeyScreen(stage(captures.dropna()), _CAPTURE_BYTES)


def findings_of(detail_pages: DataFrame, sites: Sequence[RentalSite]) -> DataFrame:
    """Parse each detail page with the rules for its ``site``, returning ``(detail_id, site, url, findings)``."""
    layouts = {site.name: Layout(None, site.detail_fields) for site in sites}
    details = _parse_by_site(
        {site.name: site.read_detail for site in sites}, col("card")
    )
    parsed_pages = explode_cards(
        extract_cards_by_site(detail_pages, layouts, ["detail_id", "site", "url"])
    )
    return parsed_pages.select("detail_id", "site", "url", details.alias("findings"))


def parse_captures(
    captures: DataFrame, detail_pages: DataFrame, sites: Sequence[RentalSite]
) -> DataFrame:
    """Apply ``findings_of`` to only the captures from ``find_linked_captures``, using each linking site's rules."""
    capture_filter = build_capture_filter(captures)
    site_names = [site.name for site in sites]
    candidate_pages = detail_pages.select(
        "detail_id", "url", "html", explode(lit(site_names)).alias("site")
    )
    return capture_filter.confirmed(
        capture_filter.narrowed(candidate_pages, partial(findings_of, sites=sites))
    )


def join_cards_with_details(
    cards: StagedDataFrame, parsed_details: DataFrame, sites: Sequence[RentalSite]
) -> DataFrame:
    """Build records by joining cards to the output of ``parse_captures``, which must have at most one row per advert."""
    details = parsed_details.select(
        struct("site", col("url").alias("link")).alias("advert"), "findings"
    )
    joined = salted_lookup_join(cards, details, "advert")
    card_site = col("advert.site")
    for site in (site for site in sites if site.needs):
        joined = joined.filter(
            (card_site != site.name) | isnotnull(f"findings.{site.name}.{site.needs}")
        )
    records = {
        site.name: site.combine(
            col(f"values.{site.name}"), col(f"findings.{site.name}")
        )
        for site in sites
    }
    columns = [
        coalesce(
            *(when(card_site == site, record[name]) for site, record in records.items())
        ).alias(name)
        for name in records[sites[0].name]
    ]
    return joined.select(card_site, "page_id", "card_pos", "captured_at", *columns)


def enrich_cards(
    cards: StagedDataFrame, detail_pages: DataFrame, sites: Sequence[RentalSite]
) -> DataFrame:
    """Enrich the output of ``stage_cards`` with data from the linked detail pages.

    Each record starts with ``site``, ``page_id``, ``card_pos`` and ``captured_at``. Only the latest capture of a
    linked URL is parsed, once per linking site and with that site's rules, regardless of how many cards link to it.
    HTML is never shuffled, whatever the number of captures.
    """
    captures = find_linked_captures(cards.rows, detail_pages, sites)
    return join_cards_with_details(
        cards, parse_captures(captures, detail_pages, sites), sites
    )


def extract_records(
    pages: DataFrame, detail_pages: DataFrame, *sites: RentalSite
) -> DataFrame:
    """Parse result pages, stage their valid cards and build records with ``enrich_cards``."""
    return enrich_cards(
        stage_cards(parse_pages(pages, sites), sites), detail_pages, sites
    )

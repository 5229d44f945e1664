"""Raw ad ingestion and reports of mean rent by city, room count and amenity.

Reports on raw ads take a ``reading`` argument that selects the price parser. The default concatenates all
digits, which pushes a rent with a discount badge out of the plausible range; ``first_amount`` avoids this. The
rent range (``band``), the ``cities`` in priority order and the ``amenities`` keywords are also configurable.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, greatest, lit, lower

from marketsift.functions.numbers import RENT_PARSERS, above, digits_price, joined_count
from marketsift.functions.text import (
    Lexicon,
    canonical_link,
    first_label,
    keyword_flags,
    or_default,
    strip,
)
from marketsift.operators.cleaning import with_pushdown_barrier, drop_blank
from marketsift.operators.profiling import aggregate_prices, aggregate_prices_by_column
from marketsift.plans.rentals.listings import RECORD_ORDER, latest_listings
from marketsift.sites import classifieds, portal
from marketsift.sites.listing import (
    CITIES,
    NO_ADDRESS,
    NO_DESCRIPTION,
    OTHER_CITY,
    ROOMS,
    extract_records,
)
from marketsift.sources.schemas import SCHEMAS
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import (
    Source,
    read_in_batches,
    read_table,
    create_small_dataframe,
    repartition_pages,
)

log = logging.getLogger(__name__)

ADVERTS = "rental_adverts"

# Plausible monthly rent range in pesos. Excludes nightly rates (below), and sale or misparsed prices (above).
RENT_BAND = (150_000, 1_500_000)
PORTAL_PRICE_FLOOR = 10_000

CITY_NAMES = tuple(CITIES)

# Lowercase amenity keywords for an ad's description, its title, and the two combined.
DESCRIPTION_KEYWORDS = {
    "gym": ["gimnasio", "gym"],
    "barbecue": ["quinchos"],
    "laundry": ["lavanderia", "lavandería"],
    "green_areas": ["areas verdes", "áreas verdes", "jardin"],
}
TITLE_KEYWORDS = {"gym": ["gimnasio"], "barbecue": ["quinchos"]}
STUDY_KEYWORDS = {
    **{
        name: classifieds.AMENITY_KEYWORDS[name]
        for name in ("gym", "barbecue", "terrace", "laundry")
    },
    "pets": ["mascota", "pet friendly"],
}


# --- Raw classified ads with unparsed prices and room counts


def room_counts() -> list[Column]:
    """Parse bedroom, bathroom and parking space counts, defaulting to 0 if the text has no number."""
    return [joined_count(f"{room}_text").alias(room) for room in ROOMS]


def clean_rental_ads(ads: DataFrame) -> DataFrame:
    """Drop ads with a blank title or price, trim text columns, and parse prices and room counts."""
    return drop_blank(ads, "title", "price_text").select(
        "ad_id",
        strip("title").alias("title"),
        or_default(strip("address"), NO_ADDRESS).alias("address"),
        or_default(strip("description"), NO_DESCRIPTION).alias("description"),
        digits_price("price_text").alias("price"),
        *room_counts(),
        "link",
        "team",
        "captured_at",
    )


def read_stored_ads(store: Store) -> DataFrame:
    """Read the collection written by ``load_rental_ads``, or return an empty DataFrame before the first load."""
    empty_df = clean_rental_ads(
        create_small_dataframe(store.spark, [], SCHEMAS["rental_ads"])
    )
    return store.read(ADVERTS, empty_df.schema) if store.holds(ADVERTS) else empty_df


def load_rental_ads(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Append the cleaned ads to ``rental_adverts`` and return that collection.

    Each batch of input files is committed separately, so earlier batches survive an interrupted run.
    Empty batches are skipped.
    """
    store, loaded_count = open_store(spark, out), 0
    for batch in read_in_batches(spark, data_dir, "rental_ads", batch_bytes):
        ads = clean_rental_ads(batch)
        if not ads.isEmpty():
            loaded_count += store.append(ADVERTS, ads)["count"]
    log.info("loaded %d adverts", loaded_count)
    return read_stored_ads(store)


def compare_rent_price_parsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three rent parsers on each ad. They disagree when a badge or another unit distorts the price."""
    price_columns = [
        parser("price_text").alias(name) for name, parser in RENT_PARSERS.items()
    ]
    rental_ads = read_table(spark, data_dir, "rental_ads")
    parsed_prices = rental_ads.select("ad_id", "price_text", *price_columns)
    return parsed_prices.withColumn(
        "agree",
        (col("strict_price") == col("digits_price"))
        & (col("digits_price") == col("first_amount")),
    )


# --- Rent reports


def is_monthly_rent(band: Sequence[float] = RENT_BAND) -> Column:
    """Return a predicate that is true for prices within the plausible monthly rent range."""
    return col("price").between(*band)


def _parse_monthly_rents(
    ads: DataFrame, reading: str, band: Sequence[float]
) -> DataFrame:
    return with_pushdown_barrier(
        ads, "price", RENT_PARSERS[reading]("price_text")
    ).filter(is_monthly_rent(band))


def _match_city_name(cities: Sequence[str], default: str | None = None) -> Column:
    return first_label("address", {city: [city] for city in cities}, default)


def _log_ad_count(ads: DataFrame) -> None:
    if count := ads.count():
        log.info("read %d adverts", count)
    else:
        log.warning("there are no adverts to report on")


def consolidated_rent_report(
    spark: SparkSession,
    data_dir: str,
    band: Sequence[float] = RENT_BAND,
    cities: Sequence[str] = CITY_NAMES,
) -> DataFrame:
    """Compute mean rent by city and bedrooms across all sites, counting each listing once at its latest price."""
    records = read_table(spark, data_dir, "listing_records")
    listings = records.select(
        canonical_link("link").alias("link"),
        "address",
        "bedrooms",
        "price",
        *RECORD_ORDER,
    )
    rents = latest_listings(listings).filter(is_monthly_rent(band))
    city_column = first_label(
        "address", {city: [city.lower()] for city in cities}, OTHER_CITY
    )
    group_keys = {"city": city_column, "bedrooms": or_default("bedrooms", 0)}
    return aggregate_prices(rents.withColumns(group_keys), *group_keys)


def rent_by_feature(
    spark: SparkSession,
    data_dir: str,
    reading: str = "digits_price",
    band: Sequence[float] = RENT_BAND,
) -> DataFrame:
    """Compute mean rent separately by number of bedrooms, bathrooms and parking spaces."""
    ads = read_table(spark, data_dir, "rental_ads")
    _log_ad_count(ads)
    return aggregate_prices_by_column(
        _parse_monthly_rents(ads, reading, band).select("price", *room_counts()),
        ROOMS,
        "feature",
        "amount",
    )


def rent_by_city_and_feature(
    spark: SparkSession,
    data_dir: str,
    reading: str = "digits_price",
    band: Sequence[float] = RENT_BAND,
    cities: Sequence[str] = CITY_NAMES,
) -> DataFrame:
    """Compute mean rent per city, both overall (feature ``all``) and by bedrooms, bathrooms and parking."""
    rental_ads = read_table(spark, data_dir, "rental_ads")
    rents = _parse_monthly_rents(rental_ads, reading, band).select(
        _match_city_name(cities, OTHER_CITY).alias("city"),
        "price",
        lit(None).cast("int").alias("all"),
        *room_counts(),
    )
    return aggregate_prices_by_column(
        rents, ["all", *ROOMS], "feature", "amount", within=["city"]
    )


def amenity_rent_impact(
    spark: SparkSession,
    data_dir: str,
    reading: str = "digits_price",
    band: Sequence[float] = RENT_BAND,
    amenities: Lexicon = DESCRIPTION_KEYWORDS,
    title_keywords: Lexicon = TITLE_KEYWORDS,
) -> DataFrame:
    """Compute mean rent with and without a gym, barbecue areas, a laundry and green areas, based on ad keywords."""
    rental_ads = read_table(spark, data_dir, "rental_ads")
    rents = _parse_monthly_rents(rental_ads, reading, band)
    flags = keyword_flags("description", amenities)
    title_flags = keyword_flags("title", title_keywords)
    for amenity in flags.keys() & title_flags.keys():
        flags[amenity] = greatest(flags[amenity], title_flags[amenity])
    lowercased = rents.select(
        "price",
        lower("title").alias("title"),
        lower("description").alias("description"),
    )
    return aggregate_prices_by_column(
        lowercased.withColumns(flags), list(flags), "amenity", "present"
    )


def amenity_study(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    band: Sequence[float] = RENT_BAND,
    cities: Sequence[str] = CITY_NAMES,
    amenities: Lexicon = STUDY_KEYWORDS,
) -> DataFrame:
    """Extract ads from classifieds pages and compute mean rent with and without each amenity per listed city.

    The ads are appended to ``described_adverts``, and the report covers that whole collection. Amenity
    flags are computed at write time, so an amenity added later is null for previously stored ads.
    """
    store = open_store(spark, out)
    result_pages = read_table(spark, data_dir, "result_pages")
    detail_pages = read_table(spark, data_dir, "detail_pages")
    pages = repartition_pages(result_pages)
    details = repartition_pages(detail_pages)
    ads = extract_records(
        pages, details, classifieds.described_adverts(amenities)
    ).drop("site")
    store.append("described_adverts", ads)
    rents = (
        store.read("described_adverts", ads.schema)
        .filter(is_monthly_rent(band))
        .withColumn("city", _match_city_name(cities))
        .filter(col("city").isNotNull())
    )
    return aggregate_prices_by_column(
        rents, list(amenities), "amenity", "present", within=["city"]
    )


def report_stored_adverts(
    spark: SparkSession,
    data_dir: Source,
    band: Sequence[float] = RENT_BAND,
    cities: Sequence[str] = CITY_NAMES,
    amenities: Lexicon = STUDY_KEYWORDS,
) -> DataFrame:
    """Compute mean rent by city, rooms and amenities over ``rental_adverts``, including earlier loads.

    Each ad counts toward its own city and the ``all`` total. Amenities are reported for the listed cities only.
    """
    ads = read_stored_ads(open_store(spark, data_dir))
    _log_ad_count(ads)
    rents = ads.filter(is_monthly_rent(band)).withColumn(
        "text", lower(concat_ws(" ", "title", "description"))
    )
    features = rents.withColumns(
        {"all": lit(None).cast("int"), **keyword_flags("text", amenities)}
    )
    city_rents = features.withColumn(
        "city", explode(array(_match_city_name(cities, OTHER_CITY), lit("all")))
    )
    report = aggregate_prices_by_column(
        city_rents, ["all", *ROOMS, *amenities], "feature", "amount", within=["city"]
    )
    return report.filter(col("city").isin(*cities) | ~col("feature").isin(*amenities))


def rental_analysis_run(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    band: Sequence[float] = RENT_BAND,
    cities: Sequence[str] = CITY_NAMES,
    amenities: Lexicon = STUDY_KEYWORDS,
) -> DataFrame:
    """Load the raw ads into the stored collection, then report its rents by city, rooms and amenities."""
    store = open_store(spark, out)
    load_rental_ads(spark, data_dir, store)
    return report_stored_adverts(spark, store, band, cities, amenities)


def portal_room_report(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Extract cards from portal result pages and compute mean rent by bedrooms and by bathrooms.

    The cards are appended to ``portal_cards``, and the report covers that whole collection.
    """
    store = open_store(spark, out)
    result_pages = read_table(spark, data_dir, "result_pages")
    cards = portal.card_summaries(repartition_pages(result_pages))
    log.info("stored %d portal cards", store.append("portal_cards", cards)["count"])
    rents = store.read("portal_cards", cards.schema).filter(
        above("price", PORTAL_PRICE_FLOOR)
    )
    return aggregate_prices_by_column(
        rents, ["bedrooms", "bathrooms"], "feature", "amount"
    )

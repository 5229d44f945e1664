"""Extract pet-food offers from stored shop pages and build the clean product table.

Malformed cards and pages are skipped and never fail a run.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    lower,
    size,
    try_divide,
    when,
)

from marketsift.functions.numbers import (
    UNITS_PER_EURO,
    ExchangeRates,
    comma_price,
    decimal_comma,
    in_euros,
    listed_unit_price,
    extract_digits,
    pack_weight,
    pack_weight_by_unit,
    plain_decimal,
    plain_integer,
)
from marketsift.functions.text import first_label, joined
from marketsift.operators.cleaning import drop_placeholders
from marketsift.operators.merging import latest_per_key, lookup_join
from marketsift.sites import shops
from marketsift.sites.shops import NO_ID, NO_NAME, NO_PRICE
from marketsift.sources.schemas import SCHEMAS
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import Source, read_table, repartition_pages
from marketsift.workspace import ObservedMetrics

log = logging.getLogger(__name__)

COLLECTED_OFFERS = "collected_offers"

# The only shop whose offers record the team that collected them.
TEAM_SHOP = "shop_d"

CLEAN_PRODUCTS = "clean_products"

# Veterinary diet types in priority order, mapped to their lowercase keywords.
SPECIALTIES = {
    "Hypoallergenic": ["hypoallergenic"],
    "Digestive": ["gastrointestinal", "gastroenteric", "biome"],
    "Weight management": ["metabolic", "weight", "obesity"],
    "Dermatological": ["atopic", "sensitives"],
    "Urinary": ["struvite", "urinary"],
    "Joint Care": ["mobility", "j/d"],
}
NO_SPECIALTY = "General Care"


# --- Raw offer extraction from stored shop pages


def _offers(spark: SparkSession, data_dir: str, *shop_names: str) -> DataFrame:
    result_pages = read_table(spark, data_dir, "result_pages")
    return shops.offers(shops.parse_pages(repartition_pages(result_pages), shop_names))


def _offers_with_team(
    spark: SparkSession, data_dir: str, *shop_names: str
) -> DataFrame:
    """Extract offers with their crawl's team. The join runs at page level, before cards are exploded into rows."""
    crawls = read_table(spark, data_dir, "crawls")
    teams = crawls.select("crawl_id", "team")
    result_pages = read_table(spark, data_dir, "result_pages")
    pages = lookup_join(
        shops.parse_pages(repartition_pages(result_pages), shop_names),
        teams,
        "crawl_id",
    )
    return shops.offers(
        pages.withColumn("team", when(col("site") == TEAM_SHOP, col("team"))), "team"
    )


def _store_filtered_offers(
    spark: SparkSession, data_dir: str, shop_name: str, out: Destination
) -> DataFrame:
    """Write the offers of a shop whose cards are filtered, and log the detected and retained card counts."""
    store = open_store(spark, out)
    result_pages = read_table(spark, data_dir, "result_pages")
    parsed_pages = shops.parse_pages(repartition_pages(result_pages), [shop_name])
    observed_pages = ObservedMetrics(
        parsed_pages, detected=coalesce(F.sum(size("cards")), lit(0))
    )
    offers = shops.offers(observed_pages.rows)
    output_count = store.replace(f"{shop_name}_offers", offers)["count"]
    log.info(
        "%s: %d cards detected, %d kept",
        shop_name,
        observed_pages.figures()["detected"],
        output_count,
    )
    return store.read(f"{shop_name}_offers", offers.schema)


def extract_shop_a_products(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Extract shop_a's priced offers. The SKU comes from embedded JSON, falling back to an attribute, then the link."""
    return _store_filtered_offers(spark, data_dir, "shop_a", out)


def extract_shop_b_products(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Extract shop_b's priced offers. The SKU comes from an attribute, falling back to the product name."""
    return _store_filtered_offers(spark, data_dir, "shop_b", out)


def extract_shop_c_and_f_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract offers from the sister shops shop_c and shop_f, which list neither brands nor reviews."""
    return _offers(spark, data_dir, "shop_c", "shop_f").drop("currency")


def extract_shop_d_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop_d's offers, concatenating the two parts of each price and adding the collecting team."""
    return _offers_with_team(spark, data_dir, "shop_d").drop("currency")


def extract_shop_e_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop_e's offers, whose price element varies with the current promotion."""
    return _offers(spark, data_dir, "shop_e").drop("currency")


def extract_shop_g_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shop_g's offers, priced in pesos. Missing values are nulls rather than placeholders."""
    return _offers(spark, data_dir, "shop_g")


def collect_shop_products(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Extract offers from all seven shops in one scan, append them to ``collected_offers`` and return that table."""
    store = open_store(spark, out)
    offers = _offers_with_team(spark, data_dir, *shops.SHOPS)
    shop_col = col("shop")
    counts = store.append(
        COLLECTED_OFFERS,
        offers,
        **{name: count_if(shop_col == name) for name in shops.SHOPS},
    )
    for name in shops.SHOPS:
        log.log(
            logging.INFO if counts[name] else logging.WARNING,
            "%s: %d offers stored",
            name,
            counts[name],
        )
    return store.read(COLLECTED_OFFERS, offers.schema)


# --- Type conversion, and price and weight normalization across markets


def filter_valid_skus(offers: DataFrame) -> DataFrame:
    """Drop offers with a missing or placeholder SKU."""
    return drop_placeholders(offers, "sku", ("", NO_ID, NO_NAME))


def offer_key(offers: DataFrame) -> list[str]:
    """Return the key columns: ``offer_id`` for delivered offers, or page and card position for extracted ones."""
    return ["offer_id"] if "offer_id" in offers.columns else ["page_id", "card_pos"]


def _parse_popularity(lenient: bool) -> dict[str, Column]:
    """Build the ``rating`` and ``reviews`` expressions. Only lenient parsing accepts ``4,5`` and ``1.234``."""
    if lenient:
        return {
            "rating": decimal_comma("rating_text"),
            "reviews": plain_integer(extract_digits("reviews_text")),
        }
    return {
        "rating": plain_decimal("rating_text"),
        "reviews": plain_integer("reviews_text"),
    }


def clean_products(offers: DataFrame, lenient: bool = False) -> DataFrame:
    """Keep offers with a valid SKU, parse numeric fields (null if malformed) and add a specialty and record key."""
    products = (
        filter_valid_skus(offers)
        .withColumn("words", lower("format_text"))
        .select(
            *offer_key(offers),
            "sku",
            "shop",
            "brand",
            "format_text",
            comma_price("price_text").alias("price"),
            *(expr.alias(name) for name, expr in _parse_popularity(lenient).items()),
            listed_unit_price("format_text").alias("price_kg"),
            first_label("words", SPECIALTIES, NO_SPECIALTY).alias("specialty"),
        )
    )
    return products.withColumn("record_key", joined("_", "brand", "specialty", "sku"))


def with_euro_price(
    offers: DataFrame, rates: ExchangeRates = UNITS_PER_EURO
) -> DataFrame:
    """Add ``price_eur``, which is null unless the price text is a plain decimal."""
    return offers.withColumn(
        "price_eur", in_euros(plain_decimal("price_text"), "currency", rates)
    )


def with_unit_price(
    offers: DataFrame,
    weigh_by_unit: bool = False,
    rates: ExchangeRates = UNITS_PER_EURO,
) -> DataFrame:
    """Add ``price_eur``, ``weight_kg`` and their ratio ``eur_per_kg`` (null if either is null or the weight is 0).

    With ``weigh_by_unit``, the unit (g or kg) is parsed from the weight itself instead of inferred from the full text.
    """
    parse_weight = pack_weight_by_unit if weigh_by_unit else pack_weight
    offers_with_weight = with_euro_price(offers, rates).withColumn(
        "weight_kg", parse_weight("format_text")
    )
    return offers_with_weight.withColumn(
        "eur_per_kg", try_divide("price_eur", "weight_kg")
    )


def current_offers(offers: DataFrame) -> DataFrame:
    """Keep the latest offer per shop and SKU, then drop unpriced offers and use the format text as the new ``sku``."""
    # Offers with a null SKU are dropped anyway, so filter them out before the shuffle.
    latest = latest_per_key(
        offers.filter(col("sku").isNotNull()),
        ["shop", "sku"],
        ["captured_at", "offer_id"],
    )
    priced_offers = drop_placeholders(latest, "price_text", [NO_PRICE])
    return priced_offers.withColumnRenamed("sku", "original_sku").withColumn(
        "sku", col("format_text")
    )


def _curate(raw_offers: DataFrame, store: Store, lenient: bool) -> DataFrame:
    observed_offers = ObservedMetrics(raw_offers)
    products = clean_products(observed_offers.rows, lenient)
    output_count = store.replace(CLEAN_PRODUCTS, products)["count"]
    log.info(
        "%d offers before cleaning, %d after",
        observed_offers.figures()["count"],
        output_count,
    )
    return store.read(CLEAN_PRODUCTS, products.schema)


def curate_products(
    spark: SparkSession, data_dir: str, out: Destination = None, lenient: bool = False
) -> DataFrame:
    """Clean the raw offers, overwrite the ``clean_products`` table and return it.

    With ``lenient``, ratings may use a decimal comma and review counts may use dots as thousands separators.
    """
    raw_products = read_table(spark, data_dir, "raw_products")
    return _curate(raw_products, open_store(spark, out), lenient)


def curate_collected_offers(
    spark: SparkSession,
    data_dir: Source,
    out: Destination = None,
    lenient: bool = False,
) -> DataFrame:
    """Apply the same steps as ``curate_products`` to the offers written by ``collect_shop_products``."""
    offers = open_store(spark, data_dir).read(
        COLLECTED_OFFERS, SCHEMAS[COLLECTED_OFFERS]
    )
    return _curate(offers, open_store(spark, out), lenient)


def compare_rating_review_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and lenient parsing of ratings and review counts, flagging offers recovered for model input."""
    exprs_by_mode = {
        "strict": _parse_popularity(lenient=False),
        "lenient": _parse_popularity(lenient=True),
    }
    is_priced = (
        comma_price("price_text").isNotNull()
        & listed_unit_price("format_text").isNotNull()
    )
    is_complete = {
        mode: col("is_priced")
        & col(f"{mode}_rating").isNotNull()
        & col(f"{mode}_reviews").isNotNull()
        for mode in exprs_by_mode
    }
    outcome = (
        when(is_complete["strict"], "usable")
        .when(is_complete["lenient"], "recovered")
        .otherwise("incomplete")
    )
    raw_products = read_table(spark, data_dir, "raw_products")
    offers = filter_valid_skus(raw_products).select(
        "offer_id",
        "shop",
        "rating_text",
        "reviews_text",
        *(
            exprs_by_mode[mode][name].alias(f"{mode}_{name}")
            for name in ("rating", "reviews")
            for mode in exprs_by_mode
        ),
        is_priced.alias("is_priced"),
    )
    return offers.withColumn("outcome", outcome).drop("is_priced")


def dedupe_shop_products(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Write the latest offer per shop and SKU, if priced, to ``current_offers``, re-keyed by its format text."""
    store = open_store(spark, out)
    raw_products = read_table(spark, data_dir, "raw_products")
    observed_offers = ObservedMetrics(
        raw_products.drop("rating_text", "reviews_text", "currency", "team")
    )
    deduped_offers = current_offers(observed_offers.rows).select(
        "offer_id", "shop", "original_sku", "sku", "brand", "price_text", "captured_at"
    )
    output_count = store.replace("current_offers", deduped_offers)["count"]
    log.info(
        "%d offers before deduplication, %d after",
        observed_offers.figures()["count"],
        output_count,
    )
    return store.read("current_offers", deduped_offers.schema)


def normalize_product_offers(
    spark: SparkSession,
    data_dir: str,
    weigh_by_unit: bool = False,
    rates: ExchangeRates = UNITS_PER_EURO,
) -> DataFrame:
    """Return each offer's raw price and format text with its euro price, pack weight and euros per kilogram."""
    raw_products = read_table(spark, data_dir, "raw_products")
    return with_unit_price(raw_products, weigh_by_unit, rates).select(
        "offer_id",
        "shop",
        "price_text",
        "format_text",
        "price_eur",
        "weight_kg",
        "eur_per_kg",
    )


def compare_pack_weight_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pack weights parsed using the full text and the weight's own unit. Mismatches distort ``eur_per_kg``."""
    raw_products = read_table(spark, data_dir, "raw_products")
    parsed_weights = raw_products.select(
        "offer_id",
        "format_text",
        pack_weight("format_text").alias("weight_kg"),
        pack_weight_by_unit("format_text").alias("weight_by_unit_kg"),
    )
    return parsed_weights.withColumn(
        "agree", col("weight_kg").eqNullSafe(col("weight_by_unit_kg"))
    )


def query_clean_products(
    spark: SparkSession, data_dir: str, sql: str = f"TABLE {CLEAN_PRODUCTS}"
) -> DataFrame:
    """Run SQL over the cleaned offers, which remain registered as the temporary view ``clean_products``."""
    raw_products = read_table(spark, data_dir, "raw_products")
    clean_products(raw_products).createOrReplaceTempView(CLEAN_PRODUCTS)
    return spark.sql(sql)

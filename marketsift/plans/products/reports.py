"""Price reports and data quality profiles for pet-food products.

The exploratory analysis jobs generate several reports per run and write the supplementary ones to ``reports/NAME``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, desc, lit, when

from marketsift.functions.numbers import (
    UNITS_PER_EURO,
    ExchangeRates,
    exact_mean,
    plain_decimal,
    rounded_stddev,
)
from marketsift.operators.categories import Codebook, frequency_order
from marketsift.operators.cleaning import SEED, outliers, sample_rows
from marketsift.operators.merging import latest_per_key
from marketsift.operators.ordering import number_rows
from marketsift.operators.profiling import (
    approximate_percentiles,
    box_statistics,
    density_curves,
    describe,
    duplicate_counts,
    histograms,
    missing_counts,
)
from marketsift.plans.products.offers import (
    clean_products,
    curate_products,
    current_offers,
    filter_valid_skus,
    query_clean_products,
    with_euro_price,
    with_unit_price,
)
from marketsift.sites import shops
from marketsift.sources.store import Destination, open_store
from marketsift.sources.tables import read_table, repartition_pages
from marketsift.workspace import stage, stage_as_table

# Listed prices per kilogram outside this range are probably parsing errors.
PLAUSIBLE_PRICE_KG = (1, 50)

PRICE_PERCENTILES = (1, 25, 50, 75, 99)

NUMERIC_COLUMNS = ("price", "rating", "reviews", "price_kg")
CHART_COLUMNS = ("price_kg", "rating", "reviews")


# --- Price reports by brand and by shop


def dispersion_by_brand(products: DataFrame) -> DataFrame:
    """Compute each brand's frequency-ranked code, product count, unit price mean and stddev, and mean rating."""
    brand_stats = products.groupBy("brand").agg(
        count("*").alias("products"),
        exact_mean("price_kg", 2).alias("avg_price_kg"),
        rounded_stddev("price_kg", 2).alias("stddev_price_kg"),
        exact_mean("rating", 1).alias("avg_rating"),
    )
    indexed_brands = number_rows(
        stage(brand_stats), frequency_order("brand", "products"), "brand_code", start=0
    )
    return indexed_brands.select("brand_code", *brand_stats.columns).orderBy(
        desc("avg_price_kg"), "brand_code"
    )


def prices_by_specialty(products: DataFrame) -> DataFrame:
    """Compute the mean unit price and product count per brand and specialty."""
    return (
        products.groupBy("brand", "specialty")
        .agg(
            exact_mean("price_kg", 2).alias("avg_price_kg"),
            count("*").alias("products"),
        )
        .orderBy("brand", desc("avg_price_kg"), "specialty")
    )


def implausible_prices(products: DataFrame) -> DataFrame:
    """Return products whose listed unit price is out of range, with ``side`` indicating the violated bound."""
    unit_prices = products.select(
        "offer_id", "shop", "sku", "brand", "format_text", "price_kg"
    )
    return outliers(unit_prices, "price_kg", *PLAUSIBLE_PRICE_KG)


def price_box_statistics(priced_offers: DataFrame) -> DataFrame:
    """Compute box plot statistics of ``price_eur`` per shop."""
    return box_statistics(priced_offers, "shop", "price_eur").withColumnRenamed(
        "count", "offers"
    )


def brand_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dispersion of listed prices per kilogram within each brand, sorted by descending mean price."""
    raw_products = read_table(spark, data_dir, "raw_products")
    return dispersion_by_brand(clean_products(raw_products))


def brand_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank brands by mean listed price per kilogram, using the ``clean_products`` view."""
    brands = (
        query_clean_products(spark, data_dir)
        .groupBy("brand")
        .agg(exact_mean("price_kg", 2).alias("avg_price_kg"))
    )
    ranked_brands = number_rows(stage(brands), [desc("avg_price_kg"), "brand"], "place")
    return ranked_brands.select("place", "brand", "avg_price_kg").orderBy("place")


def brand_specialty_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per kilogram by brand and specialty, using the ``clean_products`` view."""
    return prices_by_specialty(query_clean_products(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers with an implausibly low or high listed price per kilogram for manual review."""
    raw_products = read_table(spark, data_dir, "raw_products")
    return implausible_prices(clean_products(raw_products))


def shop_price_boxes(
    spark: SparkSession, data_dir: str, rates: ExchangeRates = UNITS_PER_EURO
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each shop's euro prices."""
    raw_products = read_table(spark, data_dir, "raw_products")
    return price_box_statistics(with_euro_price(raw_products, rates))


def approx_shop_price_percentiles(
    spark: SparkSession, data_dir: str, rates: ExchangeRates = UNITS_PER_EURO
) -> DataFrame:
    """Estimate each shop's euro price quartiles and tail percentiles in one pass, without sorting."""
    raw_products = read_table(spark, data_dir, "raw_products")
    offers = with_euro_price(raw_products, rates)
    estimates = approximate_percentiles(offers, "shop", "price_eur", PRICE_PERCENTILES)
    return estimates.select(
        "shop",
        "pct",
        col("count").alias("offers"),
        col("value").alias("approx_price_eur"),
    )


def shop_unit_prices_from_pages(
    spark: SparkSession,
    data_dir: str,
    weigh_by_unit: bool = False,
    rates: ExchangeRates = UNITS_PER_EURO,
) -> DataFrame:
    """Compute mean euros per kilogram by shop and brand from stored pages, using each product's latest offer."""
    result_pages = read_table(spark, data_dir, "result_pages")
    offers = shops.offers(shops.parse_pages(repartition_pages(result_pages))).drop(
        "rating_text", "reviews_text"
    )
    latest = latest_per_key(
        filter_valid_skus(offers),
        ["shop", "sku"],
        ["captured_at", "page_id", "card_pos"],
    )
    has_unit_price = (col("price_eur") > 0) & (col("weight_kg") > 0)
    return (
        with_unit_price(latest, weigh_by_unit, rates)
        .groupBy("shop", "brand")
        .agg(
            count("*").alias("products"),
            count_if(has_unit_price).alias("priced"),
            avg(when(has_unit_price, col("eur_per_kg"))).alias("avg_eur_per_kg"),
        )
    )


# --- Data quality checks and distributions for the raw and typed product tables


def charted_histograms(products: DataFrame, bins: int = 30) -> DataFrame:
    """Count products per equal-width bin of unit price, rating and review count."""
    return histograms(products, CHART_COLUMNS, bins).withColumnRenamed(
        "count", "products"
    )


def describe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each numeric product column."""
    product_metrics = read_table(spark, data_dir, "product_metrics")
    return describe(product_metrics, NUMERIC_COLUMNS).drop("missing")


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in every column of the raw and typed product tables."""
    raw_products = read_table(spark, data_dir, "raw_products")
    raw_counts = missing_counts(raw_products).select(
        lit("raw_products").alias("table_name"), "*"
    )
    product_metrics = read_table(spark, data_dir, "product_metrics")
    typed_counts = missing_counts(product_metrics).select(
        lit("product_metrics").alias("table_name"), "*"
    )
    return raw_counts.unionByName(typed_counts)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers with a valid SKU that duplicate another on all card fields, as happens after reruns."""
    raw_products = read_table(spark, data_dir, "raw_products")
    offers = filter_valid_skus(raw_products)
    return duplicate_counts(offers.drop("offer_id", "currency", "team", "captured_at"))


def product_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of unit price, rating and review count, including empty bins."""
    product_metrics = read_table(spark, data_dir, "product_metrics")
    return charted_histograms(product_metrics, bins)


def product_density_curves(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Estimate smooth density curves for the histogram columns."""
    product_metrics = read_table(spark, data_dir, "product_metrics")
    return density_curves(product_metrics, CHART_COLUMNS, points)


def sample_products(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = SEED
) -> DataFrame:
    """Return a random sample of the raw offers for exploration (50% by default)."""
    raw_products = read_table(spark, data_dir, "raw_products")
    sample = sample_rows(raw_products, "offer_id", fraction, seed)
    return sample.select("offer_id", "shop", "sku", "price_text", "currency")


# --- Exploratory analysis jobs


def compare_markets(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    dedupe: bool = False,
    weigh_by_unit: bool = False,
    rates: ExchangeRates = UNITS_PER_EURO,
) -> DataFrame:
    """Normalize euro and peso offers to euros, profile them and rank brands by mean euros per kilogram.

    All offers are included unless ``dedupe`` is set, which keeps only the latest per shop and SKU.
    The offers are read and parsed once, then reused across all reports.
    """
    raw_products = read_table(spark, data_dir, "raw_products")
    priced_offers = with_unit_price(
        current_offers(raw_products) if dedupe else raw_products, weigh_by_unit, rates
    )
    offers = stage_as_table(
        priced_offers.withColumn("rating", plain_decimal("rating_text"))
    ).rows
    open_store(spark, out).publish(
        {
            "reports/offers_per_shop": offers.groupBy("shop").agg(
                count("*").alias("offers")
            ),
            "reports/offer_summary": describe(
                offers, ["price_eur", "weight_kg", "rating"]
            ),
            "reports/offer_missing_values": missing_counts(offers),
            "reports/shop_price_boxes": price_box_statistics(offers),
        }
    )
    return (
        offers.groupBy("brand")
        .agg(
            count("*").alias("offers"),
            count("eur_per_kg").alias("priced"),
            avg("eur_per_kg").alias("avg_eur_per_kg"),
        )
        .orderBy(desc("avg_eur_per_kg"), "brand")
    )


def run_product_eda(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Clean and store the products, publish data quality and price reports, and return per-column statistics.

    All reports read the stored table, so the text is parsed once. Outliers and duplicates are
    reported but never removed.
    """
    store = open_store(spark, out)
    products = curate_products(spark, data_dir, store)
    codebook = Codebook.fit(products, ["brand", "specialty"])
    store.publish(
        {
            "reports/brand_codes": codebook.dictionary("brand"),
            "reports/product_missing_values": missing_counts(products),
            "reports/brand_dispersion": dispersion_by_brand(products),
            "reports/brand_specialty_prices": prices_by_specialty(products),
            "reports/unit_price_outliers": implausible_prices(products),
            "reports/product_duplicates": duplicate_counts(products.drop("offer_id")),
            "reports/product_histograms": charted_histograms(products),
        }
    )
    return describe(
        codebook.encode(products), ["brand_code", *NUMERIC_COLUMNS, "specialty_code"]
    )

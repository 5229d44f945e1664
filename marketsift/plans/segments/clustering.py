"""Product feature preparation, k-means market segmentation and density-based clustering (DBSCAN)."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from marketsift.models.dbscan import density_clusters
from marketsift.models.features import (
    Moments,
    component_loadings,
    has_components,
    is_complete,
    measure,
    scaled_column_names,
    with_pca_scores,
    with_vector,
)
from marketsift.models.kmeans import SegmentModel, elbow_curve, fit_each, fit_segments
from marketsift.operators.categories import Codebook
from marketsift.operators.cleaning import add_pushdown_barriers
from marketsift.operators.ordering import running_total
from marketsift.operators.profiling import exact_percentiles
from marketsift.plans.products.offers import (
    CLEAN_PRODUCTS,
    clean_products,
    collect_shop_products,
    curate_collected_offers,
    offer_key,
)
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import Source, read_table
from marketsift.workspace import (
    ObservedMetrics,
    run_concurrently,
    stage,
    stage_as_table,
)

log = logging.getLogger(__name__)

FEATURES = ("price_kg", "rating", "reviews", "price")

SEGMENTS = 3
SEGMENT_MODEL = "segment_model"
LABELLED_PRODUCTS = "labelled_products"

ELBOW_K_VALUES = range(2, 11)


# --- Categorical encoding, feature scaling and two-component PCA


def measure_products(
    products: DataFrame, features: Sequence[str] = FEATURES
) -> Moments:
    """Compute the moments of the product features and log how many incomplete rows are excluded."""
    moments = measure(products, features)
    log.info(
        "%d complete products; %d incomplete ones are left out",
        moments.count,
        moments.left_out,
    )
    return moments


def category_codes(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Encode brand and specialty, overwrite ``coded_products`` with the result, and return the code mappings."""
    products = read_table(spark, data_dir, "product_metrics")
    codebook = Codebook.fit(products, ["brand", "specialty"])
    open_store(spark, out).replace("coded_products", codebook.encode(products))
    return codebook.entries.withColumnRenamed("count", "products")


def scale_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the four features of complete products to unit standard deviation, without centring."""
    products = read_table(spark, data_dir, "product_metrics")
    return (
        measure_products(products)
        .scale(products)
        .select("product_id", *scaled_column_names(FEATURES))
    )


def product_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete product onto the first two principal components of the scaled features."""
    products = read_table(spark, data_dir, "product_metrics")
    moments = measure_products(products)
    scores = with_pca_scores(moments.scale(products), moments).select(
        "product_id", "brand", "pc1", "pc2"
    )
    return scores if has_components(moments) else scores.limit(0)


def product_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loadings on the first two principal components."""
    product_metrics = read_table(spark, data_dir, "product_metrics")
    return component_loadings(spark, measure_products(product_metrics))


def pca_percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1st and 99th percentiles of each principal component, as axis limits for the market map."""
    scores = product_pca_scores(spark, data_dir).unpivot(
        [], ["pc1", "pc2"], "component", "score"
    )
    bounds = exact_percentiles(scores, "component", "score", {"p01": 0.01, "p99": 0.99})
    return bounds.withColumnRenamed("count", "products")


# --- K-means segmentation and density-based clustering


def _fit_and_save(products: DataFrame, store: Store, k: int) -> SegmentModel:
    model = fit_segments(products, measure_products(products), k)
    model.save(store, SEGMENT_MODEL)
    return model


def label_products(
    products: DataFrame, key: str, store: Store, k: int = SEGMENTS
) -> DataFrame:
    """Fit and save a segment model, then label and store the products with ``store_labelled``."""
    fit_tasks = [
        partial(_fit_and_save, products, store, k),
        partial(Codebook.fit, products, ["brand"]),
    ]
    return store_labelled(
        products, key, store, *run_concurrently(store.spark, fit_tasks)
    )


def store_labelled(
    products: DataFrame, key: str, store: Store, model: SegmentModel, codebook: Codebook
) -> DataFrame:
    """Store and return the complete products as labelled examples.

    They replace the Parquet table ``labelled_products`` and have ``key`` as their ``example_id``, so
    the store's root can be given as the data folder of any supervised job.
    """
    assigned = codebook.encode(model.assign(products))
    assembled = with_vector(
        with_vector(assigned, FEATURES),
        scaled_column_names(FEATURES),
        "scaled_features",
    )
    labelled = assembled.select(
        col(key).alias("example_id"),
        "brand",
        "brand_code",
        *FEATURES,
        "features",
        "scaled_features",
        "segment",
        "distance",
    )
    store.as_parquet().replace(LABELLED_PRODUCTS, labelled)
    return store.as_parquet().read(LABELLED_PRODUCTS, labelled.schema)


def segment_products(
    spark: SparkSession, data_dir: str, out: Destination = None, k: int = SEGMENTS
) -> DataFrame:
    """Cluster the products into market segments, storing the labelled rows and the model for downstream jobs."""
    product_metrics = read_table(spark, data_dir, "product_metrics")
    labelled = label_products(product_metrics, "product_id", open_store(spark, out), k)
    return labelled.select(
        col("example_id").alias("product_id"), "brand", *FEATURES, "segment", "distance"
    )


def segment_elbow_curve(
    spark: SparkSession, data_dir: str, least: int = 2, most: int = 10
) -> DataFrame:
    """Return centroids, segment sizes and cost for each k, for choosing k with the elbow method."""
    products = read_table(spark, data_dir, "product_metrics")
    curve = elbow_curve(
        spark,
        fit_each(products, measure_products(products), range(least, most + 1)),
        FEATURES,
    )
    return curve.withColumnRenamed("count", "products").orderBy("k", "segment")


def segment_market_map(
    spark: SparkSession, data_dir: str, k: int = SEGMENTS
) -> DataFrame:
    """Return each product's two PCA scores and its segment. Segments are fitted on all features."""
    products = read_table(spark, data_dir, "product_metrics")
    moments = measure_products(products)
    projected = with_pca_scores(
        fit_segments(products, moments, k).assign(products), moments
    )
    market_map = projected.select("product_id", "brand", "pc1", "pc2", "segment")
    return market_map if has_components(moments) else market_map.limit(0)


def score_offers(spark: SparkSession, data_dir: str, out: Store | str) -> DataFrame:
    """Assign raw offers to segments using the model saved in ``out``, and overwrite ``scored_offers``."""
    store = open_store(spark, out)
    raw_products = read_table(spark, data_dir, "raw_products")
    offers = ObservedMetrics(clean_products(raw_products))
    assigned = SegmentModel.load(store, SEGMENT_MODEL).assign(
        add_pushdown_barriers(offers.rows, *FEATURES)
    )
    scored = assigned.select(
        "offer_id", *scaled_column_names(FEATURES), "segment", "distance"
    )
    count = store.replace("scored_offers", scored)["count"]
    log.info(
        "%d offers scored; %d incomplete ones are left out",
        count,
        offers.figures()["count"] - count,
    )
    return store.read("scored_offers", scored.schema)


def score_with_saved_segments(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Fit and save a segment model on the typed products, then score the raw offers using only the saved model."""
    store = open_store(spark, out)
    product_metrics = read_table(spark, data_dir, "product_metrics")
    _fit_and_save(product_metrics, store, SEGMENTS)
    return score_offers(spark, data_dir, store)


def product_density_clusters(
    spark: SparkSession, data_dir: str, radius: float = 0.5, min_points: int = 5
) -> DataFrame:
    """Cluster products with DBSCAN on the first two principal components; outliers are labelled as noise."""
    products = read_table(spark, data_dir, "product_metrics")
    moments = measure_products(products)
    scores = with_pca_scores(moments.scale(products), moments)
    return density_clusters(scores, "product_id", ["pc1", "pc2"], radius, min_points)


def feature_density_clusters(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    radius: float = 0.5,
    min_points: int = 5,
) -> DataFrame:
    """Cluster products with DBSCAN on the given features, scaled to unit variance; outliers are labelled as noise."""
    products = read_table(spark, data_dir, "product_metrics")
    features = sorted(set(features))
    scaled = measure_products(products, features).scale(products)
    return density_clusters(
        scaled, "product_id", scaled_column_names(features), radius, min_points
    )


# --- End-to-end pipeline in one store: pages, collected offers, clean products, segments and clusters


def _fit_and_store_segments(
    examples: DataFrame, moments: Moments, store: Store, k: int
) -> SegmentModel:
    """Fit the segment model and store it along with the labelled rows and the reports."""
    fit_task = partial(fit_each, examples, moments, sorted({k, *ELBOW_K_VALUES}))
    fits, codebook = run_concurrently(
        store.spark, [fit_task, partial(Codebook.fit, examples, ["brand"])]
    )
    model = fits[k].model
    loadings = component_loadings(store.spark, moments)
    log.info(
        "component loadings: %s", {row.feature: row[1:] for row in loadings.collect()}
    )
    log.info(
        "cost by number of segments: %s",
        {num_segments: fit.cost for num_segments, fit in fits.items()},
    )
    reports = {
        "reports/pca_loadings": loadings,
        "reports/segment_costs": elbow_curve(store.spark, fits, FEATURES),
    }
    label_task = partial(store_labelled, examples, "example_id", store, model, codebook)
    run_concurrently(
        store.spark,
        [
            label_task,
            partial(model.save, store, SEGMENT_MODEL),
            partial(store.publish, reports),
        ],
    )
    return model


def segment_clean_products(
    spark: SparkSession, data_dir: Source, out: Destination = None, k: int = SEGMENTS
) -> DataFrame:
    """Compute PCA scores, a segment and a density cluster for each complete row of the stored ``clean_products``.

    Stores the model and the labelled rows as ``segment_products`` does. Also overwrites ``reports/pca_loadings``
    with the component loadings and ``reports/segment_costs`` with the cost for two to ten segments.
    """
    store = open_store(spark, out)
    products = open_store(spark, data_dir).read(CLEAN_PRODUCTS)
    key_columns = offer_key(products)
    output_columns = [*key_columns, "shop", "sku", "brand", "specialty", *FEATURES]
    complete_rows = products.filter(is_complete(FEATURES)).select(*output_columns)
    moments, staged = run_concurrently(
        spark, [partial(measure_products, products), partial(stage, complete_rows)]
    )
    # Numbering the rows in key order also gives unique ids to duplicates created by re-ingesting the same pages.
    numbered = running_total(staged, [], key_columns, lit(1)).withColumnRenamed(
        "running_total", "example_id"
    )
    examples = stage_as_table(numbered).rows

    scores = with_pca_scores(moments.scale(examples), moments)
    dbscan_task = partial(density_clusters, scores, "example_id", ["pc1", "pc2"])
    model, clusters = run_concurrently(
        spark,
        [partial(_fit_and_store_segments, examples, moments, store, k), dbscan_task],
    )
    assigned = scores.withColumns(model.placement()).join(clusters, "example_id")
    pca_columns = [
        when(lit(has_components(moments)), col(name)).alias(name)
        for name in ("pc1", "pc2")
    ]
    return assigned.select(
        *output_columns, *pca_columns, "segment", "distance", "cluster_id", "point_kind"
    )


def product_segments_from_pages(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    k: int = SEGMENTS,
    lenient: bool = False,
) -> DataFrame:
    """Extract, clean and store offers from shop pages, then compute PCA scores, segments and density clusters."""
    store = open_store(spark, out)
    collect_shop_products(spark, data_dir, store)
    curate_collected_offers(spark, store, store, lenient)
    return segment_clean_products(spark, store, store, k)

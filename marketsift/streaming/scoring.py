"""Score incoming offers from the collectors using the latest saved models."""

from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketsift.plans.products.offers import clean_products
from marketsift.plans.segments.scoring import (
    ensure_product_models,
    load_product_models,
    product_model_versions,
    score_rows,
)
from marketsift.sources.merged_table import MergedTable
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import FILES_PER_BATCH, read_stream
from marketsift.streaming.jobs import build_merge_writer, run_stream

LIVE_SCORES = "live_offer_scores"

_SCORES_SCHEMA = """
    offer_id bigint, model_version int, brand_code int, specialty_code int, segment int,
    by_tree int, by_forest int, by_svm int, by_logistic int, predicted_price_kg double
"""


def offer_score_table(store: Store) -> MergedTable:
    """Return the table maintained by ``stream_offer_scores``. Each offer is scored once, so it is append-only."""
    return MergedTable(
        store.spark, store.path(LIVE_SCORES), _SCORES_SCHEMA, lambda scores: scores
    )


def stream_offer_scores(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lenient: bool = False,
) -> DataFrame:
    """Clean, encode, segment, classify and predict prices for incoming raw offers, exactly once across restarts.

    Models are loaded from ``out``; if none exist, they are first fitted on the products. Each batch uses the
    latest version available when it starts and records it as ``model_version``, so a refit takes effect
    without stopping the stream and leaves earlier scores unchanged. Codes and segments are only comparable
    across versions created by ``refit_product_models``. Offers missing any of the four features are dropped.
    """
    store = open_store(spark, out)
    ensure_product_models(store, data_dir)
    table = offer_score_table(store)
    load_models = lru_cache(maxsize=1)(partial(load_product_models, store))

    def score_batch(offers: DataFrame) -> DataFrame:
        version = product_model_versions(store)[-1]
        cleaned_offers = clean_products(offers, lenient).withColumn(
            "model_version", lit(version.number)
        )
        return score_rows(
            load_models(version), cleaned_offers, "offer_id", "model_version"
        )

    offers = read_stream(spark, data_dir, "raw_products", files_per_batch)
    run_stream(
        build_merge_writer(table, offers, score_batch), store, LIVE_SCORES, every
    )
    return table.read()

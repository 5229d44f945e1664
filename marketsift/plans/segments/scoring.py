"""Fit all product models once and use them to score new offers as they are collected.

Training and scoring share only the saved model chain. Each save publishes a new version, so scoring can run
during a refit.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, equal_null, least, lit, when

from marketsift.models.chain import FittedChain, ModelChain
from marketsift.models.features import is_complete
from marketsift.models.trial import ALL_ROWS, MARGIN, try_chains
from marketsift.operators.cleaning import add_pushdown_barriers, mark_test_rows
from marketsift.operators.comparing import BINS, population_shift
from marketsift.plans.products.offers import clean_products
from marketsift.plans.segments.clustering import FEATURES, SEGMENTS
from marketsift.plans.segments.supervised import (
    LABEL,
    PREDICTION_NAMES,
    PRICE_PREDICTORS,
    PRICE_TARGET,
)
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import read_table
from marketsift.sources.versions import (
    Version,
    current_folder,
    list_versions,
    publish_version,
)
from marketsift.workspace import ObservedMetrics, run_concurrently, stage_as_table

log = logging.getLogger(__name__)

PRODUCT_MODELS = "product_models"

CATEGORICAL_COLUMNS = ("brand", "specialty")

# Conventional population stability index (PSI) thresholds for moderate and major drift.
WATCH_SHIFT, REFIT_SHIFT = 0.1, 0.25


def product_model_versions(store: Store) -> list[Version]:
    """List all saved versions of the model chain, oldest first."""
    return list_versions(store.spark, store.path(PRODUCT_MODELS))


def load_product_models(store: Store, version: Version | None = None) -> FittedChain:
    """Load the latest model chain, or a specific ``version`` from ``product_model_versions``."""
    folder = (
        version.folder
        if version
        else current_folder(store.spark, store.path(PRODUCT_MODELS))
    )
    return FittedChain.read().session(store.spark).load(folder)


def _split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_test_rows(read_table(spark, data_dir, "product_metrics"), "product_id")


def _fit(
    products: DataFrame, k: int, previous_chain: FittedChain | None = None
) -> FittedChain:
    return ModelChain(
        CATEGORICAL_COLUMNS, FEATURES, PRICE_TARGET, PRICE_PREDICTORS, k, previous_chain
    ).fit(products)


def _save(chain: FittedChain, store: Store) -> FittedChain:
    version = publish_version(
        store.spark, store.path(PRODUCT_MODELS), chain.write().session(store.spark).save
    )
    log.info("saved version %d of %s", version.number, PRODUCT_MODELS)
    return chain


def ensure_product_models(store: Store, data_dir: str) -> None:
    """Fit and save a model chain on the products in ``data_dir`` if the store does not have one."""
    if not product_model_versions(store):
        _save(_fit(_split_products(store.spark, data_dir), SEGMENTS), store)


def score_rows(chain: FittedChain, rows: DataFrame, *keep: str) -> DataFrame:
    """Score each complete row, returning the ``keep`` columns, category codes, segment and all predictions."""
    scores = chain.transform(add_pushdown_barriers(rows, *FEATURES)).withColumnsRenamed(
        PREDICTION_NAMES
    )
    code_columns = [f"{category}_code" for category in CATEGORICAL_COLUMNS]
    return scores.select(
        *keep,
        *code_columns,
        LABEL,
        *PREDICTION_NAMES.values(),
        f"predicted_{PRICE_TARGET}",
    )


def _score_and_store(
    chain: FittedChain,
    rows: DataFrame,
    store: Store,
    name: str,
    *keep: str,
    **metrics: Column,
) -> DataFrame:
    """Overwrite table ``name`` with scores for the complete rows, and log the skipped row count and ``metrics``."""
    observed_input = ObservedMetrics(rows)
    scores = score_rows(chain, observed_input.rows, *keep)
    metric_values = store.replace(name, scores, **metrics)
    scored_count = metric_values.pop("count")
    log.info(
        "%s: %d rows scored; %d incomplete ones are left out",
        name,
        scored_count,
        observed_input.figures()["count"] - scored_count,
    )
    for metric, value in metric_values.items():
        log.info("%s: %s %s", name, metric, value)
    return store.read(name, scores.schema)


def _score_products(chain: FittedChain, products: DataFrame, store: Store) -> DataFrame:
    accuracies = {
        f"test accuracy of {kind}": avg(
            when(col("is_test"), col(name).eqNullSafe(col(LABEL)).cast("int"))
        )
        for kind, name in PREDICTION_NAMES.items()
    }
    return _score_and_store(
        chain, products, store, "product_scores", "product_id", "is_test", **accuracies
    )


def _score_offers(
    chain: FittedChain, raw_offers: DataFrame, store: Store, lenient: bool = False
) -> DataFrame:
    return _score_and_store(
        chain, clean_products(raw_offers, lenient), store, "offer_scores", "offer_id"
    )


def save_product_models(
    spark: SparkSession, data_dir: str, out: Destination = None, k: int = SEGMENTS
) -> DataFrame:
    """Fit and save the encoding, scaling, clustering, four classifiers and price model, then score the products."""
    store = open_store(spark, out)
    products = _split_products(spark, data_dir)
    return _score_products(_save(_fit(products, k), store), products, store)


def score_new_offers(
    spark: SparkSession, data_dir: str, out: Store | str, lenient: bool = False
) -> DataFrame:
    """Clean, encode, segment, classify and price the raw offers using only the models saved in ``out``."""
    store = open_store(spark, out)
    return _score_offers(
        load_product_models(store),
        read_table(spark, data_dir, "raw_products"),
        store,
        lenient,
    )


def score_offers_with_saved_models(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Fit and save the models on the typed products, then reload them to score both products and raw offers."""
    store = open_store(spark, out)
    products = _split_products(spark, data_dir)
    _save(_fit(products, SEGMENTS), store)
    chain = load_product_models(store)
    offers = read_table(spark, data_dir, "raw_products")
    tasks = [
        partial(_score_products, chain, products, store),
        partial(_score_offers, chain, offers, store),
    ]
    product_scores, offer_scores = (
        scores.withColumnRenamed(f"{source}_id", "row_id").withColumn(
            "source", lit(source)
        )
        for source, scores in zip(("product", "offer"), run_concurrently(spark, tasks))
    )
    return product_scores.unionByName(offer_scores, allowMissingColumns=True).select(
        "source",
        "row_id",
        "brand_code",
        "specialty_code",
        "is_test",
        LABEL,
        *PREDICTION_NAMES.values(),
        "predicted_price_kg",
    )


def offer_feature_drift(
    spark: SparkSession, data_dir: str, bins: int = BINS, lenient: bool = False
) -> DataFrame:
    """Measure feature drift between the products and new offers to detect when the models need a refit.

    Only rows the models can score are included. Each feature's ``verdict`` is ``stable``, ``watch`` or ``refit``.
    """
    products = read_table(spark, data_dir, "product_metrics")
    is_scorable = is_complete(FEATURES)
    offers = add_pushdown_barriers(
        clean_products(read_table(spark, data_dir, "raw_products"), lenient), *FEATURES
    )
    drift = population_shift(
        products.filter(is_scorable), offers.filter(is_scorable), FEATURES, bins
    )
    psi = col("feature_shift")
    verdict = (
        when(psi >= REFIT_SHIFT, "refit")
        .when(psi >= WATCH_SHIFT, "watch")
        .otherwise("stable")
    )
    return drift.withColumn("verdict", verdict).orderBy("feature", "bin_no")


def _products_and_offers(
    spark: SparkSession, data_dir: str, lenient: bool
) -> DataFrame:
    offers = mark_test_rows(
        clean_products(read_table(spark, data_dir, "raw_products"), lenient), "offer_id"
    )
    shared_columns = (*CATEGORICAL_COLUMNS, *FEATURES, "is_test")
    product_rows, offer_rows = (
        rows.select(
            lit(source).alias("source"),
            col(f"{source}_id").alias("row_id"),
            *shared_columns,
        )
        for source, rows in (
            ("product", _split_products(spark, data_dir)),
            ("offer", offers),
        )
    )
    return product_rows.unionByName(offer_rows)


def compare_model_chains(
    previous_chain: FittedChain, new_chain: FittedChain, rows: DataFrame, *keep: str
) -> DataFrame:
    """Return each complete row's category codes, segment and predicted price from both model chains.

    Columns from ``previous_chain`` have a ``_before`` suffix. Both chains run in the same pass, so no join is needed.
    """
    score_columns = (
        *(f"{category}_code" for category in CATEGORICAL_COLUMNS),
        LABEL,
        f"predicted_{PRICE_TARGET}",
    )
    previous_scores = previous_chain.transform(rows).select(
        *rows.columns, *(col(name).alias(f"{name}_before") for name in score_columns)
    )
    return new_chain.transform(previous_scores).select(
        *keep,
        *(f"{name}{suffix}" for name in score_columns for suffix in ("_before", "")),
    )


def refit_product_models(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    k: int = SEGMENTS,
    lenient: bool = False,
) -> DataFrame:
    """Refit the saved models on products and new offers, preserving category codes and segment numbers.

    New brands get new codes. If no models are saved, they are first fitted on the products alone. If there are no
    complete rows, the saved models are unchanged. Stores and returns each complete row's scores before and after.
    """
    store = open_store(spark, out)
    ensure_product_models(store, data_dir)
    previous_chain = new_chain = load_product_models(store)
    dataset = stage_as_table(
        _products_and_offers(spark, data_dir, lenient),
        complete=count_if(is_complete(FEATURES)),
    )
    if dataset.figures["complete"]:
        new_chain = _save(_fit(dataset.rows, k, previous_chain), store)
    else:
        log.warning(
            "no complete row to learn from; %s are left as they are", PRODUCT_MODELS
        )
    changes = compare_model_chains(
        previous_chain, new_chain, dataset.rows, "source", "row_id", "is_test"
    )
    metrics = store.replace(
        "refit_changes", changes, moved=count_if(~equal_null(LABEL, f"{LABEL}_before"))
    )
    log.info(
        "the refit moves %d of %d rows to another segment",
        metrics["moved"],
        metrics["count"],
    )
    return store.read("refit_changes", changes.schema)


def promote_product_models(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    k: int = SEGMENTS,
    lenient: bool = False,
    margin: float = MARGIN,
) -> DataFrame:
    """Refit the saved models and promote the candidates only if none performs worse on the held-out rows.

    Use this instead of ``refit_product_models`` for unattended runs, so a scoring stream never loads a refit that
    failed evaluation. The overall verdicts determine promotion, and the per-``source`` verdicts help locate a
    regression. The saved models are unchanged unless both the training and test sets have complete rows.
    Stores and returns the evaluation metrics.
    """
    store = open_store(spark, out)
    ensure_product_models(store, data_dir)
    current_chain = load_product_models(store)
    is_test = col("is_test")
    split_counts = count_if(is_complete(FEATURES) & is_test), count_if(
        is_complete(FEATURES) & ~is_test
    )
    dataset = stage_as_table(
        _products_and_offers(spark, data_dir, lenient), can_try=least(*split_counts) > 0
    )
    candidate_chain = (
        _fit(dataset.rows, k, current_chain)
        if dataset.figures["can_try"]
        else current_chain
    )

    failed_count = count_if((col("source") == ALL_ROWS) & (col("verdict") == "worse"))
    evaluation = stage_as_table(
        try_chains(
            current_chain,
            candidate_chain,
            dataset.rows.filter(is_test),
            "source",
            margin,
        ),
        failed=failed_count,
    )
    promoted = candidate_chain is not current_chain and not evaluation.figures["failed"]
    if promoted:
        _save(candidate_chain, store)
    elif candidate_chain is current_chain:
        log.warning(
            "too few complete rows for a trial; %s are left as they are", PRODUCT_MODELS
        )
    else:
        log.warning(
            "%d refitted models do worse; %s are left as they are",
            evaluation.figures["failed"],
            PRODUCT_MODELS,
        )
    report = evaluation.rows.withColumn("promoted", lit(promoted))
    store.replace("model_trial", report)
    return store.read("model_trial", report.schema).orderBy("source", "model")

"""Novelty detection for new offers, based on the density clusters of known products.

K-means assigns every offer to its nearest centroid regardless of distance. An offer outside all density clusters
is either a new kind of product or a parsing error, and should be reviewed before it is included in a report.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from marketsift.models.density_model import DensityModel
from marketsift.operators.cleaning import add_pushdown_barriers
from marketsift.plans.products.offers import clean_products
from marketsift.plans.segments.clustering import FEATURES, measure_products
from marketsift.sources.store import Destination, open_store
from marketsift.sources.tables import read_table
from marketsift.sources.versions import list_versions

log = logging.getLogger(__name__)

DENSITY_MODEL = "density_model"
OFFER_CLUSTERS = "offer_clusters"


def offer_density_clusters(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    features: Sequence[str] = FEATURES,
    radius: float = 0.5,
    min_points: int = 5,
    refit: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Assign each complete new offer to a saved product density cluster, or to -1 if it matches none.

    The model is fitted first if ``out`` has no saved model or ``refit`` is set. ``features``, ``radius`` and
    ``min_points`` apply only when fitting; a saved model uses its own parameters.
    """
    store = open_store(spark, out)
    if refit or not list_versions(spark, store.path(DENSITY_MODEL)):
        products = read_table(spark, data_dir, "product_metrics")
        moments = measure_products(products, sorted(set(features)))
        DensityModel.fit(products, "product_id", moments, radius, min_points).save(
            store.path(DENSITY_MODEL)
        )
    model = DensityModel.load(spark, store.path(DENSITY_MODEL))
    offers = add_pushdown_barriers(
        clean_products(read_table(spark, data_dir, "raw_products"), lenient),
        *model.features
    )
    assigned = model.place(offers, "offer_id")
    metrics = store.replace(
        OFFER_CLUSTERS, assigned, novel=count_if(col("cluster_id") < 0)
    )
    log.info("%d of %d offers lie in no cluster", metrics["novel"], metrics["count"])
    return store.read(OFFER_CLUSTERS, assigned.schema)

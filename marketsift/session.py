"""SparkSession setup for command-line runs. Jobs also accept a user-supplied session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Joins on links, crawls and brands rely on adaptive query execution (AQE) to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression quadruples the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of HTML per batch sent to a Python worker. The resulting Python objects use several times this much memory.
PAGE_BATCH_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("marketsift").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_page_batches(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``PAGE_BATCH_BYTES`` unless the session already configures one.

    Spark reads the setting only when a DataFrame is evaluated, so it is left set for the rest of the session.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, PAGE_BATCH_BYTES)

"""Incrementally update a document collection's inferred schema or typed table as documents arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketsift.operators.evidence import (
    TYPE_COUNTS_SCHEMA,
    add_up,
    count_types,
    infer_schema_from_counts,
)
from marketsift.operators.inference import CollectionSchema
from marketsift.sources.merged_table import MergedTable
from marketsift.sources.schemas import SCHEMAS
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import FILES_PER_BATCH, read_stream
from marketsift.sources.typed_collection import TypedCollection
from marketsift.streaming.jobs import run_stream
from marketsift.workspace import scratch_space

CATALOG_EVIDENCE = "catalog_evidence"
LIVE_CATALOG = "live_catalog_table"


def evidence_table(store: Store) -> MergedTable:
    """Return the type count table maintained by ``stream_collection_schema``, with a few rows per field."""
    return MergedTable(
        store.spark, store.path(CATALOG_EVIDENCE), TYPE_COUNTS_SCHEMA, add_up
    )


def current_schema(store: Store, **options: float) -> CollectionSchema:
    """Infer the schema of all documents streamed so far. Its ``table`` method casts any subset in a single scan.

    ``options`` are passed to ``infer_schema_from_counts`` and may differ between readers.
    """
    return infer_schema_from_counts(
        evidence_table(store).read(), "doc", ("doc_id",), **options
    )


def _merge_evidence(table: MergedTable, documents: DataFrame, number: int) -> None:
    if str(number) not in table.batches:
        with scratch_space(documents.sparkSession):
            table.merge(str(number), count_types(documents))


def stream_collection_schema(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tolerance: float = 0.0,
) -> DataFrame:
    """Incrementally infer the catalogue's schema, reading each document exactly once across restarts.

    Returns one row per column, matching batch inference over the whole collection.
    """
    store = open_store(spark, out)
    documents = read_stream(spark, data_dir, "catalog_docs", files_per_batch)
    writer = documents.writeStream.foreachBatch(
        partial(_merge_evidence, evidence_table(store))
    )
    run_stream(writer, store, CATALOG_EVIDENCE, every)
    return current_schema(store, tolerance=tolerance).report(spark)


def live_catalog_table(store: Store) -> TypedCollection:
    """Return the typed table maintained by ``stream_collection_table``."""
    return TypedCollection(
        store.spark,
        store.path(LIVE_CATALOG),
        StructType.fromDDL(SCHEMAS["catalog_docs"]),
    )


def stream_collection_table(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    tolerance: float = 0.0,
) -> DataFrame:
    """Load documents into the typed catalogue table exactly once across restarts, adding fields and widening types.

    Returns one row per table value, matching a full rebuild from the whole collection.
    """
    store = open_store(spark, out)
    collection = live_catalog_table(store)
    documents = read_stream(spark, data_dir, "catalog_docs", files_per_batch)

    def add_batch(batch_df: DataFrame, number: int) -> None:
        collection.add(number, batch_df, tolerance)

    run_stream(
        documents.writeStream.foreachBatch(add_batch), store, LIVE_CATALOG, every
    )
    schema, table = collection.open()
    return schema.cells(table)

"""Jobs that convert arbitrary document collections to typed tables and export tables as document collections."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    trunc,
)

from marketsift.operators.evidence import count_types_by_period, schema_changes
from marketsift.operators.inference import (
    MAX_DEPTH,
    MAX_FIELDS,
    CollectionSchema,
    conform_to_schema,
)
from marketsift.operators.unnesting import ELEMENT_COLUMN, TypedTable, split_into_tables
from marketsift.sites import classifieds, portal
from marketsift.sources.documents import DocumentFolder
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import Source, read_table, repartition_pages
from marketsift.sources.versions import current_folder, publish_version
from marketsift.workspace import ObservedMetrics, run_concurrently

log = logging.getLogger(__name__)

CATALOG_TABLE = "catalog_table"
LISTING_DOCUMENTS = "listing_documents"

# Maximum fraction of a field's values that may be quarantined as type mismatches when inferring types for analysis.
TOLERANCE = 0.1

# Limits log output only; the stored report lists every field.
_MAX_LOGGED_FIELDS = 100


# --- Loading documents into a typed table


def store_typed_table(
    documents: DataFrame,
    store: Store,
    name: str,
    text: str,
    keep: Sequence[str] = (),
    **options: float,
) -> tuple[CollectionSchema, DataFrame]:
    """Infer the documents' schema, and overwrite the table ``name`` and its report ``reports/NAME_schema``.

    ``options`` are passed to ``CollectionSchema.infer``. Returns the schema and the persisted table. Malformed
    documents are counted and dropped.
    """
    schema = CollectionSchema.infer(documents, text, keep, **options)
    observed_input = ObservedMetrics(documents)
    fields = (f"{column} {field.type}" for column, field in schema.columns.items())
    log.info(
        "%s has %d fields: %s",
        name,
        len(schema.columns),
        ", ".join(islice(fields, _MAX_LOGGED_FIELDS)),
    )
    for field in islice(schema.contested.values(), _MAX_LOGGED_FIELDS):
        log.warning(
            "%d of %d values of %s are no %s",
            field.misfits,
            field.values,
            ".".join(field.path),
            field.type,
        )
    typed_df = schema.table(observed_input.rows)
    write_report = partial(
        store.export, f"reports/{name}_schema", schema.report(store.spark)
    )
    write_metrics, _ = run_concurrently(
        store.spark, [partial(store.replace, name, typed_df), write_report]
    )
    if malformed_count := observed_input.figures()["count"] - write_metrics["count"]:
        log.warning(
            "%d documents are no JSON objects and are left out of %s",
            malformed_count,
            name,
        )
    return schema, store.read(name, typed_df.schema)


def _store_catalog(
    spark: SparkSession, data_dir: str, out: Destination, tolerance: float
) -> tuple[CollectionSchema, DataFrame]:
    documents = repartition_pages(read_table(spark, data_dir, "catalog_docs"))
    return store_typed_table(
        documents,
        open_store(spark, out),
        CATALOG_TABLE,
        "doc",
        ["doc_id"],
        tolerance=tolerance,
    )


def infer_collection_table(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Write the catalogue to ``catalog_table`` with an inferred schema, and return one row per value."""
    schema, typed_df = _store_catalog(spark, data_dir, out, tolerance=0.0)
    return schema.cells(typed_df)


def collection_misfits(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Write ``catalog_table`` using each field's dominant type, and return the values that do not match it.

    This keeps a price numeric even if a few scrapers wrote strings, and identifies the documents to fix upstream.
    """
    schema, typed_df = _store_catalog(spark, data_dir, out, tolerance)
    return schema.misfits(typed_df)


def profile_collection(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Profile every catalogue field, inferring and writing the table as ``collection_misfits`` does.

    A field counts as ``missing`` from a document if it is absent, null or has a mismatched type.
    """
    schema, typed_df = _store_catalog(spark, data_dir, out, tolerance)
    return schema.profile(typed_df).orderBy("path")


def import_documents(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    name: str = "documents",
    tolerance: float = 0.0,
    max_fields: int = MAX_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Load a directory of JSON or Extended JSON lines into the typed table ``name``, and return the table.

    Objects nested deeper than ``max_depth`` remain JSON strings, which suits dynamic keys such as IDs or dates.
    Type mismatches up to the fraction ``tolerance`` go to ``_misfits`` instead of widening their field to string.
    """
    documents = (
        DocumentFolder(spark, data_dir)
        .lines()
        .withColumn("line_id", monotonically_increasing_id())
    )
    options = {"tolerance": tolerance, "max_fields": max_fields, "max_depth": max_depth}
    return store_typed_table(
        documents, open_store(spark, out), name, "document", ["line_id"], **options
    )[1]


def collection_schema_changes(
    spark: SparkSession, data_dir: str, date_path: str = "$.fecha_captura"
) -> DataFrame:
    """Report weekly catalogue schema drift (added, widened, removed or reappearing fields) to detect scraper changes.

    Documents are grouped into weeks starting on Monday, using the date prefix of the string at the JSON path
    ``date_path``. Documents without a valid date are grouped under a null week, which sorts first.
    """
    documents = repartition_pages(read_table(spark, data_dir, "catalog_docs"))
    document_date = regexp_extract(
        get_json_object("doc", date_path), r"\A\d{4}-\d\d-\d\d", 0
    ).try_cast("date")
    changes = schema_changes(
        count_types_by_period(documents, "doc", trunc(document_date, "week"))
    )
    return changes.withColumnRenamed("period", "week_start").orderBy(
        "week_start", "path"
    )


# --- Normalizing documents with arrays into parent and child tables


def store_tables(
    documents: DataFrame,
    store: Store,
    name: str,
    text: str,
    keys: Sequence[str],
    **options: float,
) -> list[TypedTable]:
    """Overwrite the table group ``name`` with the output of ``split_into_tables``, which receives ``options``.

    All tables are published as a single version, so readers never join new child rows to stale parent rows.
    """
    tables = []

    def write_version(version_dir: str) -> None:
        version_store = Store(store.spark, version_dir)

        def persist_table(table_name: str, df: DataFrame) -> DataFrame:
            version_store.append(table_name, df)
            return version_store.read(table_name, df.schema)

        tables.extend(
            split_into_tables(documents, name, text, keys, persist_table, **options)
        )

    publish_version(store.spark, store.path(name), write_version)
    return tables


def open_tables(store: Store, name: str) -> Store:
    """Open the current version of a table group as a snapshot that is unaffected by later overwrites."""
    return Store(store.spark, current_folder(store.spark, store.path(name)))


def import_document_tables(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    name: str = "documents",
    tolerance: float = 0.0,
    max_tables: int = ELEMENT_COLUMN,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Like ``import_documents``, but also write each array field to a child table. Returns the fields of all tables."""
    documents = (
        DocumentFolder(spark, data_dir)
        .lines()
        .withColumn("line_id", monotonically_increasing_id())
    )
    options = {"tolerance": tolerance, "max_tables": max_tables, "max_depth": max_depth}
    tables = store_tables(
        documents, open_store(spark, out), name, "document", ["line_id"], **options
    )
    reports = (
        table.schema.report(spark).select(lit(table.name).alias("table_name"), "*")
        for table in tables
    )
    return reduce(DataFrame.unionByName, reports)


# --- Exporting a table as documents


def export_documents(
    spark: SparkSession,
    data_dir: Source,
    out: Destination = None,
    name: str = "listing_records",
    replace: bool = False,
) -> DataFrame:
    """Append a stored table to the Extended JSON collection ``NAME.jsonl``, or overwrite it; return its documents."""
    collection = DocumentFolder(spark, open_store(spark, out).path(f"{name}.jsonl"))
    collection.write(open_store(spark, data_dir).read(name), replace)
    return collection.lines()


def publish_listing_documents(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Write each site's listing records to one document collection, and read them back without an explicit schema.

    Portal records are appended first. Classifieds records then overwrite the collection, and all other sites,
    including the portal, are appended. Each record therefore appears exactly once. Integers are read back
    as ``bigint``.
    """
    records = repartition_pages(read_table(spark, data_dir, "listing_records"))
    site = col("site")
    collection = DocumentFolder(
        spark, open_store(spark, out).path(f"{LISTING_DOCUMENTS}.jsonl")
    )
    collection.write(records.filter(site == portal.SITE))
    collection.write(records.filter(site == classifieds.SITE), replace=True)
    collection.write(records.filter(~site.eqNullSafe(classifieds.SITE)))
    widened_df = records.withColumns(
        {
            name: col(name).cast("long")
            for name, dtype in records.dtypes
            if dtype == "int"
        }
    )
    return conform_to_schema(
        collection.read(), widened_df.withColumn("document", lit("")).schema
    )

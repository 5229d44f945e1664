"""Ingestion and price reports for catalogue items (books and marketplace products).

Items are read from a collection of JSON documents (some of them malformed), from a database export of that
collection, or from stored HTML pages.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    try_divide,
    when,
)

from marketsift.functions.documents import (
    number_or_null,
    string_or_null,
    json_type,
    get_field,
    parse_json_object,
)
from marketsift.functions.numbers import above, exact_mean
from marketsift.functions.text import first_word, parse_capture_time
from marketsift.operators.cleaning import with_pushdown_barrier
from marketsift.operators.ordering import top_rows
from marketsift.sites import catalogs
from marketsift.sources.documents import DocumentFolder
from marketsift.sources.schemas import SCHEMAS
from marketsift.sources.store import Destination, Store, open_store
from marketsift.sources.tables import Source, read_table, repartition_pages
from marketsift.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

# Field names in the source documents.
BOOK_TITLE = "item"
GOODS_TITLE = "identificador"
PRICE = "valor"
CATEGORY = "categoria"
TEAM = "grupo"
CAPTURED_AT = "fecha_captura"

# Items priced above this threshold are reported as expensive.
EXPENSIVE_PRICE_THRESHOLD = 100

# Only the most frequent fields are logged; the stored report lists every field.
_MAX_LOGGED_FIELDS = 100

BOOKS = "books"

_BOOK_SCHEMA = """
    page_id bigint, card_pos int, name string, price_text string, price double, category string, team string,
    captured_at timestamp_ntz
"""


# --- JSON document collection


def compute_item_metrics(items: DataFrame, *keys: str) -> DataFrame:
    """Return total, named, valid and expensive item counts, and the mean, min and max price, for each group."""
    return items.groupBy(*keys).agg(
        F.count("*").alias("documents"),
        F.count("name").alias("named_items"),
        count_if(col("name").isNotNull() & (col("price") > 0)).alias("valid_items"),
        count_if(col("price") > EXPENSIVE_PRICE_THRESHOLD).alias("over_100"),
        avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse each JSON line once into a ``document`` column, which is null for malformed JSON or non-objects."""
    return with_pushdown_barrier(lines, "document", parse_json_object("doc"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog_docs = read_table(spark, data_dir, "catalog_docs")
    return parse_documents(catalog_docs)


def _text(field: str) -> Column:
    return string_or_null(get_field("document", field))


def to_typed_items(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map parsed book and marketplace documents to a common typed schema, preceded by ``passthrough_cols``."""
    return documents.select(
        *passthrough_cols,
        isnotnull("document").alias("readable"),
        coalesce(_text(BOOK_TITLE), _text(GOODS_TITLE)).alias("name"),
        number_or_null(get_field("document", PRICE)).alias("price"),
        _text(CATEGORY).alias("category"),
        _text(TEAM).alias("team"),
        parse_capture_time(_text(CAPTURED_AT)).alias("captured_at"),
    )


def field_inventory(documents: DataFrame) -> DataFrame:
    """Return the count and ``share`` of parsed documents for each top-level ``field`` and ``json_type``."""
    valid_documents = documents.filter(col("document").isNotNull())
    fields = valid_documents.select(
        posexplode_outer("document").alias("position", "field", "value")
    )
    # Count each document's first field (or its null row, if empty) to get the document total without a second pass.
    counts = fields.groupBy("field", json_type("value").alias("json_type")).agg(
        F.count("*").alias("documents"),
        count_if(coalesce("position", lit(0)) == 0).alias("firsts"),
    )
    inventory = stage(counts, objects=coalesce(F.sum("firsts"), lit(0)))
    share = try_divide("documents", lit(inventory.figures["objects"]))
    return (
        inventory.rows.filter(col("field").isNotNull())
        .drop("firsts")
        .withColumn("share", share)
    )


def report_schema(documents: DataFrame, store: Store) -> None:
    """Store the ``field_inventory`` as ``reports/catalog_fields``, and log the fields and types found."""
    inventory = field_inventory(documents)
    store.export("reports/catalog_fields", inventory)
    top_fields = inventory.orderBy(desc("documents"), "field", "json_type").take(
        _MAX_LOGGED_FIELDS
    )
    log.info(
        "catalogue schema: %s",
        ", ".join(
            f"{row.field}: {row.json_type} ({row.documents})" for row in top_fields
        ),
    )


def read_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read books and products into one typed table. Mistyped fields are null; malformed lines are not ``readable``."""
    return to_typed_items(_documents(spark, data_dir), "doc_id")


def catalog_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each top-level field and JSON type in the catalogue, with its share of the readable documents."""
    return field_inventory(_documents(spark, data_dir))


def category_price_report(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Return the named item count and mean, min and max price per category, ordered by descending mean price.

    All readable documents are included. Also writes a report of the collection's fields and types.
    """
    documents = _documents(spark, data_dir)
    category_metrics = compute_item_metrics(
        to_typed_items(documents).filter(col("readable")), "category"
    )
    totals = {
        name: coalesce(F.sum(name), lit(0)) for name in ("documents", "valid_items")
    }
    actions = [
        partial(stage, category_metrics, **totals),
        partial(report_schema, documents, open_store(spark, out)),
    ]
    report, _ = run_concurrently(spark, actions)
    log.info(
        "%(documents)d documents, %(valid_items)d with a name and a positive price",
        report.figures,
    )
    return report.rows.drop(*totals, "over_100").orderBy(desc("avg_price"), "category")


def catalog_cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's total, valid (named, with a positive price), dropped and expensive (over 100) documents."""
    team_metrics = compute_item_metrics(
        read_catalog_documents(spark, data_dir).filter(col("readable")), "team"
    )
    return team_metrics.select(
        "team",
        "documents",
        "valid_items",
        (col("documents") - col("valid_items")).alias("dropped"),
        "over_100",
    )


def top_clothing_brands(
    spark: SparkSession,
    data_dir: str,
    category: str = "Ropa",
    price_floor: float = 5,
    count: int = 15,
) -> DataFrame:
    """Return the brands with the highest mean price in a category. The brand is the first word of the product title."""
    products = _documents(spark, data_dir).filter(_text(CATEGORY) == category)
    priced_products = with_pushdown_barrier(
        products, "price", number_or_null(get_field("document", PRICE))
    ).filter(col("price") > price_floor)
    brand = first_word(_text(GOODS_TITLE)).alias("brand")
    brand_metrics = stage(
        priced_products.groupBy(brand).agg(
            F.count("*").alias("products"), exact_mean("price").alias("avg_price")
        ),
        products=coalesce(F.sum("products"), lit(0)),
    )
    log.info(
        "%(products)d products of %(count)d brands entered the report",
        brand_metrics.figures,
    )
    top_brands = top_rows(brand_metrics.rows, [desc("avg_price"), "brand"], count)
    return top_brands.select("place", "brand", "products", "avg_price")


# --- Database exports: directories of JSON Lines files


def import_catalog_export(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Load a directory of JSON Lines files into the ``catalog_docs`` table for use by the catalogue jobs.

    Malformed lines are retained. IDs are unique but not stable across imports.
    """
    store = open_store(spark, out)
    lines = DocumentFolder(spark, data_dir).lines("doc")
    store.replace(
        "catalog_docs",
        lines.select(monotonically_increasing_id().alias("doc_id"), "doc"),
    )
    return store.read("catalog_docs", SCHEMAS["catalog_docs"])


def analyse_catalog_export(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Compute item metrics for a JSON Lines directory overall, by category and by team, and count malformed lines.

    Overwrites ``reports/catalog_fields`` with the fields and types found, and ``reports/dear_documents``
    with the documents priced over 100.
    """
    store = open_store(spark, out)
    documents = parse_documents(DocumentFolder(spark, data_dir).lines("doc"))
    items, _ = run_concurrently(
        spark,
        [
            partial(stage, to_typed_items(documents)),
            partial(report_schema, documents, store),
        ],
    )
    store.export(
        "reports/dear_documents",
        items.rows.filter(col("price") > EXPENSIVE_PRICE_THRESHOLD).drop("readable"),
    )
    null_label = lit(None).cast("string")
    labels = create_map(
        lit("all"),
        null_label,
        lit("category"),
        col("category"),
        lit("team"),
        col("team"),
    )
    sections = when(col("readable"), labels).otherwise(
        create_map(lit("damaged"), null_label)
    )
    exploded_df = items.rows.select("*", explode(sections).alias("section", "label"))
    return compute_item_metrics(exploded_df, "section", "label").orderBy(
        "section", "label"
    )


# --- Loading items from stored pages


def load_book_catalog(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Append books with a parseable price to ``books``, and return every book with its ``outcome``.

    The remaining books are quarantined in ``rejected_books`` with their raw price text, without failing the job.
    """
    store = open_store(spark, out)
    result_pages = read_table(spark, data_dir, "result_pages")
    crawls = read_table(spark, data_dir, "crawls")
    extracted_books = catalogs.books(repartition_pages(result_pages), crawls)
    books = stage(
        extracted_books,
        loaded=F.count("price"),
        rejected=count_if(col("price").isNull()),
    )
    store.append(BOOKS, books.rows.filter(col("price").isNotNull()))
    if books.figures["rejected"]:
        store.append(
            "rejected_books", books.rows.filter(col("price").isNull()).drop("price")
        )
        log.warning(
            "%(rejected)d price texts do not parse; rejected_books lists each",
            books.figures,
        )
    log.info("%(loaded)d books loaded, %(rejected)d rejected", books.figures)
    outcome = (
        when(col("price").isNull(), "rejected").otherwise("loaded").alias("outcome")
    )
    return books.rows.select(
        "page_id",
        "card_pos",
        "name",
        "price_text",
        "price",
        outcome,
        "category",
        "team",
        "captured_at",
    )


def report_stored_books(
    spark: SparkSession, data_dir: Source, out: Destination = None
) -> DataFrame:
    """Return counts and price statistics per category across all loads of ``books``, by descending mean price.

    Overwrites ``reports/dear_books`` with books priced over 100, and ``reports/books_per_team`` with per-team counts.
    """
    books = open_store(spark, data_dir).read(BOOKS, _BOOK_SCHEMA)
    team_counts = books.groupBy("team").agg(F.count("*").alias("books"))
    open_store(spark, out).publish(
        {
            "reports/dear_books": books.filter(
                col("price") > EXPENSIVE_PRICE_THRESHOLD
            ),
            "reports/books_per_team": team_counts,
        }
    )
    category_metrics = (
        compute_item_metrics(books, "category")
        .drop("over_100")
        .withColumnRenamed("documents", "books")
    )
    return category_metrics.orderBy(desc("avg_price"), "category")


def book_market_from_pages(
    spark: SparkSession, data_dir: str, out: Destination = None
) -> DataFrame:
    """Load validated books from bookshop pages, then report prices per category for all stored books."""
    store = open_store(spark, out)
    load_book_catalog(spark, data_dir, store)
    return report_stored_books(spark, store, store)


def extract_marketplace_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract marketplace products with their whole price, and the category and team of their crawl."""
    result_pages = read_table(spark, data_dir, "result_pages")
    crawls = read_table(spark, data_dir, "crawls")
    return catalogs.marketplace_items(repartition_pages(result_pages), crawls)


def marketplace_brand_prices(
    spark: SparkSession,
    data_dir: str,
    out: Destination = None,
    price_floor: float = 100,
) -> DataFrame:
    """Return the mean price per brand from marketplace pages, highest first. ``price_floor`` filters out accessories.

    All extracted items are appended to ``marketplace_items``, and the report covers that entire table.
    """
    store = open_store(spark, out)
    items = extract_marketplace_items(spark, data_dir)
    store.append("marketplace_items", items)
    return (
        store.read("marketplace_items", items.schema)
        .filter(above("price", price_floor))
        .groupBy(first_word("name").alias("brand"))
        .agg(F.count("*").alias("products"), avg("price").alias("avg_price"))
        .orderBy(desc("avg_price"), "brand")
    )

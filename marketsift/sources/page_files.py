"""Read saved HTML files as pages and join them to the fetch log without shuffling page content."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from marketsift.functions.encodings import WESTERN, decode_page, detect_encoding
from marketsift.functions.text import first_match
from marketsift.operators.cleaning import with_pushdown_barrier
from marketsift.operators.merging import BROADCAST_BYTES
from marketsift.session import use_page_batches
from marketsift.sources.tables import SPLIT_BYTES
from marketsift.workspace import ObservedMetrics, stage_as_table

log = logging.getLogger(__name__)


def _read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read HTML files, skipping empty or missing ones. Other read errors fail the task, which Spark retries."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.html",
        "ignoreMissingFiles": True,
    }
    return spark.read.load(folder, "binaryFile", **options).filter(col("length") > 0)


def _decode_html(df: DataFrame, fallback_encoding: str | None) -> DataFrame:
    """Replace ``content`` with the decoded ``html``, its ``encoding`` and the encoding's source, ``decided_by``."""
    if fallback_encoding is None:
        encoding_columns = {"encoding": lit("utf-8"), "decided_by": lit("caller")}
        return df.withColumns(
            {"html": make_valid_utf8(df.content.cast("string")), **encoding_columns}
        ).drop("content")
    use_page_batches(df.sparkSession)
    detected_df = with_pushdown_barrier(
        df, "decision", detect_encoding("content", fallback_encoding)
    )
    pages_df = detected_df.select(
        "*", decode_page("content", "decision").alias("html"), "decision.*"
    )
    return pages_df.drop("content", "decision", "skipped")


def read_page_files(
    spark: SparkSession, folder: str, fallback_encoding: str | None = WESTERN
) -> DataFrame:
    """Read the ``.html`` files under a folder as ``(url, html)``, using each file's path as its URL.

    Encodings are detected with ``detect_encoding``. If ``fallback_encoding`` is None, all files are read as UTF-8,
    which suits collectors that save decoded text but keep the page's original charset declaration.
    """
    return _decode_html(_read_html_files(spark, folder), fallback_encoding).select(
        col("path").alias("url"), "html"
    )


def _file_name_hash() -> Column:
    """Hash the file name. Spark applies filters on this hash to the file listing, before opening any file."""
    return xxhash64("_metadata.file_name")


def write_page_table(
    log_df: DataFrame,
    folder: str,
    target: str,
    fallback_encoding: str | None = WESTERN,
    batch_bytes: int = BROADCAST_BYTES,
) -> None:
    """Write each fetch log row to ``target`` with the decoded content of ``PAGE_ID.html``, or null if there is none.

    The folder is searched recursively. If two files share a name, the one whose path sorts last is used.

    The log is first matched to the file listing using paths only. To avoid shuffling page content, the matched
    entries are then measured and split into batches of about ``batch_bytes``, and each batch is broadcast-joined to a
    scan of only its own files. Nothing else is broadcast.
    """
    spark = log_df.sparkSession
    files_df = _read_html_files(spark, folder)
    page_id = first_match("path", r"/(-?[0-9]+)\.html\z").try_cast("long")
    listing_df = files_df.select(
        page_id.alias("page_id"),
        struct("path", "length", _file_name_hash().alias("share")).alias("file"),
    )
    # Force a sort-merge join: Spark would broadcast the log based on its compressed size, but it can expand 30x.
    matched_df = log_df.join(
        listing_df.groupBy("page_id").agg(F.max("file").alias("file")).hint("merge"),
        "page_id",
    )
    staged = stage_as_table(
        matched_df.select(*log_df.columns, "file.*"),
        own_bytes=coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0)),
        file_bytes=F.sum("length"),
    )

    written_count = 0
    num_batches = math.ceil(staged.figures["own_bytes"] / batch_bytes)
    for batch in range(num_batches):
        batch_files_df = files_df.filter(
            pmod(_file_name_hash(), num_batches) == batch
        ).select("path", "content")
        batch_log_df = staged.rows.filter(pmod("share", num_batches) == batch).select(
            "path", *log_df.columns
        )
        # Avoid small files: by default Spark creates one task, and so one output file, per few dozen input files.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            staged.figures["file_bytes"] // (num_batches * SPLIT_BYTES),
        )
        # Coalesce before the join, or tasks repeat the join setup and hash table memory accounting per input partition.
        joined_df = (
            batch_files_df.coalesce(num_partitions)
            .join(broadcast(batch_log_df), "path")
            .select(*log_df.columns, "content")
        )
        pages = ObservedMetrics(
            _decode_html(joined_df, fallback_encoding),
            spoiled=count_if(col("html").contains("\ufffd")),
        )
        pages.rows.write.mode("append").parquet(target)
        written_count += pages.figures()["count"]
        if decode_error_count := pages.figures()["spoiled"]:
            log.warning(
                "%d pages hold characters that could not be decoded", decode_error_count
            )

    written_df = (
        spark.read.schema("page_id bigint").parquet(target)
        if num_batches
        else staged.rows
    )
    null_columns = dict.fromkeys(
        ("html", "encoding", "decided_by"), lit(None).cast("string")
    )
    unmatched = ObservedMetrics(
        log_df.join(written_df.hint("merge"), "page_id", "anti").withColumns(
            null_columns
        )
    )
    unmatched.rows.write.mode("append").parquet(target)
    if unmatched_count := unmatched.figures()["count"]:
        log.warning(
            "%d of %d logged pages have no file, or an empty one",
            unmatched_count,
            written_count + unmatched_count,
        )

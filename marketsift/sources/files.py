"""CSV exports and file operations missing from the DataFrame API, for any Hadoop-compatible file system.

Exports preserve accents, quotes, backslashes, leading and trailing whitespace, and line breaks.
"""

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis
from pyspark.sql.types import StructType

from marketsift.workspace import resolve_hadoop_path, stage

log = logging.getLogger(__name__)

# Escape quotes by doubling them, as RFC 4180 and spreadsheets expect, and do not trim whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit their size.
ROWS_PER_FILE = 500_000


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme, in the form Spark readers accept."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, which is unambiguous across nodes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    stream.write(content)
    stream.close()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(path, length, modified)`` for a file, or for all data files under a folder, without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging folder and, only if it succeeds, move that folder to ``path``.

    Intended for exports, which other tools expect as a plain folder. The swap takes two renames; see ``versions`` for
    atomic replacement. Nothing is deleted: the old folder and failed attempts remain in ``_versions`` next to ``path``.
    """
    fs, target = resolve_hadoop_path(spark, path)
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    prefix = (
        f"{target.getParent().toString()}/_versions/{target.getName()}/{version_id}"
    )
    write(f"{prefix}-new")
    (_, staging), (_, backup) = resolve_hadoop_path(
        spark, f"{prefix}-new"
    ), resolve_hadoop_path(spark, f"{prefix}-replaced")
    if fs.exists(target) and not fs.rename(target, backup):
        raise OSError(f"cannot set {path} aside; its replacement is in {prefix}-new")
    if not fs.rename(staging, target):
        fs.rename(backup, target)
        raise OSError(f"cannot move {prefix}-new to {path}")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with an explicit schema. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path`` and return a DataFrame that reads it back.

    Empty input usually means the page layout changed, so the previous export is kept in that case.
    """
    staged = stage(df)
    if not staged.size:
        log.warning("nothing to export; %s is left as it is", path)
        return staged.rows
    replace_folder(
        df.sparkSession,
        path,
        staged.rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv,
    )
    log.info("exported %d rows to %s", staged.size, path)
    return read_csv(df.sparkSession, path, df.schema)

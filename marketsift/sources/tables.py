"""Read input tables in full, in file batches or as streams, and repartition pages before parsing.

A job's ``data_dir`` contains each table as ``NAME.parquet``, either a single file or a folder of files.
If an upstream job replaced a table, its current version is read.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketsift.sources.files import is_file, list_files
from marketsift.sources.schemas import SCHEMAS
from marketsift.sources.store import Store
from marketsift.sources.versions import current_folder

FILES_PER_BATCH = 4096

# Spark's default input split size (spark.sql.files.maxPartitionBytes).
SPLIT_BYTES = 128 << 20

# Location of an upstream job's output: its ``Store``, or the folder passed to it as ``out``.
Source = Store | str


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the file or folder path of a table's current version."""
    return current_folder(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current version of an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))


def repartition_pages(df: DataFrame) -> DataFrame:
    """Repartition pages for parsing if needed. The first column must be the page ID.

    HTML compresses well but is slow to parse, so a table with too few input splits to use all
    cores is hash-partitioned by ID first. Larger tables keep their partitioning to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_files(
    spark: SparkSession, data_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Read a subset of a table's files, escaping glob characters in paths and preserving partition columns."""
    if not paths:
        return create_small_dataframe(spark, [], SCHEMAS[name])
    root = table_path(spark, data_dir, name)
    options = {} if is_file(spark, root) else {"basePath": root}
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return spark.read.schema(SCHEMAS[name]).options(**options).parquet(*escaped_paths)


def read_in_batches(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> Iterator[DataFrame]:
    """Read a table as consecutive batches of whole files, for loads that commit incrementally.

    A batch ends once it reaches ``batch_bytes``, which defaults to one input split per core.
    """
    files_df = list_files(spark, table_path(spark, data_dir, name))
    batch_bytes = batch_bytes or SPLIT_BYTES * spark.sparkContext.defaultParallelism
    paths, current_bytes = [], 0
    for file in sorted(files_df.collect()):
        if current_bytes >= batch_bytes:
            yield read_files(spark, data_dir, name, paths)
            paths, current_bytes = [], 0
        paths.append(file.path)
        current_bytes += file.length
    yield read_files(spark, data_dir, name, paths)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, including both existing and newly arriving files."""
    path = table_path(spark, data_dir, name)
    if is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}}}.parquet"
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest, such as restored files.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], name: str
) -> DataFrame:
    """Convert a small batch of collector records to a DataFrame with the table's schema. Missing keys become null.

    The whole batch is held in driver memory. Write larger batches to files and load them with
    ``import_collection``, which reads the records on the executors.
    """
    return spark.createDataFrame([dict(record) for record in records], SCHEMAS[name])


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as model parameters, via Arrow so that reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)

"""Shared helpers for corpus operators: word tokenization, document ordering and input column passthrough."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from marketsift.functions import ColumnOrName
from marketsift.sources.files import file_size
from marketsift.sources.tables import SPLIT_BYTES

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Replaces null ids in sort keys so that they sort first.
NULL_ID_SENTINEL = -(1 << 63)


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: ColumnOrName = "text") -> Column:
    """Split text into words, returning an empty array for null input."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName = "text") -> Column:
    """Count the words in the text, returning 0 for null input."""
    return size(words(text)).cast("long")


def words_with_whitespace(text: ColumnOrName = "text") -> Column:
    """Tokenize text losslessly: each word keeps its leading whitespace, and any trailing whitespace is a final token."""
    return regexp_extract_all(
        text_or_empty(text),
        lit(rf"[\x20\x09-\x0D]*+{WORD_PATTERN}|[\x20\x09-\x0D]+"),
        0,
    )


def concat_range(tokens: Column, start: Column, stop: Column) -> Column:
    """Concatenate ``tokens[start:stop]``. Avoids ``slice``, which would copy the whole array inside a lambda."""
    selected = transform(
        sequence(start.cast("int"), stop.cast("int") - 1), lambda i: tokens[i]
    )
    return when(start < stop, array_join(selected, "")).otherwise("")


def non_null_id(id_col: str = "doc_id") -> Column:
    """Cast an id column to long, replacing nulls with ``NULL_ID_SENTINEL``."""
    return coalesce(col(id_col).cast("long"), lit(NULL_ID_SENTINEL))


def document_key() -> Column:
    """Build the key that identifies and orders documents: a struct of ``id`` and ``variant`` (a hash of the text).

    Rows with the same id and text are the same document. Rows that share only the id are distinct documents.
    """
    return struct(non_null_id().alias("id"), F.hash(text_or_empty()).alias("variant"))


def isolate_input_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Append ``working_cols`` and give the input columns positional aliases to avoid name collisions."""
    return rows.select("*", *working_cols.values()).toDF(
        *(f"_own_{i}" for i in range(len(rows.columns))), *working_cols
    )


def restore(df: DataFrame, rows: DataFrame, **results: Column) -> DataFrame:
    """Undo ``isolate_input_columns(rows)`` and add ``results``, replacing any input columns with the same names."""
    names = [name.lower() for name in rows.columns]
    input_cols = [
        (
            results[lower_name].alias(lower_name)
            if lower_name in results
            else col(f"_own_{i}").alias(name)
        )
        for i, (name, lower_name) in enumerate(zip(rows.columns, names))
    ]
    return df.select(
        *input_cols,
        *(result.alias(name) for name, result in results.items() if name not in names),
    )


def spread(rows: DataFrame, partition_key: str = "doc_id") -> DataFrame:
    """Repartition a table whose files are too few and too small to use all cores. Larger tables are not shuffled."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = 0 < 2 * len(files) <= cores and all(
        file_size(spark, unquote(file)) <= SPLIT_BYTES for file in files
    )
    return rows.repartition(cores, partition_key) if is_small else rows

"""Label encoding for categorical columns, in descending order of frequency.

The codes match MLlib's ``StringIndexer`` with ``handleInvalid="keep"``, but the mapping is kept
in a DataFrame, since the number of brands grows with the data.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    octet_length,
    when,
)

from marketsift.functions.text import or_default
from marketsift.operators.merging import lookup_join
from marketsift.operators.ordering import number_rows
from marketsift.workspace import stage

ENTRY_SCHEMA = "column_name string, label string, code int, count bigint"

# Per-entry overhead in a join's hash table, excluding the label.
_ENTRY_BYTES = 64


def frequency_order(label: str, count: str) -> list[Column]:
    """Return the sort order for assigning codes: descending count, ties broken by code point, nulls last."""
    return [isnull(label), desc(count), col(label)]


def _label_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return (
        df.unpivot([], list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .count()
    )


def _estimate_entry_bytes() -> Column:
    return coalesce(F.sum(octet_length("label")), lit(0)) + F.count("*") * _ENTRY_BYTES


@dataclass(frozen=True)
class Codebook:
    """Label-to-code mappings for one or more columns.

    ``entries`` has one ``(column_name, label, code, count)`` row per observed label. Null gets the code
    after all labels of the initial fit, regardless of its frequency, and unseen labels share that code.
    """

    entries: DataFrame
    unknown_codes: Mapping[str, int]
    size_bytes: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Assign 0-based codes to each column's labels in ``frequency_order``, in a single pass."""
        column_name = col("column_name")
        counts = stage(
            _label_counts(df, columns),
            size_bytes=_estimate_entry_bytes(),
            known=array(
                *(F.count(when(column_name == name, col("label"))) for name in columns)
            ),
        )
        entries_df = number_rows(
            counts,
            frequency_order("label", "count"),
            "code",
            by=["column_name"],
            start=0,
        )
        return cls(
            entries_df.select("column_name", "label", "code", "count"),
            dict(zip(columns, counts.figures["known"])),
            counts.figures["size_bytes"],
        )

    def extended(self, df: DataFrame) -> "Codebook":
        """Return a codebook with the unseen labels of ``df`` appended in ``frequency_order``.

        New codes start after all codes in use. Existing entries are unchanged.
        """
        counts_df = _label_counts(df, self.unknown_codes).dropna()
        column_name = col("column_name")
        unseen = stage(
            counts_df.join(self.entries, ["column_name", "label"], "anti"),
            size_bytes=_estimate_entry_bytes(),
        )
        max_entry_codes = dict(self.entries.groupBy(column_name).max("code").collect())
        max_codes = {
            name: max(code, max_entry_codes.get(name, 0))
            for name, code in self.unknown_codes.items()
        }
        code_offset = coalesce(
            *(when(column_name == name, code) for name, code in max_codes.items())
        )
        numbered_df = number_rows(
            unseen, frequency_order("label", "count"), "code", by=["column_name"]
        )
        entries_df = self.entries.unionByName(
            numbered_df.withColumn("code", code_offset + col("code"))
        )
        return Codebook(
            entries_df,
            self.unknown_codes,
            self.size_bytes + unseen.figures["size_bytes"],
        )

    def dictionary(self, column: str) -> DataFrame:
        """Return the lookup table for one column, with labels in ``COLUMN`` and codes in ``COLUMN_code``."""
        entries_df = self.entries.filter(col("column_name") == column)
        return entries_df.select(
            col("label").alias(column), col("code").alias(f"{column}_code")
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``COLUMN_code`` for every fitted column."""
        for column, unknown_code in self.unknown_codes.items():
            df = lookup_join(
                df, self.dictionary(column), column, table_bytes=self.size_bytes
            )
            df = df.withColumn(
                f"{column}_code", or_default(f"{column}_code", unknown_code)
            )
        return df

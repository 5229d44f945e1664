"""Read and write document collections as JSON Lines, the document database's import and export format."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketsift.functions.extended_json import to_canonical_json
from marketsift.functions.text import is_filled
from marketsift.operators.inference import CollectionSchema
from marketsift.sources.files import replace_folder
from marketsift.workspace import ObservedMetrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DocumentFolder:
    """A collection stored as UTF-8 files under ``path``. Reads are recursive and support compressed files."""

    spark: SparkSession
    path: str

    def lines(self, column_name: str = "document") -> DataFrame:
        """Return all non-blank lines, including malformed ones, in a single column named ``column_name``."""
        return (
            self.spark.read.text(self.path, recursiveFileLookup=True)
            .filter(is_filled("value"))
            .toDF(column_name)
        )

    def read(self) -> DataFrame:
        """Return one row per document: the raw line as ``document``, plus fields with types inferred from all lines."""
        lines_df = self.lines()
        return CollectionSchema.infer(lines_df, "document", keep=["document"]).table(
            lines_df
        )

    def write(self, df: DataFrame, replace: bool = False) -> int:
        """Write rows as canonical Extended JSON and return the row count. Appends unless ``replace`` is set."""
        observed = ObservedMetrics(df.select(to_canonical_json(df).alias("document")))
        if replace:
            replace_folder(self.spark, self.path, observed.rows.write.text)
        else:
            observed.rows.write.mode("append").text(self.path)
        count = observed.figures()["count"]
        log.info(
            "%s %d documents in %s",
            "stored" if replace else "appended",
            count,
            self.path,
        )
        return count

"""Persistent storage for job outputs: collections, reports, models, exports and streaming state."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketsift.functions import quoted
from marketsift.sources.files import absolute_path, list_names, replace_folder
from marketsift.sources.versions import (
    Version,
    current_folder,
    list_versions,
    publish_version,
    restore_version,
)
from marketsift.workspace import ObservedMetrics, new_scratch_path, run_concurrently

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "orc", "json")

# Callback that writes its output to the given folder.
Write = Callable[[str], None]


class NothingToStore(RuntimeError):
    """Raised when a job finds no input. Stored data is left unchanged."""


@dataclass(frozen=True)
class Store:
    """A storage location for named collections.

    File-based collections are stored in ``root/NAME.FORMAT``, and replacing one publishes a new
    version there. If a Spark catalog ``database`` is set, the store also points the view ``DATABASE.NAME`` at
    each new version, so that it can be queried by name in SQL.

    Any other format is treated as a document database connector, which receives ``options`` plus the name as its
    ``collection`` option. Models, exports, merged tables and stream checkpoints are always files under ``root``.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    database: str | None = None

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store's root."""
        return f"{self.root.rstrip('/')}/{name}"

    def address(self, name: str) -> dict[str, str]:
        """Return the reader and writer options for a collection's current version."""
        if self.format in FILE_FORMATS:
            return {
                **self.options,
                "path": current_folder(self.spark, self._folder(name)),
            }
        return {**self.options, "collection": name}

    def as_parquet(self) -> "Store":
        """Return a Parquet store with the same root, for input tables and data that only Parquet supports."""
        return (
            self
            if self.format == "parquet"
            else Store(self.spark, self.root, database=self.database)
        )

    def versions(self, name: str) -> list[Version]:
        """Return the version history of a file-based collection, oldest first."""
        return list_versions(self.spark, self._folder(name))

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read a collection, or one of its earlier ``versions``. The schema is inferred if not provided.

        For file formats, the returned DataFrame is unaffected by later replacements of the collection.
        """
        reader = self.spark.read.format(self.format).options(**self.address(name))
        return (reader.option("path", version.folder) if version else reader).load(
            schema=schema
        )

    def holds(self, name: str) -> bool:
        """Return whether a collection exists. Always true for databases, where missing collections read as empty."""
        if self.format not in FILE_FORMATS:
            return True
        return any(
            entry != "_versions"
            for entry in list_names(self.spark, self.address(name)["path"])
        )

    def replace(
        self, name: str, rows: DataFrame, label: str = "", **aggregates: Column
    ) -> dict[str, Any]:
        """Overwrite the collection with ``rows``. Return the row ``count`` and any requested aggregates.

        For file formats this is atomic: even if the write is interrupted, readers see either all old rows or all
        new rows. The new version is tagged with ``label``.
        """
        return self._write(
            name, rows, aggregates, partial(self.replace_with, name, label=label)
        )

    def replace_with(self, name: str, write: Write, label: str = "") -> None:
        """Like ``replace``, but takes a ``write`` callback for versions that are written in several steps."""
        publish_version(self.spark, self._folder(name), write, label)
        self.register(name)

    def restore(self, name: str, version_number: int) -> None:
        """Roll back a file-based collection to the given version."""
        restore_version(self.spark, self._folder(name), version_number)
        self.register(name)

    def register(self, name: str) -> None:
        """Point the collection's view at its current version, if the store has a ``database``.

        Altering a view is a single catalog update. Unlike changing a table's location, it picks up new columns
        and is visible to other sessions without a refresh.
        """
        if self.database:
            view = f"{self.database}.{quoted(name)}"
            folder = absolute_path(self.spark, self.address(name)["path"])
            command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
            self.spark.sql(
                f"{command} VIEW {view} AS SELECT * FROM {self.format}.{quoted(folder)}"
            )

    def append(
        self, name: str, rows: DataFrame, **aggregates: Column
    ) -> dict[str, Any]:
        """Append ``rows`` to the current version. Return the row ``count`` and any requested aggregates."""
        return self._write(name, rows, aggregates)

    def export(self, name: str, rows: DataFrame) -> dict[str, Any]:
        """Overwrite a report. It is stored as a plain folder for external tools, so the swap is not atomic."""
        return self._write(
            name, rows, {}, partial(replace_folder, self.spark, self._folder(name))
        )

    def publish(self, reports: Mapping[str, DataFrame]) -> None:
        """Run ``export`` for several independent reports concurrently."""
        run_concurrently(
            self.spark, [partial(self.export, name, df) for name, df in reports.items()]
        )

    def _folder(self, name: str) -> str:
        return self.path(f"{name}.{self.format}")

    def _write(
        self,
        name: str,
        rows: DataFrame,
        aggregates: dict[str, Column],
        commit: Callable[[Write], None] | None = None,
    ) -> dict[str, Any]:
        """Append rows, or overwrite if ``commit`` is given. For file formats, ``commit`` swaps in the new files."""
        observed = ObservedMetrics(rows, **aggregates)
        mode = "overwrite" if commit else "append"
        writer = observed.rows.write.format(self.format)
        if commit and self.format in FILE_FORMATS:
            commit(writer.options(**self.options).save)
        else:
            writer.options(**self.address(name)).mode(mode).save()
        metrics = observed.figures()
        log.info("stored %d rows in %s (%s)", metrics["count"], name, mode)
        return metrics


Destination = Store | str | None


def open_store(spark: SparkSession, destination: Destination) -> Store:
    """Return the given store, or create a Parquet store at the given path. Uses a new scratch folder for None."""
    if isinstance(destination, Store):
        return destination
    if destination is None:
        destination = new_scratch_path(spark)
        log.info("no destination given; writing under %s", destination)
    return Store(spark, str(destination))

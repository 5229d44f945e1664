"""An append-only document collection, stored as a typed table that matches schema inference over all documents.

Each batch is stored raw with its type counts, then parsed once with the schema inferred from all batches so far. Most
schema changes need no rewrite: new fields are null in earlier batches, renamed columns are resolved by field
path, and integers are widened to doubles on read. Other changes, such as widening a number to a string, invalidate
only the batches whose type counts include an affected value. Those batches are reparsed from their raw documents.

Each version lists every batch's folders. Nothing is overwritten, so readers never see mixed types in a column.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, coalesce, col, lit
from pyspark.sql.types import LongType, StructType

from marketsift.functions import quoted
from marketsift.functions.extended_json import VALUE_FORMATS
from marketsift.operators.evidence import (
    TYPE_COUNTS_SCHEMA,
    add_up,
    count_types,
    infer_schema_from_counts,
)
from marketsift.operators.inference import (
    TYPE_MISMATCHES_COLUMN,
    CollectionSchema,
    Path,
)
from marketsift.sources.files import list_names
from marketsift.sources.tables import create_small_dataframe, repartition_pages
from marketsift.sources.versions import list_versions, publish_version
from marketsift.workspace import scratch_space, run_concurrently

log = logging.getLogger(__name__)

_BATCH, _TEXT = "batch_no", "document"
_STATE_SCHEMA = (
    "tolerance double, arrived map<bigint, string>, typed map<bigint, string>"
)


class _State(NamedTuple):
    """State of one version. ``arrived`` and ``typed`` map batch IDs to the relative paths of raw and typed data."""

    evidence: DataFrame
    tolerance: float
    arrived: dict[int, str]
    typed: dict[int, str]


def _physical_column_name(path: Path, column_type: str) -> str:
    """Return a column's physical name. It includes the type, so data written with an older type is never misread."""
    return f"{column_type}_{hashlib.sha256(json.dumps(path).encode()).hexdigest()[:24]}"


def _storage_type_mappings(schema: CollectionSchema) -> set[tuple[Path, int, str]]:
    """Return the storage type for each observed field path and value format. Flattened objects have no entry."""
    mappings = set()
    for field in {*schema.columns.values(), *schema.contested.values()}:
        for format_flag in (
            1 << bit for bit in range(len(VALUE_FORMATS)) if field.seen >> bit & 1
        ):
            if not format_flag & field.forms:
                mappings.add((field.path, format_flag, f"misfit among {field.type}"))
            elif field.type != "object":
                mappings.add(
                    (
                        field.path,
                        format_flag,
                        "double" if field.type == "bigint" else field.type,
                    )
                )
    return mappings


@dataclass(frozen=True)
class TypedCollection:
    """A typed collection stored at ``path``. Supports one writer at a time and any number of readers.

    ``columns`` is the input batch schema. The column named by ``text`` holds the JSON; the others are passed through.
    """

    spark: SparkSession
    path: str
    columns: StructType
    text: str = "doc"

    def add(
        self, batch_id: int, documents_df: DataFrame, tolerance: float = 0.0
    ) -> list[int]:
        """Add a batch unless ``batch_id`` is already committed. Return the IDs of earlier batches that were reparsed.

        ``tolerance`` applies to the whole collection from now on. An interrupted call leaves the collection unchanged.
        """
        old_state = self._state()
        if batch_id in old_state.arrived:
            log.info("batch %d is already in %s", batch_id, self.path)
            return []
        raw_folders = old_state.arrived | {
            batch_id: self._receive(batch_id, documents_df)
        }
        type_counts_df = add_up(
            old_state.evidence.unionByName(
                self._evidence([raw_folders[batch_id]]).drop(_BATCH)
            )
        )
        new_state = _State(
            type_counts_df, float(tolerance), raw_folders, old_state.typed
        )
        schema = self._schema(new_state)
        stale_ids = self._stale(old_state, schema)
        new_state = new_state._replace(
            typed=old_state.typed
            | self._type([raw_folders[i] for i in (*stale_ids, batch_id)], schema)
        )
        publish_version(
            self.spark, self.path, partial(self._save, new_state), str(batch_id)
        )
        log.info(
            "added batch %d to %s and typed %d earlier ones again",
            batch_id,
            self.path,
            len(stale_ids),
        )
        return stale_ids

    def open(self) -> tuple[CollectionSchema, DataFrame]:
        """Return a snapshot of the current schema and table, unaffected by later batches. Reading parses no JSON."""
        state = self._state()
        schema = self._schema(state)
        logical_schema = schema.table(
            create_small_dataframe(self.spark, [], self.columns)
        ).schema
        if not state.typed:
            return schema, create_small_dataframe(self.spark, [], logical_schema)
        physical_schema, select_exprs = StructType(), []
        for column in logical_schema:
            physical_columns = {self._stored_as(schema, column.name): column.dataType}
            if (field := schema.columns.get(column.name)) and field.type == "double":
                physical_columns[_physical_column_name(field.path, "bigint")] = (
                    LongType()
                )
            for physical_column in physical_columns.items():
                physical_schema.add(*physical_column)
            defaults = [array()] if column.name == TYPE_MISMATCHES_COLUMN else []
            select_exprs.append(
                coalesce(*physical_columns, *defaults).alias(column.name)
            )
        partition_paths = [f"{self.path}/{folder}" for folder in state.typed.values()]
        return schema, self.spark.read.schema(physical_schema).parquet(
            *partition_paths
        ).select(*select_exprs)

    def _state(self) -> _State:
        versions = list_versions(self.spark, self.path)
        if not versions:
            return _State(
                create_small_dataframe(self.spark, [], TYPE_COUNTS_SCHEMA), 0.0, {}, {}
            )
        type_counts_df = self.spark.read.schema(TYPE_COUNTS_SCHEMA).parquet(
            f"{versions[-1].folder}/evidence"
        )
        return _State(
            type_counts_df,
            *self.spark.read.schema(_STATE_SCHEMA)
            .parquet(f"{versions[-1].folder}/state")
            .first(),
        )

    def _save(self, state: _State, folder: str) -> None:
        tables = {
            "evidence": state.evidence,
            "state": create_small_dataframe(self.spark, [state[1:]], _STATE_SCHEMA),
        }
        writes = [
            partial(df.coalesce(1).write.parquet, f"{folder}/{name}")
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def _kept(self) -> dict[str, str]:
        """Map each passthrough column to a physical name that cannot collide with other columns."""
        return {
            name: f"kept_{index}"
            for index, name in enumerate(self.columns.names)
            if name != self.text
        }

    def _stored_as(self, schema: CollectionSchema, name: str) -> str:
        field = schema.columns.get(name)
        return (
            _physical_column_name(field.path, field.type)
            if field
            else self._kept().get(name, name)
        )

    def _schema(self, state: _State) -> CollectionSchema:
        return infer_schema_from_counts(
            state.evidence, self.text, tuple(self._kept()), state.tolerance
        )

    def _receive(self, batch_id: int, documents_df: DataFrame) -> str:
        """Write a raw batch and its type counts to a new folder, and return the folder's relative path."""
        folder = f"arrived/{uuid.uuid4().hex}"
        batch_id_col = lit(batch_id).cast("long")
        columns = [
            col(quoted(name)).alias(alias)
            for name, alias in (self._kept() | {self.text: _TEXT}).items()
        ]
        documents_df.select(*columns, batch_id_col.alias(_BATCH)).write.parquet(
            f"{self.path}/{folder}/documents"
        )
        with scratch_space(self.spark):
            type_counts_df = count_types(self._documents([folder]), _TEXT)
            type_counts_df.withColumn(_BATCH, batch_id_col).write.parquet(
                f"{self.path}/{folder}/evidence"
            )
        return folder

    def _documents(self, folders: Sequence[str]) -> DataFrame:
        return repartition_pages(
            self.spark.read.parquet(
                *(f"{self.path}/{folder}/documents" for folder in folders)
            )
        )

    def _evidence(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{TYPE_COUNTS_SCHEMA}, {_BATCH} bigint")
        return reader.parquet(*(f"{self.path}/{folder}/evidence" for folder in folders))

    def _stale(self, old_state: _State, schema: CollectionSchema) -> list[int]:
        """Return the IDs of batches with values that the new schema stores differently, without reading documents."""
        changes = (
            _storage_type_mappings(self._schema(old_state))
            ^ _storage_type_mappings(schema)
            if old_state.arrived
            else ()
        )
        if not changes:
            return []
        changes_df = create_small_dataframe(
            self.spark, changes, "path array<string>, form int, treatment string"
        )
        stale_df = self._evidence(list(old_state.arrived.values())).join(
            broadcast(changes_df), ["path", "form"], "semi"
        )
        return sorted(
            batch_id for (batch_id,) in stale_df.select(_BATCH).distinct().collect()
        )

    def _type(
        self, raw_folders: Sequence[str], schema: CollectionSchema
    ) -> dict[int, str]:
        """Parse and write batches in one job. Return the output folder of each batch that contains a JSON object."""
        columns = {
            _physical_column_name(field.path, field.type): field
            for field in schema.columns.values()
        }
        physical_schema = replace(
            schema, columns=columns, text=_TEXT, keep=[*self._kept().values(), _BATCH]
        )
        folder = f"typed/{uuid.uuid4().hex}"
        physical_schema.table(self._documents(raw_folders)).write.partitionBy(
            _BATCH
        ).parquet(f"{self.path}/{folder}")
        partition_names = (
            name
            for name in list_names(self.spark, f"{self.path}/{folder}")
            if name.startswith(_BATCH)
        )
        return {
            int(name.partition("=")[2]): f"{folder}/{name}" for name in partition_names
        }

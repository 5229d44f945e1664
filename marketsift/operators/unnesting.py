"""Normalize documents with nested arrays into flat, typed parent and child tables that can be joined in plain SQL.

The elements of an array field are treated as a separate collection, with the same schema inference rules as documents.
Each child table is built from its persisted parent, reading only the keys and one array column. Only the counts
needed for schema inference are shuffled.
"""

import re
from collections import deque
from collections.abc import Callable, Container, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, posexplode

from marketsift.functions import quoted
from marketsift.operators.inference import CollectionSchema

ELEMENT_COLUMN = 200

# The field that wraps each array element for schema inference. Object members become ``value.NAME``.
ELEMENT = "value"

# Names are derived from the data and used in paths, so truncate them to a length that any file system supports.
_MAX_NAME_LENGTH = 120

# Writes a DataFrame to the named table and returns the persisted data.
PersistFn = Callable[[str, DataFrame], DataFrame]


class TypedTable(NamedTuple):
    """A normalized table. ``positions`` are the array index columns that follow the document keys in its key."""

    name: str
    schema: CollectionSchema
    rows: DataFrame
    positions: tuple[str, ...]


def _unique_name(base_name: str, existing_names: Container[str]) -> str:
    sanitized = re.sub(r"[^a-z0-9_]", "_", base_name.lower())[:_MAX_NAME_LENGTH]
    candidates = (
        f"{sanitized}_{suffix}" if suffix > 1 else sanitized for suffix in count(1)
    )
    return next(name for name in candidates if name not in existing_names)


def _explode_elements(
    parent: TypedTable, array_col: str, position_col: str, text: str
) -> DataFrame:
    keys = list(map(quoted, parent.schema.keep))
    elements = parent.rows.select(
        *keys, posexplode(quoted(array_col)).alias(position_col, text)
    )
    return elements.withColumn(text, concat(lit(f'{{"{ELEMENT}":'), text, lit("}")))


def split_into_tables(
    documents: DataFrame,
    name: str,
    text: str,
    keys: Sequence[str],
    keep: PersistFn,
    max_tables: int = ELEMENT_COLUMN,
    **options: float,
) -> list[TypedTable]:
    """Normalize documents into the root table ``name`` and a child table ``TABLE__FIELD`` for each array field.

    Each element row has its parent's keys and a zero-based ``position``; nested arrays add ``position_2``, and
    so on. A null element produces a row, and an empty array produces none. The parent retains the array with
    JSON-encoded elements, so empty and missing arrays remain distinguishable. A field that mixes arrays with
    other types is stored as a string and gets no child table. ``options`` are passed to ``CollectionSchema.infer``.
    """
    tables = []
    table_names = {name}
    queue = deque([(name, documents, text, ())])
    while queue:
        table_name, df, text_col, position_cols = queue.popleft()
        schema = CollectionSchema.infer(
            df, text_col, [*keys, *position_cols], **options
        )
        tables.append(
            TypedTable(
                table_name, schema, keep(table_name, schema.table(df)), position_cols
            )
        )

        key_names = {key.lower() for key in schema.keep}
        position_col = _unique_name("position", key_names)
        element_col = _unique_name("element", key_names)
        for column in (
            column for column, field in schema.columns.items() if field.type == "array"
        ):
            table_names.add(
                child_name := _unique_name(f"{table_name}__{column}", table_names)
            )
            queue.append(
                (
                    child_name,
                    _explode_elements(tables[-1], column, position_col, element_col),
                    element_col,
                    (*position_cols, position_col),
                )
            )
        if len(table_names) > max_tables:
            raise ValueError(
                f"the documents make over {max_tables} tables; raise max_tables, or lower max_depth"
            )
    return tables


def table_cells(table: TypedTable) -> DataFrame:
    """Return a table's ``cells`` in a schema shared by related tables, with ``table_name`` and dotted ``positions``."""
    cells = table.schema.cells(table.rows)
    keys = [quoted(key) for key in table.schema.keep if key not in table.positions]
    position_path = concat_ws(".", *table.positions).alias("positions")
    return cells.select(
        lit(table.name).alias("table_name"),
        *keys,
        position_path,
        *cells.columns[len(table.schema.keep) :],
    )

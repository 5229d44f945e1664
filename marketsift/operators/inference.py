"""Infer a typed table from schemaless documents, with no declared fields and no Python on executors.

Inference scans every document rather than a sample, counting how often each field occurs in each value format.
The counts are additive, so each task shuffles only a few rows per field and document order does not matter.
Object fields are expanded in an additional pass that reads only those objects.

A single ``"n/a"`` among a billion prices would widen the column to string. With a tolerance, a field keeps its
dominant type, and the few type mismatches (``misfits``) are stored alongside their row so that no data is lost.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    col,
    concat,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from marketsift.functions import quoted
from marketsift.functions.extended_json import (
    VALUE_FORMATS,
    JSON_NUMBER,
    STRING_MARKER,
    as_json,
    value_format_bit,
    formats_from_bitmask,
    parse_marked_document,
    parse_marked_object,
    infer_value_type,
    cast_marked_value,
    format_utc_timestamp,
)
from marketsift.operators.cleaning import with_pushdown_barrier
from marketsift.sources.tables import create_small_dataframe
from marketsift.workspace import stage_as_table

MAX_FIELDS = 10_000

# The maximum nesting depth that a document database allows.
MAX_DEPTH = 100

# The column listing each row's type mismatches. Only present if the table has any.
TYPE_MISMATCHES_COLUMN = "_misfits"
_TYPE_MISMATCHES_SCHEMA = "array<struct<path: string, column_type: string, value_type: string, value: string>>"

# The sequence of keys from the document root to a field.
Path = tuple[str, ...]


class InferredField(NamedTuple):
    """A field with its inferred ``type`` and a bitmask of its accepted value formats (``forms``).

    ``seen`` is the bitmask of all observed formats, ``values`` the non-null count, and ``misfits`` the mismatch count.
    """

    path: Path
    type: str
    forms: int
    seen: int
    values: int
    misfits: int

    @classmethod
    def judge(
        cls, path: Path, counts: Mapping[int, int], tolerance: float
    ) -> "InferredField":
        """Infer from per-format counts the type with a mismatch rate within ``tolerance``, falling back to string."""
        total = sum(counts.values())
        counts_by_type = defaultdict(Counter)
        for format_bit, value_count in counts.items():
            dtype = widest_type(format_bit)
            counts_by_type["double" if dtype == "bigint" else dtype][
                format_bit
            ] = value_count
        counts_by_type.pop("string", None)
        accepted = next(
            (
                group
                for group in counts_by_type.values()
                if total - group.total() <= tolerance * total
            ),
            counts,
        )
        return cls(
            path,
            widest_type(sum(accepted)),
            sum(accepted),
            sum(counts),
            total,
            total - sum(accepted.values()),
        )

    def down_to(self, max_depth: int) -> "InferredField":
        """Retype an object field at ``max_depth`` as a JSON string. Return any other field unchanged."""
        is_too_deep = self.type == "object" and len(self.path) == max_depth
        return (
            self._replace(type="string", forms=self.seen, misfits=0)
            if is_too_deep
            else self
        )

    def rejects(self, value: Column) -> Column:
        """Return whether a marked value is a type mismatch for this field."""
        return value_format_bit(value).bitwiseAND(~self.forms) != 0


def widest_type(format_mask: int) -> str:
    """Return the type the formats share, ``double`` for mixed numbers, or ``string`` for any other mix or none."""
    types = {fmt.type for fmt in formats_from_bitmask(format_mask)}
    if len(types) == 1:
        return types.pop()
    return "double" if types == {"bigint", "double"} else "string"


def check_tolerance(tolerance: float) -> None:
    """Validate that ``tolerance`` is in [0, 0.5), so a field can have only one dominant type."""
    if not 0 <= tolerance < 0.5:
        raise ValueError(
            "the tolerance is a share below one half, so that only one type can prevail"
        )


def _evidence(
    members_df: DataFrame, max_fields: int
) -> dict[tuple[int, str], dict[int, int]]:
    """Collect non-null counts per format, keyed by parent and name. May be truncated beyond ``max_fields`` fields."""
    counts_df = members_df.groupBy("parent", "name", "form").count()
    counts_by_field = {}
    for parent, name, format_bit, value_count in counts_df.limit(
        max_fields * (len(VALUE_FORMATS) + 1) + 1
    ).collect():
        counts_by_field.setdefault((parent, name), {}).update(
            {format_bit: value_count} if format_bit else {}
        )
    return counts_by_field


def _fields(
    documents: DataFrame, text: str, tolerance: float, max_fields: int, max_depth: int
) -> Iterator[InferredField]:
    """Yield every inferred field, including ``object`` fields that are flattened into their children."""
    objects_df = documents.select(
        lit(0).alias("parent"), parse_marked_document(text).alias("members")
    )
    parent_paths, field_budget = [()], max_fields
    for _ in range(max_depth):
        # With a plain explode, Spark would parse each document two more times just to check whether it is empty.
        members_df = objects_df.select(
            "parent", explode_outer("members").alias("name", "value")
        ).dropna(subset="name")
        members_df = members_df.withColumn("form", value_format_bit("value"))
        counts_by_field, object_fields = _evidence(members_df, field_budget), []
        if (field_budget := field_budget - len(counts_by_field)) < 0:
            raise ValueError(
                f"the documents have over {max_fields} fields; raise max_fields, or lower max_depth"
            )
        for (parent, name), counts in counts_by_field.items():
            path = (*parent_paths[parent], name.removeprefix(STRING_MARKER))
            field = InferredField.judge(path, counts, tolerance).down_to(max_depth)
            if field.type == "object":
                object_fields.append((parent, name, field.forms, len(object_fields)))
            yield field
        if not object_fields:
            return
        object_ids_df = create_small_dataframe(
            documents.sparkSession,
            object_fields,
            "parent int, name string, form int, number int",
        )
        nested_df = members_df.join(
            broadcast(object_ids_df), ["parent", "name", "form"]
        )
        staged_df = stage_as_table(nested_df.select("number", "value")).rows
        objects_df = staged_df.select(
            col("number").alias("parent"),
            parse_marked_object(col("value")).alias("members"),
        )
        parent_paths = [
            (*parent_paths[parent], name.removeprefix(STRING_MARKER))
            for parent, name, *_ in object_fields
        ]


def _unique_column_names(
    paths: Iterable[Path], reserved: Iterable[str]
) -> Iterator[str]:
    """Yield dot-separated column names, adding a numeric suffix on collision. Like Spark, this ignores case."""
    used_names = {"", *(name.casefold() for name in reserved)}
    for name in map(".".join, paths):
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(unique_name.casefold())
        yield unique_name


@dataclass(frozen=True)
class CollectionSchema:
    """Inferred fields keyed by column name, plus the passthrough columns in ``keep``.

    ``contested`` holds the fields with type mismatches. Those inferred as objects have no column of their own.
    """

    columns: dict[str, InferredField]
    contested: dict[Path, InferredField]
    text: str
    keep: Sequence[str]

    @classmethod
    def infer(
        cls,
        documents: DataFrame,
        text: str = "doc",
        keep: Sequence[str] = (),
        tolerance: float = 0.0,
        max_fields: int = MAX_FIELDS,
        max_depth: int = MAX_DEPTH,
    ) -> "CollectionSchema":
        """Infer the schema of the JSON objects in the column ``text``, skipping values that are not JSON objects.

        Field names are case-sensitive. A field's type is the ``widest_type`` of its non-null values. Object fields
        are flattened down to ``max_depth``, where they remain JSON strings. Values that would widen a field to
        string are treated as type mismatches instead, if their fraction of its values is at most ``tolerance``.
        """
        check_tolerance(tolerance)
        return cls.of(
            _fields(documents, text, tolerance, max_fields, max_depth), text, keep
        )

    @classmethod
    def of(
        cls, fields: Iterable[InferredField], text: str, keep: Sequence[str]
    ) -> "CollectionSchema":
        """Build a schema with one column per leaf (non-object) field."""
        sorted_fields = sorted(fields)
        leaves = [field for field in sorted_fields if field.type != "object"]
        names = _unique_column_names(
            (field.path for field in leaves), [*keep, TYPE_MISMATCHES_COLUMN]
        )
        return cls(
            dict(zip(names, leaves)),
            {field.path: field for field in sorted_fields if field.misfits},
            text,
            keep,
        )

    def table(self, documents: DataFrame) -> DataFrame:
        """Flatten each JSON object into a row of passthrough columns and typed fields, parsing each level once."""
        paths = [*(field.path for field in self.columns.values()), *self.contested]
        parent_paths = {
            path[:depth] for path in paths for depth in range(len(path))
        } | {()}
        object_cols = {
            path: f"_object_{index}"
            for index, path in enumerate(sorted(parent_paths, key=len))
        }

        def get_value(path: Path) -> Column:
            return try_element_at(object_cols[path[:-1]], lit(STRING_MARKER + path[-1]))

        def get_valid_value(path: Path) -> Column:
            value = get_value(path)
            return (
                when(~self.contested[path].rejects(value), value)
                if path in self.contested
                else value
            )

        def describe_mismatch(field: InferredField) -> Column:
            value = get_value(field.path)
            details = struct(
                lit(".".join(field.path)),
                lit(field.type),
                infer_value_type(value),
                as_json(value),
            )
            return when(field.rejects(value), details)

        df = with_pushdown_barrier(
            documents, object_cols[()], parse_marked_document(self.text)
        ).dropna(subset=object_cols[()])
        for _, level_paths in groupby(filter(None, object_cols), len):
            df = df.withColumns(
                {
                    object_cols[path]: parse_marked_object(get_valid_value(path))
                    for path in level_paths
                }
            )
        raw_cols = {
            f"_member_{index}": get_valid_value(field.path)
            for index, field in enumerate(self.columns.values())
        }
        typed_cols = [
            cast_marked_value(col(raw_name), field.forms, field.type).alias(name)
            for raw_name, (name, field) in zip(raw_cols, self.columns.items())
        ]
        if self.contested:
            mismatches = array_compact(
                array(*map(describe_mismatch, self.contested.values()))
            )
            typed_cols.append(
                mismatches.cast(_TYPE_MISMATCHES_SCHEMA).alias(TYPE_MISMATCHES_COLUMN)
            )
        return df.withColumns(raw_cols).select(*map(quoted, self.keep), *typed_cols)

    def misfits(self, df: DataFrame) -> DataFrame:
        """Return one row per type mismatch in the output of ``table``.

        Each row has the passthrough columns, ``path``, ``column_type``, ``value_type`` and the JSON ``value``.
        """
        mismatches = (
            col(TYPE_MISMATCHES_COLUMN)
            if self.contested
            else lit(None).cast(_TYPE_MISMATCHES_SCHEMA)
        )
        return df.select(*map(quoted, self.keep), inline(mismatches))

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per field with its ``path``, column name and type, observed types and non-null count."""

        def format_observed_types(field: InferredField) -> str:
            return " ".join(
                sorted({fmt.type for fmt in formats_from_bitmask(field.seen)})
            )

        rows = [
            (".".join(f.path), name, f.type, format_observed_types(f), f.values)
            for name, f in self.columns.items()
        ]
        return create_small_dataframe(
            spark,
            rows,
            "path string, column_name string, column_type string, seen string, values long",
        )

    def cells(self, df: DataFrame) -> DataFrame:
        """Unpivot the output of ``table`` to one row per non-null value, with the same columns for every collection.

        The passthrough columns are followed by ``path`` and ``column_type``. Numbers, and strings that are valid
        JSON numbers, go in ``number_value``. Everything else goes in ``text_value``.
        """

        def build_cell(name: str, field: InferredField) -> Column:
            value = col(quoted(name))
            null_number = lit(None).cast("double")
            null_text = lit(None).cast("string")
            if field.type in ("bigint", "double"):
                number, text = value.cast("double"), null_text
            elif field.type == "array":
                number = null_number
                text = concat(lit("["), array_join(value, ","), lit("]"))
            elif field.type == "timestamp":
                number = null_number
                text = when(value.isNotNull(), format_utc_timestamp(value))
            else:
                number, text = null_number, value.cast("string")
            return struct(
                lit(".".join(field.path)), lit(field.type), number, text
            ).cast(cell_schema)

        cell_schema = "struct<path: string, column_type: string, number_value: double, text_value: string>"
        cell_array = array(
            *(build_cell(*column) for column in self.columns.items())
        ).cast(f"array<{cell_schema}>")
        cells_df = df.select(*map(quoted, self.keep), inline(cell_array))
        text = col("text_value")
        is_numeric = text.rlike(rf"\A{JSON_NUMBER}\z")
        return cells_df.filter(
            col("number_value").isNotNull() | text.isNotNull()
        ).withColumns(
            {
                "number_value": when(is_numeric, text.cast("double")).otherwise(
                    col("number_value")
                ),
                "text_value": when(~is_numeric, text),
            }
        )

    def profile(self, df: DataFrame) -> DataFrame:
        """Compute completeness and summary statistics for each non-empty column in the output of ``table``.

        The min, mean and max use only finite numbers. Ties for the most frequent text go to the smallest value.
        Values are pre-aggregated to avoid skew, so even a very frequent value shuffles only one row per task.
        """
        number = col("number_value")
        text = col("text_value")
        frequency = col("count")
        finite = when(F.abs(number) < math.inf, number)
        value_counts_df = (
            self.cells(df).groupBy("path", "column_type", number, text).count()
        )
        return value_counts_df.groupBy("path", "column_type").agg(
            F.sum(frequency).alias("filled"),
            (df.count() - F.sum(frequency)).alias("missing"),
            F.count("*").alias("distinct_values"),
            F.min(finite).alias("min_number"),
            (
                F.sum(finite * frequency) / F.sum(when(finite.isNotNull(), frequency))
            ).alias("mean_number"),
            F.max(finite).alias("max_number"),
            F.max(length(text)).alias("longest_text"),
            min_by(text, when(text.isNotNull(), struct(-frequency, text))).alias(
                "commonest_text"
            ),
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of an inferred table to match ``schema``, filling missing columns with null."""
    existing_cols = {name: col(quoted(name)) for name in df.columns}
    return df.select(
        *(
            existing_cols.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )

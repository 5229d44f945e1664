"""Incremental schema inference for a growing collection, without rescanning earlier documents.

The type counts (``evidence``) record how often each field occurs in each value format. They are additive across
batches, so they can be stored, merged as documents arrive, and compared between periods. Every nested object is
expanded, even in a field where objects are rare, because later batches may make them the dominant type.
"""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    bit_or,
    coalesce,
    col,
    count,
    explode_outer,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    substr,
    when,
)

from marketsift.functions.extended_json import (
    VALUE_FORMATS,
    STRING_MARKER,
    value_format_bit,
    parse_marked_document,
    parse_marked_object,
)
from marketsift.operators.inference import (
    MAX_DEPTH,
    MAX_FIELDS,
    CollectionSchema,
    InferredField,
    check_tolerance,
)
from marketsift.workspace import stage_as_table

TYPE_COUNTS_SCHEMA = "path array<string>, form int, count bigint"


def _type_bitmask(*types: str) -> int:
    return sum(
        1 << index for index, fmt in enumerate(VALUE_FORMATS) if fmt.type in types
    )


def _widest_type(format_mask: Column) -> Column:
    """Return the narrowest common type of the formats in a non-zero bitmask."""
    type_masks = {
        "bigint": _type_bitmask("bigint"),
        "double": _type_bitmask("bigint", "double"),
    }
    type_masks |= {
        dtype: _type_bitmask(dtype)
        for dtype in ("boolean", "timestamp", "array", "object")
    }
    return coalesce(
        *(
            when(format_mask.bitwiseAND(~mask) == 0, dtype)
            for dtype, mask in type_masks.items()
        ),
        lit("string"),
    )


def count_types_by_period(
    documents: DataFrame, text: str, period: Column, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count the values in the JSON column ``text`` by ``period``, ``path`` and ``form`` (the value format bit).

    Nulls have ``form`` 0. Each nesting level is parsed once, and only the counts are shuffled.
    """
    path, format_bit = col("path"), col("form")
    root_path = array().cast("array<string>").alias("path")
    objects_df = documents.select(
        period.alias("period"), root_path, parse_marked_document(text).alias("members")
    )
    level_dfs = []
    for _ in range(max_depth):
        members_df = objects_df.select(
            "period", path, explode_outer("members").alias("name", "value")
        )
        child_path = array_append(
            path, substr("name", lit(len(STRING_MARKER) + 1))
        ).alias("path")
        values_df = members_df.dropna(subset="name").select(
            "period", child_path, value_format_bit("value").alias("form"), "value"
        )
        pruned_df = values_df.withColumn(
            "value", when(format_bit == _type_bitmask("object"), col("value"))
        )
        staged = stage_as_table(pruned_df, objects=count("value"))
        level_dfs.append(staged.rows)
        if not staged.figures["objects"]:
            break
        objects_df = staged.rows.dropna(subset="value").withColumn(
            "members", parse_marked_object(col("value"))
        )
    return (
        reduce(DataFrame.unionByName, level_dfs)
        .groupBy("period", path, format_bit)
        .count()
    )


def count_types(
    documents: DataFrame, text: str = "doc", max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count values by path and format across all documents."""
    return count_types_by_period(documents, text, lit(0), max_depth).drop("period")


def add_up(evidence: DataFrame) -> DataFrame:
    """Sum the type counts of multiple batches or periods."""
    return evidence.groupBy("path", "form").agg(F.sum("count").alias("count"))


def infer_schema_from_counts(
    evidence: DataFrame,
    text: str = "doc",
    keep: tuple[str, ...] = (),
    tolerance: float = 0.0,
    max_fields: int = MAX_FIELDS,
    max_depth: int = MAX_DEPTH,
) -> CollectionSchema:
    """Infer a schema from type counts, matching ``CollectionSchema.infer`` on the source documents at any tolerance.

    The counts must cover every level down to ``max_depth``. All their paths count towards ``max_fields``, including
    those nested in objects that are inferred as strings.
    """
    check_tolerance(tolerance)
    totals_df = add_up(evidence.filter(size("path") <= max_depth))
    counts_by_path = defaultdict(dict)
    for path, format_bit, value_count in totals_df.take(
        max_fields * (len(VALUE_FORMATS) + 1) + 1
    ):
        counts_by_path[tuple(path)].update(
            {format_bit: value_count} if format_bit else {}
        )
    if len(counts_by_path) > max_fields:
        raise ValueError(
            f"the evidence has over {max_fields} fields; raise max_fields, or lower max_depth"
        )
    fields, object_paths = [], {()}
    for path in sorted(counts_by_path):
        if path[:-1] in object_paths:
            fields.append(
                InferredField.judge(path, counts_by_path[path], tolerance).down_to(
                    max_depth
                )
            )
            if fields[-1].type == "object":
                object_paths.add(path)
    return CollectionSchema.of(fields, text, keep)


def schema_changes(evidence: DataFrame) -> DataFrame:
    """Return each field's schema history from the output of ``count_types_by_period``. A null period sorts first.

    A field has one row per period in which it has non-null values. ``filled`` is their count, ``period_type`` their
    common type, and ``merged_type`` the common type of all values up to that period. ``change`` is ``added`` on first
    appearance, ``widened`` when the merged type changes, ``returned`` after a gap, and null otherwise. The first
    period of a gap also gets a row, marked ``vanished``. Periods with no non-null values in any field are skipped.
    """
    period = col("period")
    merged_type = col("merged_type")
    grouped = evidence.filter(col("form") != 0).groupBy(period, "path")
    fields_df = stage_as_table(
        grouped.agg(F.sum("count").alias("filled"), bit_or("form").alias("forms"))
    ).rows

    # Each window partition has at most one row per period, regardless of the document count.
    period_window = Window.orderBy("known")
    field_window = Window.partitionBy("path").orderBy(period)
    periods_df = fields_df.select(period.alias("known")).distinct()
    periods_df = periods_df.withColumns(
        {
            "step": row_number().over(period_window),
            "next": lead("known").over(period_window),
        }
    )
    joined_df = fields_df.join(periods_df, period.eqNullSafe(col("known")))
    typed_df = joined_df.withColumn(
        "merged_type", _widest_type(bit_or("forms").over(field_window))
    )

    step = col("step")
    previous_step = lag("step").over(field_window)
    change = (
        when(previous_step.isNull(), "added")
        .when(lag(merged_type).over(field_window) != merged_type, "widened")
        .when(previous_step < step - 1, "returned")
    )
    is_missing_next = isnotnull("next") & ~lead("step").over(field_window).eqNullSafe(
        step + 1
    )
    changes_df = typed_df.withColumns(
        {
            "change": change,
            "vanishes": is_missing_next,
            "period_type": _widest_type(col("forms")),
        }
    )

    present_row = struct(period, "filled", "period_type", "change")
    gap_values = {
        "period": col("next"),
        "filled": 0,
        "period_type": None,
        "change": "vanished",
    }
    gap_row = when(
        col("vanishes"),
        struct(*(lit(value).alias(name) for name, value in gap_values.items())),
    )
    history_df = changes_df.select(
        "path", merged_type, inline(array_compact(array(present_row, gap_row)))
    )
    return history_df.select(
        period,
        array_join("path", ".").alias("path"),
        "filled",
        "period_type",
        merged_type,
        "change",
    )

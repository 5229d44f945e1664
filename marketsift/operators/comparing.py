"""Compare table versions using row-level diffs and distribution drift in numeric columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    col,
    concat_ws,
    count_if,
    explode,
    first,
    least,
    lit,
    log,
    map_entries,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, MapType, StringType, StructField

from marketsift.functions import quoted
from marketsift.functions.numbers import finite_or_null
from marketsift.operators.ordering import running_total
from marketsift.workspace import SMALL_TASK_ROWS, stage

BINS = 10

# Additive smoothing for both counts of every bin, which keeps the shift finite when a bin is empty on one side.
_SMOOTHING = 0.5


def _comparison_value(field: StructField) -> Column:
    """Return a column's comparable form: sorted entries for maps, a hash for strings and binary, else the value."""
    value = col(quoted(field.name))
    if isinstance(field.dataType, MapType):
        return array_sort(map_entries(value))
    return (
        xxhash64(value)
        if isinstance(field.dataType, StringType | BinaryType)
        else value
    )


def diff_versions(versions: Mapping[int, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Diff each version against the previous one, returning one row per ``version`` and key that differs.

    ``change`` is ``added``, ``removed`` or ``changed``. The comma-separated ``changed_columns`` is set only for
    ``changed``. Keys must be unique within a version, and null is a valid key. Columns missing from a version are
    treated as null, and strings are compared by 64-bit hash. Each version is scanned once, and all are compared in
    a single shuffle.
    """
    version_ids = sorted(versions)
    key_columns = list(map(quoted, keys))
    versioned_dfs = (
        versions[version_id].withColumns(
            {"_own": lit(version_id), "_next": lit(next_id).cast("int")}
        )
        for version_id, next_id in zip(version_ids, [*version_ids[1:], None])
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), versioned_dfs
    )
    fields = [
        field for field in union_df.schema if field.name not in (*keys, "_own", "_next")
    ]
    states_df = union_df.withColumn(
        "_state",
        struct(
            *(_comparison_value(field).alias(f"_{i}") for i, field in enumerate(fields))
        ),
    )

    # Each row is both the after image for its own version and the before image for the next.
    exploded_df = states_df.select(
        *key_columns, "_state", "_own", explode(array("_own", "_next")).alias("_at")
    )
    is_after_image = col("_at") == col("_own")
    before = col("_before")
    after = col("_after")
    paired_df = (
        exploded_df.filter(col("_at") > version_ids[0])
        .groupBy("_at", *key_columns)
        .agg(
            first(when(~is_after_image, col("_state")), ignorenulls=True).alias(
                "_before"
            ),
            first(when(is_after_image, col("_state")), ignorenulls=True).alias(
                "_after"
            ),
        )
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = (
        when(~before[f"_{i}"].eqNullSafe(after[f"_{i}"]), field.name)
        for i, field in enumerate(fields)
    )
    return paired_df.filter(~before.eqNullSafe(after)).select(
        col("_at").alias("version"),
        *key_columns,
        change_type.alias("change"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def population_shift(
    baseline_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str],
    bins: int = BINS,
    task_rows: int = SMALL_TASK_ROWS,
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature against the baseline.

    Returns one row per ``feature`` and non-empty ``bin_no``, with the bin's ``low`` and ``high`` values, the row count
    on each side, and its PSI contribution (``shift``). The contributions sum to the feature's PSI (``feature_shift``).

    Values are binned by the exact fraction of baseline values below them, so bins are equal-frequency except for ties.
    Non-finite values are ignored, and a feature is omitted unless both sides have finite values. Duplicate values are
    pre-aggregated, and no feature is sorted in a single task.
    """

    def unpivot_features(df: DataFrame, is_new: bool) -> DataFrame:
        finite_df = df.select(*(finite_or_null(name).alias(name) for name in features))
        return finite_df.unpivot([], list(features), "feature", "value").withColumn(
            "is_new", lit(is_new)
        )

    grouped = (
        unpivot_features(baseline_df, False)
        .union(unpivot_features(new_df, True))
        .groupBy("feature", "value")
    )
    counts = stage(
        grouped.agg(
            count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
        ).dropna()
    )
    cumulative_df = running_total(
        counts, ["feature"], ["value"], "old", task_rows
    ).filter(col("group_total") > 0)
    bin_index = call_function(
        "div", bins * (col("running_total") - col("old")), col("group_total")
    )
    binned_df = cumulative_df.groupBy(
        "feature", least(bin_index, lit(bins - 1)).cast("int").alias("bin_no")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("old").alias("baseline_rows"),
        F.sum("new").alias("new_rows"),
    )

    window = Window.partitionBy("feature")
    smoothed_counts = (col(name) + _SMOOTHING for name in ("baseline_rows", "new_rows"))
    expected, observed = (
        count / F.sum(count).over(window) for count in smoothed_counts
    )
    shift = when(
        F.sum("new_rows").over(window) > 0,
        (observed - expected) * log(observed / expected),
    )
    return (
        binned_df.withColumn("shift", shift)
        .dropna()
        .withColumn("feature_shift", F.sum("shift").over(window))
    )

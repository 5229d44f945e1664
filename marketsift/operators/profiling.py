"""Table summaries: data quality profiles, distributions, percentiles and price reports.

Each profile covers all requested columns in a single pass. Price reports use partial aggregation, so only
one row per task and group is shuffled.

Spark's exact ``percentile`` collects a group's distinct values in a single task's memory. This module counts
each distinct value first and then ranks them with a distributed running total, so it scales to any group size.
Null, NaN and infinite values are excluded.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from marketsift.functions.numbers import finite_or_null, money_label
from marketsift.operators.cleaning import with_pushdown_barrier
from marketsift.operators.merging import lookup_join
from marketsift.operators.ordering import running_total
from marketsift.workspace import SMALL_TASK_ROWS, stage

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
KERNEL_CUTOFF = 39
MIN_DENSITY = 1e-12

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences are this many interquartile ranges below Q1 and above Q3.
FENCE_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


# --- Profiles and distributions


def _aggregate_per_column(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Compute all metrics in one aggregation and return one row per column, even for empty input."""
    summaries = [
        struct(lit(name).alias("column_name"), aggregates.alias("figures"))
        for name, aggregates in metrics.items()
    ]
    return df.agg(inline(array(*summaries))).select("column_name", "figures.*")


def _select_finite_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(finite_or_null(name).alias(name) for name in columns))


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return finite and missing counts, mean, sample standard deviation, min and max for each numeric column."""
    metrics = {
        name: struct(
            count(name).alias("filled"),
            (count("*") - count(name)).alias("missing"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("stddev"),
            F.min(name).alias("minimum"),
            F.max(name).alias("maximum"),
        )
        for name in columns
    }
    return _aggregate_per_column(_select_finite_columns(df, columns), metrics)


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``total_rows`` and the number of ``missing`` (null or NaN) values for each column."""
    metrics = {}
    for name, dtype in df.dtypes:
        value = col(f"`{name}`")
        is_missing = (
            value.isNull() | isnan(value)
            if dtype in ("float", "double")
            else value.isNull()
        )
        metrics[name] = struct(
            count("*").alias("total_rows"), count_if(is_missing).alias("missing")
        )
    return _aggregate_per_column(df, metrics)


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate row counts."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    totals = row_counts.select(
        coalesce(F.sum("_copies"), lit(0)).alias("total_rows"),
        count("*").alias("distinct_rows"),
    )
    return totals.select(
        "*", (col("total_rows") - col("distinct_rows")).alias("duplicate_rows")
    )


def _values_with_summary(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the finite values unpivoted to ``(column_name, value)``, and the summary statistics of each column."""
    values = _select_finite_columns(df, columns).unpivot(
        [], list(columns), "column_name", "value"
    )
    return values.filter(col("value").isNotNull()), describe(df, columns)


def _fill_missing_steps(
    sparse_df: DataFrame, step_col: str, last_step: Column
) -> DataFrame:
    """Return a row for every column and step from 0 to ``last_step``, with a null ``amount`` for missing steps."""
    amounts = map_from_entries(collect_list(struct(step_col, "amount"))).alias(
        "amounts"
    )
    grid = sparse_df.groupBy("column_name", "lo", "span").agg(amounts)
    grid = grid.withColumn(step_col, explode(sequence(lit(0), last_step)))
    return grid.withColumn("amount", try_element_at("amounts", step_col))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Return the edges and ``count`` of each equal-width ``bin`` per column. A constant column has a single bin."""
    values, summary = _values_with_summary(df, columns)
    ranges = summary.select(
        "column_name",
        col("minimum").alias("lo"),
        (col("maximum") - col("minimum")).alias("span"),
    )
    lo, span = col("lo"), col("span")
    last_bin = when(span == 0, 0).otherwise(bins - 1)
    bin_index = (
        least(floor(try_divide(bins * (col("value") - lo), span)), last_bin)
        .cast("int")
        .alias("bin")
    )
    counts = (
        values.join(broadcast(ranges), "column_name")
        .groupBy("column_name", "lo", "span", bin_index)
        .agg(count("*").alias("amount"))
    )
    return _fill_missing_steps(counts, "bin", last_bin).select(
        "column_name",
        "bin",
        (lo + col("bin") * span / bins).alias("lower_edge"),
        (lo + (col("bin") + 1) * span / bins).alias("upper_edge"),
        coalesce("amount", lit(0)).alias("count"),
    )


def density_curves(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` of each non-constant column on an evenly spaced grid from min to max.

    The bandwidth follows Scott's rule. Distinct values are weighted by frequency, and each kernel is evaluated
    only at the grid points within its cutoff, which narrows as the row count grows.
    """
    values, summary = _values_with_summary(df, columns)
    kernel_params = summary.filter(col("maximum") > col("minimum")).select(
        "column_name",
        "filled",
        col("minimum").alias("lo"),
        (col("maximum") - col("minimum")).alias("span"),
        (col("stddev") * F.pow("filled", -0.2)).alias("bandwidth"),
    )
    last_index = num_points - 1
    value = col("value")
    lo = col("lo")
    span = col("span")
    bandwidth = col("bandwidth")
    x = lo + col("point_no") * span / last_index
    points_within_cutoff = sequence(
        greatest(
            floor((value - KERNEL_CUTOFF * bandwidth - lo) / span * last_index), lit(0)
        ).cast("int"),
        least(
            ceil((value + KERNEL_CUTOFF * bandwidth - lo) / span * last_index),
            lit(last_index),
        ).cast("int"),
    )
    kernel = exp(-F.pow((x - value) / bandwidth, 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    kernel_sums = (
        values.groupBy("column_name", "value")
        .count()
        .join(broadcast(kernel_params), "column_name")
        .withColumn("point_no", explode(points_within_cutoff))
        .groupBy("column_name", "lo", "span", "point_no")
        .agg(F.sum(col("count") / col("filled") * kernel).alias("amount"))
    )
    density = when(col("amount") >= MIN_DENSITY, col("amount")).otherwise(0.0)
    return _fill_missing_steps(kernel_sums, "point_no", lit(last_index)).select(
        "column_name", "point_no", x.alias("x"), density.alias("density")
    )


# --- Percentiles and box plot statistics per group


def _select_finite_values(df: DataFrame, by: str, column: str) -> DataFrame:
    return (
        with_pushdown_barrier(df, "value", finite_or_null(column))
        .select(by, "value")
        .filter(col("value").isNotNull())
    )


def _rank_values(df: DataFrame, by: str, column: str, rows_per_task: int) -> DataFrame:
    value_counts = (
        _select_finite_values(df, by, column)
        .groupBy(by, "value")
        .agg(count("*").alias("copies"))
    )
    return running_total(stage(value_counts), [by], ["value"], "copies", rows_per_task)


def _interpolate(
    ranked_df: DataFrame, by: str, quantiles: Mapping[str, float]
) -> DataFrame:
    aggregates = [F.sum("copies").alias("count")]
    for name, quantile in quantiles.items():
        position = float(quantile) * (col("group_total") - 1)
        lower = F.min(when(col("running_total") > floor(position), col("value")))
        upper = F.min(when(col("running_total") > ceil(position), col("value")))
        aggregates.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return ranked_df.groupBy(by).agg(*aggregates)


def exact_percentiles(
    df: DataFrame,
    by: str,
    column: str,
    quantiles: Mapping[str, float],
    rows_per_task: int = SMALL_TASK_ROWS,
) -> DataFrame:
    """Return the value ``count`` and each named quantile p per group, linearly interpolated at position p(n - 1)."""
    return _interpolate(_rank_values(df, by, column, rows_per_task), by, quantiles)


def box_statistics(
    df: DataFrame, by: str, column: str, rows_per_task: int = SMALL_TASK_ROWS
) -> DataFrame:
    """Return box plot statistics per group: count, exact quartiles, whiskers and outlier count."""
    ranked_df = _rank_values(df, by, column, rows_per_task)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(by).alias("_box")
    values = ranked_df.select(join_key, "value", "copies")
    quartiles = _interpolate(ranked_df, by, QUARTILES).select(join_key, "*")
    fence_offset = FENCE_IQR_MULTIPLIER * (col("q3") - col("q1")) + FENCE_TOLERANCE
    return (
        lookup_join(values, quartiles, "_box", "inner")
        .withColumn(
            "inside",
            col("value").between(col("q1") - fence_offset, col("q3") + fence_offset),
        )
        .groupBy(by, "count", *QUARTILES)
        .agg(
            F.min(when(col("inside"), col("value"))).alias("low_whisker"),
            F.max(when(col("inside"), col("value"))).alias("high_whisker"),
            F.sum(when(col("inside"), 0).otherwise(col("copies"))).alias("outliers"),
        )
    )


def approximate_percentiles(
    df: DataFrame,
    by: str,
    column: str,
    percentiles: Sequence[int],
    rank_error: float = 5e-4,
) -> DataFrame:
    """Return the value ``count`` and approximate percentile ``value`` for each group and ``pct``, in a single pass."""
    sketch = percentile_approx(
        "value", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    estimates = map_from_arrays(lit(list(percentiles)), sketch).alias("estimates")
    estimates_df = (
        _select_finite_values(df, by, column)
        .groupBy(by)
        .agg(count("*").alias("count"), estimates)
    )
    return estimates_df.select(by, "count", explode("estimates").alias("pct", "value"))


# --- Price reports


def aggregate_prices(listings: DataFrame, *keys: str) -> DataFrame:
    """Return the ``listings`` count, ``avg_price`` and formatted ``price_label`` per group, ordered by ``keys``."""
    report = listings.groupBy(*keys).agg(
        count("*").alias("listings"), avg("price").alias("avg_price")
    )
    return report.withColumn("price_label", money_label("avg_price")).orderBy(*keys)


def aggregate_prices_by_column(
    listings: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregate_prices`` to several columns in a single pass, grouping by column name and value."""
    return aggregate_prices(
        listings.unpivot([*within, "price"], list(columns), name_col, value_col),
        *within,
        name_col,
        value_col,
    )

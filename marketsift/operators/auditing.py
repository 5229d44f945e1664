"""Data quality checks that catch a bad delivery before it replaces published data.

Collectors usually fail silently. When a site blocks one or changes its markup, the result is no data, a fraction of
the usual rows, values in a different unit, or rows with an empty field. Each delivery is therefore compared with the
last accepted delivery from the same source, which continues to be served while the new one is quarantined.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    concat,
    count,
    count_if,
    greatest,
    inline_outer,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zip_with,
)

from marketsift.operators.profiling import exact_percentiles

_METRICS_SCHEMA = (
    "struct<period: date, size: bigint, median: double, filled: array<double>>"
)
_HISTORY_SCHEMA = f"array<struct<period: date, own: {_METRICS_SCHEMA}, fault: string, held: int, served: {_METRICS_SCHEMA}>>"


@dataclass(frozen=True)
class AuditThresholds:
    """Limits on how far a delivery may deviate from the baseline, i.e. the delivery currently served.

    ``least_size`` is the minimum fraction of the baseline row count, ``most_drift`` the maximum ratio between the
    medians, and ``most_emptied`` the maximum drop in any field's fill rate. After ``most_held`` consecutive periods in
    quarantine, the change is assumed to be real and the next delivery is accepted as is, so stale data is never served
    indefinitely.
    """

    least_size: float = 0.5
    most_drift: float = 1.5
    most_emptied: float = 0.25
    most_held: int = 2

    def __post_init__(self):
        if (
            not 0 <= self.least_size <= 1 <= self.most_drift
            or min(self.most_emptied, self.most_held) < 0
        ):
            raise ValueError(
                "least_size is a share, most_drift a factor of at least 1, and no limit is negative"
            )

    def fault(self, metrics: Column, baseline: Column) -> Column:
        """Return the first check that a delivery fails, or null if it passes them all or has no baseline.

        A missing delivery is always reported as ``silent``.
        """
        medians = metrics["median"], baseline["median"]
        fill_rate_drops = zip_with(
            baseline["filled"], metrics["filled"], lambda old, new: old - new
        )
        return (
            when(metrics.isNull(), "silent")
            .when(metrics["size"] < self.least_size * baseline["size"], "shrunk")
            .when(greatest(*medians) > self.most_drift * least(*medians), "drifted")
            .when(array_max(fill_rate_drops) > self.most_emptied, "emptied")
        )


def delivery_key(source_col: str, period_col: str) -> Column:
    """Build a row's ``delivery`` key. It is a struct, so it works as a join key even when the source is null."""
    return struct(
        col(source_col).alias("source"), col(period_col).alias("period")
    ).alias("delivery")


def compute_delivery_metrics(
    df: DataFrame, value_col: str, fill_conditions: Sequence[Column]
) -> DataFrame:
    """Compute the row count (``size``), exact ``median`` and per-field fill rates (``filled``) of each ``delivery``.

    ``value_col`` must hold positive values. Duplicate values are pre-aggregated, and no delivery is sorted in a
    single task.
    """
    fill_rates = [count_if(is_filled) / count("*") for is_filled in fill_conditions]
    sizes_df = df.groupBy("delivery").agg(
        count("*").alias("size"), array(*fill_rates).alias("filled")
    )
    medians_df = exact_percentiles(
        df.select("delivery", value_col), "delivery", value_col, {"median": 0.5}
    )
    return sizes_df.join(medians_df.drop("count"), "delivery", "left")


def audit_deliveries(
    metrics_df: DataFrame,
    periods: Sequence[date],
    thresholds: AuditThresholds = AuditThresholds(),
) -> DataFrame:
    """Audit the output of ``compute_delivery_metrics``, returning one row per ``source`` and ``period``.

    Each row has the delivery's metrics (``own``), its failed check (``fault``), the number of consecutive periods the
    source has been quarantined (``held``), and the metrics of the delivery served after the audit (``served``). Each
    result depends on the previous one, so a source's metrics are collected into a single row. This takes only one
    struct per period, regardless of how many rows the source delivers.
    """

    def audit_period(history: Column, period: Column) -> Column:
        metrics = try_element_at("deliveries", period)
        prev = try_element_at(history, lit(-1))
        fault = thresholds.fault(metrics, prev["served"])
        is_quarantined = (
            fault.isNotNull()
            & prev["served"].isNotNull()
            & (prev["held"] < thresholds.most_held)
        )
        held = when(is_quarantined, prev["held"] + 1).otherwise(0)
        served = when(is_quarantined, prev["served"]).otherwise(metrics)
        return concat(
            history,
            array(struct(period, metrics, fault, held, served)).cast(_HISTORY_SCHEMA),
        )

    entry = struct(
        "delivery.period",
        struct("delivery.period", "size", "median", "filled").cast(_METRICS_SCHEMA),
    )
    sources_df = metrics_df.groupBy("delivery.source").agg(
        map_from_entries(collect_list(entry)).alias("deliveries")
    )
    dates = lit(sorted(periods)).cast("array<date>")
    return sources_df.select(
        "source",
        inline_outer(aggregate(dates, array().cast(_HISTORY_SCHEMA), audit_period)),
    )

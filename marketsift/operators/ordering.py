"""Running totals, row numbering and top-N selection without sorting a large group in a single task.

Every function requires ``order`` to be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct, xxhash64

from marketsift.functions import ColumnOrName
from marketsift.workspace import SMALL_TASK_ROWS, StagedDataFrame, stage, task_count

# The number of shards per group in the first pass of top-N selection.
QUOTA_SHARDS = 1024


def _with_window_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    amount: ColumnOrName,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(amount)
    return df.withColumns(
        {
            "running_total": total.over(running_window),
            "group_total": total.over(full_window),
        }
    )


def running_total(
    staged: StagedDataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    amount: ColumnOrName,
    task_rows: int = SMALL_TASK_ROWS,
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``amount`` within each group.

    Uses a plain window if no group exceeds ``task_rows``. Otherwise the rows are range-partitioned, and each
    partition's running total is offset by the group's total in the preceding partitions. Range boundaries
    come from sampling, so the partitioned data is checkpointed before anything depends on it.
    """
    df = staged.rows
    if staged.size <= task_rows:
        return _with_window_totals(df.coalesce(1), by, order, amount)
    if by and df.groupBy(*by).count().filter(col("count") > task_rows).isEmpty():
        return _with_window_totals(df, by, order, amount)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = df.repartitionByRange(
        task_count(staged.size, 4 * parallelism, task_rows), *by, *order
    )
    sliced_df = stage(
        partitioned_df.withColumn(
            "_slice", struct(*by, spark_partition_id().alias("_no"))
        )
    ).rows
    slice_totals_df = (
        sliced_df.groupBy("_slice")
        .agg(F.sum(amount).alias("_sum"))
        .select("*", "_slice.*")
    )
    offsets_df = _with_window_totals(slice_totals_df, by, ["_no"], "_sum").select(
        "_slice", (col("running_total") - col("_sum")).alias("_before"), "group_total"
    )
    local_totals_df = _with_window_totals(sliced_df, ["_slice"], order, amount).drop(
        "group_total"
    )
    return (
        local_totals_df.join(offsets_df, "_slice")
        .withColumn("running_total", col("running_total") + col("_before"))
        .drop("_slice", "_before")
    )


def number_rows(
    staged: StagedDataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
    start: int = 1,
    task_rows: int = SMALL_TASK_ROWS,
) -> DataFrame:
    """Assign consecutive row numbers within each group, or across the whole table if ``by`` is empty."""
    running_counts_df = running_total(staged, by, order, lit(1), task_rows)
    row_number = (col("running_total") + (start - 1)).cast("int")
    return running_counts_df.withColumn(output_col, row_number).drop(
        "running_total", "group_total"
    )


def top_rows(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    n: int,
    output_col: str = "pick_no",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Each group is hashed into shards and only the top ``n`` rows per shard are kept, so the final pass
    ranks a bounded number of rows regardless of group size.
    """

    def select_top_n(
        candidates_df: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn(output_col, row_number).filter(
            col(output_col) <= n
        )

    return select_top_n(
        select_top_n(df, *by, pmod(xxhash64(*order), QUOTA_SHARDS)), *by
    )

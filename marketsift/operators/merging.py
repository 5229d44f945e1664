"""Deduplication by key and skew-tolerant joins: size-aware lookups, salted joins and as-of joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketsift.workspace import StagedDataFrame

# The maximum measured table size for a broadcast join.
BROADCAST_BYTES = 32 << 20

# A key is salted when its row count exceeds both HOT_KEY_ROWS and the total row count divided by MAX_HOT_KEYS.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 10_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``. Null is treated as a regular key.

    Using an aggregate instead of a window lets each task shuffle just one row per key, so a hot key's
    duplicates never all land in one partition.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_latest")
    )
    return latest_df.select(
        *(
            name if name in keys else col("_latest")[name].alias(name)
            for name in rows.columns
        )
    )


def can_broadcast(table_bytes: int | None) -> bool:
    """Return whether the table size is known and within the broadcast threshold."""
    return table_bytes is not None and table_bytes <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with at most a few rows per key.

    The table is broadcast if its measured size is given and small enough. Otherwise both sides are shuffled,
    and adaptive query execution (AQE) splits skewed partitions across tasks. AQE only does this when both
    sides come directly from a shuffle, which is not the case for a table just grouped by the join key.
    Adding the key's hash to the join keys forces that shuffle.
    """
    if can_broadcast(table_bytes):
        return rows.join(broadcast(table), key, how)
    key_hash = xxhash64(key)
    rows = rows.withColumn("_key_hash", key_hash)
    table = table.withColumn("_key_hash", key_hash)
    return rows.join(table, ["_key_hash", key], how).drop("_key_hash")


def salted_lookup_join(
    staged: StagedDataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join like ``lookup_join``, but salt hot keys. Use when lookup rows may be far wider than the distinct staged rows.

    AQE detects skew from a join's input size, so it would miss a hot key with a very large output.
    Instead, rows are counted by key, each hot key's rows are hashed into shards, and only the lookup rows
    of hot keys are replicated across shards. Fewer than ``MAX_HOT_KEYS`` keys are broadcast.
    """
    rows_per_shard = max(hot_key_rows, math.ceil(staged.size / MAX_HOT_KEYS))
    if staged.size <= rows_per_shard:
        return staged.rows.join(table, key, how)
    key_hash = xxhash64(key).alias("_key_hash")
    shard_counts_df = staged.rows.groupBy(key_hash).agg(
        ceil(count("*") / rows_per_shard).alias("_shards")
    )
    hot_keys_df = broadcast(shard_counts_df.filter(col("_shards") > 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys_df, "_key_hash", "left")
            .select(*df.columns, salt.alias("_salt"))
        )

    num_shards = coalesce("_shards", lit(1))
    salted_df = add_salt(staged.rows, pmod(xxhash64(*staged.rows.columns), num_shards))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_shards - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def first_event_after(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    max_delay: int,
) -> DataFrame:
    """As-of join each row to the earliest event with the same key, from 0 to ``max_delay`` after the row.

    Adds an ``event`` struct of ``delay`` and ``id``, null if unmatched. Times are integers. Ties go to the lowest id.

    A range join would pair every row of a hot key with every nearby event. Instead, the distinct times of both
    sides are unioned and partitioned by key and time bucket of width ``max_delay``, and a window finds the next
    event for each time. Events are also replicated to the previous bucket, whose rows they may match.
    """
    join_key = struct(key, time_col).alias("_moment")
    bucket = call_function(
        "div", col(time_col) - pmod(time_col, max_delay), lit(max_delay)
    )
    row_times_df = rows.select(key, time_col, bucket.alias("_span"))
    event_times_df = events.select(
        key,
        time_col,
        explode(array(bucket, bucket - 1)).alias("_span"),
        col(id_col).alias("_id"),
    )
    timeline_df = (
        row_times_df.unionByName(event_times_df, allowMissingColumns=True)
        .groupBy(key, "_span", time_col)
        .agg(F.min("_id").alias("_id"), bool_or(col("_id").isNull()).alias("_asked"))
    )
    lookahead_window = (
        Window.partitionBy(key, "_span")
        .orderBy(desc(time_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    event = when(
        col("_id").isNotNull(),
        struct(col(time_col).alias("time"), col("_id").alias("id")),
    )
    delay = col("_next.time") - col(time_col)
    matches_df = (
        timeline_df.withColumn(
            "_next", last(event, ignorenulls=True).over(lookahead_window)
        )
        .filter(col("_asked") & (delay <= max_delay))
        .select(
            join_key,
            struct(delay.alias("delay"), col("_next.id").alias("id")).alias("event"),
        )
    )
    return lookup_join(rows.select("*", join_key), matches_df, "_moment").drop(
        "_moment"
    )

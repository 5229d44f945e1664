"""Shared row filters, random sampling and the train/test split.

Sampling hashes each row's id, so results do not depend on retries, row order or file layout.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, when, xxhash64

from marketsift.functions.text import is_filled

SEED = 42

_HASH_BUCKETS = 1 << 30


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a predicate pushdown barrier, so that later filters do not recompute it.

    With a plain ``withColumn``, Spark inlines the expression into every downstream filter that references it.
    A generator's output is opaque to that optimisation, so it is evaluated once per row.
    """
    return df.withColumn(name, explode(array(expr)))


def add_pushdown_barriers(df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``with_pushdown_barrier`` to existing derived columns."""
    return reduce(
        lambda acc, name: with_pushdown_barrier(acc, name, col(name)), columns, df
    )


def drop_blank(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of the columns is null or only whitespace."""
    return df.filter(reduce(and_, map(is_filled, columns)))


def drop_placeholders(
    df: DataFrame, column: str, placeholders: Iterable[str]
) -> DataFrame:
    """Drop rows in which the column is null or a placeholder that collectors write for "unknown"."""
    return df.filter(~col(column).isin(*placeholders))


def outliers(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return the rows below ``low`` or above ``high``, with a ``side`` column naming the violated bound."""
    value = col(column)
    outliers_df = add_pushdown_barriers(df, column).filter(
        ~value.between(low, high) & ~value.isNaN()
    )
    return outliers_df.withColumn("side", when(value < low, "low").otherwise("high"))


def _is_sampled(key: str, fraction: float, seed: int, salt: str) -> Column:
    """Build a predicate that selects a fraction of the keys. Different salts give independent samples."""
    return pmod(xxhash64(lit(f"{salt}:{seed}"), key), _HASH_BUCKETS) < round(
        fraction * _HASH_BUCKETS
    )


def sample_rows(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample rows without replacement, keeping each with probability ``fraction``."""
    return df.filter(_is_sampled(key, fraction, seed, "sample"))


def mark_test_rows(
    df: DataFrame, key: str, test_fraction: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag marking the rows held out from training."""
    return df.withColumn("is_test", _is_sampled(key, test_fraction, seed, "test"))

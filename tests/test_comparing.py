"""Test change detection between table versions and feature distribution drift."""

import math

import numpy as np
import pytest

from marketsift import Store
from marketsift.operators.comparing import population_shift
from marketsift.plans.rentals.listings import stored_table_changes
from marketsift.sources.tables import create_small_dataframe
from tests.test_screening import get_exchange_columns


def test_reports_added_removed_and_changed_rows_per_version(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    schema = "link string, title string, price double"
    v1_df = create_small_dataframe(
        spark,
        [(None, "x", 1.0), ("a", None, 1.0), ("b", "y", math.nan), ("c", None, None)],
        schema,
    )
    v2_df = create_small_dataframe(
        spark,
        [(None, "z", 2.0), ("a", "", 1.0), ("b", "y", math.nan), ("d", None, None)],
        schema,
    )
    store.replace("ads", v1_df)
    store.replace("ads", v2_df)
    store.replace(
        "ads", v2_df.selectExpr("*", "if(link = 'a', map('k', 1), NULL) AS `new.tags`")
    )
    store.replace("ads", v1_df.limit(0))
    store.restore("ads", 1)

    changes_df = stored_table_changes(spark, store, "ads")
    assert set(changes_df.collect()) == {
        (2, None, "changed", "title,price"),
        (2, "a", "changed", "title"),
        (2, "c", "removed", None),
        (2, "d", "added", None),
        (3, "a", "changed", "new.tags"),
        *((4, link, "removed", None) for link in (None, *"abd")),
        *((5, link, "added", None) for link in (None, *"abc")),
    }
    (shuffled_columns,) = get_exchange_columns(changes_df)
    assert (
        shuffled_columns.count("struct<_0:bigint") == 2
    ), "the old and the new title travel as hashes"
    assert [
        stored_table_changes(spark, store, "ads", since=version).count()
        for version in (4, 5)
    ] == [4, 0]
    with pytest.raises(LookupError, match="no version 6"):
        stored_table_changes(spark, store, "ads", since=6)


@pytest.mark.parametrize("task_rows", [100, 100_000])
def test_population_stability_index_matches_numpy_for_any_partition_size(
    spark, task_rows
):
    rng = np.random.default_rng(3)
    schema = "moved double, same double, absent double"
    old = rng.normal(size=900).round(2)
    new = rng.normal(1, size=900).round(2)
    old[:300] = 0
    baseline_df = create_small_dataframe(
        spark, [*zip(old, old, old), (math.nan, math.inf, None)], schema
    )
    current_df = create_small_dataframe(spark, zip(new, old, [None] * 900), schema)
    shifts_df = population_shift(
        baseline_df, current_df, baseline_df.columns, task_rows=task_rows
    )

    counts = np.array(
        [
            np.bincount(np.minimum(np.searchsorted(np.sort(old), x) // 90, 9))
            for x in (old, new)
        ]
    )
    smoothed_counts = counts[:, counts.any(axis=0)] + 0.5
    expected, observed = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    psi = ((observed - expected) * np.log(observed / expected)).sum()
    assert dict(
        shifts_df.select("feature", "feature_shift").collect()
    ) == pytest.approx({"moved": psi, "same": 0})

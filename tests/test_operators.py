"""Test generic operators against brute-force results, above and below each size threshold."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from marketsift.operators.cards import Field, extract_page_fields
from marketsift.operators.categories import Codebook
from marketsift.operators.components import connected_components
from marketsift.operators.merging import (
    first_event_after,
    latest_per_key,
    lookup_join,
    salted_lookup_join,
)
from marketsift.operators.ordering import top_n_per_group, number_rows, running_total
from marketsift.operators.profiling import box_statistics, exact_percentiles
from marketsift.workspace import stage, stage_as_table


def random_skewed_key(rng):
    """Return a random key, where one hot value and null each occur about a third of the time."""
    return rng.choice(["hot", None, f"k{rng.randrange(20)}"])


def test_latest_per_key_deduplicates_null_keys_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 9),
            ("a", 2, 1),
            ("a", 2, 3),
            ("a", 2, 3),
            (None, 1, 4),
            (None, 0, 5),
        ],
        "k string, t int, id int",
    )
    latest_df = latest_per_key(df, ["k"], ["t", "id"])
    assert Counter(latest_df.collect()) == Counter([("a", 2, 3), (None, 1, 4)])
    assert Counter(latest_per_key(latest_df, ["k"], ["t", "id"]).collect()) == Counter(
        latest_df.collect()
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_splits_skewed_partition_after_aggregation(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 512) AS body"
    )
    lookup_df = session.range(120_000).groupBy(expr("id DIV 2 AS key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, "key", how).selectExpr(
        "sum(count)", "count(body)"
    )
    assert joined_df.collect() == [(120_000, 60_000)]
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_spreads_hot_keys_without_adaptive_execution(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key", "id"
    )
    lookup_df = session.range(0, 3000, 2).selectExpr("id AS key", "-id AS detail")
    joined_df = salted_lookup_join(
        stage(skewed_df), lookup_df, "key", how, hot_key_rows=20
    )
    joined_rows = joined_df.select("*", spark_partition_id()).collect()
    assert Counter(row[:3] for row in joined_rows) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert max(Counter(row[3] for row in joined_rows if row.key == 0).values()) < 500


@pytest.mark.parametrize(
    "task_rows", [25, 300, 10_000], ids=["sliced", "small groups", "small table"]
)
def test_running_totals(spark, task_rows):
    rng = random.Random(2)
    rows = [
        (random_skewed_key(rng), position, rng.randrange(5)) for position in range(600)
    ]
    key_totals, running_totals = Counter(), {}
    for key, position, amount in reversed(rows):
        key_totals[key] += amount
        running_totals[position] = key_totals[key]
    staged = stage(spark.createDataFrame(rows, "key string, position int, amount int"))
    result_df = running_total(staged, ["key"], [desc("position")], "amount", task_rows)
    assert Counter(result_df.collect()) == Counter(
        (*row, running_totals[row[1]], key_totals[row[0]]) for row in rows
    )


def test_size_estimates_do_not_compound_in_a_loop(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = stage_as_table(df.join(df, "id")).rows
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000


def test_row_numbers_are_global_across_partitions(spark):
    staged = stage(spark.range(500).selectExpr("id", "id % 3 AS tier"))
    numbered_df = number_rows(staged, [desc("tier"), "id"], "place", task_rows=40)
    expected = sorted(range(500), key=lambda n: (-(n % 3), n))
    assert sorted(numbered_df.select("place", "id").collect()) == list(
        enumerate(expected, 1)
    )


def test_top_n_per_group(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 4997, 'hot', 'cold') AS key", "5000 - id AS position"
    )
    top_n = top_n_per_group(df, ["key"], ["position"], 4)
    assert sorted(top_n.collect()) == [
        *(("cold", n, n) for n in (1, 2, 3)),
        *(("hot", n + 3, n) for n in (1, 2, 3, 4)),
    ]


@pytest.mark.parametrize("task_rows", [20, 10_000], ids=["sliced", "small"])
def test_percentiles_and_box_statistics_match_numpy(spark, task_rows):
    rng = random.Random(3)
    rows = [
        (random_skewed_key(rng), rng.choice([7.0, rng.lognormvariate(2, 1)]))
        for _ in range(500)
    ] + [("single", 3.0)]
    df = spark.createDataFrame(
        [*rows, ("hot", math.nan), ("hot", math.inf), ("void", None)],
        "key string, v double",
    )
    groups = {key: np.array([v for k, v in rows if k == key]) for key, _ in rows}

    percentiles_df = exact_percentiles(
        df, "key", "v", {"low": 0, "p01": 0.01, "p99": 0.99, "high": 1}, task_rows
    )
    assert {key: stats for key, *stats in percentiles_df.collect()} == {
        key: pytest.approx([len(values), *np.percentile(values, [0, 1, 99, 100])])
        for key, values in groups.items()
    }

    box_stats = {
        key: stats
        for key, *stats in box_statistics(df, "key", "v", task_rows).collect()
    }
    assert box_stats.keys() == groups.keys()
    for key, values in groups.items():
        q1, median, q3 = np.percentile(values, [25, 50, 75])
        inliers = values[abs(values - (q1 + q3) / 2) <= 2 * (q3 - q1) + 1e-9]
        assert box_stats[key] == pytest.approx(
            [
                len(values),
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                len(values) - len(inliers),
            ]
        )


@pytest.mark.parametrize("size_bytes", [0, 1 << 40], ids=["broadcast", "shuffled"])
def test_unseen_labels_get_same_code_as_null(spark, size_bytes):
    train_df = spark.createDataFrame(
        [(label,) for label in [None, None, None, "b", "b", "a", "B"]], "brand string"
    )
    fitted = Codebook.fit(train_df, ["brand"])
    codebook = Codebook(fitted.entries, fitted.unknown_codes, size_bytes)
    encoded_df = codebook.encode(train_df.union(spark.sql("SELECT 'new'")))
    assert encoded_df.count() == 8
    assert dict(encoded_df.collect()) == {"b": 0, "B": 1, "a": 2, None: 3, "new": 3}


@pytest.mark.parametrize("task_edges", [1, 10_000], ids=["many tasks", "one task"])
def test_connected_components(spark, task_edges):
    rng = random.Random(5)
    path_nodes = rng.sample(range(100, 140), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((250, n) for n in range(200, 300)),
        (500, 500),
    ]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_edges
    )
    assert sorted(result_df.collect()) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_first_event_after(spark):
    rng = random.Random(6)
    rows = [
        (random_skewed_key(rng) or "hot", rng.randrange(-100, 100), n)
        for n in range(400)
    ]
    events = [
        (random_skewed_key(rng) or "hot", rng.randrange(-100, 100), n)
        for n in range(150)
    ]
    by_key = defaultdict(list)
    for key, time, event_id in events:
        by_key[key].append((time, event_id))
    expected = {
        n: min(
            ((t - time, e) for t, e in by_key[key] if 0 <= t - time <= 10), default=None
        )
        for key, time, n in rows
    }
    input_dfs = [
        spark.createDataFrame(records, "key string, time long, n long")
        for records in (rows, events)
    ]
    result_df = first_event_after(*input_dfs, "key", "time", "n", 10)
    assert sorted(result_df.select("n", "event").collect()) == sorted(expected.items())


def test_parses_page_with_invalid_utf8(spark):
    # Synthetic page "<b>a?</b>", where "?" is an invalid UTF-8 byte.
    pages_df = spark.sql("SELECT 1 AS page_id, string(X'3C623E61FF3C2F623E') AS html")
    assert extract_page_fields(pages_df, ["page_id"], text=Field("b")).collect() == [
        (1, "a�")
    ]

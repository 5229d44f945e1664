"""Test that source mixing follows the weights, is deterministic and respects the repetition cap."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from marketsift.llm.mixing import mix_sources, repetition_rates, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
    split_words,
)


def allocate_budget(sizes, weights, budget=1.0):
    """Compute the expected target size of each source, capping one source at a time."""
    targets, uncapped = {}, dict(weights)
    while uncapped:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            source
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped.items()
            }
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del uncapped[over_cap[0]]
    return targets


@pytest.mark.parametrize("budget", [0.0, 0.1, 1.0, 2.9, 5.0])
def test_redistributes_excess_until_no_target_exceeds_cap(spark, budget):
    sizes = {"a": 1, "b": 50, "c": 80, "d": 1000, "e": 0, None: 300}
    weights = dict(zip(sizes, (3.0, 2.0, 2.0, 1.0, 5.0, 0.5)))
    rows = [(source, sizes[source], weights[source]) for source in sizes]
    rates = repetition_rates(
        spark.createDataFrame(rows, "source string, source_size long, weight double"),
        budget,
    )
    assert {row.source: row.target for row in rates.collect()} == pytest.approx(
        allocate_budget(sizes, weights, budget)
    )


def test_copy_count_is_stochastically_rounded_repetition_rate(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id < 2000, 'rare', 'common') AS source"
    )
    mix = mix_sources(docs, {"rare": 1, "common": 1}).collect()
    copies = Counter(row.doc_id for row in mix)
    assert {copies[doc_id] for doc_id in range(2000)} == {2, 3}
    assert {copies[doc_id] for doc_id in range(2000, 9000)} == {0, 1}
    assert Counter(row.source for row in mix) == pytest.approx(
        {"rare": 4500, "common": 4500}, rel=0.03
    )
    assert len({(row.doc_id, row.copy) for row in mix}) == len(mix)
    assert sorted(
        mix_sources(docs.repartition(7), {"rare": 1, "common": 1}).collect()
    ) == sorted(mix)
    split_weights = spark.createDataFrame(
        [("rare", 0.5), ("rare", 0.5), ("common", 1.0)], "source string, weight double"
    )
    assert sorted(mix_sources(docs, split_weights).collect()) == sorted(mix)
    assert sorted(
        mix_sources(docs, {"rare": 1, "common": 1}, seed=1).collect()
    ) != sorted(mix)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None, None),
        (1, "", "en", None),
        *[(2, "x " * 50_000, "en", "a")] * 2,
        (3, "y", "en", "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "Copy", lit("replaced")
    )
    mix = mix_sources(docs, {None: 1, "a": 1}, size=lit(1), budget=1.6).collect()
    assert Counter(row.doc_id for row in mix) == {None: 2, 1: 2, 2: 4}
    assert preserves_conflicting_columns(mix) and {row.copy for row in mix} == {0, 1}
    assert (
        mix_sources(docs.limit(0), {"a": 1}).collect()
        == mix_sources(docs, {"a": 0, "b": math.nan}).collect()
        == []
    )


def test_source_mix_matches_targets_on_sample_table(spark, sample_dir, tmp_path):
    edge_cases = [
        (-1 - i, text, None, [None, "Z", "é"][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .drop("n_chars")
        .union(documents(spark, edge_cases))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs_by_id = {row.doc_id: row for row in docs.collect()}
    sizes = Counter()
    for row in docs_by_id.values():
        sizes[row.source] += len(split_words(row.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_budget(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )

    mix = source_mix(spark, str(tmp_path)).collect()
    sampled_sizes = Counter()
    variances = Counter()
    assert sorted(row.doc_id for row in mix) == sorted(docs_by_id)
    for row in mix:
        assert (row.size, row.source_size) == (
            len(split_words(docs_by_id[row.doc_id].text)),
            sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
        variances[row.source] += row.size**2 / 4
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 4 * math.sqrt(variances[source])
        for source in sizes
    )


def test_report_lists_duplicate_rows_separately(spark, tmp_path):
    rows = [(1, prose(1, 10), "en", "small")] * 2 + [(2, prose(2, 500), "en", "large")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = source_mix(spark, str(tmp_path)).collect()
    assert [
        (row.size, row.source_size, row.taken) for row in report if row.doc_id == 1
    ] == [(10, 20, 30)] * 2

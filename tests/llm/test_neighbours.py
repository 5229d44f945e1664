"""Test the permutation index against a brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from marketsift.llm.neighbours import (
    build_index,
    embedding_neighbours,
    nearest_neighbours,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.tables import read_table_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids):
    """Return {(query_id, vec_id): (rank, cosine similarity)} for each query's five nearest neighbours."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    norms = np.linalg.norm(matrix, axis=1)
    nearest = {}
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1) / (
            norms * np.linalg.norm(vectors[query_id])
        )
        top_k = [i for i in np.lexsort((ids, -scores))[:6] if ids[i] != query_id][:5]
        nearest |= {
            (query_id, ids[i]): (rank, pytest.approx(scores[i], abs=1e-14))
            for rank, i in enumerate(top_k, 1)
        }
    return nearest


def collect_neighbours(df):
    return {(row.query_id, row.vec_id): (row.rank, row.score) for row in df.collect()}


def assert_recall(actual, expected):
    common_pairs = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(common_pairs) >= 0.9 * len(expected)
    assert all(actual[pair][1] == expected[pair][1] for pair in common_pairs)


def test_recall_on_sample_table(spark, sample_dir):
    vectors = {
        row.vec_id: row.embedding for row in read_table_rows(sample_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    assert_recall(collect_neighbours(embedding_neighbours(spark, sample_dir)), expected)


def test_recall_across_shards_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).normal(size=(12_000, 64))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    index = build_index(df)
    queries = df.filter("vec_id % 100 = 0")
    expected = brute_force_neighbours(vectors, range(0, 12_000, 100))
    assert_recall(
        collect_neighbours(
            nearest_neighbours(index, queries, shard_vectors=5000, block_queries=50)
        ),
        expected,
    )
    assert (
        collect_neighbours(
            nearest_neighbours(index, queries, rerank_share=1, shard_vectors=5000)
        )
        == expected
    )


@pytest.mark.parametrize("noise", [1e-5, 1e-4, 1e-3])
def test_recall_with_near_duplicate_vectors(spark, noise):
    matrix = np.random.default_rng(2).normal(size=(9_000, 64))
    matrix[::3] = matrix[0] + noise * matrix[::3]
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    actual = collect_neighbours(
        nearest_neighbours(build_index(df), df.filter(df.vec_id % 100 == 0))
    )
    assert_recall(actual, brute_force_neighbours(vectors, range(0, 9_000, 100)))
    assert brute_force_neighbours(vectors, range(0, 9_000, 300)).keys() <= actual.keys()


def test_searches_only_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for dim, ids in {
        8: range(600),
        32: range(1000, 1400),
        3: range(2000, 2002),
    }.items():
        vectors = dict(zip(ids, rng.normal(size=(len(ids), dim)).tolist()))
        rows += vectors.items()
        expected |= brute_force_neighbours(vectors, ids[::20])
    df = spark.createDataFrame(rows, SCHEMA)
    actual = collect_neighbours(
        nearest_neighbours(
            build_index(df), df.filter("vec_id % 20 = 0"), shard_vectors=250
        )
    )
    assert_recall(actual, expected)
    assert (2000, 2001) in actual


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1e-300, 0.0]),
        (1, [1e300, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], SCHEMA
        )
    )
    actual = nearest_neighbours(
        build_index(df), df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(actual.collect()) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, -1.0)]
    for small_df in (df.limit(0), df.filter("vec_id = 3")):
        assert nearest_neighbours(build_index(small_df), small_df).collect() == []

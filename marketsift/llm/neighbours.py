"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots. The index is hash-partitioned into shards of
bounded size, and each shard builds an inverted index with one posting list per pivot. A query probes the lists
of its nearest pivots, ranks candidates by the Spearman footrule distance between the two pivot orderings, and
reranks the top ones by exact cosine similarity. The footrule cannot distinguish near-duplicates, so reranking
continues while the latest candidates score close to the top results. Every query block searches every shard.

Cosine similarity is undefined for vectors of different dimensions, so each dimension has its own pivots and shards.
"""

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    exists,
    explode,
    forall,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_element_at,
    xxhash64,
)

from marketsift.llm.tasks import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    distribute_library,
)
from marketsift.workspace import StagedDataFrame, stage_as_table

PIVOTS = 2048
PREFIX = 48
PROBES = 128
RERANK_SHARE = 0.08
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 65_536
MAX_LENGTHS = 128

# Minimum number of candidates to rerank per requested neighbour, regardless of shard size.
_MIN_RERANK_CANDIDATES = 16
# Cosine similarities within this tolerance are too close for the footrule to rank reliably.
_TIE_TOLERANCE = 1e-3
_VECTORS_PER_BATCH = 1024
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PermutationIndex:
    """An index whose staged ``entries`` hold each vector's ``id``, ``vector`` and ``nearest`` pivots.

    ``pivots`` maps each dimension to its unit-norm pivots, and ``vectors`` to its approximate vector count.
    """

    pivots: Mapping[int, np.ndarray]
    vectors: Mapping[int, int]
    entries: StagedDataFrame


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _scale_with_norms(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their L2 norms.

    Each vector is scaled by a power of two, which is exact and keeps its squared components in range.
    """
    vectors = _to_matrix(list_array).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["vector"])
    return (
        (dim, rows.filter(pc.equal(dims, dim))) for dim in dims.unique().to_pylist()
    )


def _lookup_by_dimension(mapping: Mapping[int, int]) -> Column:
    """Look up each row's vector dimension in ``mapping``, returning null if it is missing."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string,int>"),
        size("vector").cast("string"),
    )


def _rank_pivots(batches: Batches, pivots: Broadcast, most: int) -> Batches:
    for dim, rows in (
        group for batch in batches for group in _group_by_dimension(batch)
    ):
        count = min(most, len(pivots.value[dim]))
        for start in range(0, len(rows), _VECTORS_PER_BATCH):
            chunk = rows[start : start + _VECTORS_PER_BATCH]
            distances = (
                _scale_with_norms(chunk["vector"])[0].astype(np.float32)
                @ -pivots.value[dim].T
            )
            nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
            order = np.argsort(
                np.take_along_axis(distances, nearest, axis=1), axis=1, kind="stable"
            )
            ranked_pivots = (
                np.take_along_axis(nearest, order, axis=1).astype(np.int32).ravel()
            )
            permutations = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1, dtype=np.int32) * count, ranked_pivots
            )
            yield chunk.append_column("nearest", permutations)


def _with_permutations(
    df: DataFrame, pivots: Mapping[int, np.ndarray], count: int
) -> StagedDataFrame:
    deduplicated = (
        df.filter(size("vector").isin(list(pivots)))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    rank_pivots = partial(
        _rank_pivots, pivots=df.sparkSession.sparkContext.broadcast(pivots), most=count
    )
    schema = f"id long, vector {df.schema['vector'].dataType.simpleString()}, nearest array<int>"
    distribute_library(df.sparkSession)
    return stage_as_table(deduplicated.mapInArrow(rank_pivots, schema))


def _distinct_unit_vectors(sample: pa.Table, count: int) -> np.ndarray:
    vectors, norms = _scale_with_norms(sample.sort_by("place")["vector"])
    unit_vectors = (vectors / norms[:, None]).astype(np.float32)
    return unit_vectors[
        np.sort(np.unique(unit_vectors, axis=0, return_index=True)[1])[:count]
    ]


def _choose_pivots(
    df: DataFrame, counts_by_dim: Mapping[int, int], count: int, seed: int
) -> dict[int, np.ndarray]:
    """Select up to ``count`` distinct pivots per dimension from ``2 * count`` vectors sampled by id hash."""
    # Downsample first so that each task does not send a full sample to the task that makes the final selection.
    modulus = _lookup_by_dimension(
        {dim: max(1, n // (4 * count + 100)) for dim, n in counts_by_dim.items()}
    )
    downsampled = (
        df.withColumn("draw", xxhash64(lit(seed), "id"))
        .filter(pmod("draw", modulus) == 0)
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy(size("vector")).orderBy("draw", "vector")
    )
    sample = (
        downsampled.select("vector", rank.alias("place"))
        .filter(col("place") <= 2 * count)
        .toArrow()
    )
    return {
        dim: _distinct_unit_vectors(group, count)
        for dim, group in _group_by_dimension(sample)
    }


def build_index(
    vectors: DataFrame,
    pivots: int = PIVOTS,
    prefix: int = PREFIX,
    seed: int = 0,
    max_lengths: int = MAX_LENGTHS,
) -> PermutationIndex:
    """Index each ``(vec_id, embedding)`` row by its ``prefix`` nearest pivots out of ``pivots`` sampled vectors.

    At most ``2 * pivots`` rows are sampled per dimension; more than ``max_lengths`` distinct dimensions raises
    ``ValueError``. A row is dropped if its id is null, or if its vector is null, empty or zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored, and empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors)
    counts_by_dim = dict(
        valid_df.groupBy(size("vector"))
        .agg(approx_count_distinct("id"))
        .take(max_lengths + 1)
    )
    if len(counts_by_dim) > max_lengths:
        raise ValueError(f"the vectors have more than {max_lengths} different lengths")
    pivots_by_dim = _choose_pivots(valid_df, counts_by_dim, pivots, seed)
    return PermutationIndex(
        pivots_by_dim,
        counts_by_dim,
        _with_permutations(valid_df, pivots_by_dim, prefix),
    )


class _InvertedFile:
    """Inverted index for one shard, mapping each pivot to the vectors whose prefix contains it and its rank there."""

    def __init__(self, entries: pa.Table, pivots: int, count: int):
        entries = entries.sort_by("id")
        # Only the first ``count`` duplicates of a vector can be returned. Keep one extra in case one is the query.
        group_ids = np.unique(
            _to_matrix(entries["vector"]), axis=0, return_inverse=True
        )[1].ravel()
        order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        entries = entries.take(np.sort(order[rank_in_group <= count]))

        self.ids = entries["id"].to_numpy()
        self.vectors, self.norms = _scale_with_norms(entries["vector"])
        prefixes = _to_matrix(entries["nearest"])
        self._members, self._ranks = np.divmod(
            np.argsort(prefixes.ravel(), kind="stable"), prefixes.shape[1]
        )
        self._sizes = np.bincount(prefixes.ravel(), minlength=pivots)
        self._starts = sizes_to_offsets(self._sizes)

    def candidates(self, query_pivots: np.ndarray, count: int) -> Iterator[np.ndarray]:
        """Yield all vector indices in batches of increasing footrule distance from ``query_pivots``.

        The first batch has ``count`` candidates and each later batch doubles the total. Ties are never split.

        A pivot missing from either ordering is ranked just after the query's last pivot. The distance is then a
        constant minus twice the score of each shared pivot, so only the query's posting lists need to be read.
        """
        sizes = self._sizes[query_pivots]
        postings = concat_ranges(self._starts[query_pivots], sizes)
        max_ranks = np.maximum(
            self._ranks[postings], np.repeat(np.arange(len(query_pivots)), sizes)
        )
        scores = np.bincount(
            self._members[postings],
            np.maximum(len(query_pivots) - max_ranks, 0),
            len(self.ids),
        )
        num_yielded, previous_threshold = 0, math.inf
        while num_yielded < len(scores):
            num_excluded = max(len(scores) - max(count, 2 * num_yielded), 0)
            threshold = np.partition(scores, num_excluded)[num_excluded]
            batch = np.flatnonzero(
                (scores >= threshold) & (scores < previous_threshold)
            )
            yield batch
            num_yielded = num_yielded + len(batch)
            previous_threshold = threshold


def _search_shard(
    entries: pa.Table, queries: pa.Table, pivots: int, count: int, rerank_share: float
) -> pa.Table:
    if not len(entries) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    shard = _InvertedFile(entries, pivots, count)
    min_candidates = max(
        _MIN_RERANK_CANDIDATES * count, math.ceil(rerank_share * len(shard.ids))
    )
    results = []
    for query_id, query_pivots, vector, norm in zip(
        queries["id"].to_numpy(),
        _to_matrix(queries["nearest"]),
        *_scale_with_norms(queries["vector"]),
    ):
        best_ids = np.empty(0, np.int64)
        best_scores = np.empty(0)
        num_reranked = 0
        # Rerank in two halves, so the second shows whether the footrule ranked the best candidates first.
        for batch in shard.candidates(query_pivots, min_candidates // 2 + 1):
            candidates = batch[shard.ids[batch] != query_id]
            cosines = (shard.vectors[candidates] * vector).sum(axis=1) / (
                shard.norms[candidates] * norm
            )
            ids = np.concatenate([best_ids, shard.ids[candidates]])
            scores = np.concatenate([best_scores, cosines])
            top_k = np.lexsort((ids, -scores))[:count]
            best_ids = ids[top_k]
            best_scores = scores[top_k]
            num_reranked = num_reranked + len(batch)
            is_near_top_k = (
                cosines >= best_scores.min(initial=math.inf) - _TIE_TOLERANCE
            ).any()
            if num_reranked >= min_candidates and not is_near_top_k:
                break
        results.append((np.full(len(best_ids), query_id), best_ids, best_scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    count: int = 5,
    probes: int = PROBES,
    rerank_share: float = RERANK_SHARE,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours of each ``(vec_id, embedding)`` query.

    A query probes the posting lists of its ``probes`` nearest pivots and reranks at least ``rerank_share`` of each
    shard. The candidate set doubles whenever its latest half contains a score in or near the top ``count``.
    With ``rerank_share=1`` the search is exact.

    Returns ``(query_id, rank, vec_id, score)``, where the score is the double-precision cosine similarity of the
    original vectors and ties go to the smaller id. The query's own id and vectors of other dimensions are
    excluded. Queries are filtered and deduplicated as in ``build_index``; invalid queries and those with no
    candidates produce no rows.
    """
    staged_queries = _with_permutations(
        _filter_valid_vectors(queries), index.pivots, probes
    )
    num_shards = _lookup_by_dimension(
        {dim: math.ceil(n / shard_vectors) for dim, n in index.vectors.items()}
    )
    num_blocks = max(1, math.ceil(staged_queries.size / block_queries))
    dim_col = size("vector").alias("length")
    entries = index.entries.rows.select(
        "*",
        dim_col,
        pmod(xxhash64("id"), num_shards).cast("int").alias("shard"),
        explode(sequence(lit(0), lit(num_blocks - 1))).alias("block"),
    )
    shard_queries = staged_queries.rows.select(
        "*",
        dim_col,
        explode(sequence(lit(0), num_shards - 1)).alias("shard"),
        pmod(xxhash64("id"), num_blocks).cast("int").alias("block"),
    )
    num_pivots = max(map(len, index.pivots.values()), default=0)

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, num_pivots, count, rerank_share)

    cogrouped = entries.groupBy("length", "shard", "block").cogroup(
        shard_queries.groupBy("length", "shard", "block")
    )
    shard_results = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= count)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return nearest_neighbours(build_index(vectors), queries, count=5)

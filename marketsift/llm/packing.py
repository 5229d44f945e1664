"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces are hash-partitioned into pools of bounded size, and each pool is packed independently. The packer
receives only the pool's length histogram; a join then assigns each piece to a slot planned for its length.
Token ids therefore never reach the packing task, and duplicate lengths add almost no cost.

When the token ids must be stored too, that join would shuffle all of them. ``pack_in_place`` avoids the shuffle
by building pools within each partition, at the cost of one partially filled sequence per pool.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from marketsift.llm.frames import restore, isolate_input_columns, spread
from marketsift.llm.tasks import Batches, sizes_to_offsets, distribute_library
from marketsift.llm.tokenizing import (
    ID_TYPE,
    Encoding,
    count_tokens,
    tokenize,
    resolve_tokenizer_path,
)
from marketsift.workspace import stage_as_table

CAPACITY = 2048
POOL_PIECES = 200_000
POOL_TOKENS = 16 << 20


class _RemainingLengths:
    """Sorted multiset of the lengths that have not been packed yet."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def take(self, length: int, count: int = 1) -> None:
        self.counts[length] -= count
        if count and not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1

    def longest(self, free_space: int) -> int:
        """Return the largest length that fits in ``free_space``, or 0 if none does."""
        n_fitting = bisect_right(self.lengths, free_space)
        return self.lengths[n_fitting - 1] if n_fitting else 0

    def tightest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the best-fitting pair of lengths, if any. Ties go to the most balanced pair, to save short pieces."""
        best = ()
        for shorter in reversed(
            self.lengths[: bisect_right(self.lengths, free_space // 2)]
        ):
            longer = self.longest(free_space - shorter)
            if longer + shorter > sum(best) and (
                longer > shorter or self.counts[shorter] > 1
            ):
                best = longer, shorter
                if longer + shorter == free_space:
                    break
        return best


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack a length histogram into bins, yielding each bin pattern (a list of lengths) and its number of bins.

    Each bin is filled greedily with the longest item that fits. If it ends up with several items, the shortest
    is replaced by the best-fitting pair of unpacked items, provided that the pair leaves less free space.
    """
    remaining = _RemainingLengths(counts)
    if (
        remaining.lengths
        and not 1 <= remaining.lengths[0] <= remaining.lengths[-1] <= capacity
    ):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    while remaining.lengths:
        pattern, free_space = [], capacity
        while length := remaining.longest(free_space):
            remaining.take(length)
            pattern.append(length)
            free_space -= length
        if (
            free_space
            and len(pattern) > 1
            and sum(pair := remaining.tightest_pair(free_space + pattern[-1]))
            > pattern[-1]
        ):
            remaining.put_back(pattern.pop())
            for length in pair:
                remaining.take(length)
                pattern.append(length)
        # Subsequent bins would repeat this pattern until one of its lengths runs out, so fill them all at once.
        pattern_counts = Counter(pattern)
        extra_bins = min(
            remaining.counts[length] // count
            for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining.take(length, extra_bins * count)
        yield pattern, extra_bins + 1


def _plan_pool(pool: int, counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Return the ``sequence_id`` and ``offset`` assigned to the ``nth`` piece of each ``length``."""
    slots, next_id = [], pool << 32
    for pattern, n_bins in best_two_fit(counts, capacity):
        sequence_ids = np.repeat(np.arange(next_id, next_id + n_bins), len(pattern))
        slots.append(
            [
                np.tile(pattern, n_bins),
                sequence_ids,
                np.tile(sizes_to_offsets(pattern)[:-1], n_bins),
            ]
        )
        next_id += n_bins
    slots = np.concatenate(slots, axis=1)
    lengths, sequence_ids, offsets = slots[:, np.argsort(slots[0], kind="stable")]
    nth = np.arange(len(lengths)) - np.searchsorted(lengths, lengths) + 1
    pool_ids = np.full_like(sequence_ids, pool)
    return pa.table(
        {
            "pool": pool_ids,
            "length": lengths,
            "nth": nth,
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )


def split_into_pieces(tokenized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split ``tokenize`` output into ``(doc_id, piece, start, length, ids)`` rows.

    Only documents longer than ``capacity`` produce multiple pieces, and rows with null or empty ``ids`` produce
    none. Duplicate rows are split independently, a null ``doc_id`` is preserved, and other columns are ignored.
    Empty input returns no rows.
    """
    starts = sequence(
        lit(0).cast("long"), count_tokens() - 1, lit(capacity).cast("long")
    )
    exploded = tokenized.filter(count_tokens() > 0).select(
        "doc_id", "ids", posexplode(starts).alias("piece", "start")
    )
    ids = substring(
        "ids", col("start") * ID_TYPE.itemsize + 1, capacity * ID_TYPE.itemsize
    )
    length = least(count_tokens() - col("start"), lit(capacity))
    return exploded.select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` (contiguous from 0) to each ``doc_id, piece, length`` row.

    Every row is assigned one slot, including duplicates and rows with a null ``doc_id``. Pieces of equal length
    are ordered by ``doc_id`` and ``piece``, so the result is deterministic. Pieces of null or zero length need no
    slot and get nulls; a piece longer than ``capacity`` raises an error. Other columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns no rows.
    """
    # Materializing the serial number keeps duplicate pieces in the same order across task retries.
    sort_keys = {
        "order": struct("doc_id", "piece"),
        "serial": monotonically_increasing_id(),
    }
    staged = stage_as_table(
        isolate_input_columns(pieces, **sort_keys, length=col("length").cast("long"))
    )
    n_pools = max(1, math.ceil(staged.size / pool_pieces))
    pooled = staged.rows.withColumn("pool", pmod(xxhash64("order", "length"), n_pools))

    def plan_slots(histogram: pa.Table) -> pa.Table:
        counts = dict(
            zip(histogram["length"].to_pylist(), histogram["count"].to_pylist())
        )
        return _plan_pool(histogram["pool"][0].as_py(), counts, capacity)

    distribute_library(pieces.sparkSession)
    histograms = (
        pooled.filter(col("length") > 0)
        .groupBy("pool", "length")
        .count()
        .groupBy("pool")
    )
    slots = histograms.applyInArrow(
        plan_slots, "pool long, length long, nth long, sequence_id long, offset long"
    )
    length_window = Window.partitionBy("pool", "length").orderBy("order", "serial")
    ranked = pooled.withColumn("nth", row_number().over(length_window).cast("long"))
    # Force a sort-merge join: Spark estimates the slots to be as small as the histograms and would broadcast them.
    assigned = ranked.join(slots.hint("merge"), ["pool", "length", "nth"], "left")
    return restore(
        assigned, pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def _iter_pools(batches: Batches, pool_tokens: int) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_tokens := n_tokens + batch["length"].to_numpy().sum()) >= pool_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if n_tokens:
        yield pa.Table.from_batches(buffer)


def _pack_partition(batches: Batches, capacity: int, pool_tokens: int) -> Batches:
    sequence_id_offset = 0
    for pool in _iter_pools(batches, pool_tokens):
        plan = _plan_pool(
            TaskContext.get().partitionId(),
            Counter(pool["length"].to_pylist()),
            capacity,
        )
        order = pc.sort_indices(
            pool, [(name, "ascending") for name in ("length", "doc_id", "piece")]
        )
        slots = plan.take(np.argsort(order))
        pool = pool.append_column(
            "sequence_id", pc.add(slots["sequence_id"], sequence_id_offset)
        )
        yield from pool.append_column("offset", slots["offset"]).to_batches()
        sequence_id_offset += len(pool)


def pack_in_place(
    pieces: DataFrame, capacity: int = CAPACITY, pool_tokens: int = POOL_TOKENS
) -> DataFrame:
    """Pack ``split_into_pieces`` output like ``pack_pieces``, but without a shuffle or a staging table.

    Each pool consists of consecutive batches of one partition, up to and including the batch that reaches
    ``pool_tokens``. Slot assignments therefore depend on the input's physical layout, so materialize the result
    before shuffling it. Every row is assigned one slot, including duplicates and rows with a null ``doc_id``, and
    ties are broken by ``doc_id`` and ``piece``. Other columns are ignored. Empty input returns no rows.
    """
    distribute_library(pieces.sparkSession)
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    pack = partial(_pack_partition, capacity=capacity, pool_tokens=pool_tokens)
    return pieces.select("doc_id", "piece", "start", "length", "ids").mapInArrow(
        pack, schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, doc_ids, offsets, ids)`` training sequences from packed pieces that include ``ids``.

    Unassigned pieces are dropped, and duplicate or null document ids appear once per piece. Other columns are
    ignored. Empty input returns no rows.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _word_level_pieces(docs: DataFrame) -> DataFrame:
    return split_into_pieces(
        tokenize(docs, Encoding(resolve_tokenizer_path("word_bpe_49k.json")))
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's slot in sequences of 2048 word-level tokens, with a checksum of its token ids.

    Null or empty text produces one piece containing the end token, and long text is split. Duplicate rows each
    get their own slots, with ties broken as in ``pack_pieces``. Other columns are ignored. Empty input returns no rows.
    """
    return pack_pieces(
        _word_level_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packing_plan_with_ids(docs: DataFrame) -> DataFrame:
    """Like ``packing_plan``, but include each piece's ``ids``, using ``pack_in_place`` to avoid shuffling them."""
    return pack_in_place(_word_level_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packing_plan(spread(docs))

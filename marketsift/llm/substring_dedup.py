"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

Merging the BWTs of a whole corpus would shuffle every suffix once per pass. Suffixes only need to be
compared if they can share a window of ``length`` bytes, so Spark co-locates those first:

1. Compute an anchor for every window (see below). A window whose anchor is unique in the corpus cannot repeat.
2. Assign every other anchor to a bucket (the ``home`` column), derived from one text range in which it occurs.
   Adjacent anchors usually share a bucket, so a copied passage is shuffled in one piece. Buckets of frequent
   anchors cover less text, and a hot anchor, too frequent for any bucket, is split by its surrounding bytes,
   its *context*. Contexts are then measured too, and those that are still hot are split into single windows.
3. In each task, distribute the passages across shards, build each shard's BWT, and merge the BWTs (see below).
   Rows with a common prefix of ``length`` form an interval, in which all but the earliest are duplicates.
4. Join the duplicate spans back to their documents and remove them.

Hashes only determine partitioning. Duplicates are found by comparing bytes, so the result is exact.

Anchors are minimizers (Roberts et al., 2004): short strings that represent the windows containing them.
A window is any ``length`` consecutive bytes, and its anchor is the substring with the smallest hash among
those of about a third of that length. Identical windows have the same anchor at the same offset, and
adjacent windows usually share an anchor.

The merge follows Holt and McMillan (Bioinformatics, 2014) and derives common prefix lengths from the pass in
which two rows diverge, as in Egidi and Manzini (SPIRE 2017). Each pass here doubles the depth instead of
adding one symbol, so a depth of 100 takes six passes.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    log,
    nullif,
    pmod,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketsift.llm.frames import NULL_ID_SENTINEL, document_key, spread, text_or_empty
from marketsift.llm.tasks import (
    Batches,
    change_mask,
    flatten_bytes,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
    distribute_library,
)

_CHUNK_WINDOWS = 1 << 16
# Anchor hash collisions only cause extra work. With this many bits, about 1% of anchors collide at 100 TB.
_ANCHOR_BITS = 48
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# The two odd multipliers of the SplitMix64 generator's output function.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Up to this many adjacent windows share a context of ``length - _BAND_WIDTH + 1`` bytes.
_BAND_WIDTH = 8

# A symbol is a byte value plus one, reserving 0 as the end-of-shard sentinel.
_SYMBOL_BITS = 9

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 2

MIN_MATCH_BYTES = 100
BUCKET_BYTES = 1 << 20
SHARD_BYTES = 1 << 16

_SHARDS_PER_MERGE = 4
_FREQUENT_ANCHOR_LOAD = 16**3
_PASSAGE_WINDOWS = 1 << 14
_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 32 << 20
_NO_WINDOW = np.iinfo(np.int64).max

# Frequent anchors have negative bucket ids. This one marks an anchor that is too frequent for any single bucket.
_HOT_BUCKET = -1

# Split at most this many of the largest contexts, which bounds the size of their broadcast.
_MAX_HOT_CONTEXTS = 100_000

_KEY_COLUMNS = ["id", "variant"]
_SPAN_SCHEMA = "id long, variant int, start int, stop int"
_SPAN_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
_PASSAGE_SCHEMA = f"{_SPAN_SCHEMA}, home long, content binary"


# --- Anchors


class AnchorRuns(NamedTuple):
    """Runs of consecutive ``windows`` that share an ``anchor``, each beginning at offset ``start`` of a ``text``."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes."""
    step = 8 if width >= 8 else 1
    mixed = np.ndarray(len(data) - step + 1, f"<u{step}", data, strides=(1,)).astype(
        np.uint64
    )
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(32)
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in (*range(0, width - step, step), width - step):
        hashes += mixed[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIERS[1]
    return hashes


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each window's anchor (leftmost on ties) and the hash at every position."""
    width = max(1, length // 3 - 1)
    hashes = _hash_windows(data, width)
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered, num_candidates = 1, length - width + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64), hashes


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[AnchorRuns]:
    """Yield runs covering all windows of the texts delimited by ``offsets``, in bounded memory for any text length."""
    boundaries = np.concatenate([offsets, offsets[1:] - length + 1])
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_WINDOWS):
        anchor_positions, hashes = _find_anchors(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + length - 1], length
        )
        is_run_start = change_mask(anchor_positions)
        is_run_start[
            boundaries[
                (boundaries >= chunk_start)
                & (boundaries < chunk_start + len(is_run_start))
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        window_counts = np.diff(starts, append=len(is_run_start))
        text_indices = np.searchsorted(offsets, starts + chunk_start, "right") - 1
        in_bounds = starts + chunk_start + length <= offsets[text_indices + 1]
        if in_bounds.any():
            starts = starts[in_bounds]
            window_counts = window_counts[in_bounds]
            text_indices = text_indices[in_bounds]
            anchors = (
                hashes[anchor_positions[starts]] >> np.uint64(64 - _ANCHOR_BITS)
            ).view(np.int64)
            # Merge consecutive runs with the same anchor, which occur in periodic text.
            group_starts = np.flatnonzero(
                change_mask(anchors) | change_mask(text_indices)
            )
            yield AnchorRuns(
                text_indices[group_starts],
                (starts + chunk_start - offsets[text_indices])[group_starts],
                np.add.reduceat(window_counts, group_starts),
                anchors[group_starts],
                np.diff(group_starts, append=len(starts)),
            )


def context_runs(passage: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Yield the byte range and context hash, ``(start, stop, hash)``, of each run of windows sharing a context.

    Windows whose anchor lies within the same band of offsets share most of their bytes, which form the
    context. Identical windows get the same context hash, while windows that share only the anchor do not.
    """
    band_width = min(_BAND_WIDTH, length)
    anchor_positions, _ = _find_anchors(np.frombuffer(passage, np.uint8), length)
    window_starts = np.arange(len(anchor_positions))
    context_starts = window_starts + (anchor_positions - window_starts) % band_width
    starts = np.flatnonzero(change_mask(context_starts))
    stops = np.append(starts[1:], len(anchor_positions)) + length - 1
    for start, stop, offset in zip(
        starts.tolist(), stops.tolist(), context_starts[starts].tolist()
    ):
        yield start, stop, xxhash.xxh3_64_intdigest(
            passage[offset : offset + length - band_width + 1]
        ) >> 1


# --- BWT construction and merging


class BurrowsWheelerTransform(NamedTuple):
    """A shard's BWT (``before``, the symbol preceding each sorted suffix) and suffix array (``starts``)."""

    before: np.ndarray
    starts: np.ndarray


class MergedTransforms(NamedTuple):
    """The ``rows`` of several BWTs in merged order, as indices into their concatenation.

    ``common`` is the greatest pass depth at which a row's suffix still matches the previous row's.
    """

    rows: np.ndarray
    common: np.ndarray


def build_shard_transform(shard: bytes) -> BurrowsWheelerTransform:
    """Build a shard's BWT, including the empty suffix, by prefix doubling on the suffixes that are still tied."""
    if len(shard) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    size = len(shard) + 1
    bits = size.bit_length()
    depth = (63 - bits) // _SYMBOL_BITS
    symbols = np.zeros(size + depth, np.uint16)
    symbols[: size - 1] = np.frombuffer(shard, np.uint8) + np.uint16(1)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= symbols[offset : offset + size]

    rows = tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(rows):
        packed = np.sort(keys << bits | tied)
        tied = packed & ((1 << bits) - 1)
        is_group_start = change_mask(packed >> bits)
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        rows = rows.take(unresolved)
        tied = tied.take(unresolved)
        keys = group_ranks.take(unresolved) << bits | ranks.take(tied + depth)
        depth *= 2
    starts = np.empty(size, np.int64)
    starts[ranks] = np.arange(size)
    return BurrowsWheelerTransform(symbols.take(starts - 1), starts)


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedTransforms:
    """Interleave the rows of several BWTs by the first ``depth`` symbols of their suffixes.

    Only the BWTs are read, not the texts. Each provides the first symbol of every row and the row of the
    suffix that starts one symbol later. The interleave begins with one block per first symbol. Each pass
    sorts a block by the blocks of its suffixes' continuations and splits it where those differ. Rows from
    the same shard are already in that order, so the stable sort only merges one sorted run per shard.
    """
    offsets = sizes_to_offsets([len(bwt) for bwt in transforms])[:-1]
    next_rows = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    symbols = np.concatenate(transforms).take(next_rows).astype(np.int64) + len(
        transforms
    )
    # Give each shard a unique sentinel so that no common prefix extends past the end of a shard.
    symbols[offsets] = np.arange(len(transforms))
    alphabet_size = (1 << _SYMBOL_BITS) + len(transforms)

    rows = np.argsort(symbols, kind="stable")
    prefix_lengths = (~change_mask(symbols.take(rows))).astype(np.int32)
    blocks = symbols
    jump_rows = next_rows
    current_depth = 1
    for bit in f"{depth:b}"[1:]:
        keys = blocks * (len(rows) + alphabet_size) + blocks.take(jump_rows)
        jump_rows = jump_rows.take(jump_rows)
        current_depth = 2 * current_depth
        if bit == "1":
            keys = keys * alphabet_size + symbols.take(jump_rows)
            jump_rows = next_rows.take(jump_rows)
            current_depth = current_depth + 1
        rows = np.argsort(keys, kind="stable")
        is_block_start = change_mask(keys.take(rows))
        np.copyto(prefix_lengths, current_depth, where=~is_block_start)
        blocks = np.empty_like(keys)
        blocks[rows] = np.cumsum(is_block_start)
    return MergedTransforms(rows, prefix_lengths)


# --- Spark job


class _Passage(NamedTuple):
    """Bytes ``start`` to ``stop`` of a document. ``content`` is None if the whole span is a known duplicate."""

    id: int
    variant: int
    start: int
    stop: int
    home: int
    content: bytes | None


def _to_record_batch(
    rows: Sequence[tuple], types: Sequence[pa.DataType]
) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], data_type)
        for i, data_type in enumerate(types)
    ]
    return pa.record_batch(columns, names=_Passage._fields[: len(types)])


def _fields_by_row(lists: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """Iterate over a list-of-structs column, producing one array per struct field for each row."""
    fields = [field.to_numpy() for field in lists.values.flatten()]
    offsets = lists.offsets.to_pylist()
    return (
        [field[start:stop] for field in fields]
        for start, stop in zip(offsets, offsets[1:])
    )


def _chunk_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in chunk_ranges(
                flatten_bytes(batch["text"])[1], _CHUNK_BYTES
            )
        )


def _find_runs(batches: Batches, length: int) -> Batches:
    """Emit one row per anchor run, located by document ``id`` and a ``place`` that packs the variant and start offset."""
    for batch in _chunk_batches(batches):
        if runs := list(anchor_runs(*flatten_bytes(batch["text"]), length)):
            text_indices, starts, window_counts, anchors, occurrences = map(
                np.concatenate, zip(*runs)
            )
            locations = (
                batch["variant"].to_numpy().astype(np.int64)[text_indices] << 32
                | starts
            )
            loads = window_counts + occurrences * (length - 1)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text_indices),
                    "place": locations,
                    "windows": window_counts,
                    "load": loads,
                    "anchor": anchors,
                }
            )


def _assign_buckets(runs: DataFrame, length: int, home_bytes: int) -> DataFrame:
    """Collect each document's ``runs`` whose anchor occurs more than once, tagged with that anchor's bucket."""
    # One occurrence of an anchor contributes fewer than ``2 * length`` bytes, and two contribute at least that many.
    anchor_stats = runs.groupBy("anchor").agg(
        F.sum("load").alias("load"), F.min("place").alias("place")
    )
    repeated_anchors = anchor_stats.filter(col("load") >= 2 * length)
    # Round loads up to a power of 16 so that adjacent anchors rarely fall into different classes.
    load = col("load")
    load_class = greatest(
        lit(_FREQUENT_ANCHOR_LOAD), F.pow(16.0, ceil(log(16.0, load)))
    )
    range_size = ceil(home_bytes * max(1, length // 3) / load_class)
    # Use integer division: ``place`` has 64 bits and would lose precision as a double.
    range_hash = shiftrightunsigned(
        xxhash64(range_size, call_function("div", col("place"), range_size)), 1
    )
    bucket = (
        when(load > home_bytes, _HOT_BUCKET)
        .when(load > _FREQUENT_ANCHOR_LOAD, bitwise_not(range_hash))
        .otherwise(range_hash)
    )
    # AQE splits a skewed anchor only if both sides of the join come directly from a shuffle. Joining on the bitwise
    # complement forces one on the bucket side, without the extra column that ``lookup_join`` would add to every run.
    join_key = bitwise_not("anchor").alias("complement")
    buckets = repeated_anchors.select(join_key, bucket.alias("home"))
    bucketed_runs = runs.select("id", "windows", "place", join_key).join(
        buckets, "complement"
    )
    start = pmod("place", 1 << 32).cast("int")
    run = struct(
        start.alias("start"), col("windows").cast("int").alias("windows"), "home"
    )
    by_document = bucketed_runs.groupBy(
        "id", shiftright("place", 32).cast("int").alias("variant")
    )
    return by_document.agg(sort_array(collect_list(run)).alias("runs"))


class _PassageEmitter:
    """Splits documents into passages, deduplicating those around frequent anchors like a map-side combiner."""

    def __init__(self, length: int):
        self._length = length
        self._earliest: dict[bytes, tuple] = {}
        self._remembered = 0

    def passages(
        self, key: tuple[int, int], text: bytes, runs: list[np.ndarray]
    ) -> Iterator[_Passage]:
        duplicate_spans = []
        for start, stop, bucket in self._stretches(*runs):
            if bucket < 0 and self._is_copy(text[start:stop], (*key, start)):
                duplicate_spans.append((start, stop))
            elif bucket != _HOT_BUCKET:
                yield _Passage(*key, start, stop, bucket, text[start:stop])
            else:
                for run_start, run_stop, context_hash in context_runs(
                    text[start:stop], self._length
                ):
                    run_start = start + run_start
                    run_stop = start + run_stop
                    if self._is_copy(text[run_start:run_stop], (*key, run_start)):
                        duplicate_spans.append((run_start, run_stop))
                    else:
                        yield _Passage(
                            *key,
                            run_start,
                            run_stop,
                            context_hash,
                            text[run_start:run_stop],
                        )
        yield from (
            _Passage(*key, start, stop, key[0], None)
            for start, stop in _merge_spans(duplicate_spans)
        )

    def windows(self, passage: _Passage) -> Iterator[_Passage]:
        """Split a passage into single windows bucketed by content hash, omitting the content of known duplicates."""
        for start in range(passage.start, passage.stop - self._length + 1):
            span = (passage.id, passage.variant, start, start + self._length)
            content = passage.content[start - passage.start :][: self._length]
            if self._is_copy(content, span[:3]):
                yield _Passage(*span, passage.id, None)
            else:
                yield _Passage(*span, xxhash.xxh3_64_intdigest(content) >> 1, content)

    def _stretches(
        self, starts: np.ndarray, window_counts: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Merge contiguous runs in the same bucket into byte ranges of bounded size."""
        stops = starts + window_counts
        first_runs = np.flatnonzero(
            change_mask(buckets) | (starts != np.roll(stops, 1))
        )
        last_runs = np.append(first_runs[1:], len(starts)) - 1
        for start, stop, bucket in zip(
            starts[first_runs].tolist(),
            stops[last_runs].tolist(),
            buckets[first_runs].tolist(),
        ):
            for chunk_start in range(start, stop, _PASSAGE_WINDOWS):
                yield chunk_start, min(
                    chunk_start + _PASSAGE_WINDOWS, stop
                ) + self._length - 1, bucket

    def _is_copy(self, content: bytes, location: tuple) -> bool:
        if self._earliest.get(content, location) < location:
            return True
        if self._remembered > _CACHE_BYTES:
            self._earliest, self._remembered = {}, 0
        self._earliest[content] = location
        self._remembered += len(content) + 200
        return False


def _emit_passages(batches: Batches, length: int) -> Batches:
    emitter = _PassageEmitter(length)
    for batch in _chunk_batches(batches):
        keys = zip(*(batch[name].to_pylist() for name in _KEY_COLUMNS))
        documents = zip(keys, batch["text"].to_pylist(), _fields_by_row(batch["runs"]))
        passages = [
            passage for document in documents for passage in emitter.passages(*document)
        ]
        yield _to_record_batch(passages, [*_SPAN_TYPES, pa.int64(), pa.binary()])


def _split_hot_passages(batches: Batches, length: int) -> Batches:
    emitter = _PassageEmitter(length)
    for batch in batches:
        passages, is_hot = batch.drop_columns("is_hot"), batch["is_hot"]
        hot_passages = map(
            _Passage,
            *(column.to_pylist() for column in passages.filter(is_hot).columns),
        )
        yield passages.filter(pc.invert(is_hot))
        yield _to_record_batch(
            [window for passage in hot_passages for window in emitter.windows(passage)],
            passages.schema.types,
        )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each document's ``id``, ``variant`` and ``text``, with the text as UTF-8 bytes."""
    keyed_docs = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return keyed_docs.select("key.*", "text")


def route_passages(
    texts: DataFrame, length: int = MIN_MATCH_BYTES, home_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return candidate duplicate passages of ``keyed_texts``, with a ``home`` bucket that co-locates identical windows."""

    def extract_passages(doc_runs: DataFrame) -> DataFrame:
        return texts.join(doc_runs, _KEY_COLUMNS).mapInArrow(
            partial(_emit_passages, length=length), _PASSAGE_SCHEMA
        )

    distribute_library(texts.sparkSession)
    run_schema = "id long, place long, windows long, load long, anchor long"
    load = col("load")
    bucketed_runs = _assign_buckets(
        texts.mapInArrow(partial(_find_runs, length=length), run_schema),
        length,
        home_bytes,
    )
    hot_runs = bucketed_runs.withColumn(
        "runs", F.filter("runs", lambda run: run["home"] == _HOT_BUCKET)
    )
    context_loads = (
        extract_passages(hot_runs.filter(F.size("runs") > 0))
        .groupBy("home")
        .agg(F.sum(F.length("content")).alias("load"))
    )
    hot_contexts = (
        context_loads.filter(load > home_bytes)
        .orderBy(load.desc(), "home")
        .limit(_MAX_HOT_CONTEXTS)
    )
    is_hot = (load.isNotNull() & col("content").isNotNull()).alias("is_hot")
    flagged_passages = (
        extract_passages(bucketed_runs)
        .join(broadcast(hot_contexts), "home", "left")
        .select(*_Passage._fields, is_hot)
    )
    return flagged_passages.mapInArrow(
        partial(_split_hot_passages, length=length), _PASSAGE_SCHEMA
    )


def _assign_shards(
    passages: Sequence[_Passage], shard_bytes: int
) -> list[list[_Passage]]:
    """Assign each passage to the smallest shard. This separates duplicates, leaving few ties in each suffix sort."""
    total_bytes = sum(len(passage.content) for passage in passages)
    shards = [
        [] for _ in range(max(_SHARDS_PER_MERGE, math.floor(total_bytes / shard_bytes)))
    ]
    sizes = [0] * len(shards)
    for passage in passages:
        smallest = sizes.index(min(sizes))
        shards[smallest].append(passage)
        sizes[smallest] += len(passage.content)
    return shards


def _deduplicate_passages(
    passages: Sequence[_Passage], length: int, shard_bytes: int
) -> tuple[list[tuple], list[_Passage]]:
    """Return the spans whose windows occur earlier among the passages, and the passages that are not full duplicates."""
    shards = _assign_shards(passages, shard_bytes)
    contents = [b"".join(passage.content for passage in shard) for shard in shards]
    transforms = [build_shard_transform(content) for content in contents]
    merged = merge_transforms([transform.before for transform in transforms], length)

    # From here on, positions are offsets into the concatenated passages of all shards.
    passages = [passage for shard in shards for passage in shard]
    sizes = np.array([len(passage.content) for passage in passages])
    offsets = sizes_to_offsets(sizes)
    window_counts = sizes - length + 1
    doc_ranks = {
        key: rank
        for rank, key in enumerate(sorted({passage[:2] for passage in passages}))
    }
    start_locations = np.array(
        [doc_ranks[passage[:2]] << 32 | passage.start for passage in passages]
    )
    locations = np.full(offsets[-1] + 1, _NO_WINDOW)
    locations[concat_ranges(offsets[:-1], window_counts)] = concat_ranges(
        start_locations, window_counts
    )
    shard_offsets = sizes_to_offsets([len(content) for content in contents])
    positions = np.concatenate(
        [
            transform.starts + offset
            for transform, offset in zip(transforms, shard_offsets)
        ]
    )

    matches_previous = merged.common == length
    interval_rows = np.flatnonzero(
        matches_previous | np.append(matches_previous[1:], False)
    )
    positions = positions.take(merged.rows.take(interval_rows))
    locations = locations.take(positions)
    interval_starts = np.flatnonzero(~matches_previous.take(interval_rows))
    earliest = np.repeat(
        np.minimum.reduceat(locations, interval_starts),
        np.diff(interval_starts, append=len(locations)),
    )
    is_duplicate = np.zeros(offsets[-1] + 1, bool)
    is_duplicate[positions[(locations > earliest) & (locations != _NO_WINDOW)]] = True

    bounds = change_mask(is_duplicate)
    bounds[offsets] = True
    bounds = np.flatnonzero(bounds)
    starts = bounds[:-1][is_duplicate[bounds[:-1]]]
    stops = bounds[1:][is_duplicate[bounds[:-1]]]
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = [
        (
            *passages[i][:2],
            passages[i].start + start,
            passages[i].start + stop + length - 1,
        )
        for i, start, stop in np.column_stack(
            [
                passage_indices,
                starts - offsets[passage_indices],
                stops - offsets[passage_indices],
            ]
        ).tolist()
    ]
    span_set = set(spans)
    return spans, list(
        dict.fromkeys(passage for passage in passages if passage[:4] not in span_set)
    )


def _find_repeats(batches: Batches, length: int, shard_bytes: int) -> Batches:
    """Find duplicate spans in passages sorted by bucket and location, a few shards at a time.

    When a bucket continues into the next merge, only its passages that are not full duplicates are carried over.
    """
    buffered, remaining_bytes = [], _SHARDS_PER_MERGE * shard_bytes
    for batch in batches:
        spans = []
        for passage in map(_Passage, *(column.to_pylist() for column in batch.columns)):
            if passage.content is None:
                spans.append(passage)
                continue
            if remaining_bytes <= 0:
                duplicate_spans, retained = _deduplicate_passages(
                    buffered, length, shard_bytes
                )
                spans += duplicate_spans
                buffered = [
                    previous for previous in retained if previous.home == passage.home
                ]
                remaining_bytes = max(
                    _SHARDS_PER_MERGE * shard_bytes,
                    sum(len(previous.content) for previous in buffered),
                )
            buffered.append(passage)
            remaining_bytes -= len(passage.content)
        yield _to_record_batch(spans, _SPAN_TYPES)
    if buffered:
        yield _to_record_batch(
            _deduplicate_passages(buffered, length, shard_bytes)[0], _SPAN_TYPES
        )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    merged = []
    for start, stop in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = merged[-1][0], stop
    return merged


def _remove_spans(batches: Batches) -> Batches:
    span_list_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in _chunk_batches(batches):
        removed_spans = [
            _merge_spans(zip(starts.tolist(), stops.tolist()))
            for starts, stops in _fields_by_row(batch["spans"])
        ]
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), removed_spans):
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            cleaned_texts.append(
                b"".join(
                    text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
                )
            )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "kept": pa.array(cleaned_texts, pa.binary()),
                "removed": pa.array(removed_spans, span_list_type),
            }
        )


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = MIN_MATCH_BYTES,
    home_bytes: int = BUCKET_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, its remaining UTF-8 bytes (``kept``) and its merged duplicate spans (``removed``).

    A byte is removed if it lies in a substring of ``length`` bytes that also starts earlier, either in a
    document with a smaller id or at a lower offset in the same one. Matches may overlap, are found in the
    original input, and never cross documents. A span may split a multi-byte character, so ``kept`` is binary.
    ``home_bytes`` (the bucket size) and ``shard_bytes`` bound task memory and do not affect the result.

    Null texts are treated as empty, and long texts are not truncated. A null id sorts first. Rows with the
    same id and text get the same result, and other ties on id are broken by a hash of the text. Other
    columns are ignored, and an empty input returns no rows.
    """
    if (
        length < 1
        or not 1 <= shard_bytes <= (MAX_SHARD_BYTES - _PASSAGE_WINDOWS - length) // 2
    ):
        raise ValueError(
            "length must be positive, and shard_bytes between 1 and about a million"
        )
    texts = keyed_texts(docs)
    passages = route_passages(texts, length, home_bytes)
    partitioned = passages.repartition("home").sortWithinPartitions(
        "home", *_KEY_COLUMNS, "start"
    )
    spans = partitioned.mapInArrow(
        partial(_find_repeats, length=length, shard_bytes=shard_bytes), _SPAN_SCHEMA
    )

    texts_with_spans = texts.join(
        spans.groupBy(*_KEY_COLUMNS).agg(
            collect_list(struct("start", "stop")).alias("spans")
        ),
        _KEY_COLUMNS,
        "left",
    )
    deduplicated = texts_with_spans.mapInArrow(
        _remove_spans,
        "id long, kept binary, removed array<struct<start: int, stop: int>>",
    )
    return deduplicated.select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"), "kept", "removed"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text lies in 100-byte substrings seen earlier, with a SHA-256 digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = remove_repeated_substrings(spread(docs), length=100)
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return deduplicated.withColumn("n_removed", n_removed).select(
        "doc_id",
        (F.length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

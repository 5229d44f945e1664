"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 bytes. Each distinct
fingerprint is indexed under every (position, byte). Pairs that share enough posting lists become
candidates, which are then verified by their exact Hamming distance.

In a single index, each posting list would hold about 1/256 of the corpus. The index is therefore partitioned
into cells keyed by the bytes at a few leading positions. Several sets of positions are used, chosen so that
any ``d`` differing bytes leave one set unchanged. An oversized cell, such as one around a heavily copied
text, is partitioned by additional bytes and then split into tiles. No matching pair is lost. Each tile emits
a spanning forest rather than all of its pairs, and connected components merges the forests.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    lpad,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from marketsift.llm.frames import (
    NULL_ID_SENTINEL,
    document_key,
    restore,
    isolate_input_columns,
    spread,
    text_or_empty,
)
from marketsift.llm.tasks import (
    Batches,
    change_mask,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
    distribute_library,
)
from marketsift.operators.components import connected_components
from marketsift.operators.forests import min_reachable_nodes
from marketsift.operators.merging import lookup_join
from marketsift.workspace import StagedDataFrame, stage_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_SIZE = 256

_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BATCH = (1 << 16) - 1
_PAIRS_PER_BATCH = 1 << 19
# Estimated size of one cell or document entry in a join's hash table.
_KEY_BYTES = 192
_NODE_SCHEMA = "struct<id: long, variant: int, fingerprint: long>"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split on ASCII
    whitespace and A to Z are lowercased. A text with fewer than ``shingle_words`` words is a single shingle,
    and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digest_batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digest_batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digest_batch) // _FINGERPRINT_BYTES
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
            pa.int64(),
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "variant": batch["variant"],
                "fingerprint": fingerprints,
            }
        )


def leading_positions(count: int, max_distance: int) -> list[tuple[int, ...]]:
    """Greedily choose sets of ``count`` byte positions so that any ``max_distance`` positions are disjoint from one."""
    uncovered = [
        set(mismatches)
        for mismatches in combinations(range(_FINGERPRINT_BYTES), max_distance)
    ]
    chosen = []
    while uncovered:
        coverage = {
            candidate: sum(mismatches.isdisjoint(candidate) for mismatches in uncovered)
            for candidate in combinations(range(_FINGERPRINT_BYTES), count)
        }
        chosen.append(max(coverage, key=coverage.get))
        uncovered = [
            mismatches
            for mismatches in uncovered
            if not mismatches.isdisjoint(chosen[-1])
        ]
    return chosen


def _leading_byte_masks(count: int, max_distance: int) -> Column:
    """Return ``leading_positions`` as an array column of bit masks."""
    masks = [
        bytes(255 * (i in positions) for i in range(_FINGERPRINT_BYTES))
        for positions in leading_positions(count, max_distance)
    ]
    return lit([int.from_bytes(mask, "little", signed=True) for mask in masks]).cast(
        "array<long>"
    )


def _assign_cells(masked_nodes: DataFrame, cell_size: int) -> tuple[DataFrame, int]:
    """Assign each ``node`` to a ``cell`` by applying its ``mask`` to its fingerprint.

    Return the assignments and the number of oversized cells. The ``parts`` column holds the number of
    parts to split an oversized cell into, and is null for other cells.
    """
    assignments = masked_nodes.select(
        "node",
        struct(
            "mask", col("node.fingerprint").bitwiseAND(col("mask")).alias("bytes")
        ).alias("cell"),
    )
    part_counts = assignments.groupBy("cell").agg(
        ceil(F.count("*") / cell_size).alias("parts")
    )
    oversized = stage_as_table(part_counts.filter(col("parts") > 2))
    return (
        lookup_join(
            assignments, oversized.rows, "cell", "left", oversized.size * _KEY_BYTES
        ),
        oversized.size,
    )


def _build_tiles(
    nodes: StagedDataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return the leading-byte ``mask`` and the ``members`` of every tile with at least two nodes."""
    min_matches = _FINGERPRINT_BYTES - max_distance
    count = next(
        (count for count in range(min_matches) if nodes.size <= cell_size * 256**count),
        min_matches,
    )
    assignments, num_oversized = _assign_cells(
        nodes.rows.withColumn(
            "mask", explode(_leading_byte_masks(count, max_distance))
        ),
        cell_size,
    )
    if num_oversized:
        cell_mask = col("cell.mask")
        wider_masks = F.filter(
            _leading_byte_masks(min_matches, max_distance),
            lambda mask: mask.bitwiseAND(cell_mask) == cell_mask,
        )
        remasked_nodes = (
            assignments.filter(col("parts").isNotNull())
            .select("node", explode(wider_masks).alias("mask"))
            .distinct()
        )
        assignments = assignments.filter(col("parts").isNull()).unionByName(
            _assign_cells(remasked_nodes, cell_size)[0]
        )
    # Hash-partition cells that are still oversized, and create one tile for each pair of parts.
    other_parts = array_remove(sequence(lit(0), col("parts") - 1), col("part"))
    return (
        assignments.withColumn("part", pmod(xxhash64("node"), "parts"))
        .withColumn("other", explode_outer(other_parts))
        .select(
            "node",
            "cell",
            least("part", "other").alias("low"),
            greatest("part", "other").alias("high"),
        )
        .repartition("cell", "low", "high")
        .groupBy("cell", "low", "high")
        .agg(collect_list("node").alias("members"))
        .filter(F.size("members") > 1)
        .select("cell.mask", "members")
    )


def _find_similar_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of fingerprints that share a tile and differ in at most ``max_distance`` bits."""
    size = len(fingerprints)
    byte_values = (
        fingerprints.astype("<i8").view(np.uint8).reshape(size, _FINGERPRINT_BYTES)
    )
    is_leading = (
        masks.astype("<i8").view(np.uint8).reshape(size, _FINGERPRINT_BYTES) > 0
    )
    # Leave at least one guaranteed matching byte to be indexed, so every similar pair shares a posting list.
    is_leading &= is_leading.cumsum(axis=1) < _FINGERPRINT_BYTES - max_distance

    members, positions = np.nonzero(~is_leading)
    postings = np.sort(
        (
            (tile_ids[members] * _FINGERPRINT_BYTES + positions) * 256
            + byte_values[members, positions]
        )
        * size
        + members
    )
    list_keys, members = np.divmod(postings, size)
    posting_indices = np.arange(len(postings))
    list_starts = np.maximum.accumulate(posting_indices * change_mask(list_keys))
    num_preceding = posting_indices - list_starts
    cooccurrences = members[
        concat_ranges(list_starts, num_preceding)
    ] * size + np.repeat(members, num_preceding)

    pairs, match_counts = np.unique(cooccurrences, return_counts=True)
    a, b = np.divmod(pairs, size)
    is_candidate = (
        match_counts + is_leading.sum(axis=1)[a] >= _FINGERPRINT_BYTES - max_distance
    )
    a, b = a[is_candidate], b[is_candidate]
    is_similar = (
        np.unpackbits(byte_values[a] ^ byte_values[b], axis=1).sum(
            axis=1, dtype=np.uint8
        )
        <= max_distance
    )
    return a[is_similar], b[is_similar]


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for start, stop in chunk_ranges(
            sizes_to_offsets(tile_sizes**2), _PAIRS_PER_BATCH
        ):
            nodes = batch["members"][start:stop].flatten()
            sizes = tile_sizes[start:stop]
            tile_ids = np.repeat(np.arange(len(sizes)), sizes)
            masks = np.repeat(batch["mask"][start:stop].to_numpy(), sizes)
            pairs = _find_similar_pairs(
                nodes.field("fingerprint").to_numpy(), tile_ids, masks, max_distance
            )
            roots = min_reachable_nodes(len(nodes), *pairs)
            leaves = np.flatnonzero(roots != np.arange(len(nodes)))
            if len(leaves):
                yield pa.record_batch(
                    {"a": nodes.take(leaves), "b": nodes.take(roots[leaves])}
                )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each row's ``id``, ``variant`` and ``fingerprint``, plus those of the ``first`` document in its group."""
    if shingle_words < 1 or not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"shingle_words must be positive, and max_distance between 0 and {_FINGERPRINT_BYTES - 1}"
        )
    distribute_library(docs.sparkSession)
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    compute_fingerprints = partial(_fingerprint_batches, shingle_words=shingle_words)
    schema = "id long, variant int, fingerprint long"
    fingerprints = stage_as_table(
        texts.select("key.*", "text").mapInArrow(compute_fingerprints, schema)
    ).rows

    # Collapse documents with the same fingerprint into one node, represented by the smallest document key.
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min(struct("id", "variant", "fingerprint")).alias("node")
    )
    nodes = stage_as_table(representatives.select("node"))
    find_edges = partial(_link_tiles, max_distance=max_distance)
    edges = _build_tiles(nodes, max_distance, cell_size).mapInArrow(
        find_edges, f"a {_NODE_SCHEMA}, b {_NODE_SCHEMA}"
    )
    groups = nodes.rows.join(connected_components(edges), "node", "left")
    return lookup_join(
        fingerprints,
        groups.select("node.fingerprint", coalesce("component", "node").alias("first")),
        "fingerprint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Fingerprints match if they differ in at most ``max_distance`` bits, and matches are grouped transitively.
    ``cell_size`` bounds the work per tile and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Long texts are not
    truncated. A null id sorts first. Duplicate rows are all returned, other columns are ignored, and an
    empty input returns no rows.
    """
    return _assign_duplicate_groups(
        docs, shingle_words, max_distance, cell_size
    ).select(
        nullif("id", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        nullif("first.id", lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, with all columns unchanged.

    Ties on id are broken by a hash of the text. If rows share both id and text, only one is kept.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, cell_size)
    doc_status = grouped.groupBy(struct("id", "variant").alias("document")).agg(
        bool_or(
            (col("id") == col("first.id")) & (col("variant") == col("first.variant"))
        ).alias("stays"),
        F.count("*").alias("copies"),
    )
    # Join only the keys of duplicates, so the texts avoid a shuffle as long as there are few of them.
    duplicates = stage_as_table(
        doc_status.filter(~col("stays") | (col("copies") > 1)),
        repeated=count_if("stays"),
    )
    keyed_docs = isolate_input_columns(docs, document=document_key())
    lookup_bytes = duplicates.size * _KEY_BYTES
    deduplicated = lookup_join(
        keyed_docs, duplicates.rows, "document", "anti", lookup_bytes
    )
    if duplicates.figures["repeated"]:
        exact_duplicates = lookup_join(
            keyed_docs,
            duplicates.rows.filter(col("stays")),
            "document",
            "semi",
            lookup_bytes,
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["document"])
        )
    return restore(deduplicated, docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at a maximum Hamming distance of 3."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(spread(docs), shingle_words=3, max_distance=3)

"""Test Burrows-Wheeler transforms, their merge and substring deduplication against brute-force references."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.llm.substring_dedup import (
    keyed_texts,
    merge_transforms,
    remove_repeated_substrings,
    repeated_substrings,
    route_passages,
    build_shard_transform,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    remove_repeated_bytes,
)
from tests.support.tables import read_table_rows

shards = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=70).map(bytes)


def collect_dedup_results(df):
    return [
        (bytes(row.kept), list(map(tuple, row.removed))) for row in sorted(df.collect())
    ]


@given(shards)
@settings(deadline=None)
def test_shard_transform_matches_naive_bwt(shard):
    suffix_array = sorted(range(len(shard) + 1), key=lambda start: shard[start:])
    transform = build_shard_transform(shard)
    assert transform.starts.tolist() == suffix_array
    assert transform.before.tolist() == [
        shard[start - 1] + 1 if start else 0 for start in suffix_array
    ]


@given(st.lists(shards, min_size=1, max_size=5), st.integers(1, 13))
@settings(deadline=None)
def test_merge_sorts_suffixes_and_bounds_common_prefix_lengths(texts, depth):
    transforms = [build_shard_transform(text) for text in texts]
    prefixes = [
        text[start : start + depth]
        for text, bwt in zip(texts, transforms)
        for start in bwt.starts
    ]
    merged = merge_transforms([bwt.before for bwt in transforms], depth)
    ordered = [prefixes[row] for row in merged.rows]
    assert ordered == sorted(prefixes)
    for lcp, pair in zip(merged.common[1:], zip(ordered, ordered[1:])):
        exact_lcp = len(commonprefix(pair))
        assert exact_lcp // 2 <= lcp <= exact_lcp and (lcp == depth) == (
            exact_lcp == depth
        )


@pytest.mark.parametrize(
    ("length", "home_bytes", "shard_bytes"),
    [(100, 1 << 20, 1 << 16), (100, 500, 64), (12, 300, 200), (1, 50, 500)],
)
def test_dedup_is_exact_regardless_of_partitioning(
    spark, length, home_bytes, shard_bytes
):
    rng = random.Random(length)
    source = prose(0, 300) + " ñ 中文 🌊" * 5

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([40, 99, 100, 101, 400])]

    overlapping_texts = [
        f"{i}{sample_excerpt()}{prose(i, 5)}{sample_excerpt()}{sample_excerpt()}"
        for i in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        source[:60],
        source[60:120],
        source,
        source,
        "a" * 100,
        "b" * 101,
        "abc" * 90,
    ]
    result_df = remove_repeated_substrings(
        documents(spark, texts).repartition(3), length, home_bytes, shard_bytes
    )
    assert collect_dedup_results(result_df) == list(
        remove_repeated_bytes(texts, length)
    )


@pytest.mark.parametrize("count", [700, 2100])
def test_shared_line_just_below_window_length_does_not_skew_partitions(spark, count):
    shared_line, home_bytes = prose(0)[:95], 2000
    texts = [
        f"{prose(i, 4)} {shared_line} {prose(-i - count, 4)}" for i in range(count)
    ]
    docs_df = documents(spark, texts)
    partition_sizes = Counter()
    for passage in route_passages(
        keyed_texts(docs_df), home_bytes=home_bytes
    ).collect():
        partition_sizes[passage.home] += len(passage.content or b"")
    assert max(partition_sizes.values()) <= 2 * home_bytes
    assert collect_dedup_results(
        remove_repeated_substrings(docs_df, home_bytes=home_bytes)
    ) == list(remove_repeated_bytes(texts))


def test_long_texts_are_not_truncated(spark):
    long_text = prose(1, 60_000)
    texts = [
        long_text + long_text[1000:1200],
        "new " + long_text[5:] + " end",
        "z" * 200_000,
    ]
    assert collect_dedup_results(
        remove_repeated_substrings(documents(spark, texts))
    ) == list(remove_repeated_bytes(texts))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    first, second = prose(1), prose(2)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(-5, first), (None, first, None, None), *[(1, second)] * 2, (2, second)],
        )
    )
    row_counts = Counter(
        (row.doc_id, row.kept.decode())
        for row in remove_repeated_substrings(docs_df).collect()
    )
    assert row_counts == {(None, first): 1, (-5, ""): 1, (1, second): 2, (2, ""): 1}
    assert remove_repeated_substrings(docs_df.limit(0)).collect() == []


def test_repeated_substrings_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = sorted(read_table_rows(sample_dir, "documents"), key=lambda doc: doc.doc_id)
    expected = [
        (
            doc.doc_id,
            size := len(doc.text.encode()),
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc, (deduped, spans) in zip(
            docs, remove_repeated_bytes(doc.text for doc in docs)
        )
    ]
    assert sorted(repeated_substrings(spark, sample_dir).collect()) == expected

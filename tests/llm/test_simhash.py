"""Test that the SimHash byte index finds the same groups as a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from marketsift.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    leading_positions,
    near_duplicate_groups,
    near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    simhash,
    simhash_groups,
    with_conflicting_columns,
)
from tests.support.tables import read_table_rows


def collect_groups_by_id(groups_df):
    return {
        row.doc_id: (row.fingerprint, row.component_id) for row in groups_df.collect()
    }


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprint_matches_reference(shingle_words):
    for text in (*EDGE_CASE_TEXTS[1:], "a b c d", "A b C", prose(1), prose(2, 70_000)):
        assert fingerprint(text.encode(), shingle_words) % (1 << 64) == simhash(
            text, shingle_words
        )


@pytest.mark.parametrize("max_distance", range(8))
def test_leading_positions_guarantee_match_within_max_distance(max_distance):
    for count in range(8 - max_distance):
        position_sets = leading_positions(count, max_distance)
        assert all(
            any(map(set(changed).isdisjoint, position_sets))
            for changed in combinations(range(8), max_distance)
        )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(3, 1000), (3, 8), (3, 1), (0, 8), (7, 64)]
)
def test_groups_match_brute_force_across_cell_sizes(spark, max_distance, cell_size):
    rng = random.Random(5)
    texts = list(EDGE_CASE_TEXTS)
    for i in range(400):
        words = prose(min(i % 12, 7), 300).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = str(rng.random())
        texts.append(" ".join(words))
    groups_df = near_duplicate_groups(
        documents(spark, texts), max_distance=max_distance, cell_size=cell_size
    )
    assert collect_groups_by_id(groups_df) == simhash_groups(
        dict(enumerate(texts)), max_distance
    )


def test_keeps_one_row_per_group_for_edge_case_inputs(spark):
    rows = [
        (None, prose(1), None, None),
        (1, prose(1).upper()),
        *[(2, prose(2))] * 2,
        (2, prose(3)),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (4, ""), (3, None)]))
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert len(deduplicated) == 4 and preserves_conflicting_columns(deduplicated)
    assert {row[:2] for row in deduplicated} == {
        (None, prose(1)),
        (2, prose(2)),
        (2, prose(3)),
        (3, None),
    }
    groups = near_duplicate_groups(docs_df).collect()
    assert len(groups) == 7 and {(row.doc_id, row.component_id) for row in groups} >= {
        (1, None),
        (4, 3),
    }
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_near_duplicates_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = simhash_groups(
        {doc.doc_id: doc.text for doc in read_table_rows(sample_dir, "documents")}
    )
    assert collect_groups_by_id(near_duplicates(spark, sample_dir)) == expected

"""Test periodic run detection against a brute-force search over all periods, using synthetic repetitive texts."""

import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.llm.periodic_runs import (
    find_branching_squares,
    collapse_periodic_runs,
    find_periodic_runs,
    find_maximal_runs,
)
from marketsift.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm import sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
    split_words,
)

LOOPS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 6)), max_size=6
)
SYMBOLS = LOOPS.map(
    lambda loops: [symbol for pattern, repeats in loops for symbol in pattern * repeats]
    + [3]
)


def fibonacci_words(min_length):
    """Return a Fibonacci word as a token list: a worst case with many deeply nested runs for its length."""
    previous, current = ["b"], ["a"]
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_suffix_sort(symbols):
    suffixes, ranks = build_suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert ranks[suffixes].tolist() == list(range(len(symbols)))
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(suffixes)
    ]
    assert build_lcp_array(np.array(symbols), suffixes).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


@given(SYMBOLS)
@settings(deadline=None, max_examples=300)
def test_branching_squares_and_maximal_runs_match_brute_force(symbols):
    squares = [
        (start, period)
        for start in range(len(symbols))
        for period in range(1, (len(symbols) - start + 1) // 2)
        if len(commonprefix([symbols[start:], symbols[start + period :]])) == period
    ]
    assert sorted(zip(*find_branching_squares(np.array(symbols)))) == squares
    assert list(zip(*find_maximal_runs(np.array(symbols)))) == sequences.periodic_runs(
        symbols, 1, 2
    )


@pytest.mark.parametrize("limits", [(24, 3), (4, 2)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    rng = random.Random(5)
    loops = ["".join(rng.choices("abc", k=3)) * rng.randrange(12) for _ in range(360)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 23,
        "a " * 24,
        "a " * 24,
        "a " * 12,
        "a " * 12,
        "a A " * 15,
        "x\ty\r\nz " * 9 + "x y",
        "é 中文 🌊\xa0x " * 20,
        ("no " * 30 + "stop ") * 4,
        "a b " * 14 + "a c " * 14,
        (prose(1, 40) + " ") * 3,
        " ".join(split_words(prose(2, 40)) * 3).rpartition(" ")[0],
        " ".join(fibonacci_words(600)),
        *(" ".join("".join(loops[i::40])) for i in range(40)),
    ]
    rows = (
        find_periodic_runs(documents(spark, texts).coalesce(2), *limits)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        words = split_words(text)
        runs = sequences.periodic_runs(words, *limits)
        assert (row.n_words, list(map(tuple, row.runs))) == (len(words), runs)
        assert row.collapsed_text == sequences.collapse_runs(words, runs)


def test_detects_runs_at_end_of_very_long_text(spark):
    prefix = split_words(prose(3, 150_000))
    passage = split_words(prose(4, 5_000))
    text = " ".join(prefix + ["again"] * 100_000 + passage * 3 + passage[:7])
    (row,) = find_periodic_runs(documents(spark, [text])).collect()
    assert list(map(tuple, row.runs)) == [
        (150_000, 100_000, 1),
        (250_000, 15_007, 5_000),
    ]
    assert row.collapsed_text == " ".join([*prefix, "again", *passage])


def test_collapse_changes_only_texts_with_runs_and_preserves_columns(spark):
    rows = [
        (1, "Go  on\n" + "and on " * 20),
        (1, "Go  on\n" + "and on " * 20),
        (None, "left\nalone "),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "7 AS runs", "8 AS found"
    )
    collapsed = collapse_periodic_runs(docs)
    assert collapsed.columns == docs.columns and preserves_conflicting_columns(
        collapsed.collect()
    )
    assert [(row.text, row.runs, row.found) for row in collapsed.collect()] == [
        ("Go on and", 7, 8),
        ("Go on and", 7, 8),
        ("left\nalone ", 7, 8),
        (None, 7, 8),
    ]


def test_keep_layout_preserves_line_breaks_and_indentation(spark):
    def remove_repeats(text):
        runs = sequences.periodic_runs(split_words(text))
        dropped = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        positions = iter(range(len(text)))
        return re.sub(
            r"\s*\S+",
            lambda match: "" if next(positions) in dropped else match[0],
            text,
            flags=re.ASCII,
        )

    rng = random.Random(8)
    nested = "".join(
        word + rng.choice([" ", "\n", "\t ", "\r\n\r\n"])
        for word in fibonacci_words(600)
    )
    repetitive = "Title\n\n" + "  print('🌊\xa0x')\n" * 30 + "\nThe  end. "
    texts = [
        repetitive,
        repetitive,
        *EDGE_CASE_TEXTS,
        nested,
        " " + ("no " * 30 + "stop\n") * 4,
        "a b " * 14 + "a\tc " * 14,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    rows = collapse_periodic_runs(docs, keep_layout=True).orderBy("doc_id").collect()
    assert rows[
        0
    ].text == "Title\n\n  print('🌊\xa0x')\n\nThe  end. " and preserves_conflicting_columns(
        rows
    )
    assert [row.text for row in rows] == [
        text and remove_repeats(text) for text in texts
    ]
    assert collapse_periodic_runs(docs.limit(0), keep_layout=True).collect() == []


def test_keep_layout_handles_long_text_with_many_runs(spark):
    text = "".join(f"line{i} " * 24 + "\n" for i in range(10_000))
    (row,) = collapse_periodic_runs(
        documents(spark, [text]), keep_layout=True
    ).collect()
    assert row.text == "".join(f"line{i} \n" for i in range(10_000))


def test_empty_input_query_plan_and_min_periods_validation(spark):
    runs_df = find_periodic_runs(documents(spark, []))
    plan = runs_df._jdf.queryExecution().executedPlan().toString()
    assert (
        runs_df.collect() == []
        and "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(runs_df, min_periods=1)

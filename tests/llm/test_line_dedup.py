"""Test that winnowing finds every repeated run of lines found by a brute-force search."""

import random
from collections import Counter

import pytest

from marketsift.llm.line_dedup import (
    delete_repeated_lines,
    texts_without_repeated_lines,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
    remove_repeated_lines,
)
from tests.support.tables import read_table_rows


def collect_cleaned_texts(df):
    return [(row.text, row.n_removed_lines) for row in df.orderBy("doc_id").collect()]


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    passage = prose(1, 60, 60)
    texts = [
        f"a\nb\nc\nd\n{passage}\nend",
        "x\nb\n\nc\nd\ny",
        "a\nb\nz",
        f"new\n{passage}\nend\n",
        "q\nq\nq\nq\nq",
    ]
    expected = [(texts[0], 0), ("x\ny", 4), (texts[2], 0), ("new\n", 2), ("q", 4)]
    assert (
        collect_cleaned_texts(
            delete_repeated_lines(documents(spark, texts), min_texts=4)
        )
        == expected
    )
    # With the default min_texts, "b" (in three texts) is boilerplate but "a" (in two) is not.
    expected[2] = ("a\nz", 1)
    assert (
        collect_cleaned_texts(delete_repeated_lines(documents(spark, texts)))
        == expected
    )


def test_keeps_only_first_occurrence_of_frequent_short_footer(spark):
    bodies = [prose(i) for i in range(30)]
    # The footer is synthetic.
    texts = [
        body if i % 3 else f"{body}\nAll rights reserved."
        for i, body in enumerate(bodies)
    ]
    expected = [(texts[0], 0), *((bodies[i], int(i % 3 == 0)) for i in range(1, 30))]
    assert (
        collect_cleaned_texts(delete_repeated_lines(documents(spark, texts)))
        == expected
    )


def test_keeps_braces_and_common_code_lines_but_removes_footer(spark):
    # The programs and their footer are synthetic.
    lines = [
        "#include <stdio.h>",
        "int NAME(int n) {",
        "  begin",
        "if (!NAME) {",
        "return -1;",
        "}",
        "NAME();",
        "}",
    ]
    programs = ["\n".join(lines).replace("NAME", name) for name in "fgh"]
    texts = [f"{program}\n# Free to use for any purpose" for program in programs]
    expected = [(texts[0], 0), (programs[1], 1), (programs[2], 1)]
    assert (
        collect_cleaned_texts(delete_repeated_lines(documents(spark, texts)))
        == expected
    )


def test_boilerplate_requires_min_share_of_texts(spark):
    texts = [f"own {i}\n{'Thank you.' if i < 9 else 'Read more'}" for i in range(100)]
    removed = [
        count
        for _, count in collect_cleaned_texts(
            delete_repeated_lines(documents(spark, texts), min_share=0.1)
        )
    ]
    assert removed == [0] * 10 + [1] * 90


def test_removes_blank_line_between_boilerplate_lines(spark):
    texts = [f"top\n\nmenu\n{body}" for body in "abc"]
    assert collect_cleaned_texts(delete_repeated_lines(documents(spark, texts))) == [
        (texts[0], 0),
        ("b", 3),
        ("c", 3),
    ]


def test_duplicate_texts_count_once_towards_boilerplate_threshold(spark):
    texts = [*["yes\na"] * 3, "yes\nb\nyes\nc\nyes"]
    assert collect_cleaned_texts(delete_repeated_lines(documents(spark, texts))) == [
        (text, 0) for text in texts
    ]


@pytest.mark.parametrize("min_texts", [3, 58, 1000])
@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 200), (3, 9), (5, 200)])
def test_random_texts_match_brute_force(spark, min_lines, min_chars, min_texts):
    rng = random.Random(min_lines)
    lines = ["a", "b", "cc", "é é", "a long line", "", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)),
    ]
    actual = collect_cleaned_texts(
        delete_repeated_lines(
            documents(spark, texts), min_lines, min_chars, min_texts=min_texts
        )
    )
    assert actual == list(remove_repeated_lines(texts, min_lines, min_chars, min_texts))


def test_only_window_minima_are_fingerprints(spark):
    docs = documents(spark, ["\n".join(map(str, range(3000)))])
    assert winnow(docs, min_lines=5).count() == pytest.approx(3000 * 2 / 6, rel=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "\n".join(map(str, range(40_000)))
    rows = [
        (None, "a\nb\nc", None, None),
        (1, "a\nb\nc"),
        *[(2, "d\ne\nf")] * 2,
        (2, "g"),
        (3, None),
        (4, long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, f"{long_text}\nlast")])
    )
    result = delete_repeated_lines(docs, drop_emptied=True).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [(None, "a\nb\nc"), *rows[2:], (5, "last")]
    )
    assert (
        preserves_conflicting_columns(result)
        and delete_repeated_lines(docs.limit(0)).collect() == []
    )


def test_sample_table_matches_brute_force(spark, sample_dir):
    texts = [
        doc.text
        for doc in sorted(
            read_table_rows(sample_dir, "documents"), key=lambda doc: doc.doc_id
        )
    ]
    assert collect_cleaned_texts(
        texts_without_repeated_lines(spark, sample_dir)
    ) == list(remove_repeated_lines(texts))

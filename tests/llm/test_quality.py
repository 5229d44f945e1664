"""Test quality metrics against reference implementations, and that thresholds adapt to each group."""

import random
import re

import numpy as np
import pytest

from marketsift.llm.quality import (
    SIGNALS,
    QualityRules,
    adaptive_thresholds,
    evaluate_quality,
    keep_good_documents,
    measure,
    quality_verdicts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    prose,
    quality_counts,
    with_conflicting_columns,
)
from tests.support.tables import read_table_rows


def with_symbols(seed):
    return prose(seed).replace(" ", " #", 60)


def test_counts_match_reference(spark):
    rng = random.Random(3)
    small_vocab_texts = [
        "".join(rng.choices(["a ", "b ", "b\n", "*\t"], [9, 9, 2, 1], k=size))
        for size in range(120)
    ]
    ngram = "1 2 3 4 5 6 7 8 "
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        ngram,
        2 * ngram,
        "a " * 9,
        "x\n\nx\n \n \nx \nx",
        prose(1, 150_000) + 2 * ngram,
    ]
    verdicts = sorted(evaluate_quality(documents(spark, texts)).collect())
    assert [tuple(row[1:7]) for row in verdicts] == list(map(quality_counts, texts))
    assert all(row.kept is False for row in verdicts if row.base_failed)


def test_outlier_detection_depends_on_language_and_source(spark):
    cases = [
        *[(prose(seed), "en", "web", True) for seed in range(70)],
        *[(with_symbols(seed), "en", "code", True) for seed in range(55)],
        *[(with_symbols(seed), None, None, True) for seed in range(55)],
        *[(prose(seed), "de", "web", True) for seed in range(100)],
        # A low-quality document is rejected even when its duplicates make up a third of its group.
        *[(with_symbols(0), "de", "web", False)] * 50,
        (with_symbols(1), "en", "web", False),
        (prose(1).upper(), "en", "web", False),
        # A single-document source falls back to its language's thresholds; a rare language still uses its own.
        (with_symbols(2), None, "rare", True),
        (with_symbols(2), "de", "rare", False),
        (with_symbols(2), "xx", "rare", False),
        (prose(2), "xx", "rare", True),
    ]
    docs = documents(spark, [(doc_id, *row[:3]) for doc_id, row in enumerate(cases)])
    verdicts = sorted(evaluate_quality(docs).collect())
    assert [row.kept for row in verdicts] == [row[3] for row in cases]
    assert {tuple(row.outside) for row in verdicts} == {(), ("symbols",), ("capitals",)}


def test_thresholds_widen_with_group_spread(spark):
    texts = [prose(seed, 100).replace(" ", " #", seed) for seed in range(1, 80)]
    (row,) = adaptive_thresholds(
        measure(documents(spark, texts)), QualityRules(spreads=1)
    ).collect()
    assert row.fences.symbols.high == pytest.approx(0.4 + 0.4, abs=0.03)


def test_rare_languages_use_their_own_thresholds(spark):
    def make_cjk_text(seed):
        rng = random.Random(seed)
        return " ".join(
            chr(rng.randrange(0x4E00, 0x9FA5)) + rng.choice(["", "。"])
            for _ in range(90)
        )

    rare_rows = [
        (0, make_cjk_text(seed), f"one of {size}")
        for size in (1, 2, 5, 49, 50)
        for seed in range(size)
    ]
    docs = documents(spark, [*map(prose, range(300)), *rare_rows])
    assert evaluate_quality(docs).where("NOT kept").collect() == []


def test_thresholds_and_verdicts_match_exact_quantile_reference(spark, sample_dir):
    def compute_exact_bounds(rows, signal):
        count = rows[signal.part]
        total = rows[signal.whole]
        q1, median, q3 = np.quantile(
            count / total, [0.25, 0.5, 0.75], method="inverted_cdf"
        )
        std_error = np.quantile(
            np.sqrt(signal.burst * (count + signal.burst)) / total,
            0.5,
            method="inverted_cdf",
        )
        return median + np.array([-4, 4]) * max(
            2 * min(median - q1, q3 - median), std_error
        ) * (1 + 1 / len(rows))

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rules = QualityRules(sketch_accuracy=100_000)
    metrics = (
        measure(docs)
        .where("NOT base_failed")
        .select("key.*", "*")
        .drop("key")
        .toPandas()
        .assign(kept=True)
    )
    thresholds = {
        (row.lang, row.source): row.fences
        for row in adaptive_thresholds(measure(docs), rules).collect()
    }
    for (lang, source), rows in metrics.groupby(["lang", "source"]):
        for name, signal in SIGNALS.items():
            group_bounds, lang_bounds = (
                compute_exact_bounds(pdf, signal)
                for pdf in (rows, metrics[metrics.lang == lang])
            )
            low, high = group_bounds + (lang_bounds - group_bounds) / len(rows)
            low = low if signal.low else -np.inf
            assert tuple(thresholds[lang, source][name]) == pytest.approx((low, high))
            metrics.loc[rows.index, "kept"] &= (
                rows[signal.part] / rows[signal.whole]
            ).between(low, high)
    assert {
        row.doc_id for row in evaluate_quality(docs, rules).collect() if row.kept
    } == set(metrics.doc_id[metrics.kept])
    assert all(
        len({bounds[name].high for bounds in thresholds.values()}) > len(thresholds) / 2
        for name in SIGNALS
    )


def test_filter_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(None, prose(1), None, None), (1, prose(2)), (1, prose(2))]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (None, None), (1, "short"), (2, "")])
    )
    filtered_df = keep_good_documents(docs)
    assert filtered_df.columns == docs.columns and preserves_conflicting_columns(
        filtered_df.collect()
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row[1] for row in valid_rows
    )
    assert (
        keep_good_documents(docs.limit(0)).collect()
        == evaluate_quality(docs.limit(0)).collect()
        == []
    )
    assert [
        row.kept for row in evaluate_quality(documents(spark, [None])).collect()
    ] == [False]


def test_filter_joins_documents_only_to_thresholds(spark):
    filtered_df = keep_good_documents(documents(spark, [prose(1), prose(2), "short"]))
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    (join,) = re.findall("Join .*", plan)
    assert "peers#" in join and "key#" not in join


def test_verdicts_match_held_out_labels_without_python_udfs(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    docs = read_table_rows(sample_dir, "documents")
    assert all(
        tuple(verdicts[doc.doc_id][1:7]) == quality_counts(doc.text) for doc in docs
    )
    eval_labels = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if not verdicts[label.doc_id].base_failed
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        matches = [
            verdicts[label.doc_id].kept == quality
            for label in eval_labels
            if label.quality == quality
        ]
        assert sum(matches) >= min_recall * len(matches) > 0
    plan = (
        measure(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Exchange", plan.toString())

"""Test the conditional random field against brute-force enumeration, and the tagger's held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketsift.llm import chain_crf
from marketsift.llm.chain_crf import Features, forward_backward, label_marginals
from marketsift.llm.language_id import (
    LanguageTagger,
    TrainingConfig,
    predicted_languages,
    split_by_language,
    tag_languages,
    train_tagger,
    training_sample,
)
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import read_table_rows

# Synthetic languages, each defined by its syllables. The first two share the word "no".
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na".split(),
    "ro": "ro re lo le mor del na".split(),
    "cy": "ло ве ща ны ко".split(),
    "ha": "山 水 火 木 金 土".split(),
}


def make_sentence(language, seed, n_words=30):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    if language in ("ka", "ro"):
        words[1::5] = ["no"] * len(words[1::5])
    return ("" if language == "ha" else " ").join(words) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"ka": 300, "ro": 60, "cy": 20, "ha": 1}
    rows = [
        (seed, make_sentence(language, seed), language)
        for language, size in sizes.items()
        for seed in range(size)
    ]
    invalid_rows = [
        (1, make_sentence("ro", 1), None),
        (2, None, "empty"),
        (3, "12 + 3", "digits"),
    ]
    return documents(spark, rows + invalid_rows)


@pytest.fixture(scope="module")
def tagger(labelled):
    return train_tagger(labelled)


@pytest.mark.parametrize("block", [1, 2, 7, 64, 1000])
@pytest.mark.parametrize("certainty", [0.1, 3, 1000])
def test_blockwise_marginals_match_full_chain(block, certainty):
    rng = np.random.default_rng(block)
    offsets = np.cumsum([0, 0, 300, 1, 7, 0, 14, 15, 64, 0])
    scores = certainty * rng.normal(size=(offsets[-1], 4))
    transitions = rng.normal(size=(4, 4)) + 9 * np.eye(4)
    expected = forward_backward(scores, offsets, transitions).marginals
    np.testing.assert_allclose(
        label_marginals(scores, offsets, transitions, block), expected, atol=1e-9
    )


def test_scores_all_features_when_item_exceeds_gather_batch_size(monkeypatch):
    monkeypatch.setattr(chain_crf, "_GATHERED", 8)
    rng = np.random.default_rng(2)
    offsets = np.cumsum([0, 1, 3, 30, 2, 4, 1])
    feature_ids = rng.integers(9, size=offsets[-1])
    weights = rng.normal(size=(9, 2))
    expected = [
        weights[feature_ids[start:stop]].sum(axis=0)
        for start, stop in pairwise(offsets)
    ]
    np.testing.assert_allclose(Features(feature_ids, offsets).scores(weights), expected)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, 3, 0, 1, 6, 2, 6])
    scores = 2 * rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, stop in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        positions = np.arange(start, stop)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, offsets, transitions)
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )


def test_learns_all_languages_with_valid_text_including_rare_ones(spark, tagger):
    assert tagger.languages == sorted(SYLLABLES)
    held_out = [
        (seed, make_sentence(lang, seed, 6).upper(), lang)
        for lang in SYLLABLES
        for seed in range(500, 520)
    ]
    tagged = tag_languages(documents(spark, held_out), tagger).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in tagged)


def test_learned_transitions_disambiguate_shared_word_by_context(spark, tagger):
    assert (np.diag(tagger.transitions)[:, None] >= tagger.transitions).all()
    text = "12 kati no tuka kina | rodel no lemor rolo mordel -- щако 3"
    (row,) = tag_languages(documents(spark, [text]), tagger).collect()
    assert list(map(tuple, row.spans)) == [(1, 4, "ka"), (6, 5, "ro"), (12, 1, "cy")]
    assert row.lang_pred == "ro" and row.score == pytest.approx(22 / 40, abs=0.03)


def test_tagging_handles_edge_case_rows(spark, tagger):
    long_mixed_text = (
        make_sentence("ka", 1, 20_000) + " " + make_sentence("ro", 2, 40_000)
    )
    texts = [None, "", " \n", "12 + 3 = 15 ² 🌊 \x00", long_mixed_text, "kati", "kati"]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    rows = tag_languages(
        docs.selectExpr("*", "5 AS found", "'x' AS score"), tagger
    ).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:4]] == [
        ("und", 0.0, [])
    ] * 4
    assert [tuple(span) for span in rows[4].spans] == [
        (0, 20_000, "ka"),
        (20_000, 40_000, "ro"),
    ]
    assert rows[4].lang_pred == "ro" and rows[5] == rows[6]
    assert preserves_conflicting_columns(rows) and {row.found for row in rows} == {5}
    invalid_utf8_df = spark.sql("SELECT cast(x'6b617469ff' AS string) AS text")
    assert (
        tag_languages(invalid_utf8_df, tagger).select("lang_pred").first().lang_pred
        == "ka"
    )


def test_splits_at_language_switches_but_not_at_loanwords(spark, tagger):
    passages = [
        ("ka", " 1. kati tuka kina taku kiti щако kuna tika naki tuti kaka"),
        ("ro", "\n\nrodel lemor rolo mordel relo delro (2)"),
        ("ka", "\tkati tuka kina taku kiti\n"),
    ]
    docs = documents(spark, ["".join(text for _, text in passages)])
    split_df = split_by_language(docs, tagger)
    assert [
        (row.passage, (row.lang_pred, row.text)) for row in split_df.collect()
    ] == list(enumerate(passages))
    assert [row.lang_pred for row in split_by_language(docs, tagger, 1).collect()] == [
        "ka",
        "cy",
        "ka",
        "ro",
        "ka",
    ]
    plan = split_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_splitting_edge_cases_preserves_all_rows_and_characters(spark, tagger):
    languages = ["ka", "cy"] * 2000
    long_text = "\n".join(
        make_sentence(language, seed) for seed, language in enumerate(languages)
    )
    texts = [None, "", " \n", "12 + 3", "kati", "kati", long_text]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "5 AS spans", "6 AS number", "'x' AS passage"
    )
    rows = split_by_language(docs, tagger).orderBy("doc_id", "passage").collect()
    assert [(row.text, row.lang_pred) for row in rows[:6]] == list(
        zip(texts, ["und"] * 4 + ["ka"] * 2)
    )
    assert [row.lang_pred for row in rows[6:]] == languages and "".join(
        row.text for row in rows[6:]
    ) == long_text
    assert preserves_conflicting_columns(rows) and {
        (row.spans, row.number) for row in rows
    } == {(5, 6)}
    assert split_by_language(docs.limit(0), tagger).collect() == []


def test_save_load_round_trip_preserves_predictions(spark, tagger, tmp_path):
    docs = documents(
        spark,
        [
            None,
            make_sentence("ha", 500),
            f"{make_sentence('ka', 500)} {make_sentence('cy', 500)}",
        ],
    )
    tagger.save(spark, f"{tmp_path}/tagger.npz")
    reloaded = LanguageTagger.load(spark.newSession(), f"{tmp_path}/tagger.npz")
    assert (
        tag_languages(docs, reloaded).collect() == tag_languages(docs, tagger).collect()
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_docs = documents(spark, [])
    empty_tagger = train_tagger(empty_docs)
    assert tag_languages(empty_docs, empty_tagger).collect() == []
    assert tag_languages(documents(spark, ["kati"]), empty_tagger).first()[-3:-1] == (
        "und",
        0.0,
    )


def test_training_sample_is_bounded_and_ignores_partitioning_ids_and_duplicates(
    labelled,
):
    config = TrainingConfig(texts_per_language=25, excerpt_chars=40, max_languages=3)
    sample = sorted(training_sample(labelled, config).collect())
    assert (
        sum(row.lang == "ka" for row in sample) == 25
        and max(len(row.excerpt) for row in sample) == 40
    )
    shuffled = (
        labelled.union(labelled)
        .repartition(7)
        .withColumns({"doc_id": lit(0), "source": lit("other")})
    )
    assert sorted(training_sample(shuffled, config).collect()) == sample
    with pytest.raises(ValueError, match="max_languages"):
        train_tagger(labelled, config)


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    true_langs = {
        row.doc_id: row.lang for row in read_table_rows(sample_dir, "documents")
    }
    rows = predicted_languages(spark, sample_dir).collect()
    held_out_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert len(held_out_correct) > len(rows) / 4 and np.mean(held_out_correct) > 0.98


def test_held_out_word_accuracy_on_spliced_sample_documents(spark, sample_dir):
    tagger = train_tagger(
        spark.read.parquet(f"{sample_dir}/documents.parquet").filter("doc_id % 2 = 0")
    )
    held_out = [
        row for row in read_table_rows(sample_dir, "documents") if row.doc_id % 2
    ]
    spliced = [
        [
            (word, row.lang)
            for row in held_out[i : i + 4]
            for word in split_words(row.text)[-40:-32]
            if word.isalpha()
        ]
        for i in range(0, len(held_out), 4)
    ]
    docs = documents(spark, [" ".join(word for word, _ in words) for words in spliced])
    spans = [
        span
        for row in tag_languages(docs, tagger).orderBy("doc_id").collect()
        for span in row.spans
    ]
    predicted = [span.lang for span in spans for _ in range(span.length)]
    assert (
        np.mean(
            np.array(predicted)
            == [language for words in spliced for _, language in words]
        )
        > 0.9
    )

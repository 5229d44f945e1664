"""Test that each pipeline stage processes the full output of the previous stage."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from marketsift.llm.packing import assemble_sequences
from marketsift.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def write_data_folder(docs, folder):
    with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    ).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    clean_rows = [
        (i, prose(i), "en", "small" if i < 20 else "large") for i in range(80)
    ]
    passage = "\n".join(prose(2).split("\n")[:5])
    dirty_rows = [
        (100, prose(100).replace(" ", " $$ ")),
        (101, prose(1)),
        (102, f"{prose(102)}\n{passage}"),
        (103, prose(3).replace(" ", "  ")),
        *[(104, prose(104), None, None)] * 2,
        (106, f"{prose(4)}\nOnly a stub is left."),
        (None, prose(105, 20_000)),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    rows = random.Random(0).sample(
        [*clean_rows, *dirty_rows], len(clean_rows) + len(dirty_rows)
    )
    folder = write_data_folder(documents(spark, rows), tmp_path)
    output_dir = f"{tmp_path}/out"

    def failing_stage(*_):
        raise RuntimeError("made-up crash")

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], (stage_names[2], failing_stage)],
        )
        corpus_pipeline.run(spark, folder, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(stage_names[0], failing_stage), *corpus_pipeline.STAGES[1:]],
    )
    packed = corpus_pipeline.run(spark, folder, output_dir)
    pieces = packed.collect()

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}/1") for name in stage_names[:-1]
    ]
    assert all(df.columns == list(corpus_pipeline.COLUMNS) for df in stage_dfs)
    filtered, line_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([*range(80), 101, 102, 103, 104, 104, 106, None])
    assert filtered - line_deduped == {
        101: 1,
        106: 1,
    } and line_deduped - near_deduped == {103: 1, 104: 1}
    assert stage_dfs[2].filter("doc_id = 102").select("text", "n_chars").first() == (
        prose(102),
        len(prose(102)),
    )
    assert mixed.keys() <= near_deduped.keys() and {
        mixed[doc_id] for doc_id in range(20)
    } == {3}
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == mixed

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    for piece in (piece for piece in pieces if piece.doc_id in range(80)):
        token_ids = tokenizer.encode(prose(piece.doc_id), add_special_tokens=False).ids
        assert sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist() == [*token_ids, 0]


def test_reuses_stage_outputs_only_when_input_is_unchanged(
    spark, tmp_path, monkeypatch
):
    calls, output_dir = [], f"{tmp_path}/out"
    passthrough_stages = [
        (name, lambda spark, docs, folder: calls.append(folder) or docs)
        for name in "ab"
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", passthrough_stages)
    first, second = (
        write_data_folder(documents(spark, [text]), tmp_path / text)
        for text in ("first", "second")
    )
    texts = [
        corpus_pipeline.run(spark, folder, output_dir).first().text
        for folder in (first, first, second)
    ]
    assert texts == ["first", "first", "second"] and len(calls) == 4
    spark.read.parquet(f"{first}/documents.parquet").write.mode("append").parquet(
        f"{second}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, second, output_dir).count() == 2


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(documents(spark, []), tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [2, 3]),
        ("line_dedup", [0, 1, 2, 3]),
        ("simhash_near_dedup", [0, 2]),
        ("source_mixing", [0, 1, 2, 3]),
        ("best_fit_packing", [0, 1, 2, 3]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, kept):
    edge_cases = [
        (None, None, None, None),
        (1, "", None, None),
        *[(2, prose(2), None, None)] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_cases).withColumn("n_chars", lit(None).cast("long"))
    )
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
    if name == "best_fit_packing":
        expected_eos_only = Counter(
            (edge_cases[i][0], not edge_cases[i][1]) for i in kept
        )
        assert (
            Counter((row.doc_id, row.ids == bytes(4)) for row in rows)
            == expected_eos_only
        )
    else:
        assert Counter(rows) == Counter((*edge_cases[i], None) for i in kept)

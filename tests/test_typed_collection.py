"""Incremental schema inference yields the same table as single-batch inference. All test documents are synthetic."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from marketsift import Store
from marketsift.operators.inference import CollectionSchema
from marketsift.sources import versions
from marketsift.sources.tables import create_small_dataframe
from marketsift.sources.typed_collection import TypedCollection
from marketsift.statements import get_sql_by_job
from marketsift.streaming.schemas import stream_collection_table
from tests.support.awkward import DOCUMENTS
from tests.support.tables import assert_same_rows, run_sql, write_tables
from tests.test_documents import CONFLICTING_DOCS, expected_cells, read_json_objects

COLUMNS = "batch_no int, document int, doc string"


@pytest.fixture
def collection(spark, tmp_path):
    return TypedCollection(
        spark, f"{tmp_path}/a collection", StructType.fromDDL(COLUMNS)
    )


def documents(spark, batches):
    rows = [
        (batch_no, i, json.dumps(doc))
        for batch_no, docs in batches.items()
        for i, doc in enumerate(docs)
    ]
    return create_small_dataframe(spark, rows, COLUMNS)


def assert_matches_single_batch_typing(collection, batches, tolerance=0.0):
    all_docs_df = documents(collection.spark, batches)
    expected_schema = CollectionSchema.infer(
        all_docs_df, keep=("batch_no", "document"), tolerance=tolerance
    )
    (actual_schema, actual_df), expected_df = collection.open(), expected_schema.table(
        all_docs_df
    )
    assert actual_schema == expected_schema and actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_schema_evolution_rewrites_only_affected_batches(spark, collection):
    batches = {
        0: [{"price": 7, "note": None, "name": "a"}],
        1: [{"seller": {"id": 1}}, "no object"],
        2: [{"price": 2.5, "note": 4, "Name": "b"}],
        3: [{"price": "n/a"}],
        4: [{"seller": "unknown"}],
    }
    assert [
        collection.add(batch_no, documents(spark, {batch_no: batches[batch_no]}))
        for batch_no in (0, 1, 2)
    ] == [[]] * 3
    _, snapshot_df = collection.open()
    assert [
        collection.add(batch_no, documents(spark, {batch_no: batches[batch_no]}))
        for batch_no in (3, 4)
    ] == [[0, 2], [1]]
    assert collection.add(0, documents(spark, batches)) == []

    assert_matches_single_batch_typing(collection, batches)
    projected_df = snapshot_df.orderBy("batch_no").select(
        "price", "note", "name_2", "`seller.id`"
    )
    assert projected_df.collect() == [
        (7.0, None, "a", None),
        (None, None, None, 1),
        (2.5, 4, None, None),
    ]
    assert "json" not in snapshot_df._jdf.queryExecution().executedPlan().toString()


def test_type_mismatches_are_reclassified_when_dominant_type_changes(spark, collection):
    batches = {
        0: [{"other": 1}],
        1: [{"stock": 1}] * 3 + [{"stock": True}],
        2: [{"stock": False}] * 9,
    }
    for batch_no, stale_batches in enumerate([[], [], [1]]):
        assert (
            collection.add(
                batch_no, documents(spark, {batch_no: batches[batch_no]}), 0.25
            )
            == stale_batches
        )
    assert_matches_single_batch_typing(collection, batches, 0.25)
    assert collection.add(3, documents(spark, {}), tolerance=0) == [1, 2]
    assert_matches_single_batch_typing(collection, batches)


def test_collection_without_json_objects_is_empty(spark, collection):
    assert collection.open()[1].collect() == []
    collection.add(0, documents(spark, {0: [[1], None]}))
    assert_matches_single_batch_typing(collection, {})


def test_stream_with_schema_conflicts_recovers_from_crash(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise RuntimeError("made-up crash")

    store = Store(spark, f"{tmp_path}/out")
    rows = [
        {"doc_id": doc_id, "doc": doc}
        for doc_id, doc in enumerate(CONFLICTING_DOCS + DOCUMENTS)
    ]
    input_dir = write_tables(tmp_path, catalog_docs=rows[:4])
    initial_df = stream_collection_table(spark, input_dir, store)
    initial_cells = list(expected_cells(dict(read_json_objects(input_dir))))
    write_tables(input_dir, catalog_docs=rows[4:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(versions, "create_file", crash)
        stream_collection_table(spark, input_dir, store)
    assert_same_rows(
        stream_collection_table(spark, input_dir, store),
        expected_cells(dict(read_json_objects(input_dir))),
    )
    assert_same_rows(initial_df, initial_cells)


def test_streamed_sample_matches_batch_inferred_table(spark, sample_dir):
    expected = run_sql(sample_dir, get_sql_by_job()["infer_collection_table"])
    assert_same_rows(stream_collection_table(spark, sample_dir), expected)

"""Test schema inference from merged type counts, and normalization of arrays into child tables."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from marketsift import Store
from marketsift.operators.evidence import count_types, infer_schema_from_counts
from marketsift.operators.inference import CollectionSchema
from marketsift.plans.catalog.collections import (
    collection_schema_changes,
    import_document_tables,
    open_tables,
)
from marketsift.sources import merged_table
from marketsift.sources.files import list_names
from marketsift.sources.tables import read_table, create_small_dataframe
from marketsift.statements import get_sql_by_job
from marketsift.streaming.schemas import current_schema, stream_collection_schema
from tests.support.awkward import DOCUMENTS
from tests.support.tables import assert_same_rows, run_sql
from tests.test_documents import CONFLICTING_DOCS, catalog


def documents(spark, lines):
    return create_small_dataframe(spark, [(line,) for line in lines], "doc string")


def export(folder, docs):
    folder.mkdir()
    (folder / "1.jsonl").write_text("\n".join(map(json.dumps, docs)))
    return str(folder)


@pytest.fixture(scope="module")
def merged_evidence(spark):
    lines = CONFLICTING_DOCS + DOCUMENTS
    return count_types(documents(spark, lines[::2])).union(
        count_types(documents(spark, lines[1::2]))
    )


@pytest.mark.parametrize("options", [{}, {"tolerance": 0.4}, {"max_depth": 2}])
def test_schema_from_merged_type_counts_matches_full_inference(
    spark, merged_evidence, options
):
    all_docs_df = documents(spark, CONFLICTING_DOCS + DOCUMENTS)
    assert infer_schema_from_counts(
        merged_evidence, **options
    ) == CollectionSchema.infer(all_docs_df, **options)


def test_inference_from_counts_raises_when_max_fields_is_exceeded(merged_evidence):
    with pytest.raises(ValueError, match="over 3 fields"):
        infer_schema_from_counts(merged_evidence, max_fields=3)


def test_stream_counts_documents_exactly_once_and_flattens_fields_when_objects_dominate(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    store = Store(spark, f"{tmp_path}/out")
    input_dir = catalog(
        tmp_path, ['{"n": 1, "seller": "none"}', '{"seller": {"id": 7, "rare": true}}']
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(merged_table, "create_file", simulate_crash)
        stream_collection_schema(spark, input_dir, store)
    initial_df = stream_collection_schema(
        spark, input_dir, store, tolerance=0.25
    ).select("path", "column_type", "values")
    assert initial_df.collect() == [("n", "bigint", 1), ("seller", "string", 2)]

    catalog(tmp_path, ['{"n": 0.5, "seller": {"id": 8}}'] * 2 + ["damaged"])
    updated_df = stream_collection_schema(
        spark, input_dir, store, tolerance=0.25
    ).select(initial_df.columns)
    assert updated_df.collect() == [
        ("n", "double", 3),
        ("seller.id", "bigint", 3),
        ("seller.rare", "boolean", 1),
    ]
    assert current_schema(store) == CollectionSchema.infer(
        read_table(spark, input_dir, "catalog_docs"), keep=("doc_id",)
    )


def test_schema_changes_track_added_widened_removed_and_restored_field(spark, tmp_path):
    prices = {
        "someday": 1,
        "2026-03-02": 2,
        "2026-03-15": 2.5,
        "2026-03-16": None,
        "2026-03-24": None,
    }
    prices |= {"2026-04-20 10:00:00": 3, "2026-04-27": "n/a"}
    input_dir = catalog(
        tmp_path,
        [
            json.dumps({"fecha_captura": day, "a": {"p": price}})
            for day, price in prices.items()
        ],
    )
    changes_df = collection_schema_changes(spark, input_dir)
    assert changes_df.filter("path = 'a.p'").drop("path").collect() == [
        (None, 1, "bigint", "bigint", "added"),
        (date(2026, 3, 2), 1, "bigint", "bigint", None),
        (date(2026, 3, 9), 1, "double", "double", "widened"),
        (date(2026, 3, 16), 0, None, "double", "vanished"),
        (date(2026, 4, 20), 1, "bigint", "double", "returned"),
        (date(2026, 4, 27), 1, "string", "string", "widened"),
    ]
    assert_same_rows(
        changes_df, run_sql(input_dir, get_sql_by_job()["collection_schema_changes"])
    )


def test_arrays_are_normalized_into_typed_child_tables_at_any_depth(spark, tmp_path):
    offers = [
        {"price": 2, "at": {"$date": 0}, "sizes": [[1, 2], []]},
        None,
        {"price": {"$numberDouble": "2.5"}},
    ]
    docs = [
        {"name": "a", "offers": offers, "../Tags": ['"ñ"', 7]},
        {"name": "b", "offers": [], "___tags": [True]},
    ]
    store = Store(spark, f"{tmp_path}/out")
    report_df = import_document_tables(
        spark, export(tmp_path / "export", docs), store, "goods"
    )

    tables = open_tables(store, "goods")
    expected = {
        "goods__offers": [
            (0, 0, datetime(1970, 1, 1), 2.0),
            (0, 1, None, None),
            (0, 2, None, 2.5),
        ],
        "goods__offers__value_sizes": [(0, 0, 0, ["1", "2"]), (0, 0, 1, [])],
        "goods__offers__value_sizes__value": [(0, 0, 0, 0, 1), (0, 0, 0, 1, 2)],
        "goods_____tags": [(0, 0, '"ñ"'), (0, 1, "7")],
        "goods_____tags_2": [(1, 0, True)],
    }
    assert {
        name: tables.read(name).drop("value.sizes").collect() for name in expected
    } == expected
    assert list_names(spark, tables.root) == sorted(
        f"{name}.parquet" for name in ("goods", *expected)
    )
    assert (
        "goods__offers",
        "value.price",
        "value.price",
        "double",
        "bigint double",
        2,
    ) in report_df.collect()


def test_parent_and_child_tables_are_replaced_atomically(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/out")
    import_document_tables(spark, export(tmp_path / "first", [{"a": [1]}]), store)
    with pytest.raises(ValueError, match="over 2 tables"):
        import_document_tables(
            spark, export(tmp_path / "second", [{"a": [[2]]}]), store, max_tables=2
        )
    tables = open_tables(store, "documents")
    assert tables.read("documents").collect() == [(0, ["1"])] and tables.read(
        "documents__a"
    ).collect() == [(0, 0, 1)]

"""Test schema inference against Python's JSON parser, and Extended JSON round trips of typed rows."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from marketsift import Store
from marketsift.operators.inference import CollectionSchema
from marketsift.plans.catalog.collections import (
    CATALOG_TABLE,
    collection_misfits,
    export_documents,
    import_documents,
    infer_collection_table,
    profile_collection,
    publish_listing_documents,
)
from marketsift.sources.documents import DocumentFolder
from marketsift.statements import get_sql_by_job
from tests.support.awkward import DOCUMENTS
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
STATEMENTS = get_sql_by_job()

# Synthetic documents with conflicting types in nearly every field. DOCUMENTS supplies the malformed cases.
CONFLICTING_DOCS = [
    '{"n": 1, "whole": 7, "big": 1, "Case": 1, "case": "a", "doc_id": "mine", "": true, "a`b": 2, "never": null}',
    '{"n": 2.0, "whole": {"$numberLong": "-9223372036854775808"}, "big": 9223372036854775808, "none": {}}',
    '{"n": {"$numberDouble": "12.5"}, "whole": {"$numberInt": "3"}, "flag": false, "_id": {"$oid": "5f1d7f3e"}}',
    '{"at": {"$date": {"$numberLong": "1774751400000"}}, "mix": {"$date": "2026-03-02T18:05:09.5+01:00"}}',
    '{"at": {"$date": "1500-03-01T00:00:00Z"}, "mix": {"z": [1.0, "\\"\'"], "a": {"$numberInt": "1"}, "é": "🌊"}}',
    '{"at": {"$date": -1}, "mix": "{\\"z\\": 1}", "list": [1, "1", null, {"b": " ", "a": []}, "\\\\uD83C 🌊\\n"]}',
    *(
        f'{{"mix": {value}}}'
        for value in (
            "1e3",
            '"1e3"',
            '" 7"',
            '"07"',
            '"7\\n"',
            '""',
            "true",
            "[]",
            '"\'"',
        )
    ),
    '{"list": [], "place": {"city": "Ovalle", "geo": {"lat": -30, "tags": ["a"]}}, "odd": {"$numberInt": "x"}}',
    '{"place": {"city": 4, "geo": {"lat": -30.6}, "geo2": null}, "odd": {"$numberInt": "1", "unit": "kg"}}',
    '{"place": null, "seal": 0}',
    '{"n": 1},{"seal":0}]',
    '{"cut": "' + '\\"' * 200_000,
]


def normalize_json_value(value):
    match list(value.items()) if isinstance(value, dict) else None:
        case [("$numberInt" | "$numberLong", str(digits))] if re.fullmatch(
            "-?[0-9]+", digits
        ):
            return int(digits)
        case [("$numberDouble", str(number))]:
            return float(number)
        case [("$oid", str(text))]:
            return text
        case [("$date", str(text))]:
            return datetime.fromisoformat(text).astimezone(UTC)
        case [("$date", millis)]:
            return EPOCH + timedelta(milliseconds=normalize_json_value(millis))
    return (
        float(value) if type(value) is int and not -(2**63) <= value < 2**63 else value
    )


def to_cell(value):
    if type(value) in (int, float) or re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", str(value), re.ASCII
    ):
        return {"number_value": float(value), "text_value": None}
    if isinstance(value, datetime):
        value = value.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return {
        "number_value": None,
        "text_value": value if isinstance(value, str) else compact_json,
    }


def expected_cells(objects, prefix=""):
    sql_types = {
        bool: "boolean",
        int: "bigint",
        float: "double",
        str: "string",
        list: "array",
        datetime: "timestamp",
    }
    values_by_path = defaultdict(dict)
    for doc_id, obj in objects.items():
        for name in (name for name in obj if obj[name] is not None):
            values_by_path[prefix + name][doc_id] = normalize_json_value(obj[name])
    for path, values in values_by_path.items():
        types = set(map(type, values.values()))
        if types == {dict}:
            yield from expected_cells(values, f"{path}.")
            continue
        column_type = (
            sql_types[types.pop()]
            if len(types) == 1
            else "double" if types == {int, float} else "string"
        )
        for doc_id, value in values.items():
            yield {
                "doc_id": doc_id,
                "path": path,
                "column_type": column_type,
                **to_cell(value),
            }


def read_json_objects(folder):
    for row in read_table_rows(folder, "catalog_docs"):
        try:
            document = json.loads(row.doc or "")
        except ValueError:
            continue
        if isinstance(document, dict):
            yield row.doc_id, document


def catalog(folder, docs):
    return write_tables(
        folder,
        catalog_docs=[
            {"doc_id": doc_id, "doc": doc} for doc_id, doc in enumerate(docs)
        ],
    )


def test_infers_sample_collection_types_without_explicit_schema(spark, sample_dir):
    assert_same_rows(
        infer_collection_table(spark, sample_dir),
        expected_cells(dict(read_json_objects(sample_dir))),
    )


def test_conflicting_types_are_widened_in_result_and_stored_table(
    spark, tmp_path, reported
):
    input_dir = catalog(tmp_path, CONFLICTING_DOCS + DOCUMENTS)
    store = Store(spark, f"{tmp_path}/out")
    objects = dict(read_json_objects(input_dir))
    assert_same_rows(
        infer_collection_table(spark, input_dir, store), expected_cells(objects)
    )

    df = store.read(CATALOG_TABLE)
    dtypes = {
        "n": "double",
        "whole": "bigint",
        "at": "timestamp_ntz",
        "list": "array<string>",
        "flag": "boolean",
    }
    renamed_dtypes = {
        "place.geo.lat": "double",
        "Case": "bigint",
        "case_2": "string",
        "doc_id_2": "string",
        "never": "string",
    }
    assert (
        df.count() == len(objects)
        and (dtypes | renamed_dtypes).items() <= dict(df.dtypes).items()
    )
    report = store.read(f"reports/{CATALOG_TABLE}_schema").collect()
    assert ("place.city", "place.city", "string", "bigint string", 2) in report
    assert (
        f"{len(CONFLICTING_DOCS + DOCUMENTS) - len(objects)} documents are no JSON objects"
        in reported.text
    )


@pytest.mark.parametrize("docs", [[], ["{}", "[1]", None]])
def test_collection_without_fields_returns_no_rows(spark, tmp_path, docs):
    df = infer_collection_table(spark, catalog(tmp_path, docs))
    assert (
        df.collect() == []
        and [dtype for _, dtype in df.dtypes]
        == "bigint string string double string".split()
    )


def test_inference_matches_sql_for_extended_json_and_nested_fields(spark, tmp_path):
    input_dir = catalog(tmp_path, CONFLICTING_DOCS)
    assert_same_rows(
        infer_collection_table(spark, input_dir),
        run_sql(input_dir, STATEMENTS["infer_collection_table"]),
    )


def test_rare_type_mismatches_are_quarantined_without_widening(
    spark, tmp_path, reported
):
    # The last two synthetic documents conflict with the rest. Only "stock" has more than 10% type mismatches.
    typical_docs = [
        {"price": n, "seller": {"id": n}, "name": "ab"[n % 2], "stock": n or "none"}
        for n in range(18)
    ]
    outliers = [
        {"price": 'n/"a"', "seller": "unknown", "name": 7, "stock": "?"},
        {"price": 2.5, "seller": {"id": [1]}},
    ]
    input_dir = catalog(tmp_path, map(json.dumps, typical_docs + outliers))
    store = Store(spark, f"{tmp_path}/out")
    mismatches_df = collection_misfits(spark, input_dir, store)
    assert sorted(mismatches_df.collect()) == [
        (18, "price", "double", "string", '"n/\\"a\\""'),
        (18, "seller", "object", "string", '"unknown"'),
        (19, "seller.id", "bigint", "array", "[1]"),
    ]
    assert_same_rows(
        mismatches_df, run_sql(input_dir, STATEMENTS["collection_misfits"])
    )
    assert "1 of 20 values of price are no double" in reported.text

    df = store.read(CATALOG_TABLE).drop("_misfits")
    assert df.dtypes[1:] == [
        ("name", "string"),
        ("price", "double"),
        ("seller.id", "bigint"),
        ("stock", "string"),
    ]
    last_rows = [
        (17, "b", 17, 17, "17"),
        (18, "7", None, None, "?"),
        (19, None, 2.5, None, None),
    ]
    assert sorted(df.collect())[17:] == last_rows

    profile_df = profile_collection(spark, input_dir)
    assert_same_rows(profile_df, run_sql(input_dir, STATEMENTS["profile_collection"]))
    assert profile_df.collect()[::2] == [
        ("name", "string", 19, 1, 3, 7, 7, 7, 1, "a"),
        ("seller.id", "bigint", 18, 2, 18, 0, 8.5, 17, None, None),
    ]


def test_extended_json_wrapper_in_object_field_is_a_mismatch_and_adds_no_column(spark):
    lines = [*['{"at": {"day": 1}}'] * 3, '{"at": {"$date": 5}}']
    docs_df = spark.createDataFrame(enumerate(lines), "id int, doc string")
    schema = CollectionSchema.infer(docs_df, keep=["id"], tolerance=0.25)
    assert list(schema.columns) == ["at.day"]
    assert schema.misfits(schema.table(docs_df)).collect() == [
        (3, "at", "object", "timestamp", '{"$date":5}')
    ]
    assert not CollectionSchema.infer(docs_df, tolerance=0.25, max_depth=1).contested
    with pytest.raises(ValueError, match="below one half"):
        CollectionSchema.infer(docs_df, tolerance=0.5)


def test_dynamic_keys_beyond_max_depth_remain_json(spark, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "1.jsonl").write_text(
        "\n".join(json.dumps({"by_day": {day: 1}}) for day in range(9))
    )
    with pytest.raises(ValueError, match="max_depth"):
        import_documents(spark, f"{tmp_path}/export", max_fields=5)
    df = import_documents(spark, f"{tmp_path}/export", max_fields=5, max_depth=1)
    assert df.orderBy("line_id").first().by_day == '{"0":1}'


def test_applying_schema_parses_each_level_once_without_python_udfs_or_shuffles(spark):
    docs_df = spark.range(2).selectExpr(
        """concat('{"a":{"b":', id, ',"c":2},"d":3}') AS doc"""
    )
    plan = (
        CollectionSchema.infer(docs_df)
        .table(docs_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("from_json") == 2


def test_listing_records_round_trip_through_extended_json(
    spark, sample_dir, tmp_path, reported
):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    timestamps = dict(
        captured_at=datetime(2026, 3, 29, 2, 30),
        loaded_at=datetime(1969, 12, 31, 23, 59, 59, 999_900),
    )
    titles = ["", " \t\r\n\u2028", "\"\\' ñ 🌊\0", "12", "null", '{"$numberInt":"1"}']
    prices = [math.nan, math.inf, -math.inf, 1e-320, 5e7, None]
    records = [
        vars(row) | {"gym": None}
        for row in read_table_rows(sample_dir, "listing_records")[:500]
    ]
    edge_case = dict.fromkeys(records[0]) | timestamps | {"record_id": -(2**63)}
    records += [
        edge_case | {"title": title, "price": price}
        for title, price in zip(titles, prices)
    ] * 2
    published_df = publish_listing_documents(
        spark, write_tables(tmp_path, listing_records=records), f"{tmp_path}/out"
    )

    for record in records[500:]:
        record["loaded_at"] = record["loaded_at"].replace(microsecond=999_000)
    assert_same_rows(published_df.drop("document"), records)
    jsonl = b"".join(
        file.read_bytes()
        for file in tmp_path.glob("out/listing_documents.jsonl/part-*")
    ).decode()
    assert sorted(
        row.document for row in published_df.select("document").collect()
    ) == sorted(jsonl.split("\n")[:-1])
    assert {
        "record_id": {"$numberLong": str(-(2**63))},
        "captured_at": {"$date": {"$numberLong": "1774751400000"}},
        "loaded_at": {"$date": {"$numberLong": "-1"}},
        "title": "",
        "price": {"$numberDouble": "NaN"},
    } in map(json.loads, jsonl.split("\n")[:-1])
    assert (
        f"stored {sum(record['site'] == 'classifieds' for record in records)} documents"
        in reported.text
    )


def test_export_of_any_table_appends_to_or_replaces_collection(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    columns = "named_struct('n', array(1, NULL), 'gone', NULL) `a.b`, map('k', 1.5F) m, 1.50 d, x'00ff' b"
    store.replace(
        "things",
        spark.sql(
            f"SELECT {columns}, DATE'1970-01-02' day, TIMESTAMP'1970-01-01 00:00:01Z' t"
        ),
    )
    assert [
        export_documents(spark, store, store, "things").count() for _ in range(2)
    ] == [1, 2]
    (row,) = export_documents(spark, store, store, "things", replace=True).collect()
    assert json.loads(row.document) == {
        "a.b": {"n": [{"$numberInt": "1"}, None]},
        "m": {"k": {"$numberDouble": "1.5"}},
        "d": {"$numberDecimal": "1.50"},
        "b": {"$binary": {"base64": "AP8=", "subType": "00"}},
        "day": {"$date": {"$numberLong": "86400000"}},
        "t": {"$date": {"$numberLong": "1000"}},
    }
    assert (
        DocumentFolder(spark, store.path("things.jsonl")).read().first()["m.k"] == 1.5
    )


def test_connector_receives_append_or_overwrite_mode(spark, tmp_path):
    class IdsCommitMessage(WriterCommitMessage):
        def __init__(self, rows):
            self.lines = [f"{row.id}\n" for row in rows]

    class FileWriter(DataSourceWriter):
        def __init__(self, options, overwrite):
            self.file = Path(options["database"], options["collection"])
            self.mode = "w" if overwrite else "a"

        def write(self, rows):
            return IdsCommitMessage(rows)

        def commit(self, messages):
            with self.file.open(self.mode) as file:
                file.writelines(line for message in messages for line in message.lines)

    class StandIn(DataSource):
        def writer(self, schema, overwrite):
            return FileWriter(self.options, overwrite)

    spark.dataSource.register(StandIn)
    store = Store(spark, str(tmp_path), "StandIn", {"database": str(tmp_path)})
    for write, expected_ids in [
        (store.append, "01"),
        (store.append, "0101"),
        (store.replace, "01"),
    ]:
        assert write("ads", spark.range(0, 2, numPartitions=1)) == {"count": 2}
        assert (tmp_path / "ads").read_text().split() == list(expected_ids)

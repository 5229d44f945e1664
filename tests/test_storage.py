"""Tests for stores, CSV exports, page files and the shared scratch directory."""

import csv
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from marketsift import Store
from marketsift.plans.products.offers import curate_products
from marketsift.plans.rentals.reports import consolidated_rent_report
from marketsift.sources.files import export_csv
from marketsift.sources.page_files import read_page_files
from marketsift.sources.tables import from_records
from marketsift.streaming.jobs import stream_listing_snapshot
from marketsift.workspace import new_scratch_path, get_scratch_root
from tests.support.tables import write_tables

NOON = datetime(2026, 3, 2, 12)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_collections_round_trip_in_every_format(spark, tmp_path, file_format):
    store = Store(spark, str(tmp_path), file_format)
    df = from_records(
        spark,
        [{"ad_id": 1, "title": "", "address": " ñ\n", "captured_at": NOON}],
        "rental_ads",
    )
    assert store.append("ads", df) == store.append("ads", df) == {"count": 1}
    assert store.read("ads", df.schema).collect() == df.collect() * 2
    store.replace("ads", df)
    assert store.read("ads").select("ad_id", "address").collect() == [(1, " ñ\n")]


def test_failed_refresh_preserves_previous_table(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/out")
    input_dir = write_tables(tmp_path, raw_products=[{"offer_id": 1, "sku": "a"}])
    curate_products(spark, input_dir, store)
    # Simulate a corrupt input file.
    (tmp_path / "raw_products.parquet" / "z.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="z.parquet"):
        curate_products(spark, input_dir, store)
    assert store.read("clean_products").select("offer_id", "sku").collect() == [
        (1, "a")
    ]


def test_connector_receives_options_and_collection_name(spark, tmp_path):
    class EchoReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            yield self.options["database"], self.options["collection"]

    class Echo(DataSource):
        def schema(self):
            return "database string, collection string"

        def reader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(Echo)
    assert Store(spark, str(tmp_path), "Echo", {"database": "market"}).read(
        "ads"
    ).collect() == [("market", "ads")]


def test_csv_export_round_trips_through_spark_and_stdlib_reader(spark, tmp_path):
    texts = [
        'di "hola", ñu 🌊',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "fin\\",
        '\\"',
        " borde ",
        "#1",
        '"',
        '""',
        ",\0",
        "null",
    ]
    df = spark.createDataFrame(
        [(text, n) for n, text in enumerate(texts)], "text string, n int"
    )
    path = tmp_path / "out"
    assert [
        row.text for row in export_csv(df, str(path)).orderBy("n").collect()
    ] == texts
    assert export_csv(df.limit(0), str(path)).collect() == []
    actual = []
    for part in path.glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            actual += [row["text"] for row in csv.DictReader(csv_file)]
    assert sorted(actual) == sorted(texts)


def test_read_page_files_returns_url_and_html(spark, tmp_path):
    (tmp_path / "a.html").write_text("<p>uno\n<p>dos", encoding="utf-8")
    ((url, html),) = read_page_files(spark, str(tmp_path)).collect()
    assert url.endswith("/a.html") and html == "<p>uno\n<p>dos"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs


def test_cluster_session_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster)

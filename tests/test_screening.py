"""Page HTML is never shuffled or broadcast, and results stay correct however many pages are selected."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from marketsift import workspace
from marketsift.cli import find_jobs
from marketsift.operators import merging
from marketsift.sources.page_files import write_page_table
from marketsift.sources.tables import read_table
from tests.support.tables import read_table_rows, write_tables

JOBS = find_jobs()


def get_exchange_columns(df, node_suffix="Exchange"):
    """Return the schema, including nested fields, of each shuffle or broadcast exchange matching `node_suffix`."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.initialPlan())
        if node.nodeName().endswith(node_suffix):
            yield node.schema().catalogString()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def large_dir(sample_dir, tmp_path_factory):
    """Split the sample pages into enough files to use every core, simulating a large table."""
    split_dir = tmp_path_factory.mktemp("split")
    for table in ("crawls", "result_pages", "detail_pages"):
        rows = [vars(row) for row in read_table_rows(sample_dir, table)]
        for part in range(4):
            write_tables(split_dir, **{table: rows[part::4]})
    return str(split_dir)


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with size-based broadcast joins disabled."""
    monkeypatch.setattr(merging, "BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def computed(monkeypatch):
    """Capture every DataFrame that is staged or written during the test."""
    captured_dfs = []
    for consumer in (workspace.ObservedMetrics, DataFrameWriter):

        def capturing_init(self, df, original_init=consumer.__init__, **kwargs):
            captured_dfs.append(df)
            original_init(self, df, **kwargs)

        monkeypatch.setattr(consumer, "__init__", capturing_init)
    return captured_dfs


def test_page_files_join_fetch_log_in_batches_without_shuffling_html(
    session, computed, tmp_path
):
    fetch_log = [
        dict(page_id=page_id, url=f"https://site.example/{page_id}")
        for page_id in range(41)
    ]
    archive = write_tables(tmp_path / "saved pages", fetch_log=fetch_log)
    for subdir, page_ids in {"a b": range(40), "z%20": range(5)}.items():
        (tmp_path / "saved pages" / subdir).mkdir()
        for page_id in page_ids:
            (tmp_path / "saved pages" / subdir / f"{page_id}.html").write_text(
                f"{subdir} {page_id}"
            )
    write_page_table(
        read_table(session, archive, "fetch_log"),
        archive,
        f"{tmp_path}/out.parquet",
        batch_bytes=3000,
    )

    actual = sorted((row.page_id, row.html) for row in read_table_rows(tmp_path, "out"))
    assert actual == [
        *(
            (page_id, f"{'z%20' if page_id < 5 else 'a b'} {page_id}")
            for page_id in range(40)
        ),
        (40, None),
    ]
    exchange_schemas = [
        schema for df in computed for schema in get_exchange_columns(df)
    ]
    assert sum("url" in schema for schema in exchange_schemas) > 4
    assert not [
        schema for schema in exchange_schemas if "html" in schema or "content" in schema
    ]


def coalesces_before_join(dfs):
    """Check that at least one plan coalesces partitions, and that all such plans do so before the broadcast join."""
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in dfs]
    coalesced_plans = [plan for plan in plans if "Coalesce" in plan]
    return coalesced_plans and all(
        plan.index("BroadcastHashJoin") < plan.index("Coalesce")
        for plan in coalesced_plans
    )


def test_page_files_are_coalesced_before_fetch_log_join(session, computed, tmp_path):
    archive = write_tables(
        tmp_path / "archive",
        fetch_log=[dict(page_id=page_id) for page_id in range(200)],
    )
    for page_id in range(200):
        (tmp_path / "archive" / f"{page_id}.html").write_text(f"page {page_id}")
    write_page_table(
        read_table(session, archive, "fetch_log"), archive, f"{tmp_path}/out.parquet"
    )

    assert coalesces_before_join(computed)
    actual = sorted((row.page_id, row.html) for row in read_table_rows(tmp_path, "out"))
    assert actual == [(page_id, f"page {page_id}") for page_id in range(200)]


def test_fetch_log_is_broadcast_in_batches_even_when_small_on_disk(
    spark, computed, tmp_path
):
    fetch_log = [
        dict(page_id=page_id, url=f"https://site.example/{page_id}")
        for page_id in (*range(41), 7, 40, None)
    ]
    archive = write_tables(tmp_path / "archive", fetch_log=fetch_log)
    pages = {page_id: f"page {page_id}" for page_id in (*range(40), 99)}
    for page_id, html in pages.items():
        (tmp_path / "archive" / f"{page_id}.html").write_text(html)
    write_page_table(
        read_table(spark, archive, "fetch_log"),
        archive,
        f"{tmp_path}/out.parquet",
        batch_bytes=3000,
    )

    # Only a batch of matched entries has both the file path and the fetch log columns.
    broadcast_schemas = [
        schema
        for df in computed
        for schema in get_exchange_columns(df, "BroadcastExchange")
    ]
    assert broadcast_schemas and not [
        schema
        for schema in broadcast_schemas
        if "path" not in schema or "url" not in schema
    ]
    actual = Counter(
        (row.page_id, row.html) for row in read_table_rows(tmp_path, "out")
    )
    assert actual == Counter(
        (entry["page_id"], pages.get(entry["page_id"])) for entry in fetch_log
    )

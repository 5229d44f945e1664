"""Test that Arrow batches sent to Python stay within a few megabytes, however many pages a task reads."""

from types import SimpleNamespace

import pytest
from marketsift.plans.rentals.listings import rental_snapshot_from_pages
from marketsift.streaming.pages import stream_snapshot_from_pages
from tests.support import page_jobs
from tests.support.tables import assert_same_rows, read_table_rows, write_tables

PAGES, PAGE_BYTES = 400, 100_000

# Allow headroom, since a batch includes the page that takes it over the size limit.
MAX_BYTES = 5 << 20


@pytest.fixture(scope="module")
def long_pages_dir(awkward_dir, tmp_path_factory):
    """Write enough padded copies of a synthetic classifieds page to give each of four tasks 10 MB."""
    pages = map(vars, read_table_rows(awkward_dir, "result_pages"))
    other_tables = {
        name: map(vars, read_table_rows(awkward_dir, name))
        for name in ("crawls", "detail_pages")
    }
    page = max(
        (page for page in pages if page["site"] == "classifieds"),
        key=lambda page: len(page["html"] or ""),
    )
    padded_page = page | {"html": page["html"].rjust(PAGE_BYTES)}
    captures = [padded_page | {"page_id": page_id} for page_id in range(PAGES)]
    return write_tables(
        tmp_path_factory.mktemp("long"), result_pages=captures, **other_tables
    )


@pytest.fixture
def session(spark):
    """Return a new session, isolated from config changes made by earlier jobs."""
    return spark.newSession()


@pytest.fixture
def received(spark, monkeypatch):
    """Count the parser's input bytes, oversized input batches, and output batches that cover too many pages."""
    df_class = type(spark.range(0))
    total_bytes, oversized_inputs, oversized_outputs = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )

    def track_inputs(batches):
        for batch in batches:
            total_bytes.add(batch.nbytes)
            oversized_inputs.add(batch.nbytes > MAX_BYTES)
            yield batch

    def track_outputs(batches):
        for batch in batches:
            oversized_outputs.add(len(batch) * PAGE_BYTES > MAX_BYTES)
            yield batch

    def spy_map_in_arrow(self, parse, schema, map_in_arrow=df_class.mapInArrow):
        return map_in_arrow(
            self, lambda batches: track_outputs(parse(track_inputs(batches))), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return SimpleNamespace(
        total=total_bytes, oversized=oversized_inputs, long_answers=oversized_outputs
    )


def test_snapshot_parses_all_pages_in_small_batches(session, long_pages_dir, received):
    expected = list(page_jobs.rental_snapshot_from_pages(long_pages_dir))
    assert expected
    assert_same_rows(rental_snapshot_from_pages(session, long_pages_dir), expected)
    assert received.total.value >= PAGES * PAGE_BYTES and received.oversized.value == 0


def test_stream_parses_all_pages_in_small_batches(session, long_pages_dir, received):
    expected = page_jobs.rental_snapshot_from_pages(long_pages_dir)
    assert_same_rows(stream_snapshot_from_pages(session, long_pages_dir), expected)
    assert received.total.value >= PAGES * PAGE_BYTES and received.oversized.value == 0

"""Test that incremental ingestion matches the full batch snapshot without parsing any page twice."""

import re

import pytest

from marketsift import Store
from marketsift.sources import merged_table
from marketsift.streaming import pages
from marketsift.streaming.pages import DETAIL_FEATURES, stream_snapshot_from_pages
from tests.support.page_jobs import rental_snapshot_from_pages
from tests.support.tables import assert_same_rows, read_table_rows, write_tables


def test_cards_join_detail_pages_in_any_arrival_order(
    spark, data_dir, tmp_path, monkeypatch, reported
):
    def fail_on_detail_features(session, marker_path):
        if f"/{DETAIL_FEATURES}/" in marker_path:
            raise RuntimeError("made-up crash")
        create_file(session, marker_path)

    results, details = (
        list(map(vars, read_table_rows(data_dir, name)))
        for name in ("result_pages", "detail_pages")
    )
    store = Store(spark, f"{tmp_path}/out")
    create_file = merged_table.create_file
    input_dir = write_tables(
        tmp_path / "in box", result_pages=results[::2], detail_pages=details[::2]
    )
    assert_same_rows(
        stream_snapshot_from_pages(spark, input_dir, store),
        rental_snapshot_from_pages(input_dir),
    )

    write_tables(input_dir, result_pages=results[1::2], detail_pages=details[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(merged_table, "create_file", fail_on_detail_features)
        stream_snapshot_from_pages(spark, input_dir, store)
    expected = list(rental_snapshot_from_pages(data_dir))
    for _ in range(2):
        assert_same_rows(stream_snapshot_from_pages(spark, input_dir, store), expected)

    counts = re.findall(r"(\d+) of (\d+) linked detail pages", reported.text)
    initial_ratio, failed_ratio, resumed_ratio, rerun_ratio = (
        int(pending) / int(linked) for pending, linked in counts
    )
    assert initial_ratio == 1 > failed_ratio == resumed_ratio > rerun_ratio == 0


def test_html_is_read_only_from_files_with_pending_pages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def spy_read_files(session, source_dir, table_name, paths):
        opened_paths.extend(paths)
        return read_files(session, source_dir, table_name, paths)

    results, details = (
        list(map(vars, read_table_rows(awkward_dir, name)))
        for name in ("result_pages", "detail_pages")
    )
    store = Store(spark, f"{tmp_path}/out")
    opened_paths = []
    read_files = pages.read_files
    monkeypatch.setattr(pages, "read_files", spy_read_files)
    input_dir = write_tables(
        tmp_path / "inbox", result_pages=results, detail_pages=details[::2]
    )
    stream_snapshot_from_pages(spark, input_dir, store)
    snapshot_df = stream_snapshot_from_pages(
        spark, write_tables(input_dir, detail_pages=details[1::2]), store
    )
    assert len(opened_paths) == len(set(opened_paths)) == 2
    assert_same_rows(snapshot_df, rental_snapshot_from_pages(awkward_dir))

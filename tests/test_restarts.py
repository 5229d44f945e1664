"""Streaming and incremental jobs match batch results regardless of arrival order, restarts and crashes."""

import os
import random
import time
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketsift import Store
from marketsift.cli import find_jobs
from marketsift.plans.rentals.listings import open_listing_table
from marketsift.sources import merged_table
from marketsift.statements import get_sql_by_job
from tests.support import page_jobs
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_tables,
)

JOBS = find_jobs()
STREAM_SOURCE_TABLES = {
    "stream_listing_snapshot": ["listing_records"],
    "stream_daily_city_rent": ["listing_records"],
    "stream_block_monitor": ["result_pages"],
    "stream_card_detail_match": ["result_pages", "detail_pages"],
}


def expected_rows(job, folder):
    statement = get_sql_by_job().get(job)
    return run_sql(folder, statement) if statement else getattr(page_jobs, job)(folder)


def append_table_parts(source_dir, target_dir, tables, *parts):
    """Append the given quarters of each table as one file each, after a deterministic shuffle."""
    for table in tables:
        rows = [vars(row) for row in read_table_rows(source_dir, table)]
        random.Random(9).shuffle(rows)
        for part in parts:
            write_tables(target_dir, **{table: rows[part::4]})


@contextmanager
def crash(monkeypatch, recorded):
    """Fail a merge once its rows are written: just after the commit if `recorded`, otherwise just before."""
    create_file = merged_table.create_file

    def failing_create_file(*args):
        if recorded:
            create_file(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        (RuntimeError, StreamingQueryException), match="made-up crash"
    ):
        patch.setattr(merged_table, "create_file", failing_create_file)
        yield


def test_catalog_load_replays_uncommitted_batch_without_duplicates(
    spark, awkward_dir, tmp_path, reported
):
    job = "stream_catalog_load"
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    append_table_parts(awkward_dir, input_dir, ["catalog_docs"], 0)
    JOBS[job](spark, input_dir, output_dir)
    # Delete the commit files to simulate a crash just before the batch was committed.
    for commit_file in Path(
        output_dir, "progress/validated_documents/commits"
    ).iterdir():
        commit_file.unlink()
    initial_files = set(Path(input_dir).glob("*/*"))
    append_table_parts(awkward_dir, input_dir, ["catalog_docs"], 1, 2, 3)
    # Backdate the new files as if they were restored from an old backup.
    for file in set(Path(input_dir).glob("*/*")) - initial_files:
        os.utime(file, (1e9, 1e9))
    expected = expected_rows(job, awkward_dir)
    assert_same_rows(
        JOBS[job](spark, input_dir, output_dir, files_per_batch=2), expected
    )

    docs = {row.doc_id: row.doc for row in read_table_rows(awkward_dir, "catalog_docs")}
    rejected = {
        (row["doc_id"], docs[row["doc_id"]], row["outcome"])
        for row in expected
        if row["outcome"] != "loaded"
    }
    rejected_df = (
        Store(spark, output_dir)
        .read("validated_documents")
        .filter("outcome != 'loaded'")
    )
    assert set(rejected_df.select("doc_id", "doc", "outcome").collect()) == rejected
    assert (
        f"{len(expected) - len(rejected)} documents loaded, {len(rejected)} rejected"
        in reported.text
    )


def test_upsert_handles_crashes_replays_and_late_records(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = "upsert_listing_snapshot"
    input_dir = str(tmp_path / "inbox")
    store = Store(spark, str(tmp_path / "out"))
    append_table_parts(awkward_dir, input_dir, ["listing_records"], 0, 1)
    for committed in (False, True):
        with crash(monkeypatch, committed):
            JOBS[job](spark, input_dir, store)
    assert [batch[:10] for batch in open_listing_table(store).batches] == ["2026-03-23"]
    assert_same_rows(JOBS[job](spark, input_dir, store), expected_rows(job, input_dir))

    append_table_parts(awkward_dir, input_dir, ["listing_records"], 2, 3)
    for _ in range(2):
        assert_same_rows(
            JOBS[job](spark, input_dir, store), expected_rows(job, awkward_dir)
        )
        assert len(open_listing_table(store).batches) == 6


def make_listing_record(record_id, link, price=2000.0):
    timestamp = datetime(2026, 3, 2, record_id)
    return dict(
        record_id=record_id,
        site="portal",
        captured_at=timestamp,
        loaded_at=timestamp,
        link=link,
        price=price,
    )


def test_upsert_of_week_split_across_input_dirs_matches_full_run(spark, tmp_path):
    job = "upsert_listing_snapshot"
    store = Store(spark, str(tmp_path / "out"))
    batches = [
        [make_listing_record(1, "a"), make_listing_record(2, "a")],
        [make_listing_record(3, "a", 3000.0), make_listing_record(4, "b")],
        [make_listing_record(1, "a"), make_listing_record(5, "b")],
        [make_listing_record(5, "b")],
    ]
    for batch_no, records in enumerate(batches):
        result = JOBS[job](
            spark,
            write_tables(tmp_path / f"inbox {batch_no}", listing_records=records),
            store,
        )
        assert_same_rows(
            result,
            expected_rows(job, write_tables(tmp_path / "all", listing_records=records)),
        )
    assert sorted(result.select("link", "price", "sightings").collect()) == [
        ("a", 3000.0, 3),
        ("b", 2000.0, 2),
    ]


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and timestamps."""
    stat = path.stat()
    path.write_bytes(bytes(stat.st_size))
    os.utime(path, ns=(stat.st_atime_ns, stat.st_mtime_ns))


def test_merged_files_are_not_read_again(spark, tmp_path):
    job = JOBS["upsert_listing_snapshot"]
    output_dir = str(tmp_path / "out")
    job(
        spark,
        write_tables(tmp_path, listing_records=[make_listing_record(1, "a")]),
        output_dir,
    )
    corrupt_file(next(tmp_path.glob("listing_records.parquet/*")))
    assert (
        job(
            spark,
            write_tables(tmp_path, listing_records=[make_listing_record(2, "a")]),
            output_dir,
        )
        .first()
        .sightings
        == 2
    )


def test_card_detail_match_prunes_unaffected_day_partitions(spark, tmp_path):
    job = JOBS["stream_card_detail_match"]
    link = "https://site.example/1"
    html = (
        f"<div class=d3-ad-tile__content><a class=d3-ad-tile__description href={link}>"
    )
    card = dict(
        page_id=1,
        site="classifieds",
        url=link,
        captured_at=datetime(2026, 3, 9, 23, 50),
        html=html,
    )

    def make_detail_pages(detail_id, *time_parts):
        return [
            dict(
                detail_id=detail_id,
                site="classifieds",
                url=link,
                captured_at=datetime(2026, 3, *time_parts),
                html="",
            )
        ]

    job(
        spark,
        write_tables(
            tmp_path, result_pages=[card], detail_pages=make_detail_pages(1, 2, 12)
        ),
        f"{tmp_path}/out",
    )
    corrupt_file(min(tmp_path.glob("out/*_sightings/day=*/*.parquet")))
    matches_df = job(
        spark,
        write_tables(tmp_path, detail_pages=make_detail_pages(2, 10, 0, 10)),
        f"{tmp_path}/out",
    )
    assert matches_df.collect() == [(1, 1, link, 2, 1200)]


def test_crash_during_compaction_leaves_table_consistent(spark, tmp_path, monkeypatch):
    def open_table():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("amount").alias("amount"))

        return merged_table.MergedTable(
            spark, str(tmp_path), "key string, amount long", sum_by_key
        )

    monkeypatch.setattr(merged_table, "FOLD", 2)
    assert open_table().read().collect() == []
    snapshots = []
    for batch_no in range(6):
        batch_df = spark.sql(f"SELECT 'a' AS key, {10**batch_no}L AS amount")
        with crash(monkeypatch, recorded=False):
            open_table().merge(f"batch_{batch_no}", batch_df)
        open_table().merge(f"batch_{batch_no}", batch_df)
        open_table().merge("batch_0", batch_df)
        assert open_table().read().collect() == [("a", int("1" * (batch_no + 1)))]
        snapshots.append(open_table().read())
    # Each snapshot is unaffected by later merges and reads only one part per set bit in its merge count.
    assert [df.first().amount for df in snapshots] == [1, 11, 111, 1111, 11111, 111111]
    assert [
        len({Path(file).parent for file in df.inputFiles()}) for df in snapshots
    ] == [1, 1, 2, 1, 2, 2]

"""Table replacement is atomic, and existing readers keep their snapshot."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql.functions import assert_true, lit, spark_partition_id

from marketsift import Store, cli
from marketsift.plans.rentals.listings import (
    SNAPSHOT,
    SNAPSHOT_COLUMNS,
    publish_snapshot_versions,
)
from marketsift.sources import versions
from marketsift.statements import get_sql_by_job
from tests.support.tables import assert_same_rows, run_sql, write_tables

STATEMENT = get_sql_by_job()["publish_snapshot_versions"]


@pytest.fixture
def store(spark, tmp_path):
    spark.sql(f"CREATE DATABASE {tmp_path.name}")
    return Store(spark, str(tmp_path / "o ut"), database=tmp_path.name)


def edition(spark, version):
    return spark.range(0, 10 * version, numPartitions=3).select(
        lit(version).alias("edition")
    )


def crash(*_):
    raise RuntimeError("made-up crash")


def record(record_id, day, price=2000.0):
    timestamp = datetime(2026, 3, day)
    return dict(
        record_id=record_id,
        site="portal",
        captured_at=timestamp,
        loaded_at=timestamp,
        link="a",
        price=price,
    )


def test_store_and_catalog_readers_have_snapshot_isolation(spark, store):
    other_session = spark.newSession()
    view = f"{store.database}.ads"
    store.replace("ads", edition(spark, 1), "first")
    snapshots = [store.read("ads"), spark.table(view), other_session.table(view)]
    store.replace("ads", edition(spark, 2).withColumn("added", lit("x")))
    assert [df.collect() for df in snapshots] == [[(1,)] * 10] * 3
    assert (
        store.read("ads").collect()
        == other_session.table(view).collect()
        == [(2, "x")] * 20
    )
    first, second = store.versions("ads")
    assert (first.number, first.label, second.number) == (1, "first", 2)
    assert store.read("ads", version=first).count() == 10


def test_restore_rolls_back_without_copying_data(spark, store, capsys):
    store.replace("ads", edition(spark, 1))
    store.replace("ads", edition(spark, 2))
    snapshot_df = store.read("ads")
    command = ["versions", "ads", "--out", store.root, "--database", store.database]
    cli.main([*command, "--restore", "1"])
    assert (
        store.read("ads").collect()
        == spark.table(f"{store.database}.ads").collect()
        == [(1,)] * 10
    )
    assert snapshot_df.collect() == [(2,)] * 20
    first, _, restored = store.versions("ads")
    assert restored == (3, first.folder, "restored-1")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "2",
        "3",
    ]
    with pytest.raises(SystemExit, match="no version 7"):
        cli.main([*command, "--restore", "7"])


@pytest.mark.parametrize(
    ("step", "stored"), [("write", 1), ("publish", 1), ("register", 2)]
)
def test_crash_at_any_step_leaves_complete_table_version(
    spark, store, monkeypatch, step, stored
):
    store.replace("ads", edition(spark, 1))
    df = edition(spark, 2)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        if step == "write":
            df = df.filter(
                assert_true(spark_partition_id() < 2, "made-up crash").isNull()
            )
        patch.setattr(
            *((Store, "register") if step == "register" else (versions, "create_file")),
            crash,
        )
        store.replace("ads", df)
    assert store.read("ads").collect() == edition(spark, stored).collect()
    assert spark.table(f"{store.database}.ads").collect() == edition(spark, 1).collect()
    store.replace("ads", edition(spark, 3))
    assert spark.table(f"{store.database}.ads").count() == 30


def test_failed_first_refresh_keeps_appended_rows_and_creates_no_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(versions, "create_file", crash)
    store.append("ads", edition(spark, 1))
    for table in ("ads", "others"):
        with pytest.raises(RuntimeError):
            store.replace(table, edition(spark, 2))
    assert store.read("ads").count() == 10 and not store.holds("others")
    with pytest.raises(ValueError, match="label"):
        store.replace("ads", edition(spark, 2), "../elsewhere")


def test_reads_are_consistent_during_concurrent_refreshes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    barrier = threading.Barrier(2)

    def refresh(*version_numbers):
        for version in version_numbers:
            barrier.wait(60)
            store.replace("ads", edition(spark, version))

    store.replace("ads", edition(spark, 1))
    with ThreadPoolExecutor(2) as pool:
        writers = [pool.submit(refresh, 2, 4), pool.submit(refresh, 3, 5)]
        while not all(writer.done() for writer in writers):
            rows = store.read("ads", "edition int").collect()
            assert rows == [rows[0]] * (10 * rows[0].edition)
    assert len(store.versions("ads")) == 5 and store.read("ads").first().edition in (
        4,
        5,
    )


def test_weekly_refreshes_resume_after_crash_and_include_late_records(
    spark, store, tmp_path, monkeypatch, reported
):
    input_dir = write_tables(
        tmp_path,
        listing_records=[record(1, 2), record(1, 2), record(2, 10, 0.0), record(3, 24)],
    )
    create_file = versions.create_file
    should_succeed = iter([True, False])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(
            versions,
            "create_file",
            lambda *args: (create_file if next(should_succeed) else crash)(*args),
        )
        publish_snapshot_versions(spark, input_dir, store)
    assert store.read(SNAPSHOT).first().record_id == 1

    for _ in range(2):
        assert_same_rows(
            publish_snapshot_versions(spark, input_dir, store),
            run_sql(input_dir, STATEMENT),
        )
        assert [version.label[5:10] for version in store.versions(SNAPSHOT)] == [
            "03-02",
            "03-09",
            "03-23",
        ]
    assert "the snapshot of 2026-03-09 holds 0 listings" in reported.text

    write_tables(input_dir, listing_records=[record(4, 11)])
    assert_same_rows(
        publish_snapshot_versions(spark, input_dir, store),
        run_sql(input_dir, STATEMENT),
    )
    current_df = spark.table(f"{store.database}.{SNAPSHOT}")
    assert len(store.versions(SNAPSHOT)) == 5
    assert (
        current_df.columns == list(SNAPSHOT_COLUMNS)
        and current_df.first().record_id == 3
    )

"""Exiting a scratch_space context deletes only the tables staged within it."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from marketsift.sources.store import open_store
from marketsift.streaming.jobs import stream_card_detail_match
from marketsift.workspace import (
    scratch_space,
    get_scratch_root,
    run_concurrently,
    stage_as_table,
)


def staged_file(spark):
    return Path(urlparse(stage_as_table(spark.range(3)).rows.inputFiles()[0]).path)


def test_scratch_space_deletes_only_its_own_and_worker_tables(spark):
    existing_file = staged_file(spark)
    with ThreadPoolExecutor(1) as unrelated_pool, scratch_space(spark):
        with scratch_space(spark):
            nested_file = staged_file(spark)
        scoped_files = [
            staged_file(spark),
            *run_concurrently(spark, [lambda: staged_file(spark)]),
        ]
        unrelated_file = unrelated_pool.submit(staged_file, spark).result()
        store = open_store(spark, None)
        store.replace("result", spark.range(3))
        assert not nested_file.exists() and all(map(Path.exists, scoped_files))
    assert not any(map(Path.exists, scoped_files))
    assert (
        existing_file.exists()
        and unrelated_file.exists()
        and staged_file(spark).exists()
        and store.read("result").count() == 3
    )


def test_scratch_space_cleans_up_on_error(spark):
    with pytest.raises(RuntimeError, match="made-up crash"), scratch_space(spark):
        scoped_file = staged_file(spark)
        raise RuntimeError("made-up crash")
    assert not scoped_file.exists()


def test_stream_batches_do_not_leak_staged_tables(spark, awkward_dir, tmp_path):
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.glob("marketsift-*"))
    assert stream_card_detail_match(spark, awkward_dir, str(tmp_path)).count() > 0
    assert set(scratch_root.glob("marketsift-*")) == paths_before

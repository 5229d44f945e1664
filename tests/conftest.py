"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketsift import build_session
from marketsift.cli import find_jobs
from marketsift.sources.tables import create_small_dataframe
from tests.support.awkward import build_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This zone has a DST transition within the test data's date range; no result may depend on it.
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, each with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Map each ``job`` in the module's selected tests to a future of its result. Small jobs run well concurrently."""
    jobs = find_jobs()

    def run_job(job):
        result = jobs[job](spark, data_dir)
        return create_small_dataframe(spark, result.collect(), result.schema)

    selected_jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in dict.fromkeys(selected_jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def reported(caplog, monkeypatch):
    """Capture the jobs' log output."""
    # After logging a query error, PySpark switches pytest's handler to JSON, which escapes line breaks.
    monkeypatch.setattr(caplog.handler, "format", logging.Formatter().format)
    caplog.set_level(logging.INFO, logger="marketsift")
    return caplog

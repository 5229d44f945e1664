"""Test each page-parsing job against its brute-force reference implementation."""

import pytest

from marketsift.cli import find_jobs
from tests.support import page_jobs
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    "job", [name for name in find_jobs() if hasattr(page_jobs, name)]
)
def test_job_matches_brute_force(results, data_dir, job):
    expected = list(getattr(page_jobs, job)(data_dir))
    assert expected
    assert_same_rows(results[job].result(), expected)

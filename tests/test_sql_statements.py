"""Every job with a reference SQL statement matches the result of running that statement in DuckDB."""

import pytest

from marketsift.statements import get_sql_by_job
from tests.support.tables import assert_same_rows, run_sql

STATEMENTS = get_sql_by_job()


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(results, data_dir, job):
    expected = run_sql(data_dir, STATEMENTS[job])
    result = results[job].result()
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)

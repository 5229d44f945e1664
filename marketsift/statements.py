"""SQL equivalents of jobs, stored as ``JOB.sql`` next to each job that can be expressed in SQL."""

from pathlib import Path


def get_sql_by_job() -> dict[str, str]:
    """Return DuckDB queries keyed by job name. The queries read from views named after the input tables."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

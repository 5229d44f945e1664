"""Helpers for writing test tables, reading them without Spark, and comparing rows."""

import math
import uuid
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from marketsift.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder, **tables):
    """Append rows, given as dicts, to each named table as a single Parquet file."""
    for name, rows in tables.items():
        columns = map(str.split, SCHEMAS[name].split(","))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        # Write to a temporary name and rename, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(list(rows), schema), path / "_incoming")
        (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def table_path(folder, table_name):
    """Return the path of a table's latest published version, or its base path if there is none."""
    path = Path(folder) / f"{table_name}.parquet"
    markers = sorted(path.glob("_published/[0-9]*"))
    return path / "_versions" / markers[-1].name.split("-")[1] if markers else path


def read_table_rows(folder, table_name):
    """Read a table's rows as objects with one attribute per column."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(folder, table_name)).to_pylist()
    ]


def run_sql(folder, sql):
    """Run a DuckDB query against the tables in a folder and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(folder, name)
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row):
    non_float_reprs = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_reprs, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches the expected rows (dicts) in values and types, ignoring row order."""
    actual = sorted((row.asDict() for row in df.collect()), key=_sort_key)
    expected = list(expected)
    assert all(set(row) == set(df.columns) for row in expected)
    expected = sorted(
        ({name: row[name] for name in df.columns} for row in expected), key=_sort_key
    )
    for got, want in zip(actual, expected):
        differences = {
            name: (got[name], want[name])
            for name in got
            if not _values_equal(got[name], want[name])
        }
        assert not differences, f"{differences} in {got}"
    assert len(actual) == len(expected)

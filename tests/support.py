"""Test helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from citytide.plans.sql import load_job_sql
from citytide.sources.files import FileSystem
from citytide.sources.schemas import COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(time_of_day: str | None, day: int = 13) -> datetime | None:
    """Return a timestamp on the given day of July 2026, or None if the time is None."""
    return time_of_day and datetime.fromisoformat(f"2026-07-{day:02} {time_of_day}")


def make_fact(code, hour_at, bus=None, subway=None, parking=None) -> tuple:
    return code, hour_at, bus, subway, parking


def arrival(
    run_id,
    event_at,
    station="가람",
    line=None,
    service=None,
    updn=None,
    eta=None,
    msg=None,
    dest=None,
    last=None,
):
    return run_id, event_at, station, line, service, updn, eta, msg, dest, last


def polygon(*rings) -> str:
    """Build POLYGON WKT from open rings, appending each ring's closing point."""
    ring_texts = (", ".join(f"{x} {y}" for x, y in [*ring, ring[0]]) for ring in rings)
    return f"POLYGON ({', '.join(f'({text})' for text in ring_texts)})"


def make_square(x: float, y: float, side: float = 1) -> list[tuple[float, float]]:
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


def make_arrow_table(table: str, rows) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    assert rows_by_table.keys() <= COLUMNS.keys()
    for table in COLUMNS:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def query_duckdb(folder: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        columns = ", ".join(COLUMNS.get(path.stem, "*"))
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT {columns} FROM '{files}'"
        )
    return connection.sql(sql)


def plain(value):
    """Recursively convert rows, structs and arrays to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return sorted(
        map(plain, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(df, expected) -> None:
    actual = collect_sorted(df)
    expected = sorted(map(plain, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(job, df, folder: str) -> None:
    expected = query_duckdb(folder, load_job_sql(job))
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def parse_script(text: str, name: str):
    """Parse the JSON value that a published script assigns to `window.<name>`."""
    prefix = f"window.{name} = "
    assert text.startswith(prefix) and text.endswith(";")
    return json.loads(text[len(prefix) : -1])


def read_script(path: Path, name: str):
    text = path.read_bytes().decode()
    assert text.endswith("\n")
    return parse_script(text[:-1], name)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash partway through a job."""


def crash_at_rename(at_rename: int, after: bool):
    """Return a patch that crashes a job just before or after its nth commit rename (1-based)."""
    rename = FileSystem.move_into_place
    call_counter = count(1)

    def rename_with_crash(fs, source, target):
        should_crash = next(call_counter) == at_rename
        if after or not should_crash:
            rename(fs, source, target)
        if should_crash:
            raise SimulatedCrash

    return mock.patch.object(FileSystem, "move_into_place", rename_with_crash)

"""Helpers for building test inputs and comparing results. All cards, URLs and visitors in the tests are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardloom.schemas import CARD_FIELDS
from cardloom.sources.tables import TABLES, table_path

DAY_1 = date(2024, 2, 28)
DAY_2 = date(2024, 2, 29)
DAY_3 = date(2024, 3, 2)
NOON = datetime(2024, 2, 28, 12, tzinfo=UTC)


def page_url(page_no: int, feed_id: int = 1) -> str:
    return f"https://cards.example/feeds/{feed_id}?page={page_no}"


def next_link(page_no: int, feed_id: int = 1) -> str:
    return f'<{page_url(page_no, feed_id)}>; rel="next"'


def body(*names: str) -> str:
    return json.dumps({"cards": [{"name": name} for name in names]})


def make_response(
    response_id: int,
    page_no: int,
    to: int | None = None,
    feed_id: int = 1,
    **overrides: Any,
) -> dict:
    """Build an `api_responses` row whose next link points to page `to`."""
    return {
        "response_id": response_id,
        "run_date": DAY_1,
        "feed_id": feed_id,
        "page_no": page_no,
        "url": page_url(page_no, feed_id),
        "fetched_at": NOON + timedelta(seconds=response_id),
        "status": 200,
        "link": None if to is None else next_link(to, feed_id),
        "payload": body(f"card {response_id}"),
        **overrides,
    }


def card(name: str, run_date: date = DAY_1, **overrides: Any) -> dict:
    """Build a `final_cards` row."""
    return {
        **dict.fromkeys(CARD_FIELDS, ""),
        "run_date": run_date,
        "name": name,
        "multiverseid": "1",
        **overrides,
    }


def make_request(
    request_id: int,
    offset_seconds: float,
    search_text: str | None = "x",
    **overrides: Any,
) -> dict:
    """Build a `search_requests` row timestamped `offset_seconds` after `NOON`."""
    requested_at = NOON + timedelta(seconds=offset_seconds)
    timing_fields = {
        "requested_at": requested_at,
        "logged_at": requested_at,
        "latency_ms": 10,
    }
    return {
        "request_id": request_id,
        "visitor_id": 1,
        "search_text": search_text,
        **timing_fields,
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table `name`. Missing fields are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to `data_dir` and return its path. Tables not provided are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_distinct_requests(data_dir: str, required_column: str) -> list[dict]:
    """Return requests deduplicated by `request_id`, dropping those where `required_column` is null."""
    by_id = {
        row["request_id"]: row for row in read_table_rows(data_dir, "search_requests")
    }
    return [row for row in by_id.values() if row[required_column] is not None]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, side.to_pylist())) for side in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:3], missing[:3]) == (
        [],
        [],
    ), f"{len(unexpected)} rows too many, {len(missing)} missing"


def snapshot_files(directory: str) -> dict[Path, tuple[int, bytes]]:
    """Return the modification time and contents of every file under a local directory."""
    files = (
        path
        for path in Path(directory.removeprefix("file:")).rglob("*")
        if path.is_file()
    )
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at_call(owner: type, method: str, number: int = 1) -> Iterator[None]:
    """Raise `SimulatedCrash` after call `number` to `method` completes, before the caller receives the result."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_after_call(*args: Any, **kwargs: Any) -> Any:
        result = original(*args, **kwargs)
        if next(call_counter) == number:
            raise SimulatedCrash
        return result

    with patch.object(owner, method, crash_after_call):
        yield


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or UTC)
    # Round floats because the last digits of a sum depend on summation order.
    return f"{value + 0.0:.11g}" if isinstance(value, float) else value

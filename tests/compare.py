"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.check_sql import build_check_sql
from kinfold.sources.archive import TABLE_COLUMNS

# Operators that do not scale: all-pairs joins, Python UDFs, and single-partition windows or aggregates.
FORBIDDEN_PLAN_PATTERN = (
    "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition, ENSURE_REQUIREMENTS"
)

_active_plan_log: ContextVar[list[str] | None] = ContextVar("recording", default=None)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    conn = duckdb.connect()
    for table in TABLE_COLUMNS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return conn


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        non_float_keys = [
            _sort_key(item) for item in value if not isinstance(item, float)
        ]
        return (
            2,
            non_float_keys
            + [_sort_key(item) for item in value if isinstance(item, float)],
        )
    return (0,) if value is None else (1, type(value).__name__, value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(collected, key=lambda row: [_sort_key(value) for value in row])


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        assert all(
            _is_close(row[name], expected_row[name]) for name in row
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` equals the result of running `sql` in DuckDB against the archive in `data_dir`."""
    with connect(data_dir) as conn:
        assert_same_table(df.toArrow(), conn.sql(sql).to_arrow_table())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame the block writes or checkpoints, including in threads it starts."""
    token = _active_plan_log.set([])
    try:
        yield _active_plan_log.get()
    finally:
        _active_plan_log.reset(token)


def with_plan_recording(method: Callable) -> Callable:
    """Wrap a DataFrame method so that it records the physical plan for `recorded_plans` before running."""

    def wrapper(df: DataFrame, *args, **kwargs):
        if _active_plan_log.get() is not None:
            _active_plan_log.get().append(get_physical_plan(df))
        return method(df, *args, **kwargs)

    return wrapper


def run_with_plan_checks(job: Callable[..., DataFrame], *args, **kwargs) -> DataFrame:
    """Run a job and assert that no plan for its result or intermediate writes matches `FORBIDDEN_PLAN_PATTERN`."""
    with recorded_plans() as plans:
        result_df = job(*args, **kwargs)
    violations = re.findall(
        FORBIDDEN_PLAN_PATTERN, "\n".join([*plans, get_physical_plan(result_df)])
    )
    assert not violations, violations
    return result_df


def run_check_sql(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's check queries in DuckDB and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(build_check_sql(name)).to_arrow_table().to_pylist()


def group_by_key(items, key_func) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key_func(item)].append(item)
    return dict(groups)

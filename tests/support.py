"""Test helpers for comparing results and evaluating SQL definitions with DuckDB."""

import math
import shutil
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from signalbox.definitions import prepend_ctes


def evaluate(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 4}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def select(query: str, data_dir: str | Path) -> pa.Table:
    """Run a query that may reference the shared CTEs from the SQL definitions."""
    return evaluate(prepend_ctes(query), data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sort_rows(zip(*columns, strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float columns, then by float columns, with nulls first."""
    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} != {_get_column_types(expected)}"
    assert_rows_equal(table, collect_sorted_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, str(f.type).split("[")[0].removeprefix("large_")) for f in table.schema
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, int | float):
        return math.isclose(first, second, rel_tol=1e-8, abs_tol=1e-8)
    return first == second


@contextmanager
def started_together(
    request, param_name: str, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Submit the module's selected ``param_name`` cases to a thread pool and yield futures by case.

    Jobs on tiny tables mostly wait on planning and scheduling, so they benefit from concurrency.
    """
    items = [item for item in request.session.items if item.module is request.module]
    param_sets = [item.callspec.params for item in items if hasattr(item, "callspec")]
    cases = dict.fromkeys(
        params[param_name] for params in param_sets if param_name in params
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run_case, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def stop(*_: object) -> None:
    """Raise ``KeyboardInterrupt`` to simulate the job being killed during a stubbed step."""
    raise KeyboardInterrupt


def copy_checkpoint_without_last_commit(checkpoint_dir: Path, target_dir: Path) -> str:
    """Copy a checkpoint, omitting each stream's last commit to simulate a pre-commit crash."""

    def ignore_last_commit(directory: str, names: list[str]) -> list[str]:
        if Path(directory).name != "commits":
            return []
        last_batch_id = max(int(name) for name in names if name.isdigit())
        return [str(last_batch_id), f".{last_batch_id}.crc"]

    return str(shutil.copytree(checkpoint_dir, target_dir, ignore=ignore_last_commit))

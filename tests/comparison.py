"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def prefetch_query_results(
    request: pytest.FixtureRequest, settings: Mapping
) -> Iterator[dict]:
    """Submit each ``query`` and ``setting`` pair used by the module's selected tests.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_query(query: Callable[..., DataFrame], setting: str) -> pa.Table:
        return query(*settings[setting]).toArrow()

    cases = [
        (item.callspec.params["query"], item.callspec.params["setting"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and float columns as the last sort keys."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    table = table.select(columns) if columns else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by(
        [(field.name, "ascending") for field in sort_fields], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that types and rows match in the expected columns, allowing for float rounding."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    actual = actual.select(expected.column_names)
    assert dict(zip(actual.column_names, actual.schema.types)) == dict(
        zip(expected.column_names, expected.schema.types)
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted

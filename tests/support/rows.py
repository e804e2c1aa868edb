"""Helpers for reading tables without Spark and comparing results as multisets of rows."""

import io
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra, missing = (
        sorted(rows, key=str)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert not extra and not missing, (
        f"{len(extra)} unexpected: {str(extra[:3])[:1500]}\n"
        f"{len(missing)} missing: {str(missing[:3])[:1500]}"
    )


def _to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.12g}"
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return tuple(value) if isinstance(value, list) else value

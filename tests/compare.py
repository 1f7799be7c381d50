"""Test helpers for comparing results as multisets of rows, and files byte for byte."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    expected = run_sql(sql, tables_dir)
    assert result.schema.names == expected.schema.names
    assert_rows(result, collect_rows(expected))


def local(location: str | Path) -> Path:
    return Path(str(location).removeprefix("file:"))


def read_file_tree(location: str | Path) -> dict[str, bytes]:
    """Read all files under a folder recursively, keyed and sorted by relative path."""
    folder = local(location)
    paths = sorted(path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in paths}


def get_file_identities(location: str | Path) -> dict[str, tuple[int, int]]:
    """Return the inode and modification time of every file under a folder, to detect rewrites."""
    file_stats = {
        name: (local(location) / name).stat() for name in read_file_tree(location)
    }
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in file_stats.items()}


def put(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(path)

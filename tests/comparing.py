"""Compare Spark results with each other, with plain Python values and with DuckDB."""

from __future__ import annotations

import csv
import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "snapshot_rows",
    "inbox_lines",
    "name_rules",
    "stored_proofs",
    "stored_losses",
    "stored_summary",
)
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, keeping timestamps timezone-aware."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset."""
    return Counter(collect_tuples(df))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def read_folder_rows(folder: Path) -> Counter:
    """Read a directory of CSV files into a multiset of string tuples, skipping the header rows."""
    rows = Counter()
    for part_file in folder.glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as f:
            reader = csv.reader(f, doublequote=False, escapechar="\\")
            rows.update(map(tuple, list(reader)[1:]))
    return rows


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's; doubles may differ in the ninth decimal place."""
    relation = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(zip(relation.columns, expected_types))

    actual = collect_multiset(df)
    expected = Counter(relation.fetchall())
    extra = sorted((actual - expected).elements(), key=_without_doubles)
    missing = sorted((expected - actual).elements(), key=_without_doubles)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, lacking {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _without_doubles(row: tuple) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=2e-9)
    return a == b

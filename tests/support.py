"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollbook.definitions import with_common_views
from tollbook.schema import (
    DRIFTED_CANDIDATE_SCHEMA,
    RECORD_SCHEMA,
    STRING,
    build_schema,
)
from tollbook.sources import tables

FEEDS = (
    tables.HISTORICAL,
    tables.CANDIDATES,
    tables.REVISIONS,
    tables.RESPONSES,
    tables.DOWNLOADS,
)
HISTORICAL_SCHEMA = build_schema(RECORD_SCHEMA, batch=STRING)
STORED_CANDIDATE_SCHEMA = StructType(
    [field for field in DRIFTED_CANDIDATE_SCHEMA if field.name != "source_original"]
)


def at(hour: int) -> datetime:
    """Return a timestamp at the given hour on a fixed test date."""
    return datetime(2023, 3, 1, hour)


def get_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from row mappings, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from row mappings using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_rows(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    """Write row mappings to a Parquet file using :func:`make_arrow_table`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) and order the rows with :func:`sort_rows`."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the feeds in a data directory."""
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = Path(tables.location(data_dir, feed))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def select_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a query with the library's common views available and return its rows."""
    return list(
        zip(
            *[
                column.to_pylist()
                for column in run_sql(with_common_views(query), data_dir).columns
            ]
        )
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a SQL query, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sort_rows(zip(*[table[name].to_pylist() for name in df.columns]))
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{df.columns}: {row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)

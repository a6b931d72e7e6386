"""Test helpers for building small tables and comparing Spark results against DuckDB."""

from __future__ import annotations

import math
import os
from collections import namedtuple
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartroom.sources.tables import TABLES_BY_NAME

Record = dict[str, Any]


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    base_dir = os.environ.get("TEST_DATA_DIR")
    assert (
        base_dir
    ), "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    return os.path.join(base_dir, scale_factor)


def write_file(path: Path, table_name: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write rows to a single Parquet file with the table's schema; omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(TABLES_BY_NAME[table_name].schema)
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every registered table to a directory; omitted tables are written empty."""
    for table_name in TABLES_BY_NAME:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, tables.pop(table_name, [])
        )
    assert not tables, f"unknown tables {sorted(tables)}"
    return str(data_dir)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_records(df: DataFrame) -> list[Record]:
    """Collect all rows as plain dictionaries."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as named tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    row_type = namedtuple("Line", selected_df.columns, rename=True)
    return sorted(
        (row_type(*row.values()) for row in collect_records(selected_df)), key=_sort_key
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(query: str, data_dir: str) -> list[Record]:
    """Run a DuckDB query against the registered tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in TABLES_BY_NAME:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: list[Record], expected: list[Record]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(expected[0])
    sorted_results = [
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: Any) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (1, repr(value) if isinstance(value, list | dict) else value)

    return [value_sort_key(value) for value in row]

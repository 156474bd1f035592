"""Helpers for comparing Spark results with reference queries run in DuckDB."""

import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from careloom.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def data_folder(scale_factor: str) -> str:
    """Return the folder of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in a folder."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(folder, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, reference_sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the reference query, ignoring row order."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(reference_sql)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = list(
            zip(
                relation.columns,
                (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        expected = _to_multiset(relation.fetchall())
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    actual = _to_multiset(actual_df.collect())
    missing = expected - actual
    unexpected = actual - expected
    assert not missing and not unexpected, (
        f"{missing.total()} of {expected.total()} rows are missing, such as {list(missing)[:3]}; "
        f"{unexpected.total()} are surplus, such as {list(unexpected)[:3]}"
    )


def _to_multiset(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row) for row in rows
    )

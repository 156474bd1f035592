"""Helpers for building small test tables and collecting results as Python values.

All patients, staff and notes in the tests are synthetic.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careloom.sources.schemas import SCHEMAS


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Omitted fields are null."""
    unknown_fields = {field for row in rows for field in row} - set(
        SCHEMAS[table_name].names
    )
    assert not unknown_fields, f"{table_name} has no {unknown_fields}"
    return pa.Table.from_pylist(rows, schema=to_arrow_schema(SCHEMAS[table_name]))


def make_source_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a source table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: dict[str, list[dict]], files: int = 3) -> str:
    """Write every source table to a folder, distributing rows round-robin across Parquet files."""
    for table_name in SCHEMAS:
        (folder / f"{table_name}.parquet").mkdir()
        for file_index in range(files):
            arrow_table = make_arrow_table(
                table_name, tables.get(table_name, [])[file_index::files]
            )
            pq.write_table(
                arrow_table, folder / f"{table_name}.parquet" / f"{file_index}.parquet"
            )
    return str(folder)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to one column's value, or to a tuple for several columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key

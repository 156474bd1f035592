"""A single entry point for jobs to read the medical record and billing source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from careloom.session import run_concurrently
from careloom.sources.events import (
    EVENT_TABLES,
    filter_by_event_day,
    to_source_schema,
    to_typed,
)
from careloom.sources.schemas import SCHEMAS, conform_to_schema
from careloom.sources.warehouse import Warehouse

# Warehouse table name for the typed version of each event table.
PREPARED_TABLE_NAMES = {name: f"prepared_{name}" for name in EVENT_TABLES}


class Chart:
    """Source tables keyed by name: ``chart["charges"]`` is a DataFrame with its declared schema.

    Tables are loaded and validated lazily, so a job only requires the tables it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_loader: Callable[[str], DataFrame],
        prepared_loaders: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        self.spark = spark
        self._open_table = table_loader
        self._open_prepared = prepared_loaders or {}
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Chart:
        """Read each table from ``<folder>/<name>.parquet``, which may be a file or a folder."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Chart:
        """Read each table from ``<database>.<name>`` in the session's catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            schema = SCHEMAS[name]
            is_prepared = name in self._open_prepared
            df = (
                to_source_schema(self.events(name))
                if is_prepared
                else self._open_table(name)
            )
            self._tables[name] = conform_to_schema(df, schema, name)
        return self._tables[name]

    def events(
        self, name: str, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Return a typed event table, optionally filtered to an inclusive date range."""
        if name in self._open_prepared:
            return filter_by_event_day(self._open_prepared[name](), first, last)
        return to_typed(self[name], name, first, last)

    def require(self, *names: str) -> None:
        """Eagerly load and validate tables in parallel, so a job fails fast on an invalid one."""
        unloaded_names = [name for name in names if name not in self._tables]
        run_concurrently(
            self.spark, [partial(self.__getitem__, name) for name in unloaded_names]
        )

    def with_tables(self, **tables: DataFrame) -> Chart:
        """Return a new chart with the given tables overridden."""
        unknown = sorted(tables.keys() - SCHEMAS.keys())
        if unknown:
            raise KeyError(f"not source tables: {', '.join(unknown)}")
        prepared_loaders = {
            name: loader
            for name, loader in self._open_prepared.items()
            if name not in tables
        }
        return Chart(
            self.spark,
            lambda name: tables[name] if name in tables else self[name],
            prepared_loaders,
        )

    def updated_from(self, warehouse: Warehouse) -> Chart:
        """Return a chart where warehouse tables written by earlier jobs override the sources."""
        return self.with_tables(
            **{name: warehouse.read(name) for name in SCHEMAS if warehouse.holds(name)}
        )

    def prepared_in(self, warehouse: Warehouse) -> Chart:
        """Return a chart backed by the event tables that ``prepare_chart`` wrote to a warehouse.

        When read with their declared schema, these tables still have normalized codes and
        deduplicated charges and lab tests.
        """
        prepared_loaders = {
            name: cache(partial(warehouse.read, table))
            for name, table in PREPARED_TABLE_NAMES.items()
        }
        return Chart(self.spark, self.__getitem__, prepared_loaders)

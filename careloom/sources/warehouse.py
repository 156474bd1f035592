"""Output tables with atomic multi-table commits.

Spark writes each change as plain files to its own folder. A small versioned JSON manifest under
``_releases`` then lists the folders that make up each table. Readers use the latest manifest, so
a run that fails before writing its manifest leaves every table unchanged. Files are never
overwritten or deleted, which also lets a job read the table that it is replacing.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from careloom.session import run_concurrently
from careloom.sources import files
from careloom.sources.layout import WRITE_ID, TableLayout
from careloom.sources.schemas import SchemaError
from careloom.sources.scratch import create_scratch_folder

# The manifest keys each folder by its partition name, followed by this marker and a unique id.
_APPEND_MARKER = "appended "

type Parts = str | frozenset[str] | None


class ConcurrentRunError(RuntimeError):
    """Raised when another run committed first, making this run's snapshot stale."""


class MergeRule(NamedTuple):
    """Merge keys, plus an order-independent SQL aggregate for each non-key column."""

    keys: list[str]
    aggregates: dict[str, str]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` to one row per key."""
        agg_exprs = (
            expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs)


@dataclass(frozen=True)
class TableChange:
    """A pending write to one named partition, or to the whole table if ``part`` is None.

    If ``layout`` partitions the table by day, partition names are ``yyyy-MM-dd`` dates, and one
    change may overwrite a set of them.
    """

    table: str
    rows: DataFrame
    part: Parts
    layout: TableLayout = TableLayout()
    appends: bool = False
    fold: MergeRule | None = None


def replace(
    table: str, rows: DataFrame, part: Parts = None, layout: TableLayout = TableLayout()
) -> TableChange:
    """Build a change that overwrites a table or some partitions. Empty ``rows`` truncate them."""
    return TableChange(table, rows, part, layout)


def append(
    table: str,
    rows: DataFrame,
    part: str | None = None,
    layout: TableLayout = TableLayout(),
) -> TableChange:
    """Build a change that appends ``rows`` to a table or to one of its partitions."""
    return TableChange(table, rows, part, layout, appends=True)


def merge(table: str, rows: DataFrame, merge_rule: MergeRule) -> TableChange:
    """Build a change that upserts ``rows`` without rewriting any other keys.

    This is merge-on-read: the rows are appended, then merged with the existing rows when the
    table is read. Compaction persists the merged result.
    """
    return TableChange(
        table, merge_rule.apply(rows), None, appends=True, fold=merge_rule
    )


class Warehouse:
    """A snapshot of the output tables in a folder as of opening, plus this instance's commits."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        manifest_path = files.find_last_glob_match(
            spark, f"{self.folder}/_releases/*.json"
        )
        manifest = (
            json.loads(files.read_text(spark, manifest_path)) if manifest_path else {}
        )
        self._number: int = manifest.get("number", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._batches: dict[str, int] = manifest.get("batches", {})

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts as long as the Spark application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def holds(self, table: str, part: str | None = None) -> bool:
        """Return whether a table, or the given partition of it, has been committed."""
        return table in self._tables and (part is None or part in self.parts(table))

    def parts(self, table: str) -> list[str]:
        """Return a table's partition names, oldest first."""
        return list(
            dict.fromkeys(
                map(_base_part_name, self._tables.get(table, {}).get("parts", ()))
            )
        )

    def layout(self, table: str) -> TableLayout:
        """Return a table's file layout."""
        return TableLayout(*self._tables[table].get("layout", ()))

    def streams(self) -> list[str]:
        """Return the names of the streams that have committed batches."""
        return list(self._batches)

    def last_batch(self, stream_name: str) -> int:
        """Return a stream's last committed batch id, or -1 if there is none."""
        return self._batches.get(stream_name, -1)

    def folders(self, table: str, *parts: str) -> list[str]:
        """List the current data folders of a table, or of the given partitions."""
        part_folders = self._tables[table]["parts"].items()
        selected = (
            folder
            for name, folder in part_folders
            if not parts or _base_part_name(name) in parts
        )
        return [f"{self.folder}/{folder}" for folder in selected]

    def unused_folders(self) -> list[str]:
        """List orphaned data folders, which were never committed or are fully superseded.

        They can be deleted to free space while no run or reader is active.
        """
        manifest_folders = (
            folder
            for entry in self._tables.values()
            for folder in entry["parts"].values()
        )
        referenced = {tuple(folder.split("/")[:2]) for folder in manifest_folders}
        paths = files.matches(self.spark, f"{self.folder}/*/{WRITE_ID}=*")
        written = {tuple(path.split("/")[-2:]) for path in paths}
        return sorted(
            "/".join([self.folder, *segments]) for segments in written - referenced
        )

    def read(self, table: str, *parts: str) -> DataFrame:
        """Read a table, or the given partitions. Later commits do not affect the DataFrame.

        Other partitions are pruned before file listing. A day that was never written has no rows.
        """
        if not self.holds(table):
            raise ValueError(f"{self.folder} has no {table} table")
        missing = set(parts).difference(self.parts(table))
        if missing and not self.layout(table).has_daily_parts:
            raise ValueError(f"{self.folder} has no {table} {min(missing)}")
        return self._read(table, self.folders(table, *parts))

    def read_if_held(self, table: str, *parts: str) -> list[DataFrame]:
        """Return the result of ``read`` in a list, or ``[]`` if no requested data exists."""
        exists = self.holds(table) and self.folders(table, *parts)
        return [self.read(table, *parts)] if exists else []

    def stage(self, change: TableChange) -> str:
        """Write a change to a new, uncommitted folder and return its relative path."""
        relative_path = f"{change.table}/{WRITE_ID}={uuid.uuid4().hex}"
        change.layout.write(change.rows, f"{self.folder}/{relative_path}")
        return relative_path

    def publish(
        self,
        *changes: TableChange,
        batches: Mapping[str, int] | None = None,
        check: Callable[[Mapping[str, DataFrame]], None] | None = None,
        summary: Callable[[], TableChange] | None = None,
    ) -> None:
        """Stage all changes concurrently, then commit them atomically.

        ``batches`` maps stream names to the batch ids to record in the same commit.
        ``check`` validates each table's staged rows first, and aborts the commit by raising.
        ``summary`` builds one final change from metrics collected while staging the others.
        """
        if not changes:
            return
        for change in changes:
            self._require_fit(change)
        folders = run_concurrently(
            self.spark, [partial(self.stage, change) for change in changes]
        )
        staged = list(zip(changes, folders))
        if check is not None:
            check(
                {
                    change.table: self._written(change, folder)
                    for change, folder in staged
                }
            )
        if summary is not None:
            staged.append((summary_change := summary(), self.stage(summary_change)))
        tables = dict(self._tables)
        for change, folder in staged:
            tables[change.table] = self._entry_after(
                tables.get(change.table, {}), change, folder
            )
        self._release(tables, {**self._batches, **(batches or {})})

    def compact(self) -> None:
        """Compact each partition's small appends into one write, preserving table contents.

        Text files are skipped because downstream systems reference them by name.
        """
        self.publish(
            *(
                TableChange(
                    table,
                    self.read(table, part),
                    part,
                    self.layout(table),
                    fold=entry["fold"],
                )
                for table, entry in self._tables.items()
                for part, append_count in Counter(
                    map(_base_part_name, entry["parts"])
                ).items()
                if append_count > 1 and self.layout(table).format == "parquet"
            )
        )

    def _written(self, change: TableChange, folder: str) -> DataFrame:
        unbucketed_layout = change.layout._replace(bucket_by=None)
        return unbucketed_layout.read(
            self.spark, change.rows.schema, [f"{self.folder}/{folder}"]
        )

    def _entry_after(self, entry: dict, change: TableChange, folder: str) -> dict:
        """Return a table's manifest entry with ``change`` applied."""
        replaced_parts = {change.part} if isinstance(change.part, str) else change.part
        parts = {
            name: path
            for name, path in entry.get("parts", {}).items()
            if change.appends
            or (
                replaced_parts is not None
                and _base_part_name(name) not in replaced_parts
            )
        }
        staged_parts = {change.part or "": folder}
        if change.layout.has_daily_parts:
            day_folders = change.layout.days_in(self.spark, f"{self.folder}/{folder}")
            staged_parts = {
                day: f"{folder}/{name}" for day, name in day_folders.items()
            }
        parts |= {
            part + _APPEND_MARKER + uuid.uuid4().hex: path
            for part, path in staged_parts.items()
        }
        schema = change.rows.schema.jsonValue()
        return {
            "parts": parts,
            "schema": schema,
            "layout": change.layout,
            "fold": change.fold,
        }

    def _release(self, tables: dict[str, dict], batches: dict[str, int]) -> None:
        version = self._number + 1
        manifest = json.dumps({"number": version, "tables": tables, "batches": batches})
        try:
            files.create_text_atomically(
                self.spark, f"{self.folder}/_releases/{version:012d}.json", manifest
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"{self.folder} changed during this run; run again"
            ) from error
        self._number, self._tables, self._batches = version, tables, batches

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        rows = self.layout(table).read(self.spark, self._schema(table), folders)
        merge_rule = self._tables[table].get("fold")
        return (
            MergeRule(*merge_rule).apply(rows)
            if merge_rule and len(folders) > 1
            else rows
        )

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _require_fit(self, change: TableChange) -> None:
        """Reject a schema or layout mismatch unless the change overwrites the whole table."""
        if (change.part is None and not change.appends) or not self.holds(change.table):
            return
        existing = self._schema(change.table).simpleString(), self.layout(change.table)
        if existing != (incoming := (change.rows.schema.simpleString(), change.layout)):
            raise SchemaError(f"{change.table} holds {existing}, not {incoming}")


def _base_part_name(listed_name: str) -> str:
    return listed_name.rsplit(_APPEND_MARKER, 1)[0]
